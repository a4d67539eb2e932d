"""Small hand-built cases for each operator, checked against brute force where there is no SQL."""

import itertools
import math
import random

import pytest
from pyspark.errors import AnalysisException

from lakeml.functions import strict_int
from lakeml.operators import columns as cols
from lakeml.operators import features as feat
from lakeml.operators import metrics as met
from lakeml.sources import catalog, delimited
from lakeml.sources.feature_store import FeatureTableError, create_feature_table, feature_table_info


def test_strict_int_accepts_only_trimmed_32_bit_integers(spark):
    cases = [(" 7 ", 7), ("-1", -1), ("+12", 12), ("10000169", 10000169), ("12 ", 12), ("", None), ("1.9", None),
             ("1e3", None), ("0x1F", None), ("68fd1e64", None), ("3000000000", None), ("NaN", None), ("n/a", None),
             ("-", None), ("١٢", None), (None, None)]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r[0] for r in df.select(strict_int("s")).collect()]
    assert got == [v for _, v in cases]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_int_columns_keeps_names_and_order_under_any_ansi_mode(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("a", "1.9", " 5"), ("b", "x", "3000000000")], "k string, _c0 string, _c1 string")
        out = cols.cast_int_columns(df, ["_c0", "_c1"])
        assert out.dtypes == [("k", "string"), ("_c0", "int"), ("_c1", "int")]
        assert [tuple(r) for r in out.collect()] == [("a", None, 5), ("b", None, None)]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_read_tsv_pads_short_lines_and_drops_extra_fields(spark, scratch):
    path = f"{scratch}/lines.tsv"
    with open(path, "w") as fh:
        fh.write("1\t\tab\n0\t5\n0\t6\tx\textra\n")
    rows = [tuple(r) for r in delimited.read_tsv(spark, path, 3).collect()]
    assert sorted(rows, key=str) == sorted([("1", None, "ab"), ("0", "5", None), ("0", "6", "x")], key=str)


def test_read_tsv_keeps_quotes_and_blanks(spark, scratch):
    path = f"{scratch}/quoted.tsv"
    with open(path, "w") as fh:
        fh.write('"a b"\t  c \tD\n')
    assert tuple(delimited.read_tsv(spark, path, 3).first()) == ('"a b"', "  c ", "D")


def test_first_per_key_keeps_a_null_first_value(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 2, "5"), ("j", 3, "7"), (None, 0, "9")],
                               "key string, ord long, v string")
    out = {r["key"]: r["v"] for r in feat.first_per_key(df, ["key"], "ord", {"v": "v"}).collect()}
    assert out == {"k": None, "j": "7"}


def test_first_per_key_sum_never_overflows(spark):
    df = spark.createDataFrame([("k", 1, 2147483647, 1), ("k", 2, 5, 5)], "key string, ord long, a int, b int")
    out = feat.first_per_key(df, ["key"], "ord", {"s": "CAST(a AS BIGINT) + CAST(b AS BIGINT)"}).first()
    assert out["s"] == 2147483648


def test_first_per_key_does_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    data = [(f"k{rng.randrange(20)}", i, rng.choice([None, "a", "b", "c"])) for i in range(2000)]
    df = spark.createDataFrame(data, "key string, ord long, v string")
    a = {tuple(r) for r in feat.first_per_key(df.repartition(7), ["key"], "ord", {"v": "v"}).collect()}
    b = {tuple(r) for r in feat.first_per_key(df.coalesce(1), ["key"], "ord", {"v": "v"}).collect()}
    brute = {}
    for k, o, v in sorted(data, key=lambda r: r[1]):
        brute.setdefault(k, v)
    assert a == b == set(brute.items())


def test_drop_incomplete_rows_treats_nan_as_missing_but_not_empty_text(spark):
    df = spark.createDataFrame([(float("nan"), ""), (1.0, ""), (2.0, None)], "x double, s string")
    assert [tuple(r) for r in cols.drop_incomplete_rows(df).collect()] == [(1.0, "")]


def test_filter_by_label_partitions_the_rows(spark):
    df = spark.createDataFrame([(1,), (0,), (None,), (2,), (1,)], "label int")
    ones, zeros = cols.filter_by_label(df, "label", 1).count(), cols.filter_by_label(df, "label", 0).count()
    rest = df.where("label IS NULL OR label NOT IN (0, 1)").count()
    assert (ones, zeros, rest) == (2, 1, 2)


def test_feature_lookup_keeps_every_row_and_matches_keys_exactly(spark):
    base = spark.createDataFrame([(1, "a"), (2, "A"), (3, " a"), (4, None), (5, "zz")], "id int, key string")
    features = spark.createDataFrame([("a", 10)], "key string, f int")
    out = {r["id"]: r["f"] for r in feat.feature_lookup(base, features, ["key"]).collect()}
    assert out == {1: 10, 2: None, 3: None, 4: None, 5: None}


def test_training_set_rejects_a_feature_that_is_already_a_column(spark):
    base = spark.createDataFrame([(1, "a", "x")], "label int, key string, f string")
    features = spark.createDataFrame([("a", "y")], "key string, f string")
    with pytest.raises(ValueError, match="'f'"):
        feat.create_training_set(base, [feat.FeatureLookup(features, ("key",))], "label")


def _brute_cap(rows, caps, seed=42):
    import hashlib

    out = []
    for label, cap in caps.items():
        members = [r for r in rows if r[1] == label]
        members.sort(key=lambda r: (hashlib.md5(f"{r[0]}:{seed}".encode()).hexdigest(), r[0]))
        out.extend(members[:cap])
    return sorted(out)


CHECK_CASE = [(1, .9), (1, .6), (0, .6), (1, .4), (0, .4), (0, .2), (0, .1), (0, .7)]


def test_metrics_on_the_check_case(spark):
    df = spark.createDataFrame([(l, p, 1 if p > .5 else 0) for l, p in CHECK_CASE], "label int, p double, pred int")
    r = met.evaluation_report(df, "label", "p", "pred")
    assert round(r["accuracy"], 6) == 0.625 and round(r["weighted_recall"], 6) == 0.625
    assert round(r["f1"], 6) == 0.630952 and round(r["weighted_precision"], 6) == 0.65625
    assert round(r["auc"], 6) == 0.733333 and round(r["log_loss"], 6) == 0.561509


def test_precision_of_a_never_predicted_class_is_zero(spark):
    df = spark.createDataFrame([(0, 1), (1, 1)], "label int, pred int")
    rows = {r["label"]: r for r in met.per_class_metrics(df, "label", "pred").collect()}
    assert rows[0]["precision"] == 0.0 and rows[0]["f1"] == 0.0


def _brute_auc(pairs):
    pos = [s for l, s in pairs if l == 1]
    neg = [s for l, s in pairs if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_exact_auc_equals_pair_count_and_binned_is_close(spark):
    rng = random.Random(5)
    pairs = [(rng.random() < 0.3, round(rng.random(), 2)) for _ in range(3000)]
    pairs = [(int(l), s + (0.2 if l else 0)) for l, s in pairs]
    df = spark.createDataFrame(pairs, "label int, score double")
    want = _brute_auc(pairs)
    assert abs(met.roc_auc(df, "label", "score") - want) < 1e-9
    # a strictly increasing transform that is exact in floating point leaves AUC unchanged
    assert abs(met.roc_auc(df, "label", "score") - met.roc_auc(
        df.selectExpr("label", "score * 4 - 1 AS score"), "label", "score")) < 1e-9
    assert abs(met.roc_auc_binned(df, "label", "score", 50) - want) < 0.01


def test_feature_table_rejects_null_or_repeated_keys_and_writes_nothing(spark):
    db = "features_test_db"
    catalog.ensure_database(spark, db)
    dup = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    nul = spark.createDataFrame([(None, 1)], "k string, v int")
    for bad, name in ((dup, "dup_keys"), (nul, "null_keys")):
        with pytest.raises(FeatureTableError):
            create_feature_table(spark, f"{db}.{name}", bad, ["k"], "d", {"usecase": "classification"})
        assert not spark.catalog.tableExists(f"{db}.{name}")
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    create_feature_table(spark, f"{db}.good", good, ["k"], "first values", {"usecase": "classification"})
    info = feature_table_info(spark, f"{db}.good")
    assert info == {"primary_keys": ["k"], "description": "first values", "tags": {"usecase": "classification"}}


def test_write_table_modes(spark):
    name = "spark_catalog.write_modes_db.t"
    df = spark.createDataFrame([(1, "a"), (1, "a")], "n int, s string")
    catalog.write_table(df, name)
    with pytest.raises(AnalysisException):
        catalog.write_table(df, name)
    assert catalog.scan_table(spark, name).count() == 2
    assert catalog.write_table(df, name, "append").count() == 4
    assert catalog.write_table(df, name, "overwrite").count() == 2
    with pytest.raises(AnalysisException):
        catalog.scan_table(spark, "write_modes_db.missing")


def test_log_loss_leaves_out_rows_without_a_score(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, None)], "label int, p double")
    assert met.log_loss(df, "label", "p") == pytest.approx(math.log(2))


def test_several_tables_are_checked_before_the_first_is_written(spark):
    from lakeml.plans import landing
    database = landing.new_database(spark)
    catalog.write_table(spark.range(1), f"{database}.{landing.RAW_TRAIN}")
    with pytest.raises(ValueError, match=landing.RAW_TRAIN):
        landing.land_click_folders(spark, "unread", "unread", database)
    assert not spark.catalog.tableExists(f"{database}.{landing.RAW_TEST}")


def test_promotion_leaves_one_production_version_and_shows_read_errors(spark, scratch):
    from lakeml.sources import model_store as store
    assert store.next_version(spark, scratch, "m") == 1
    store.promote(spark, scratch, "m", 1)
    store.promote(spark, scratch, "m", 2)
    assert {r["version"]: r["stage"] for r in store.stages(spark, scratch, "m").collect()} == {1: "Archived", 2: "Production"}
    spark.range(1).write.mode("overwrite").parquet(store._registry_path(scratch, "m"))
    with pytest.raises(AnalysisException):
        store.promote(spark, scratch, "m", 3)


def test_landing_stopped_before_it_records_its_files_repeats_them(spark, scratch, monkeypatch):
    from lakeml.streaming import incremental as inc
    lines = spark.createDataFrame([(i, f"f{i % 5}", i % 5) for i in range(20)], "id int, src_file string, landed_at int")
    land = lambda most: inc.land_next_files(spark, lines, lambda x: x, f"{scratch}/out", f"{scratch}/done", max_files=most)
    assert land(2) == 2
    with monkeypatch.context() as m:
        m.setattr(inc, "_record", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            land(2)
    assert land(None) == 3 and land(None) == 0
    assert sorted(r["id"] for r in inc.read_landed(spark, f"{scratch}/out").collect()) == list(range(20))
