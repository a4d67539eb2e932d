"""Landing and publishing jobs: files -> raw tables -> typed tables -> feature tables.

Each job writes catalog tables in a database created under the shared
workspace folder and returns the table it wrote, read back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakeml.functions import ident
from lakeml.plans import click
from lakeml.plans import layout as L
from lakeml.session import fresh_name
from lakeml.sources.catalog import ensure_database, refuse_existing, scan_table, write_table
from lakeml.sources.delimited import read_csv_with_header, read_tsv
from lakeml.sources.feature_store import FeatureTableError, create_feature_table

RAW_TRAIN, RAW_TEST = "ads_click_train", "ads_click_test"
TYPED_TRAIN, TYPED_TEST = "ads_click_train_typed", "ads_click_test_typed"
TAXI_TRAIN, TAXI_TEST = "taxi_train", "taxi_test"
CATEGORICAL_TABLE, NUMERIC_TABLE = "ads_features_categorical", "ads_features_numerical"
FEATURE_TABLE = "ads_features"


def new_database(spark: SparkSession, prefix: str = "clicks") -> str:
    name = fresh_name(prefix)
    ensure_database(spark, name)
    return name


def read_click_folder(spark: SparkSession, folder: str, extra: Mapping[str, str] | None = None,
                      with_file: str | None = None) -> DataFrame:
    """The 40 text fields of each line, then ``extra`` ones (name: type) that the files carry after them."""
    extra = extra or {}
    lines = read_tsv(spark, folder, len(L.FIELDS) + len(extra), with_file)
    named = [f"CAST(_c{i} AS {t}) AS {ident(name)}" for i, (name, t) in enumerate(extra.items(), len(L.FIELDS))]
    return lines.selectExpr(*L.FIELDS, *named, *([with_file] if with_file else []))


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose files carry line_id and landed_at after the 40 fields, with the file's path and day.

    ``src_file`` is the path from ``landing/`` on; ``log_date`` is the day in it.
    """
    lines = read_click_folder(spark, folder, {L.LINE_ID: "bigint", "landed_at": "timestamp"}, "path")
    lines = lines.selectExpr("*", "regexp_extract(path, '(^|/)(landing/.*)', 2) AS src_file")
    return lines.selectExpr(L.LINE_ID, "src_file", "CAST(regexp_extract(src_file, 'day=([0-9-]+)', 1) AS DATE) AS log_date",
                            "landed_at", *L.FIELDS)


def land_click_folders(spark: SparkSession, train_folder: str, test_folder: str, database: str,
                       mode: str | None = None, extra: Mapping[str, str] | None = None) -> DataFrame:
    """Land both tab-separated impression folders as raw tables: 40 positional text fields, then ``extra`` ones."""
    refuse_existing(spark, [f"{database}.{t}" for t in (RAW_TRAIN, RAW_TEST)], mode)
    write_table(read_click_folder(spark, test_folder, extra), f"{database}.{RAW_TEST}", mode)
    return write_table(read_click_folder(spark, train_folder, extra), f"{database}.{RAW_TRAIN}", mode)


def land_taxi_paths(spark: SparkSession, train_path: str, test_path: str, database: str,
                    mode: str | None = None) -> DataFrame:
    """Land the gzip CSV taxi files (header included) as all-text raw tables."""
    refuse_existing(spark, [f"{database}.{t}" for t in (TAXI_TRAIN, TAXI_TEST)], mode)
    write_table(read_csv_with_header(spark, test_path), f"{database}.{TAXI_TEST}", mode)
    return write_table(read_csv_with_header(spark, train_path), f"{database}.{TAXI_TRAIN}", mode)


def expected_typed_schema(raw: DataFrame) -> dict[str, str]:
    return {c: ("int" if c in L.INT_FIELDS else t) for c, t in raw.dtypes}


def publish_typed(spark: SparkSession, raw: DataFrame, name: str, mode: str | None = None) -> DataFrame:
    """Type one raw log and write it; fail unless the written column types are the expected ones."""
    written = write_table(click.type_log(raw), name, mode)
    want, got = expected_typed_schema(raw), dict(written.dtypes)
    if want != got:
        bad = {c: (want.get(c), got.get(c)) for c in set(want) | set(got) if want.get(c) != got.get(c)}
        raise TypeError(f"typed table {name} has unexpected column types: {bad}")
    return written


def publish_typed_click_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed train and test tables (label and 13 counts as int), written and type-checked."""
    db = new_database(spark)
    publish_typed(spark, click.load_log(spark, data_dir, click.TEST), f"{db}.{TYPED_TEST}")
    return publish_typed(spark, click.load_log(spark, data_dir, click.TRAIN), f"{db}.{TYPED_TRAIN}")


def register_feature_tables(spark: SparkSession, typed_train: DataFrame, database: str) -> DataFrame:
    """Register a table for each feature and one with both, which lookups read; returns the latter.

    The log is aggregated once; key checks and tables read the saved result.
    """
    features = click.saved_features(typed_train)
    for feature, table in ((L.CATEGORICAL_FEATURE, CATEGORICAL_TABLE), (L.NUMERIC_FEATURE, NUMERIC_TABLE)):
        create_feature_table(spark, f"{database}.{table}", features.select(L.LOOKUP_KEY, feature), [L.LOOKUP_KEY],
                             L.FEATURE_TABLE_DESCRIPTIONS[feature], L.FEATURE_TABLE_TAGS)
    return register_lookup_table(spark, features, database)


def register_lookup_table(spark: SparkSession, features: DataFrame, database: str) -> DataFrame:
    """Register the table that holds both features of each key."""
    return create_feature_table(spark, f"{database}.{FEATURE_TABLE}", features, [L.LOOKUP_KEY],
                                "; ".join(L.FEATURE_TABLE_DESCRIPTIONS.values()), L.FEATURE_TABLE_TAGS)


def build_click_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feature tables built from the typed training log, registered with keys, description and tags."""
    return register_feature_tables(spark, click.typed_log(spark, data_dir, click.TRAIN), new_database(spark))


def saved_lookups(database: str):
    """The lookups that name the registered feature table of ``database``."""
    return click.feature_lookups(f"{database}.{FEATURE_TABLE}")


def write_train_test_sets(spark: SparkSession, typed_train: DataFrame, typed_test: DataFrame,
                          database: str) -> DataFrame:
    """Write the complete training and test sets, enriched from the registered feature tables."""
    lookups = saved_lookups(database)
    write_table(click.complete_set(typed_test, lookups), f"{database}.click_test_set")
    return write_table(click.complete_set(typed_train, lookups), f"{database}.click_training_set")


def assemble_click_train_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete training and test sets written as tables; the training set is returned."""
    db = new_database(spark)
    train = click.typed_log(spark, data_dir, click.TRAIN)
    register_feature_tables(spark, train, db)
    return write_train_test_sets(spark, train, click.typed_log(spark, data_dir, click.TEST), db)


def write_table_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training log under a fresh three-part name, then exercise fail, append and overwrite.

    A second write without a mode must fail and leave the table as it was.
    """
    db = new_database(spark, "tables")
    name = f"spark_catalog.{db}.ad_train"
    rows = click.load_log(spark, data_dir, click.TRAIN)
    write_table(rows, name)
    try:
        write_table(rows, name)
    except AnalysisException:
        pass
    else:
        raise AssertionError("writing to an existing table without a mode must fail")
    write_table(rows, name, "append")
    return write_table(rows, name, "overwrite")


def scan_saved_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the training log as a table, then read it back by its two-part name."""
    db = new_database(spark, "tables")
    write_table(click.load_log(spark, data_dir, click.TRAIN), f"{db}.ad_train")
    return scan_table(spark, f"{db}.ad_train")


def create_click_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the (_c17, _c89) features as a keyed feature table and read it back.

    Saving the typed rows keyed by ``_c17`` instead must be refused (keys
    repeat and are NULL) without writing anything.
    """
    db = new_database(spark, "features")
    typed = click.typed_log(spark, data_dir, click.TRAIN)
    bad_name = f"{db}.rejected_rows"
    try:
        create_feature_table(spark, bad_name, typed, [L.LOOKUP_KEY], "typed rows", L.FEATURE_TABLE_TAGS)
    except FeatureTableError:
        pass
    else:
        raise AssertionError("a table with repeated or NULL keys must be refused")
    if spark.catalog.tableExists(bad_name):
        raise AssertionError("a refused feature table must not be written")
    features = click.click_features(typed).select(L.LOOKUP_KEY, L.NUMERIC_FEATURE)
    return create_feature_table(spark, f"{db}.{NUMERIC_TABLE}", features, [L.LOOKUP_KEY],
                                L.FEATURE_TABLE_DESCRIPTIONS[L.NUMERIC_FEATURE], L.FEATURE_TABLE_TAGS)
