"""Click-log jobs: typing, feature tables, training and test sets, profiles.

The building blocks (``typed_log``, ``click_features``, ``complete_set``)
are lazy DataFrames; each job composes them into one plan, so Catalyst
prunes columns and pushes the completeness predicates down to the scans
and through the feature joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeml.functions import ident

from lakeml.operators import columns as cols
from lakeml.operators import features as feat
from lakeml.operators import profiling as prof
from lakeml.operators import sampling as samp
from lakeml.plans import layout as L
from lakeml.session import saved

TRAIN = "ad_train"
TEST = "ad_test"
# How a line gives the two features.
FEATURE_VALUES = {
    L.CATEGORICAL_FEATURE: ident(L.CATEGORICAL_FEATURE),
    L.NUMERIC_FEATURE: " + ".join(f"CAST({ident(t)} AS BIGINT)" for t in L.NUMERIC_FEATURE_TERMS),
}

#: The UTC date on which a line landed, whatever the session's time zone.
LANDING_DAY = "date_from_unix_date(CAST(floor(unix_seconds(landed_at) / 86400) AS INT))"


def load_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed log table (Parquet) from ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.sql(f"SELECT * FROM parquet.`{path}`")


def type_log(raw: DataFrame) -> DataFrame:
    """Label and the 13 count fields as int; everything else unchanged."""
    return cols.cast_int_columns(raw, [c for c in L.INT_FIELDS if c in raw.columns])


def typed_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return type_log(load_log(spark, data_dir, name))


def click_features(typed_train: DataFrame) -> DataFrame:
    """One row per non-NULL lookup id: ``_c19`` and ``_c89`` from the id's first line.

    ``_c89 = _c8 + _c9`` widened to bigint, so it never overflows; NULL if
    either term is NULL. Both features come from the same (smallest
    ``line_id``) row.
    """
    return feat.first_per_key(typed_train, [L.LOOKUP_KEY], L.LINE_ID, FEATURE_VALUES)


def saved_features(typed_train: DataFrame) -> DataFrame:
    """``click_features``, computed once and read from files.

    One key can hold a tenth of the log. Adaptive execution splits such a
    key when the log is joined once to files, but not when the features are
    aggregated in the same plan, nor across two such joins.
    """
    return saved(click_features(typed_train), "features")


def feature_lookups(features: DataFrame | str) -> list[feat.FeatureLookup]:
    """The lookup by ``_c17`` that brings ``_c19`` and ``_c89`` with one join, from saved features or a table's name."""
    return [feat.FeatureLookup(features, (L.LOOKUP_KEY,), (L.CATEGORICAL_FEATURE, L.NUMERIC_FEATURE))]


def prune(typed: DataFrame) -> DataFrame:
    """Drop sparse, high-cardinality, looked-up and landing columns."""
    return cols.prune_columns(
        typed, L.SPARSE_NUMERIC, L.SPARSE_CATEGORICAL, L.HIGH_CARDINALITY, L.LOOKED_UP, L.LANDING_COLUMNS)


def enriched_set(typed: DataFrame, lookups: list[feat.FeatureLookup]) -> DataFrame:
    """Pruned rows with both features looked up; misses keep the row with NULL features."""
    return feat.create_training_set(prune(typed), lookups, L.LABEL).load_df()


def complete_set(typed: DataFrame, lookups: list[feat.FeatureLookup]) -> DataFrame:
    """Pruned, enriched rows with no NULL in any column: what the model trains and tests on."""
    return cols.drop_incomplete_rows(enriched_set(typed, lookups))


def complete_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Complete training and test sets, both enriched from the training log's features."""
    train = typed_log(spark, data_dir, TRAIN)
    lookups = feature_lookups(saved_features(train))
    return complete_set(train, lookups), complete_set(typed_log(spark, data_dir, TEST), lookups)


# ------------------------------------------------------------------ jobs

def cast_leading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training log with its label and 13 count fields typed as int."""
    return typed_log(spark, data_dir, TRAIN)


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed training rows without the dropped columns (NULLs kept)."""
    return prune(typed_log(spark, data_dir, TRAIN))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned typed training rows with no NULL in any column."""
    return cols.drop_incomplete_rows(prune(typed_log(spark, data_dir, TRAIN)))


def filter_by_label(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    """Typed training rows of one class (clicks by default)."""
    return cols.filter_by_label(typed_log(spark, data_dir, TRAIN), L.LABEL, value)


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup id, ``_c19`` of its first line (NULL included)."""
    return feat.first_per_key(typed_log(spark, data_dir, TRAIN), [L.LOOKUP_KEY], L.LINE_ID,
                              {L.CATEGORICAL_FEATURE: ident(L.CATEGORICAL_FEATURE)})


def sum_of_firsts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup id, ``_c8 + _c9`` of its first line as bigint."""
    return click_features(typed_log(spark, data_dir, TRAIN)).select(L.LOOKUP_KEY, L.NUMERIC_FEATURE)


def known_features_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both features per lookup id from its first known values: one NULL doesn't cost the id its training rows."""
    terms = {t: f"CAST({ident(t)} AS BIGINT)" for t in L.NUMERIC_FEATURE_TERMS}
    firsts = feat.first_per_key(typed_log(spark, data_dir, TRAIN), [L.LOOKUP_KEY], L.LINE_ID,
                                {L.CATEGORICAL_FEATURE: ident(L.CATEGORICAL_FEATURE), **terms}, ignore_nulls=True)
    return firsts.selectExpr(L.LOOKUP_KEY, L.CATEGORICAL_FEATURE, f"{' + '.join(terms)} AS {L.NUMERIC_FEATURE}")


def click_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both features per lookup id, computed together from the first line."""
    return click_features(typed_log(spark, data_dir, TRAIN))


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned typed test rows with ``_c89`` looked up by exact ``_c17``; no row lost."""
    features = saved_features(typed_log(spark, data_dir, TRAIN))
    base = prune(typed_log(spark, data_dir, TEST))
    return feat.feature_lookup(base, features.select(L.LOOKUP_KEY, L.NUMERIC_FEATURE), [L.LOOKUP_KEY])


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned typed training rows with both lookups applied; misses give NULL, nothing dropped."""
    train = typed_log(spark, data_dir, TRAIN)
    return enriched_set(train, feature_lookups(saved_features(train)))


def complete_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete (pruned, enriched, no NULL) training rows."""
    train = typed_log(spark, data_dir, TRAIN)
    return complete_set(train, feature_lookups(saved_features(train)))


def complete_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete test rows, enriched from the training log's features."""
    return complete_train_test(spark, data_dir)[1]


def training_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class of the complete training set: rows, distinct lookup ids, total ``_c89``."""
    train = complete_training_set(spark, data_dir)
    return spark.sql(
        f"SELECT {ident(L.LABEL)} AS label, CAST(count(1) AS BIGINT) AS rows, "
        f"CAST(count(DISTINCT {ident(L.LOOKUP_KEY)}) AS BIGINT) AS distinct_keys, "
        f"CAST(sum({ident(L.NUMERIC_FEATURE)}) AS BIGINT) AS sum_c89 FROM {{t}} GROUP BY {ident(L.LABEL)}", t=train)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the training log."""
    return prof.row_count(load_log(spark, data_dir, TRAIN))


def null_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched training rows before and after dropping incomplete ones."""
    return prof.null_loss_audit(training_set(spark, data_dir))


def null_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share of ``_c1`` .. ``_c39`` of the typed training log, flagged above 30%."""
    return prof.null_rate_profile(typed_log(spark, data_dir, TRAIN), L.FIELDS[1:], L.NULL_THRESHOLD)


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of ``_c12`` .. ``_c39``, flagged above 10,000."""
    return prof.cardinality_profile(typed_log(spark, data_dir, TRAIN), L.DECLARED_CATEGORICAL,
                                    L.DISTINCT_THRESHOLD)


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of ``_c12`` .. ``_c39`` (HyperLogLog), flagged above 10,000."""
    return prof.approx_cardinality_profile(typed_log(spark, data_dir, TRAIN), L.DECLARED_CATEGORICAL,
                                           L.DISTINCT_THRESHOLD)


def drop_list_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns to drop, re-derived from data: ``sparse`` and ``many_values``."""
    return prof.drop_list_discovery(typed_log(spark, data_dir, TRAIN), L.FIELDS[1:], L.DECLARED_CATEGORICAL,
                                    L.NULL_THRESHOLD, L.DISTINCT_THRESHOLD)


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log and integer field: non-NULL text values and those that failed typing."""
    parts = [prof.cast_failure_report(load_log(spark, data_dir, t), L.INT_FIELDS, t) for t in (TRAIN, TEST)]
    return parts[0].unionByName(parts[1])


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per typed label (NULL its own group), for each log."""
    parts = [prof.value_distribution(typed_log(spark, data_dir, t), L.LABEL, t) for t in (TRAIN, TEST)]
    return parts[0].unionByName(parts[1])


def lookup_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent lookup ids and their share of all training lines."""
    return prof.top_keys(load_log(spark, data_dir, TRAIN), L.LOOKUP_KEY, 20)


def feature_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of test lines whose lookup id has features."""
    keys = saved_features(typed_log(spark, data_dir, TRAIN)).select(L.LOOKUP_KEY)
    return prof.key_coverage(typed_log(spark, data_dir, TEST), keys, L.LOOKUP_KEY)


def limit_rows(spark: SparkSession, data_dir: str, n: int = 140_000) -> DataFrame:
    """The first ``n`` complete test rows by ``line_id``."""
    return samp.take_ordered(complete_test_set(spark, data_dir), n, L.LINE_ID)


def class_capped_sample(spark: SparkSession, data_dir: str, caps: dict | None = None, seed: int = 42) -> DataFrame:
    """At most 50,000 complete training rows per class, chosen by a seeded hash of ``line_id``."""
    caps = caps if caps is not None else {1: 50_000, 0: 50_000}
    return samp.class_capped_sample(complete_training_set(spark, data_dir), L.LABEL, caps, L.LINE_ID, seed)


def fraction_sample_by_class(spark: SparkSession, data_dir: str, fractions: dict | None = None,
                             seed: int = 42) -> DataFrame:
    """Complete training rows sampled per class: half the clicks, a tenth of the rest."""
    fractions = fractions if fractions is not None else {1: 0.5, 0: 0.1}
    return samp.fraction_sample_by_class(complete_training_set(spark, data_dir), L.LABEL, fractions, L.LINE_ID, seed)


def rebalance(spark: SparkSession, data_dir: str, n: int = 384) -> DataFrame:
    """Typed training rows spread round-robin over exactly ``n`` partitions."""
    return samp.rebalance(typed_log(spark, data_dir, TRAIN), n)


def partition_profile(spark: SparkSession, data_dir: str, n: int = 384) -> DataFrame:
    """Rows per partition after rebalancing to ``n`` partitions."""
    return prof.partition_profile(rebalance(spark, data_dir, n))


def upsert_feature_tables(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-15 00:00:00") -> DataFrame:
    """Features built from lines landed before ``cutoff``, then merged with the lines landed after it.

    The merge inserts keys seen only in the later lines and replaces a key's
    features only when the later lines hold an earlier line of that key; it
    is applied twice to show that repeating a merge changes nothing.
    """
    from lakeml.session import workspace
    from lakeml.streaming.jobs import upsert_first_values

    workspace(spark)
    typed = typed_log(spark, data_dir, TRAIN)
    earlier = typed.where(f"landed_at < TIMESTAMP'{cutoff}'")
    later = typed.where(f"landed_at >= TIMESTAMP'{cutoff}'")
    existing = upsert_first_values(None, earlier).checkpoint()
    merged = upsert_first_values(existing, later).checkpoint()
    again = upsert_first_values(merged, later)
    return again.select(L.LOOKUP_KEY, L.CATEGORICAL_FEATURE, L.NUMERIC_FEATURE)


def click_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line of both logs, the impressions and clicks of its lookup id that had landed before its day.

    A model trained on these sees of each line only what was known then, as
    in scoring. Copies of a line count once; test lines are no history.
    """
    def lines(name: str) -> DataFrame:
        typed = typed_log(spark, data_dir, name)
        return typed.selectExpr(f"'{name}' AS table_name", L.LINE_ID, "log_date", L.LOOKUP_KEY, L.LABEL,
                                f"{LANDING_DAY} AS landing_day").dropDuplicates(["table_name", L.LINE_ID])

    logs = saved(lines(TRAIN).unionAll(lines(TEST)), "lines")
    events = logs.where(f"table_name = '{TRAIN}' AND {L.LABEL} IN (0, 1)").selectExpr(
        L.LOOKUP_KEY, "landing_day AS log_date", "1L AS past_impressions", f"CAST({L.LABEL} AS BIGINT) AS past_clicks")
    totals = saved(feat.totals_as_of(events, logs, L.LOOKUP_KEY, "log_date", ["past_impressions", "past_clicks"]), "totals")
    known = feat.feature_lookup(logs, totals, [L.LOOKUP_KEY, "log_date"])
    return known.selectExpr(
        "table_name", L.LINE_ID, "log_date", L.LOOKUP_KEY, "coalesce(past_impressions, 0L) AS past_impressions",
        "coalesce(past_clicks, 0L) AS past_clicks", "past_clicks / nullif(past_impressions, 0L) AS past_click_rate")


def input_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field, how far its values in the test log are from those of the training log, and how many are new."""
    return prof.value_drift(typed_log(spark, data_dir, TRAIN), typed_log(spark, data_dir, TEST), L.FIELDS)


def taxi_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL share and distinct values per column of the raw taxi trips, in column order."""
    return prof.column_profile(load_log(spark, data_dir, "taxi_train"))
