"""Feature tables as of any batch: a log of first values per batch, from which every version can be read.

Each batch of landed lines adds one partition with the first line's features
of its keys. A version is the earliest of these per key over the partitions
up to a batch, so later batches never change it, and adding one costs only
its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeml.functions import ident, sql_string
from lakeml.operators.features import first_per_key
from lakeml.plans import click
from lakeml.plans import layout as L
from lakeml.session import fresh_path, saved

BATCH = "batch_id"


def add_batches(typed: DataFrame, path: str) -> None:
    """Log the features of every batch among ``typed`` lines; all lines of a batch must be there.

    Adding a batch again replaces its partition. Lines without a landing time belong to no batch.
    """
    lines = typed.withColumn(BATCH, F.expr(click.LANDING_DAY))
    firsts = first_per_key(lines, [BATCH, L.LOOKUP_KEY], L.LINE_ID, {**click.FEATURE_VALUES, L.LINE_ID: L.LINE_ID})
    (firsts.hint("rebalance", BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH).parquet(path))


def features_as_of(spark: SparkSession, path: str, batch: str) -> DataFrame:
    """Both features per key after ``batch`` (YYYY-MM-DD); a day without lines reads as the version before it."""
    log = spark.read.parquet(path).where(f"{BATCH} <= DATE{sql_string(batch)}")
    return first_per_key(log, [L.LOOKUP_KEY], L.LINE_ID, {c: ident(c) for c in click.FEATURE_VALUES})


def training_rows_as_of(typed: DataFrame, features: DataFrame, batch: str) -> DataFrame:
    """The complete training rows that a model trained after ``batch`` saw, with that version's features."""
    return click.complete_set(typed.where(f"{click.LANDING_DAY} <= DATE{sql_string(batch)}"), click.feature_lookups(features))


def feature_table_versions(spark: SparkSession, data_dir: str,
                           batches: tuple[str, ...] = ("2026-03-08", "2026-03-15", "2026-03-22")) -> DataFrame:
    """Per batch after which a model was trained, and key: its features then, and the training rows they completed."""
    typed = click.typed_log(spark, data_dir, click.TRAIN)
    path = fresh_path(spark, "feature-log")
    add_batches(typed, path)
    found = None
    for batch in batches:
        features = saved(features_as_of(spark, path, batch), "features")
        rows = training_rows_as_of(typed, features, batch).groupBy(L.LOOKUP_KEY).agg(F.count(F.lit(1)).alias("training_rows"))
        version = features.join(rows, L.LOOKUP_KEY, "left").selectExpr(
            f"DATE{sql_string(batch)} AS {BATCH}", *features.columns, "coalesce(training_rows, 0L) AS training_rows")
        found = version if found is None else found.unionAll(version)
    return found
