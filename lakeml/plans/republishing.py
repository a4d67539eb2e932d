"""The typed training log by day, corrected when late files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeml.plans import click
from lakeml.plans import layout as L
from lakeml.session import fresh_path, saved
from lakeml.sources.day_store import publish_days, read_days

DAY = "log_date"


def republish_days(arrivals: DataFrame, root: str) -> set[str]:
    """Add typed ``arrivals`` to the stored log and replace exactly the days that gain lines; returns these days.

    Lines are known by line_id; those stored already, and copies among the
    arrivals, add nothing, so a second run on the same arrivals changes no day.
    """
    spark = arrivals.sparkSession
    given = {r[0] for r in arrivals.select(F.col(DAY).cast("string")).distinct().collect()}
    stored = read_days(spark, root, arrivals.schema, DAY, given).drop("version")
    new = saved(arrivals.dropDuplicates([L.LINE_ID]).join(stored.select(L.LINE_ID), L.LINE_ID, "left_anti"), "arrivals")
    touched = {r[0] for r in new.select(F.col(DAY).cast("string")).distinct().collect()}
    if touched:
        kept = stored.where(F.col(DAY).isin([F.lit(d).cast("date") for d in touched]))
        publish_days(kept.unionByName(new), root, DAY)
    return touched


def republish_late_log_days(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-15 00:00:00") -> DataFrame:
    """The typed training log after the files landed from ``cutoff`` (UTC) on corrected their days, and which those are.

    The log is first stored as it was before; each line is there once.
    """
    typed = click.typed_log(spark, data_dir, click.TRAIN)
    late = F.expr(f"landed_at >= TIMESTAMP'{cutoff} UTC'")
    root = fresh_path(spark, "typed-log")
    publish_days(typed.where(~late).dropDuplicates([L.LINE_ID]), root, DAY)
    republish_days(typed.where(late), root)
    return read_days(spark, root, typed.schema, DAY).select(*typed.columns, (F.col("version") > 1).alias("republished"))
