"""Tables stored by day whose days are replaced as a whole.

New data of a day goes into a folder of its own. A day then changes hands by
one small file in the log of published days, written last: a run that fails
before leaves every day as it was, and readers never see half a day.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "day string, version int, folder string"


def published_days(spark: SparkSession, root: str) -> dict[str, tuple[int, str]]:
    """Per day its current version, counted over the whole table from 1, and folder; none before the first publishing."""
    try:
        log = spark.read.schema(LOG).parquet(f"{root}/days")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["day"]: (r["last"]["version"], r["last"]["folder"]) for r in
            log.groupBy("day").agg(F.max(F.struct("version", "folder")).alias("last")).collect()}


def publish_days(df: DataFrame, root: str, day: str) -> int:
    """Replace the days that occur in ``df`` by its rows; other days stay. Returns the new version.

    One writer at a time. ``day`` is a date and not NULL.
    """
    spark = df.sparkSession
    version = max((v for v, _ in published_days(spark, root).values()), default=0) + 1
    folder = f"data/{uuid.uuid4().hex}"
    df.hint("rebalance", day).write.partitionBy(day).parquet(f"{root}/{folder}")
    days = [r[0] for r in spark.read.schema(df.schema).parquet(f"{root}/{folder}").select(F.col(day).cast("string")).distinct().collect()]
    if days:
        spark.createDataFrame([(d, version, folder) for d in days], LOG).coalesce(1).write.mode("append").parquet(f"{root}/days")
    return version


def read_days(spark: SparkSession, root: str, schema, day: str, days: set[str] | None = None) -> DataFrame:
    """The current rows, of all days or of ``days``, and ``version``, that of the publishing that brought the day."""
    found = spark.createDataFrame([], schema).withColumn("version", F.lit(0))
    by_folder: dict[tuple[int, str], list[str]] = {}
    for d, at in published_days(spark, root).items():
        if days is None or d in days:
            by_folder.setdefault(at, []).append(d)
    for (version, folder), members in sorted(by_folder.items()):
        part = spark.read.schema(schema).parquet(f"{root}/{folder}").where(F.col(day).isin([F.lit(d).cast("date") for d in members]))
        found = found.unionByName(part.withColumn("version", F.lit(version)))
    return found
