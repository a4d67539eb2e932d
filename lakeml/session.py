"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job on this library benefits from. Adaptive execution re-plans
# joins from measured shuffle sizes (so a broadcast only happens after the
# small side's size was observed) and splits skewed join partitions, which
# the feature lookups need: one lookup id can hold a large share of all rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def builder(master: str | None = None, app_name: str = "lakeml", shuffle_partitions: int | None = None):
    """A SparkSession builder with the recommended settings and no web UI."""
    b = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def workspace(spark: SparkSession) -> str:
    """The shared folder for tables, models and progress records a job writes.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``). Only a
    local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because a machine-local folder is not
    visible to other executors and is lost with its machine.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="lakeml-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder name under the workspace."""
    return f"{workspace(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new table or database name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` once to a new folder under the workspace and read it from there.

    Unlike a checkpoint, the files carry no partitioning by key, so adaptive
    execution is free to split a hot key's partition when they are joined.
    """
    path = fresh_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
