"""Catalog tables addressed by two- or three-part names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeml.session import workspace

WRITE_MODES = {None: "errorifexists", "error": "errorifexists", "errorifexists": "errorifexists",
               "append": "append", "overwrite": "overwrite"}


def split_table_name(name: str) -> tuple[str, str]:
    """``[catalog.]database.table`` -> (``[catalog.]database``, ``table``)."""
    parts = name.split(".")
    if len(parts) not in (2, 3) or not all(parts):
        raise ValueError(f"table name must have two or three parts: {name!r}")
    return ".".join(parts[:-1]), parts[-1]


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if it does not exist yet.

    A new database is placed under the shared workspace folder unless a
    location is given, so its tables survive the loss of any one machine.
    """
    leaf = database.split(".")[-1]
    loc = location or f"{workspace(spark)}/databases/{leaf}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{loc}'")


def write_table(df: DataFrame, name: str, mode: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Save ``df`` as table ``name``, creating its database if needed.

    Without a mode, writing to an existing table fails and leaves it
    unchanged; ``append`` adds rows and ``overwrite`` replaces them.
    Returns the table as read back.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    database, _ = split_table_name(name)
    ensure_database(df.sparkSession, database)
    df.write.format(fmt).mode(WRITE_MODES[mode]).saveAsTable(name)
    return df.sparkSession.table(name)


def refuse_existing(spark: SparkSession, names: list[str], mode: str | None) -> None:
    """Fail before a job writes the first of several tables if one of them exists and no mode says what to do."""
    found = [n for n in names if mode is None and spark.catalog.tableExists(n)]
    if found:
        raise ValueError(f"tables exist already: {', '.join(found)}")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a saved table by its two- or three-part name; unknown names fail."""
    split_table_name(name)
    return spark.read.table(name)
