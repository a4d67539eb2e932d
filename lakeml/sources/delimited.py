"""Delimited landing files read as all-text tables.

Types are never inferred: inference costs an extra pass over the files and
guesses differently from file to file. Every column is text; typing is a
separate, explicit step (see ``lakeml.operators.columns.cast_int_columns``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def text_schema(n_fields: int, prefix: str = "_c") -> T.StructType:
    """``_c0 .. _c<n-1>``, all nullable strings: a headerless file's fields by position."""
    return T.StructType([T.StructField(f"{prefix}{i}", T.StringType(), True) for i in range(n_fields)])


def read_tsv(spark: SparkSession, path: str | list[str], n_fields: int, with_file: str | None = None) -> DataFrame:
    """Headerless tab-separated files as text columns named by position.

    An empty field is NULL, a short line is padded with NULLs and fields past
    ``n_fields`` are dropped. Quoting is off, so a ``"`` is ordinary text,
    and nothing is trimmed or case-folded. Folders are read recursively
    without partition discovery, so ``day=...`` folder names add no column.
    ``with_file`` names an extra column holding each line's file path.
    """
    reader = (
        spark.read.schema(text_schema(n_fields))
        .option("sep", "\t")
        .option("header", "false")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
    )
    df = reader.csv(path)
    if with_file:
        df = df.withColumn(with_file, df["_metadata.file_path"])
    return df


def read_csv_with_header(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Comma-separated files (plain or gzip) with a header line, as text.

    Columns are named and ordered by the header; empty fields are NULL and
    other text is kept exactly, including case and surrounding blanks. A
    gzip file cannot be split, so each file is one task: land such files
    into a columnar table once and read that afterwards.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )
