"""Shared pieces: saved intermediate tables, packed arrays and the word rule.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return: what ``bytes.split()`` returns.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeml.session import fresh_path

#: The word separators as a regular expression for Spark SQL.
GAP = r"[\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared workspace and read them back: later jobs start from the files."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_places(df: DataFrame) -> DataFrame:
    """The rows with two columns that tell each apart, also from equal ones: ``in_file`` and ``at_row``.

    They are where the row lies in its Parquet file, so they stay the same
    whenever the files are read. Rows that don't come from files are saved first.
    """
    place = [F.xxhash64("_metadata.file_path").alias("in_file"), F.col("_metadata.row_index").alias("at_row")]
    try:
        return df.select("*", *place)
    except AnalysisException:
        return saved(df, "rows").select("*", *place)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs that run inside hand at most ``rows`` rows at once to Python: Spark and the worker both hold a batch whole."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    given = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(given)) if int(given) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, given)


def words_of(text: Column) -> Column:
    """The words of a text column; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def pack(a: np.ndarray) -> bytes:
    """Compress a numeric array; bytes of equal rank lie together, which suits small numbers."""
    planes = np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress ascending uint64 keys as their differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of the SplitMix64 generator)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the text of one column reaches about ``limit`` bytes."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // limit, prepend=0)).tolist() if len(ends) else []
    for a, b in zip([0, *cuts], [*cuts, len(batch)]):
        if b > a:
            yield batch.slice(a, b - a)
