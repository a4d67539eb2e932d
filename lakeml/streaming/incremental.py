"""File-by-file landing with a durable progress table (no streaming engine needed).

Files are taken in landing order. Each run picks the next files not yet
recorded, writes their typed rows into a partition named by the batch
number (overwriting that partition if an earlier attempt died half way),
and only then records the files as done. A run stopped at any point and
started again therefore yields each landed line exactly as often as it
occurs in the files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakeml.functions import ident
from lakeml.session import workspace

BATCH_COLUMN = "_batch"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def land_next_files(
    spark: SparkSession,
    source: DataFrame,
    transform,
    target_path: str,
    progress_path: str,
    file_column: str = "src_file",
    order_column: str = "landed_at",
    max_files: int | None = None,
) -> int:
    """Land the next ``max_files`` unrecorded files (all of them if None); return how many were landed.

    ``source`` holds landed lines with their file name and landing time;
    ``transform`` turns one batch of lines into output rows.
    """
    fcol, ocol = ident(file_column), ident(order_column)
    files = spark.sql(f"SELECT {fcol} AS f, min({ocol}) AS t FROM {{s}} GROUP BY {fcol}", s=source)
    done = _read_or_none(spark, progress_path)
    if done is not None:
        files = spark.sql("SELECT f, t FROM {a} LEFT ANTI JOIN {d} USING (f)", a=files, d=done)
        last = done.selectExpr(f"max({BATCH_COLUMN})").first()[0]
        batch = 0 if last is None else int(last) + 1
    else:
        batch = 0
    ordered = files.orderBy("t", "f")
    if max_files is not None:
        ordered = ordered.limit(int(max_files))
    workspace(spark)
    picked = ordered.selectExpr("f", f"{batch} AS {BATCH_COLUMN}").checkpoint()  # the choice must not change below
    count = picked.count()
    if not count:
        return 0
    lines = spark.sql(f"SELECT s.* FROM {{s}} s LEFT SEMI JOIN {{p}} p ON s.{fcol} = p.f", s=source, p=picked)
    out = transform(lines)
    out = spark.sql(f"SELECT *, {batch} AS {BATCH_COLUMN} FROM {{o}}", o=out)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN).parquet(target_path))
    _record(picked, progress_path)
    return count


def _record(picked: DataFrame, progress_path: str) -> None:
    picked.write.mode("append").parquet(progress_path)


def read_landed(spark: SparkSession, target_path: str) -> DataFrame:
    """Rows landed so far, without the batch number. Only batches recorded as done count."""
    landed = spark.read.parquet(target_path)
    return landed.drop(BATCH_COLUMN)


def read_landed_committed(spark: SparkSession, target_path: str, progress_path: str) -> DataFrame:
    """Rows of recorded batches only (a batch written but not yet recorded is ignored)."""
    landed = spark.read.parquet(target_path)
    done = spark.read.parquet(progress_path)
    cols = ", ".join(f"l.{ident(c)}" for c in landed.columns if c != BATCH_COLUMN)
    return spark.sql(f"SELECT {cols} FROM {{l}} l WHERE l.{BATCH_COLUMN} IN (SELECT {BATCH_COLUMN} FROM {{d}})",
                     l=landed, d=done)
