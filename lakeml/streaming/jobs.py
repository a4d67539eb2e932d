"""Structured Streaming jobs over landing folders.

Each query reads a folder as a file stream with a fixed schema (no
inference), keeps its progress in a checkpoint folder, and is run with an
``availableNow`` trigger: it processes every file present, in bounded
micro-batches, and stops. Running it again later picks up only new files.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lakeml.functions import ident, sql_string
from lakeml.operators import modeling as mdl
from lakeml.operators.features import FeatureLookup, create_training_set, first_per_key
from lakeml.plans import click
from lakeml.plans import layout as L
from lakeml.sources.delimited import text_schema


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ------------------------------------------------------------------ landing

def land_tsv_stream(spark: SparkSession, folder: str, target_path: str, checkpoint: str,
                    files_per_batch: int = 64) -> None:
    """Type every tab-separated file in ``folder`` and append the rows to a Parquet table.

    Output: ``src_file`` (the file's path relative to ``folder``) and the 40
    typed fields. The file sink's commit log and the checkpoint make each
    file land exactly once across restarts.
    """
    stream = (
        spark.readStream.schema(text_schema(len(L.FIELDS)))
        .option("sep", "\t").option("header", "false").option("quote", "")
        .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch)
        .csv(folder)
    )
    base = folder.rstrip("/") + "/"
    rel = (f"substr(regexp_replace(_metadata.file_path, '^file:(//)?', ''), "
           f"length(regexp_replace({sql_string(base)}, '^file:(//)?', '')) + 1)")
    stream = stream.selectExpr(f"{rel} AS src_file", *[ident(c) for c in L.FIELDS])
    typed = click.type_log(stream)
    _run(typed.writeStream.format("parquet").outputMode("append").option("path", target_path), checkpoint)


# ------------------------------------------------------------------ feature refresh

def upsert_first_values(existing: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Merge a batch of typed lines into a features-with-order table.

    The table holds, per key, the features of the key's first line and
    that line's id (``first_line_id``). Keys new to the table are inserted;
    a key changes only when the batch holds a line with a smaller id.
    Merging the same lines again changes nothing.
    """
    spark = lines.sparkSession
    a, b = (ident(t) for t in L.NUMERIC_FEATURE_TERMS)
    k, lid = ident(L.LOOKUP_KEY), ident(L.LINE_ID)
    cand = spark.sql(
        f"SELECT {k}, f.c19 AS {ident(L.CATEGORICAL_FEATURE)}, f.c89 AS {ident(L.NUMERIC_FEATURE)}, "
        "f.id AS first_line_id FROM (SELECT "
        f"{k}, min_by(named_struct('c19', {ident(L.CATEGORICAL_FEATURE)}, 'c89', CAST({a} AS BIGINT) + "
        f"CAST({b} AS BIGINT), 'id', {lid}), {lid}) AS f FROM {{l}} WHERE {k} IS NOT NULL GROUP BY {k})", l=lines)
    if existing is None:
        return cand
    cols = [L.CATEGORICAL_FEATURE, L.NUMERIC_FEATURE, "first_line_id"]
    pick = ", ".join(
        f"CASE WHEN e.{k} IS NULL OR (c.{k} IS NOT NULL AND c.first_line_id < e.first_line_id) "
        f"THEN c.{ident(x)} ELSE e.{ident(x)} END AS {ident(x)}" for x in cols)
    return spark.sql(f"SELECT coalesce(e.{k}, c.{k}) AS {k}, {pick} FROM {{e}} e FULL OUTER JOIN {{c}} c "
                     f"ON e.{k} = c.{k}", e=existing, c=cand)


def _latest_version(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest version folder ``v=<n>``."""
    try:
        last = spark.read.parquet(table_root).agg({"v": "max"}).first()[0]
    except AnalysisException:
        return None
    return None if last is None else spark.read.parquet(f"{table_root}/v={last}")


def write_version(df: DataFrame, table_root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_root}/v={int(version)}")


def read_latest_version(spark: SparkSession, table_root: str) -> DataFrame:
    latest = _latest_version(spark, table_root)
    if latest is None:
        raise LookupError(f"no version under {table_root}")
    return latest


#: Parts of one level that are merged into a part of the next.
FAN_IN = 8


def live_parts(parts: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of (level, last batch) parts, those that no higher part covers, by level."""
    return sorted((level, last) for level, last in parts if not any(up > level and until >= last for up, until in parts))


def _parts(spark: SparkSession, root: str) -> list[tuple[int, int]]:
    try:
        return [tuple(r) for r in spark.read.parquet(root).select("level", "last").distinct().collect()]
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []


def _first_lines(lines: DataFrame) -> DataFrame:
    return first_per_key(lines, [L.LOOKUP_KEY], L.LINE_ID, {**click.FEATURE_VALUES, L.LINE_ID: L.LINE_ID})


def _read_parts(spark: SparkSession, root: str, parts: list[tuple[int, int]]) -> DataFrame:
    """The earliest line's features per key over some parts."""
    paths = [f"{root}/level={level}/last={last}" for level, last in parts]
    return first_per_key(spark.read.parquet(*paths), [L.LOOKUP_KEY], L.LINE_ID,
                         {c: ident(c) for c in (*click.FEATURE_VALUES, L.LINE_ID)})


def append_first_lines(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add a batch's first line per key to the feature log, at the cost of the batch.

    Eight parts of one level are merged into one of the next, so each line
    is written again once a level, and a reader meets few parts however many
    batches there were. A repeated batch writes the same parts again.
    """
    spark = batch.sparkSession
    _first_lines(batch).write.mode("overwrite").parquet(f"{root}/level=0/last={batch_id}")
    level = 0
    while True:
        # Higher parts of this same batch can only stem from an attempt that failed; they are written again.
        known = [p for p in _parts(spark, root) if p[1] < batch_id or p[1] == batch_id and p[0] <= level]
        full = [p for p in live_parts(known) if p[0] == level]
        if len(full) < FAN_IN:
            return
        level += 1
        _read_parts(spark, root, full).write.mode("overwrite").parquet(f"{root}/level={level}/last={batch_id}")


def read_refreshed_features(spark: SparkSession, root: str) -> DataFrame:
    """Both features per key over all batches so far."""
    parts = live_parts(_parts(spark, root))
    if not parts:
        raise LookupError(f"no feature log under {root}")
    return _read_parts(spark, root, parts).drop(L.LINE_ID)


def refresh_features_stream(spark: SparkSession, folder: str, root: str, checkpoint: str, files_per_batch: int = 16) -> None:
    """Keep the click features current as landed training lines arrive in ``folder`` (Parquet files).

    Each micro-batch is appended to the feature log under ``root``; late
    lines count, since readers take each key's earliest line of all parts.
    """
    schema = spark.read.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    typed = click.type_log(stream)
    _run(typed.writeStream.foreachBatch(lambda batch, batch_id: append_first_lines(batch, batch_id, root)), checkpoint)


# ------------------------------------------------------------------ scoring

def score_stream(spark: SparkSession, folder: str, model: PipelineModel, lookups: list[FeatureLookup],
                 numeric: list[str], target_path: str, checkpoint: str, files_per_batch: int = 16) -> None:
    """Score complete (pruned, no NULL) test lines as they land, appending predictions.

    Features come from the saved feature tables by a stream-static left
    join; a row whose numeric input is missing after the lookup gets a NULL
    prediction. Output: line_id, label, lookup id, prediction (double).
    """
    schema = spark.read.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    rows = click.prune(click.type_log(stream))
    rows = rows.where(" AND ".join(f"{ident(c)} IS NOT NULL" for c in rows.columns))
    enriched = create_training_set(rows, lookups, L.LABEL).load_df()
    scored = mdl.apply_with_missing(model, enriched, numeric, "double")
    out = scored.select(L.LINE_ID, L.LABEL, L.LOOKUP_KEY, "prediction")
    _run(out.writeStream.format("parquet").outputMode("append").option("path", target_path), checkpoint)


# ------------------------------------------------------------------ daily counts

def daily_label_counts_stream(spark: SparkSession, folder: str, table_root: str, checkpoint: str,
                              files_per_batch: int = 16) -> None:
    """Running impressions, clicks, non-clicks and bad labels per log day.

    A streaming aggregation keeps one small state row per day, so late files
    still count toward their day. Each micro-batch writes the complete
    per-day table as version ``v=<batch id>``.
    """
    schema = spark.read.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    typed = click.type_log(stream)
    lab = ident(L.LABEL)
    counts = spark.sql(
        "SELECT log_date, CAST(count(1) AS BIGINT) AS rows, "
        f"CAST(count_if({lab} = 1) AS BIGINT) AS clicks, CAST(count_if({lab} = 0) AS BIGINT) AS non_clicks, "
        f"CAST(count_if({lab} IS NULL) AS BIGINT) AS bad_labels FROM {{t}} GROUP BY log_date", t=typed)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, table_root, batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def file_schema_of(spark: SparkSession, folder: str) -> T.StructType:
    return spark.read.parquet(folder).schema
