"""Column and table profiles: counts, NULL shares, cardinalities, skew.

Each profile is one aggregation pass over the table. Per-column results come
from unpivoting (``stack``) either a one-row aggregate or the rows
themselves, so the number of passes does not grow with the number of
columns, and value-level work is always pre-aggregated in each map task
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeml.functions import ident, sql_string, strict_int_sql
from lakeml.operators.columns import completeness_condition
from lakeml.session import saved


def _sql(df: DataFrame, text: str, **frames: DataFrame) -> DataFrame:
    return df.sparkSession.sql(text, df=df, **frames)


def _names_table(columns: Sequence[str]) -> str:
    """Inline table (column_name, _pos) listing the profiled columns in order."""
    rows = ", ".join(f"({sql_string(c)}, {i})" for i, c in enumerate(columns))
    return f"(SELECT * FROM VALUES {rows} AS t(column_name, _pos))"


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, every row counted (repeated lines each time)."""
    return _sql(df, "SELECT CAST(count(1) AS BIGINT) AS rows FROM {df}")


def null_loss_audit(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows before and after dropping incomplete rows, from one pass."""
    cond = completeness_condition(df, subset)
    return _sql(df, "SELECT rows_before, rows_after, rows_before - rows_after AS dropped FROM ("
                    "SELECT CAST(count(1) AS BIGINT) AS rows_before, "
                    f"CAST(count_if({cond}) AS BIGINT) AS rows_after FROM {{df}})")


def null_rate_profile(df: DataFrame, columns: Sequence[str], threshold: float = 0.30) -> DataFrame:
    """Per column: NULL rows, total rows, NULL fraction, and whether it is above ``threshold``.

    Exactly at the threshold is not flagged.
    """
    aggs = ", ".join(f"count(1) - count({ident(c)}) AS `n{i}`" for i, c in enumerate(columns))
    stack = ", ".join(f"{sql_string(c)}, `n{i}`" for i, c in enumerate(columns))
    return _sql(df, (
        "SELECT column_name, null_rows, total_rows, null_rows / total_rows AS null_fraction, "
        f"coalesce(null_rows / total_rows > {float(threshold)!r}, FALSE) AS flagged FROM ("
        f"SELECT stack({len(columns)}, {stack}) AS (column_name, null_rows), total_rows FROM ("
        f"SELECT CAST(count(1) AS BIGINT) AS total_rows, {aggs} FROM {{df}}))"))


def values_long_sql(columns: Sequence[str], source: str = "{df}") -> str:
    """SQL of (column_name, value) pairs, one per row and column, values as exact text."""
    stack = ", ".join(f"{sql_string(c)}, CAST({ident(c)} AS STRING)" for c in columns)
    return f"SELECT stack({len(columns)}, {stack}) AS (column_name, value) FROM {source}"


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: exact number of distinct non-NULL values (compared as text).

    Unpivot, then de-duplicate (column, value) with map-side partial
    aggregation, then count per column. This avoids the expand-per-distinct
    plan that several ``count(DISTINCT ..)`` in one aggregate produce.
    """
    return _sql(df, (
        "SELECT column_name, CAST(count(1) AS BIGINT) AS distinct_values FROM ("
        f"SELECT DISTINCT column_name, value FROM ({values_long_sql(columns)}) WHERE value IS NOT NULL) "
        "GROUP BY column_name"))


def cardinality_profile(df: DataFrame, columns: Sequence[str], threshold: int = 10_000) -> DataFrame:
    """Per column: distinct non-NULL values and whether there are more than ``threshold``."""
    counts = distinct_counts(df, columns)
    return _sql(df, (
        "SELECT n.column_name, coalesce(c.distinct_values, 0) AS distinct_values, "
        f"coalesce(c.distinct_values, 0) > {int(threshold)} AS flagged "
        f"FROM {_names_table(columns)} n LEFT JOIN {{counts}} c ON n.column_name = c.column_name"), counts=counts)


def approx_cardinality_profile(df: DataFrame, columns: Sequence[str], threshold: int = 10_000,
                               rsd: float = 0.02) -> DataFrame:
    """Per column: HyperLogLog++ estimate of distinct non-NULL text values, flagged above ``threshold``.

    Rows are unpivoted and grouped by column name, so each task keeps one
    sketch per column and only those sketches are shuffled; values never are.
    """
    est = _sql(df, (
        f"SELECT column_name, CAST(approx_count_distinct(value, {float(rsd)!r}) AS BIGINT) AS distinct_estimate "
        f"FROM ({values_long_sql(columns)}) GROUP BY column_name"))
    return _sql(df, (
        "SELECT n.column_name, coalesce(e.distinct_estimate, 0) AS distinct_estimate, "
        f"coalesce(e.distinct_estimate, 0) > {int(threshold)} AS flagged "
        f"FROM {_names_table(columns)} n LEFT JOIN {{est}} e ON n.column_name = e.column_name"), est=est)


def drop_list_discovery(df: DataFrame, sparse_columns: Sequence[str], categorical_columns: Sequence[str],
                        null_threshold: float = 0.30, distinct_threshold: int = 10_000) -> DataFrame:
    """(column_name, reason) for every column to drop: ``sparse`` and/or ``many_values``."""
    sparse = null_rate_profile(df, sparse_columns, null_threshold)
    many = distinct_counts(df, categorical_columns)
    return _sql(df, (
        "SELECT column_name, 'sparse' AS reason FROM {sparse} WHERE flagged "
        "UNION ALL SELECT column_name, 'many_values' AS reason FROM {many} "
        f"WHERE distinct_values > {int(distinct_threshold)}"), sparse=sparse, many=many)


def cast_failure_report(raw: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """Per column: non-NULL text values, and how many of them fail to become integers.

    The integer typing is evaluated inline, so both counts come from one
    pass over the landed text.
    """
    aggs = ", ".join(
        f"CAST(count({ident(c)}) AS BIGINT) AS `t{i}`, "
        f"CAST(count_if({ident(c)} IS NOT NULL AND ({strict_int_sql(c)}) IS NULL) AS BIGINT) AS `f{i}`"
        for i, c in enumerate(columns))
    stack = ", ".join(f"{sql_string(c)}, `t{i}`, `f{i}`" for i, c in enumerate(columns))
    return _sql(raw, (
        f"SELECT {sql_string(table_name)} AS table_name, stack({len(columns)}, {stack}) "
        f"AS (column_name, non_null_text, failed) FROM (SELECT {aggs} FROM {{df}})"))


def value_distribution(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Per value of ``column`` (NULL its own group): rows and share of the table's rows.

    The total comes from a row count of the table, which a columnar source
    answers without reading any column.
    """
    c = ident(column)
    return _sql(df, (
        f"SELECT {sql_string(table_name)} AS table_name, {c} AS label, CAST(count(1) AS BIGINT) AS rows, "
        f"count(1) / (SELECT count(1) FROM {{df}}) AS fraction FROM {{df}} GROUP BY {c}"))


def top_keys(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent non-NULL keys (ties by key), with rank and share of all rows.

    The share's denominator counts NULL keys too. Counting is a partial
    aggregation; only ``n`` rows per task reach the final top-n step.
    """
    k = ident(key)
    return _sql(df, (
        f"SELECT CAST(row_number() OVER (ORDER BY rows DESC, {k}) AS INT) AS rank, {k}, rows, "
        f"rows / (SELECT count(1) FROM {{df}}) AS share FROM ("
        f"SELECT {k}, CAST(count(1) AS BIGINT) AS rows FROM {{df}} WHERE {k} IS NOT NULL GROUP BY {k} "
        f"ORDER BY rows DESC, {k} LIMIT {int(n)})"))


def key_coverage(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """How many rows' key finds a feature-table key: rows, null_key, hits, misses, hit_fraction.

    ``keys`` has one row per key. A left join with a marker keeps every row
    once; adaptive execution splits the partition of a hot key.
    """
    k = ident(key)
    return _sql(rows, (
        "SELECT rows, null_key, hits, rows - null_key - hits AS misses, hits / rows AS hit_fraction FROM ("
        "SELECT CAST(count(1) AS BIGINT) AS rows, CAST(count_if(r.k IS NULL) AS BIGINT) AS null_key, "
        "CAST(count_if(f.hit) AS BIGINT) AS hits "
        f"FROM (SELECT {k} AS k FROM {{df}}) r LEFT JOIN (SELECT {k} AS k, TRUE AS hit FROM {{keys}}) f "
        "ON r.k = f.k)"), keys=keys)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition: (partition_id, rows)."""
    return _sql(df, "SELECT spark_partition_id() AS partition_id, CAST(count(1) AS BIGINT) AS rows "
                    "FROM {df} GROUP BY spark_partition_id()")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column, in table order: NULL rows, total rows, NULL fraction and distinct non-NULL values."""
    columns = list(columns or df.columns)
    nulls = null_rate_profile(df, columns)
    distinct = distinct_counts(df, columns)
    return _sql(df, (
        "SELECT n.column_name, u.null_rows, u.total_rows, u.null_fraction, "
        "coalesce(d.distinct_values, 0) AS distinct_values "
        f"FROM {_names_table(columns)} n JOIN {{nulls}} u ON n.column_name = u.column_name "
        "LEFT JOIN {distinct} d ON n.column_name = d.column_name ORDER BY n._pos"),
        nulls=nulls, distinct=distinct)


def value_drift(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, how far its values in ``after`` are from those in ``before``.

    drift is half the sum of the differences between each value's shares of
    the two tables, NULL being a value: 0 for equal distributions, 1 for
    disjoint ones. unseen_values are the distinct non-NULL values found only
    in ``after``, unseen_fraction the share of its rows that hold one.
    Values are compared as text; each table is scanned once, and the totals
    come from the saved counts. Against an empty table drift is NULL.
    """
    sides = " UNION ALL ".join(f"SELECT *, {a} AS a, {b} AS b FROM ({values_long_sql(columns, source)})"
                               for source, a, b in (("{df}", 1, 0), ("{after}", 0, 1)))
    counts = saved(_sql(before, f"SELECT column_name, value, sum(a) AS a, sum(b) AS b FROM ({sides}) GROUP BY column_name, value",
                        after=after), "value-counts")
    return _sql(counts, (
        "SELECT column_name, sum(abs(a / nullif(all_a, 0) - b / nullif(all_b, 0))) / 2 AS drift, "
        "count_if(a = 0 AND value IS NOT NULL) AS unseen_values, "
        "sum(IF(a = 0 AND value IS NOT NULL, b, 0)) / nullif(max(all_b), 0) AS unseen_fraction "
        "FROM {df} JOIN (SELECT column_name, sum(a) AS all_a, sum(b) AS all_b FROM {df} GROUP BY column_name) USING (column_name) "
        "GROUP BY column_name"))
