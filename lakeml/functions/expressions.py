"""Built-in Spark expressions for typing, hashing and text comparison.

Expressions are produced as Spark SQL text: a projection over forty
columns then costs one call into the JVM rather than one per column, and
everything stays inside the JVM (no Python UDF), so it takes part in
whole-stage code generation and predicate pushdown.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that counts as an integer: optional surrounding blanks, an optional
# sign and ASCII digits only. Decimals, exponents, hex, NaN and non-ASCII
# digits are not integers.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def ident(name: str) -> str:
    """A column or table name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A Python string as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strict_int_sql(name: str) -> str:
    """SQL for text -> 32-bit int: trimmed integer text within range, else NULL.

    ``try_cast`` gives NULL on overflow whatever the session's ANSI setting;
    the pattern guard rejects text that a plain cast would truncate
    (``'1.9'`` -> 1) or that other engines parse (``'0x1F'``, ``'1e3'``).
    """
    c = ident(name)
    return f"CASE WHEN {c} RLIKE {sql_string(INTEGER_TEXT)} THEN try_cast(trim({c}) AS INT) END"


def strict_int(c: Column | str) -> Column:
    """Column form of :func:`strict_int_sql`."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("int"))


def seeded_hash_hex_sql(name: str, seed: int) -> str:
    """SQL for hex md5 of ``'<value>:<seed>'``: a reproducible, uniform sort key."""
    return f"md5(concat(CAST({ident(name)} AS STRING), ':{int(seed)}'))"


def seeded_hash_hex(c: Column | str, seed: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.md5(F.concat(c.cast("string"), F.lit(f":{seed}")))


def as_text(c: Column | str) -> Column:
    """A value as exact text (integers in decimal), for value comparisons."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def select_sql(spark: SparkSession, df: DataFrame, items: Iterable[str], where: str | None = None,
               group_by: Iterable[str] | None = None) -> DataFrame:
    """``SELECT items FROM df [WHERE ..] [GROUP BY ..]`` as one SQL statement."""
    text = "SELECT " + ", ".join(items) + " FROM {df}"
    if where:
        text += " WHERE " + where
    if group_by:
        text += " GROUP BY " + ", ".join(group_by)
    return spark.sql(_escape_braces(text), df=df)


def run_sql(spark: SparkSession, text: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Run SQL text whose ``{name}`` placeholders are bound to DataFrames."""
    return spark.sql(text, **frames)


def _escape_braces(text: str) -> str:
    """Protect literal braces (e.g. in patterns) from placeholder formatting."""
    return text.replace("{", "{{").replace("}", "}}").replace("{{df}}", "{df}")
