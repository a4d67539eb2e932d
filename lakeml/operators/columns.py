"""Typing, pruning and row-completeness operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lakeml.functions import ident, select_sql, sql_string, strict_int_sql


def cast_int_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the named text columns to int, keeping every column's name and order.

    One projection (not one per column), so analysis stays cheap on wide
    tables. Text that is not a trimmed 32-bit integer becomes NULL, the same
    whether or not the session uses strict (ANSI) casting.
    """
    wanted = set(columns)
    unknown = wanted - set(df.columns)
    if unknown:
        raise ValueError(f"columns to type are not in the table: {sorted(unknown)}")
    items = [f"{strict_int_sql(c)} AS {ident(c)}" if c in wanted else ident(c) for c in df.columns]
    return select_sql(df.sparkSession, df, items)


def typed_with_failures(df: DataFrame, typed: Mapping[str, str], failures: str = "failed_columns") -> DataFrame:
    """The text as landed, the typed columns in a struct ``typed``, and the names of the columns that cannot be read.

    ``typed`` maps column names to SQL expressions that give NULL for text
    they cannot read. A NULL is no failure.
    """
    tests = ", ".join(f"IF({ident(c)} IS NOT NULL AND typed.{ident(c)} IS NULL, {sql_string(c)}, NULL)" for c in typed)
    rows = select_sql(df.sparkSession, df, ["*", f"named_struct({', '.join(f'{sql_string(c)}, {e}' for c, e in typed.items())}) AS typed"])
    return select_sql(df.sparkSession, rows, ["*", f"array_compact(array({tests})) AS {ident(failures)}"])


def leading_fields(df: DataFrame, n: int, prefix: str = "_c") -> list[str]:
    """The first ``n`` positional fields (``_c0`` ..) of a landed table."""
    fields = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    return fields[:n]


def prune_columns(df: DataFrame, *drop_lists: Iterable[str]) -> DataFrame:
    """Drop every listed column; names absent from the table are ignored."""
    drop = {c for lst in drop_lists for c in lst}
    return select_sql(df.sparkSession, df, [ident(c) for c in df.columns if c not in drop])


@dataclass(frozen=True)
class ModelInputs:
    """Numeric and categorical model inputs left after pruning, in declared order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def all(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


def model_inputs(declared_numeric: Iterable[str], declared_categorical: Iterable[str],
                 *drop_lists: Iterable[str]) -> ModelInputs:
    """Declared inputs minus every drop list."""
    drop = {c for lst in drop_lists for c in lst}
    return ModelInputs(
        numeric=tuple(c for c in declared_numeric if c not in drop),
        categorical=tuple(c for c in declared_categorical if c not in drop),
    )


def completeness_condition(df: DataFrame, subset: Iterable[str] | None = None) -> str:
    """SQL that is true where no column in ``subset`` is NULL (or NaN, for floating columns).

    Written as one ``IS NOT NULL`` per column rather than ``dropna``: the
    optimizer pushes these into scans and turns outer lookups into inner
    joins, which it cannot do for ``dropna``'s whole-row test.
    """
    cols = list(subset) if subset is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    terms = []
    for c in cols:
        terms.append(f"{ident(c)} IS NOT NULL")
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            terms.append(f"NOT isnan({ident(c)})")
    return " AND ".join(terms) if terms else "TRUE"


def drop_incomplete_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Keep rows with no NULL, and no floating NaN, in any (or the listed) column.

    Empty text is a value, not a missing one.
    """
    return df.where(completeness_condition(df, subset))


def filter_by_label(df: DataFrame, label: str, value) -> DataFrame:
    """All columns of the rows whose label equals ``value``; NULL never matches."""
    lit = f"'{value}'" if isinstance(value, str) else repr(value)
    return df.where(f"{ident(label)} = {lit}")
