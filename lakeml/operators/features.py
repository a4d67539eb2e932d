"""Keyed features: first values per key, lookups and training sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeml.functions import ident
from lakeml.operators.columns import completeness_condition


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Mapping[str, str],
    ignore_nulls: bool = False,
) -> DataFrame:
    """Per non-NULL key, the listed values taken from the key's first row by ``order``.

    ``values`` maps output names to SQL expressions over ``df``. All values
    come from the same row, so features computed together always agree, and
    a NULL in the first row is kept. With ``ignore_nulls`` each value is its
    own first non-NULL one instead; they may come from different rows, and
    only a key without any known value gets NULL.
    ``min_by`` is an aggregate with partial (map-side) aggregation, so a key
    holding a large share of all rows is reduced in every map task before
    the shuffle; the result does not depend on partitioning as long as
    ``order`` is unique up to identical copies.
    """
    keys = list(keys)
    key_sql = ", ".join(ident(k) for k in keys)
    present = " AND ".join(f"{ident(k)} IS NOT NULL" for k in keys)
    if ignore_nulls:
        firsts = ", ".join(f"min_by({expr}, {ident(order)}) FILTER (WHERE {expr} IS NOT NULL) AS {ident(n)}"
                           for n, expr in values.items())
        return df.sparkSession.sql(f"SELECT {key_sql}, {firsts} FROM {{df}} WHERE {present} GROUP BY {key_sql}", df=df)
    packed = "struct(" + ", ".join(f"{expr} AS {ident(n)}" for n, expr in values.items()) + ")"
    outs = ", ".join(f"_first.{ident(n)} AS {ident(n)}" for n in values)
    text = (f"SELECT {key_sql}, {outs} FROM (SELECT {key_sql}, min_by({packed}, {ident(order)}) AS _first "
            f"FROM {{df}} WHERE {present} GROUP BY {key_sql})")
    return df.sparkSession.sql(text, df=df)


def totals_as_of(events: DataFrame, asked: DataFrame, key: str, day: str, sums: Sequence[str]) -> DataFrame:
    """For each distinct (key, day) of ``asked``, the sums over that key's events of earlier days; 0 without any.

    Events are first added up per key and day, so a key's running total
    passes over its days, however many events it has. NULL keys have no
    history and are left out.
    """
    k, d = ident(key), ident(day)
    return events.sparkSession.sql(f"""
        WITH changes AS (
          SELECT {k}, date_add({d}, 1) AS {d}, {", ".join(f"sum({ident(c)}) AS {ident(c)}" for c in sums)}, false AS asked
          FROM {{events}} WHERE {k} IS NOT NULL AND {d} IS NOT NULL GROUP BY ALL
          UNION ALL
          SELECT DISTINCT {k}, {d}, {", ".join("0" for _ in sums)}, true FROM {{asked}} WHERE {k} IS NOT NULL AND {d} IS NOT NULL
        ), running AS (
          SELECT {k}, {d}, asked, {", ".join(f"sum({ident(c)}) OVER (PARTITION BY {k} ORDER BY {d}) AS {ident(c)}" for c in sums)}
          FROM changes
        )
        SELECT {k}, {d}, {", ".join(ident(c) for c in sums)} FROM running WHERE asked
        """, events=events, asked=asked)


@dataclass(frozen=True)
class FeatureLookup:
    """Where to fetch features: a feature table (catalog name, path or DataFrame) and its key.

    ``feature_names`` defaults to every non-key column of the table.
    """

    table: str | DataFrame
    lookup_key: tuple[str, ...]
    feature_names: tuple[str, ...] | None = None

    def __post_init__(self):
        if isinstance(self.lookup_key, str):
            object.__setattr__(self, "lookup_key", (self.lookup_key,))
        else:
            object.__setattr__(self, "lookup_key", tuple(self.lookup_key))
        if self.feature_names is not None:
            object.__setattr__(self, "feature_names", tuple(self.feature_names))

    def load(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.table, DataFrame):
            df = self.table
        elif "/" in self.table:
            df = spark.read.parquet(self.table)
        else:
            df = spark.read.table(self.table)
        names = self.feature_names or tuple(c for c in df.columns if c not in self.lookup_key)
        return df.select(*self.lookup_key, *names)

    def describe(self) -> dict:
        if isinstance(self.table, DataFrame):
            raise ValueError("a lookup on an unsaved DataFrame cannot be recorded; save the feature table first")
        return {"table": self.table, "lookup_key": list(self.lookup_key),
                "feature_names": list(self.feature_names) if self.feature_names else None}

    @staticmethod
    def from_description(d: Mapping) -> FeatureLookup:
        return FeatureLookup(d["table"], tuple(d["lookup_key"]),
                             tuple(d["feature_names"]) if d.get("feature_names") else None)


def feature_lookup(base: DataFrame, features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the feature table's non-key columns to every base row by exact key match.

    A left join on a table with one row per key: no base row is lost or
    repeated, and a NULL or unknown key gives NULL features. Base columns
    keep their order; features follow. No broadcast is forced: a feature
    table grows with the number of keys, so adaptive execution picks a
    broadcast only after measuring it. It splits a hot key's partition
    otherwise, if ``features`` is read from files and this is the plan's
    only join by that key.
    """
    keys = list(keys)
    names = [c for c in features.columns if c not in keys]
    clash = [c for c in names if c in base.columns]
    if clash:
        raise ValueError(f"feature column(s) already in the base rows: {clash}")
    on = " AND ".join(f"b.{ident(k)} = f.{ident(k)}" for k in keys)
    picked = "".join(f", f.{ident(c)}" for c in names)
    return base.sparkSession.sql(
        f"SELECT b.*{picked} FROM {{base}} b LEFT JOIN {{features}} f ON {on}", base=base, features=features)


@dataclass
class TrainingSet:
    """Labelled rows with their looked-up features, and the lookups that made them.

    The lookups and label are kept so that a model trained on this set can
    repeat the same lookups when it scores new rows.
    """

    base: DataFrame
    lookups: list[FeatureLookup]
    label: str | None
    exclude_columns: list[str] = field(default_factory=list)
    _df: DataFrame | None = None

    def load_df(self) -> DataFrame:
        if self._df is None:
            spark = self.base.sparkSession
            df = self.base
            for lk in self.lookups:
                df = feature_lookup(df, lk.load(spark), lk.lookup_key)
            self._df = df.drop(*self.exclude_columns)
        return self._df

    def load_complete_df(self) -> DataFrame:
        """Only rows with every column present (the set a model can train on)."""
        df = self.load_df()
        return df.where(completeness_condition(df))

    def feature_columns(self) -> list[str]:
        spark = self.base.sparkSession
        names: list[str] = []
        for lk in self.lookups:
            names.extend(c for c in lk.load(spark).columns if c not in lk.lookup_key)
        return names


def create_training_set(
    base: DataFrame,
    lookups: Sequence[FeatureLookup],
    label: str | None,
    exclude_columns: Sequence[str] = (),
) -> TrainingSet:
    """A training set over ``base``; fails at once on a feature-name clash.

    A lookup whose feature name is already a base column, or is also
    produced by another lookup, is an error that names the column.
    """
    spark = base.sparkSession
    seen = set(base.columns)
    for lk in lookups:
        for k in lk.lookup_key:
            if k not in base.columns:
                raise ValueError(f"lookup key {k!r} is not a base column")
        for c in lk.load(spark).columns:
            if c in lk.lookup_key:
                continue
            if c in seen:
                raise ValueError(f"feature {c!r} clashes with a column already in the training set")
            seen.add(c)
    if label is not None and label not in base.columns:
        raise ValueError(f"label {label!r} is not a base column")
    return TrainingSet(base=base, lookups=list(lookups), label=label, exclude_columns=list(exclude_columns))
