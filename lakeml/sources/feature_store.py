"""Keyed feature tables: one row per primary key, with description and tags.

A feature table is an ordinary catalog table whose primary key, description
and tags are stored as table properties, so any Spark job can read both the
rows and what they mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeml.sources.catalog import write_table

KEYS_PROPERTY = "lakeml.primary_keys"
DESCRIPTION_PROPERTY = "lakeml.description"
TAG_PREFIX = "lakeml.tag."


class FeatureTableError(ValueError):
    """A feature table's keys are NULL or repeated."""


def check_primary_keys(df: DataFrame, primary_keys: list[str]) -> None:
    """Fail unless every key is non-NULL and occurs once.

    One aggregation by key; partial aggregation keeps a hot key cheap. At
    most one offending key comes back to the driver.
    """
    missing = [k for k in primary_keys if k not in df.columns]
    if missing:
        raise FeatureTableError(f"primary key column(s) not in table: {missing}")
    any_null = F.lit(False)
    for k in primary_keys:
        any_null = any_null | F.col(k).isNull()
    bad = (
        df.groupBy(*primary_keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | any_null)
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0].asDict()
        raise FeatureTableError(f"primary key {primary_keys} is NULL or repeated, e.g. {row}")


def create_feature_table(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    primary_keys: list[str],
    description: str = "",
    tags: dict[str, str] | None = None,
) -> DataFrame:
    """Validate the keys, then save (overwrite) the table with its metadata.

    Nothing is written when a key is NULL or repeated.
    """
    check_primary_keys(df, primary_keys)
    write_table(df, name, mode="overwrite")
    # The description is kept both as a readable property and as the table comment.
    props = {KEYS_PROPERTY: ",".join(primary_keys), DESCRIPTION_PROPERTY: description, "comment": description}
    for k, v in (tags or {}).items():
        props[TAG_PREFIX + k] = v
    assignments = ", ".join(f"'{k}' = '{_quote(v)}'" for k, v in props.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({assignments})")
    return spark.table(name)


def feature_table_info(spark: SparkSession, name: str) -> dict:
    """Primary keys, description and tags of a saved feature table."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return {
        "primary_keys": [k for k in props.get(KEYS_PROPERTY, "").split(",") if k],
        "description": props.get(DESCRIPTION_PROPERTY, ""),
        "tags": {k[len(TAG_PREFIX):]: v for k, v in props.items() if k.startswith(TAG_PREFIX)},
    }


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
