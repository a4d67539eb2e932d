"""The click log's layout: which field plays which role.

The landed click log is 40 tab-separated fields named by position,
``_c0`` .. ``_c39``, plus landing columns. Roles below are fixed by the
model this library rebuilds; the profiling jobs (``null_rate_profile``,
``cardinality_profile``, ``drop_list_discovery``) re-derive the drop lists
from data.
"""

from __future__ import annotations

LINE_ID = "line_id"
LANDING_COLUMNS = ["src_file", "log_date", "landed_at"]
FIELDS = [f"_c{i}" for i in range(40)]

LABEL = "_c0"
LOOKUP_KEY = "_c17"
# Label and the 13 integer count columns: the leading 14 fields are typed as int.
INT_FIELDS = [f"_c{i}" for i in range(14)]

DECLARED_NUMERIC = [f"_c{i}" for i in range(1, 12)] + ["_c89"]
DECLARED_CATEGORICAL = [f"_c{i}" for i in range(12, 40)]

# Drop lists of the model: more than 30% NULL (numeric, then categorical) ...
SPARSE_NUMERIC = ["_c4", "_c5", "_c11"]
SPARSE_CATEGORICAL = ["_c27", "_c29", "_c30", "_c36"]
# ... more than 10,000 categories ...
HIGH_CARDINALITY = ["_c12", "_c14", "_c15", "_c16", "_c18", "_c23", "_c24", "_c25", "_c33", "_c34", "_c35", "_c36"]
# ... and fetched from the feature tables instead.
LOOKED_UP = ["_c19"]

NULL_THRESHOLD = 0.30
DISTINCT_THRESHOLD = 10_000

# Features stored per lookup key: the first _c19, and the first _c8 + _c9.
CATEGORICAL_FEATURE = "_c19"
NUMERIC_FEATURE = "_c89"
NUMERIC_FEATURE_TERMS = ("_c8", "_c9")

FEATURE_TABLE_DESCRIPTIONS = {
    CATEGORICAL_FEATURE: "First _c19 of each _c17 lookup id, by line order",
    NUMERIC_FEATURE: "First _c8 + _c9 of each _c17 lookup id, by line order",
}
FEATURE_TABLE_TAGS = {"usecase": "classification"}


def kept_columns() -> list[str]:
    """Columns left after pruning, in table order."""
    drop = set(SPARSE_NUMERIC + SPARSE_CATEGORICAL + HIGH_CARDINALITY + LOOKED_UP)
    return [LINE_ID] + [c for c in FIELDS if c not in drop]


def model_numeric() -> list[str]:
    drop = set(SPARSE_NUMERIC)
    return [c for c in DECLARED_NUMERIC if c not in drop]


def model_categorical() -> list[str]:
    drop = set(SPARSE_CATEGORICAL + HIGH_CARDINALITY + LOOKED_UP)
    return [c for c in DECLARED_CATEGORICAL if c not in drop]
