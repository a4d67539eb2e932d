"""Reference SQL (DuckDB dialect) for the click-log jobs, over views named like the tables.

Each constant states what one job returns, independently of how the job
computes it; the tests run both and compare. Views: ``ad_train``,
``ad_test``, ``taxi_train``, ``taxi_test``.
"""

from __future__ import annotations

FIELDS = [f"_c{i}" for i in range(40)]
INT_FIELDS = [f"_c{i}" for i in range(14)]
KEPT = ["line_id", "_c0", "_c1", "_c2", "_c3", "_c6", "_c7", "_c8", "_c9", "_c10", "_c13", "_c17", "_c20", "_c21",
        "_c22", "_c26", "_c28", "_c31", "_c32", "_c37", "_c38", "_c39"]
CATEGORICAL = ["_c13", "_c17", "_c20", "_c21", "_c22", "_c26", "_c28", "_c31", "_c32", "_c37", "_c38", "_c39"]


def _int(c: str) -> str:
    return rf"CASE WHEN regexp_full_match({c}, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim({c}) AS INTEGER) END"


def _typed(table: str) -> str:
    cols = ", ".join(f"{_int(c)} AS {c}" if c in INT_FIELDS else c for c in FIELDS)
    return f"SELECT line_id, src_file, log_date, landed_at, {cols} FROM {table}"


TYPED_TRAIN = _typed("ad_train")
TYPED_TEST = _typed("ad_test")
FEATURES = ("SELECT _c17, arg_min_null(_c19, line_id) AS _c19, "
            "arg_min_null(CAST(_c8 AS BIGINT) + CAST(_c9 AS BIGINT), line_id) AS _c89 "
            "FROM typed_train WHERE _c17 IS NOT NULL GROUP BY _c17")
_KEPT_T = ", ".join(f"t.{c}" for c in KEPT)
_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in KEPT + ["_c19", "_c89"])


def _enriched(typed: str) -> str:
    return f"SELECT {_KEPT_T}, f._c19, f._c89 FROM {typed} t LEFT JOIN features f ON t._c17 = f._c17"


WITH_BASE = (f"WITH typed_train AS ({TYPED_TRAIN}), typed_test AS ({TYPED_TEST}), features AS ({FEATURES}), "
             f"complete_train AS (SELECT * FROM ({_enriched('typed_train')}) WHERE {_ALL_PRESENT}), "
             f"complete_test AS (SELECT * FROM ({_enriched('typed_test')}) WHERE {_ALL_PRESENT}) ")

TRAINING_CLASS_SUMMARY = (WITH_BASE + "SELECT _c0 AS label, count(*) AS rows, count(DISTINCT _c17) AS distinct_keys, "
                          "CAST(sum(_c89) AS BIGINT) AS sum_c89 FROM complete_train GROUP BY _c0")
ROW_COUNT = "SELECT count(*) AS rows FROM ad_train"
NULL_LOSS_AUDIT = (WITH_BASE + "SELECT count(*) AS rows_before, count(*) FILTER (WHERE "
                   f"{_ALL_PRESENT}) AS rows_after, count(*) - count(*) FILTER (WHERE {_ALL_PRESENT}) AS dropped "
                   "FROM (" + _enriched("typed_train") + ")")
NULL_RATE_PROFILE = (WITH_BASE + "SELECT column_name, null_rows, total_rows, null_rows / total_rows AS null_fraction, "
                     "null_rows / total_rows > 0.30 AS flagged FROM (" + " UNION ALL ".join(
                         f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_rows, count(*) AS total_rows "
                         f"FROM typed_train" for c in FIELDS[1:]) + ")")
_DISTINCT = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT CAST({c} AS VARCHAR)) AS distinct_values FROM typed_train"
    for c in FIELDS[12:])
CARDINALITY_PROFILE = (WITH_BASE + f"SELECT column_name, distinct_values, distinct_values > 10000 AS flagged "
                       f"FROM ({_DISTINCT})")
DROP_LIST_DISCOVERY = (WITH_BASE + "SELECT column_name, 'sparse' AS reason FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count(*) - count({c})) / count(*) AS f FROM typed_train" for c in FIELDS[1:])
    + ") WHERE f > 0.30 UNION ALL SELECT column_name, 'many_values' AS reason FROM (" + _DISTINCT
    + ") WHERE distinct_values > 10000")
FEATURE_KEY_COVERAGE = (WITH_BASE + "SELECT count(*) AS rows, count(*) FILTER (WHERE t._c17 IS NULL) AS null_key, "
                        "count(f._c17) AS hits, count(*) - count(*) FILTER (WHERE t._c17 IS NULL) - count(f._c17) "
                        "AS misses, count(f._c17) / count(*) AS hit_fraction FROM typed_test t "
                        "LEFT JOIN features f ON t._c17 = f._c17")
FEATURE_TABLE_VERSIONS = " UNION ALL ".join(
    "SELECT * FROM (" + WITH_BASE.replace(TYPED_TRAIN, f"{TYPED_TRAIN} WHERE CAST(landed_at AS DATE) <= DATE '{day}'")
    + f"SELECT DATE '{day}' AS batch_id, f._c17, f._c19, f._c89, count(c._c17) AS training_rows FROM features f "
    "LEFT JOIN complete_train c ON f._c17 = c._c17 GROUP BY ALL)" for day in ("2026-03-08", "2026-03-15", "2026-03-22"))
FIRST_PER_KEY = WITH_BASE + "SELECT _c17, _c19 FROM features"
SUM_OF_FIRSTS = WITH_BASE + "SELECT _c17, _c89 FROM features"
FEATURE_LOOKUP = WITH_BASE + f"SELECT {_KEPT_T}, f._c89 FROM typed_test t LEFT JOIN features f ON t._c17 = f._c17"
TRAINING_SET = WITH_BASE + _enriched("typed_train")
CAST_LEADING_COLUMNS = TYPED_TRAIN
PRUNE_COLUMNS = WITH_BASE + f"SELECT {', '.join(KEPT)} FROM typed_train"
DROP_INCOMPLETE_ROWS = (WITH_BASE + f"SELECT {', '.join(KEPT)} FROM typed_train WHERE "
                        + " AND ".join(f"{c} IS NOT NULL" for c in KEPT))
FILTER_BY_LABEL = WITH_BASE + "SELECT * FROM typed_train WHERE _c0 = 1"
CAST_FAILURE_REPORT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null_text, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_int(c)}) IS NULL) AS failed FROM {t}"
    for t in ("ad_train", "ad_test") for c in INT_FIELDS)
LABEL_DISTRIBUTION = (WITH_BASE + "SELECT 'ad_train' AS table_name, _c0 AS label, count(*) AS rows, "
                      "count(*) / (SELECT count(*) FROM ad_train) AS fraction FROM typed_train GROUP BY _c0 "
                      "UNION ALL SELECT 'ad_test', _c0, count(*), count(*) / (SELECT count(*) FROM ad_test) "
                      "FROM typed_test GROUP BY _c0")
LOOKUP_KEY_SKEW = ("SELECT CAST(row_number() OVER (ORDER BY rows DESC, _c17) AS INTEGER) AS rank, _c17, rows, "
                   "rows / (SELECT count(*) FROM ad_train) AS share FROM (SELECT _c17, count(*) AS rows FROM ad_train "
                   "WHERE _c17 IS NOT NULL GROUP BY _c17 ORDER BY rows DESC, _c17 LIMIT 20)")
LIMIT_ROWS = WITH_BASE + "SELECT * FROM complete_test ORDER BY line_id LIMIT 140000"
CLASS_CAPPED_SAMPLE = (WITH_BASE + "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY _c0 "
                       "ORDER BY md5(CAST(line_id AS VARCHAR) || ':42'), line_id) AS rn FROM complete_train "
                       "WHERE _c0 IN (0, 1)) WHERE rn <= 50000")
_VOCAB = ("SELECT column_name, value, rows, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, "
          "value) - 1 AS INTEGER) AS idx FROM (SELECT column_name, value, count(*) AS rows FROM (" + " UNION ALL ".join(
              f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM complete_train" for c in CATEGORICAL)
          + ") WHERE value IS NOT NULL GROUP BY column_name, value)")
CATEGORY_VOCABULARY = WITH_BASE + _VOCAB
MAX_BINS_REQUIREMENT = (WITH_BASE + "SELECT column_name, count(*) AS distinct_values, "
                        "greatest(32, max(count(*)) OVER () + 1) AS required_bins FROM (" + _VOCAB
                        + ") GROUP BY column_name")
INDEX_CATEGORIES = (WITH_BASE + ", vocab AS (" + _VOCAB + ") SELECT t.line_id, " + ", ".join(
    f"CAST(coalesce(v{i}.idx, (SELECT count(*) FROM vocab WHERE column_name = '{c}')) AS DOUBLE) AS {c}_index"
    for i, c in enumerate(CATEGORICAL)) + " FROM complete_test t " + " ".join(
    f"LEFT JOIN vocab v{i} ON v{i}.column_name = '{c}' AND v{i}.value = CAST(t.{c} AS VARCHAR)"
    for i, c in enumerate(CATEGORICAL)))
TAXI_COLUMNS = ["trip_id", "vendor", "pickup_at", "dropoff_at", "passengers", "pickup_x", "pickup_y", "dropoff_x",
                "dropoff_y", "stored_flag", "distance_km", "fare", "payment", "duration_s"]
TAXI_COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_rows, count(*) AS total_rows, "
    f"(count(*) - count({c})) / count(*) AS null_fraction, count(DISTINCT {c}) AS distinct_values FROM taxi_train"
    for c in TAXI_COLUMNS)
BUILD_CLICK_FEATURE_TABLES = WITH_BASE + "SELECT _c17, _c19, _c89 FROM features"
ASSEMBLE_CLICK_TRAIN_TEST_SETS = WITH_BASE + "SELECT * FROM complete_train"
PUBLISH_TYPED_CLICK_LOGS = TYPED_TRAIN
RAW_TRAIN = "SELECT * FROM ad_train"
UPSERT_FEATURE_TABLES = BUILD_CLICK_FEATURE_TABLES

KNOWN_FEATURES_PER_KEY = (WITH_BASE + "SELECT _c17, arg_min(_c19, line_id) AS _c19, CAST(arg_min(_c8, line_id) AS BIGINT) + "
                          "arg_min(_c9, line_id) AS _c89 FROM typed_train WHERE _c17 IS NOT NULL GROUP BY _c17")
CLICK_HISTORY_FEATURES = (WITH_BASE + """, lines AS (
    SELECT DISTINCT 'ad_train' AS table_name, line_id, log_date, _c17, _c0, landed_at FROM typed_train
    UNION ALL SELECT DISTINCT 'ad_test', line_id, log_date, _c17, _c0, landed_at FROM typed_test)
    SELECT l.table_name, l.line_id, l.log_date, l._c17, count(h.line_id) AS past_impressions,
      count(*) FILTER (WHERE h._c0 = 1) AS past_clicks, past_clicks / nullif(past_impressions, 0) AS past_click_rate
    FROM lines l LEFT JOIN lines h ON h.table_name = 'ad_train' AND h._c17 = l._c17 AND h._c0 IN (0, 1)
      AND h.landed_at::TIMESTAMP < l.log_date
    GROUP BY ALL""")
INPUT_DRIFT_REPORT = (WITH_BASE + ", pairs AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, {n} AS log FROM {t}"
    for c in FIELDS for n, t in ((0, "typed_train"), (1, "typed_test"))) + """), shares AS (
    SELECT column_name, value, count(*) FILTER (WHERE log = 0) / (SELECT count(*) FROM ad_train) AS a,
      count(*) FILTER (WHERE log = 1) / (SELECT count(*) FROM ad_test) AS b FROM pairs GROUP BY ALL)
    SELECT column_name, sum(abs(a - b)) / 2 AS drift, count(*) FILTER (WHERE a = 0 AND value IS NOT NULL) AS unseen_values,
      coalesce(sum(b) FILTER (WHERE a = 0 AND value IS NOT NULL), 0) AS unseen_fraction FROM shares GROUP BY column_name""")

_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TRIP = {**{c: (_TIME, "TIMESTAMP") for c in ("pickup_at", "dropoff_at")},
         **{c: ("[+-]?[0-9]+", "INTEGER") for c in ("passengers", "duration_s")},
         **{c: ("[+-]?[0-9]+([.][0-9]+)?", "DOUBLE") for c in ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y", "distance_km", "fare")}}
_TRIP_COLUMNS = ["trip_id", "vendor", "pickup_at", "dropoff_at", "passengers", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y",
                 "stored_flag", "distance_km", "fare", "payment", "duration_s"]
PUBLISH_CLEAN_TAXI_TRIPS = (
    "WITH trips AS (SELECT DISTINCT ON (trip_id) * FROM taxi_train), typed AS (SELECT trip_id, upper(trim(vendor, ' ')) AS vendor, "
    "upper(trim(payment, ' ')) AS payment, trim(stored_flag, ' ') AS stored_flag, " + ", ".join(
        f"CASE WHEN regexp_full_match(trim({c}, ' '), '{p}') THEN TRY_CAST(trim({c}, ' ') AS {t}) END AS {c}, "
        f"{c} AS {c}_text" for c, (p, t) in _TRIP.items())
    + f" FROM trips) SELECT {', '.join(_TRIP_COLUMNS)} FROM typed WHERE "
    + " AND ".join(f"({c} IS NOT NULL OR {c}_text IS NULL)" for c in _TRIP))
_LATE = "landed_at::TIMESTAMP >= TIMESTAMP '2026-03-15'"
REPUBLISH_LATE_LOG_DAYS = (WITH_BASE + f"SELECT DISTINCT line_id, src_file, log_date, landed_at, {', '.join(FIELDS)}, "
                           f"log_date IN (SELECT log_date FROM ad_train WHERE {_LATE}) AS republished FROM typed_train")

ORACLES = {
    "training_class_summary": TRAINING_CLASS_SUMMARY,
    "row_count": ROW_COUNT,
    "null_loss_audit": NULL_LOSS_AUDIT,
    "null_rate_profile": NULL_RATE_PROFILE,
    "cardinality_profile": CARDINALITY_PROFILE,
    "drop_list_discovery": DROP_LIST_DISCOVERY,
    "feature_key_coverage": FEATURE_KEY_COVERAGE,
    "first_per_key": FIRST_PER_KEY,
    "sum_of_firsts": SUM_OF_FIRSTS,
    "feature_lookup": FEATURE_LOOKUP,
    "training_set": TRAINING_SET,
    "cast_leading_columns": CAST_LEADING_COLUMNS,
    "prune_columns": PRUNE_COLUMNS,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS,
    "filter_by_label": FILTER_BY_LABEL,
    "cast_failure_report": CAST_FAILURE_REPORT,
    "label_distribution": LABEL_DISTRIBUTION,
    "lookup_key_skew": LOOKUP_KEY_SKEW,
    "limit_rows": LIMIT_ROWS,
    "class_capped_sample": CLASS_CAPPED_SAMPLE,
    "category_vocabulary": CATEGORY_VOCABULARY,
    "max_bins_requirement": MAX_BINS_REQUIREMENT,
    "index_categories": INDEX_CATEGORIES,
    "taxi_column_profile": TAXI_COLUMN_PROFILE,
    "build_click_feature_tables": BUILD_CLICK_FEATURE_TABLES,
    "assemble_click_train_test_sets": ASSEMBLE_CLICK_TRAIN_TEST_SETS,
    "publish_typed_click_logs": PUBLISH_TYPED_CLICK_LOGS,
    "write_table": RAW_TRAIN,
    "scan_table": RAW_TRAIN,
    "create_feature_table": SUM_OF_FIRSTS,
    "upsert_feature_tables": UPSERT_FEATURE_TABLES,
    "feature_table_versions": FEATURE_TABLE_VERSIONS,
    "rebalance": CAST_LEADING_COLUMNS,
    "known_features_per_key": KNOWN_FEATURES_PER_KEY,
    "click_history_features": CLICK_HISTORY_FEATURES,
    "input_drift_report": INPUT_DRIFT_REPORT,
    "publish_clean_taxi_trips": PUBLISH_CLEAN_TAXI_TRIPS,
    "republish_late_log_days": REPUBLISH_LATE_LOG_DAYS,
}
