"""Trip-duration model of the taxi log: train, check on held-out trips, save, predict."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from lakeml.functions import ident
from lakeml.operators.columns import drop_incomplete_rows, typed_with_failures
from lakeml.operators.model_search import infer_spec, search_families, typed_inputs
from lakeml.plans.click import load_log
from lakeml.session import fresh_name, fresh_path, saved
from lakeml.sources import model_store as store
from lakeml.sources.catalog import refuse_existing, write_table

NUMBERS = ("distance_km", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y")
INPUTS = (*NUMBERS, "air_km", "pickup_hour", "pickup_weekday")
TARGET = "log_duration"
MODEL_NAME = "taxi_duration"
DAY_S = 86_400


def _read(column: str, pattern: str, kind: str) -> str:
    """SQL for text without its outer spaces as ``kind``, NULL where it doesn't match ``pattern`` or is no such value."""
    text = f"trim({ident(column)})"
    return f"CASE WHEN {text} RLIKE r'^{pattern}\\z' THEN try_cast({text} AS {kind}) END"


#: How each column of the landed trips is read, in the order of the typed table.
TYPED_TRIP = {
    "trip_id": "trip_id",
    "vendor": "upper(trim(vendor))",
    **{c: _read(c, "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "TIMESTAMP_NTZ") for c in ("pickup_at", "dropoff_at")},
    "passengers": _read("passengers", "[+-]?[0-9]+", "INT"),
    **{c: _read(c, "[+-]?[0-9]+([.][0-9]+)?", "DOUBLE") for c in ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")},
    "stored_flag": "trim(stored_flag)",
    **{c: _read(c, "[+-]?[0-9]+([.][0-9]+)?", "DOUBLE") for c in ("distance_km", "fare")},
    "payment": "upper(trim(payment))",
    "duration_s": _read("duration_s", "[+-]?[0-9]+", "INT"),
}


def checked_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id: the text as landed, the typed columns, and the names of those that cannot be read."""
    return typed_with_failures(trips.dropDuplicates(["trip_id"]), TYPED_TRIP)


def clean_trips(checked: DataFrame) -> DataFrame:
    return checked.where("size(failed_columns) = 0").select("typed.*")


def publish_trips(spark: SparkSession, trips: DataFrame, name: str, mode: str | None = None) -> DataFrame:
    """Write readable trips to table ``name`` and the others, as landed, to ``name``_quarantine; returns the former.

    Readable but odd values, such as negative durations, stay.
    """
    refuse_existing(spark, [name, f"{name}_quarantine"], mode)
    checked = saved(checked_trips(trips), "trips")
    write_table(checked.where("size(failed_columns) > 0").drop("typed"), f"{name}_quarantine", mode)
    return write_table(clean_trips(checked), name, mode)


def publish_clean_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct training trips with typed columns, without those that hold unreadable numbers or times."""
    return publish_trips(spark, load_log(spark, data_dir, "taxi_train"), f"{fresh_name('taxi')}.trips")


def _number(column: str) -> str:
    text = f"trim({column})"
    return f"CASE WHEN {text} RLIKE r'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$' THEN try_cast({text} AS DOUBLE) END"


def trip_inputs(trips: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the model's inputs, known at pickup; text that is no number or real time gives NULL.

    Leaves out fare, payment and drop-off time, which settle only when the trip ends.
    """
    time = "trim(pickup_at)"
    real = f"CASE WHEN {time} RLIKE r'^\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d$' THEN try_cast({time} AS TIMESTAMP_NTZ) END"
    typed = trips.selectExpr(*keep, *[f"{_number(c)} AS {c}" for c in NUMBERS], f"{real} AS pickup")
    return typed.selectExpr(
        *keep, *NUMBERS, "sqrt(pow(dropoff_x - pickup_x, 2) + pow(dropoff_y - pickup_y, 2)) AS air_km",
        "hour(pickup) + minute(pickup) / 60D AS pickup_hour", "CAST(weekday(pickup) AS DOUBLE) AS pickup_weekday")


def training_trips(trips: DataFrame) -> DataFrame:
    """Trips with every input and a duration above 0 and below a day; the target is its logarithm.

    Durations spread over orders of magnitude; errors of the logarithm keep a few long trips from ruling the fit.
    """
    rows = trip_inputs(trips.selectExpr("*", f"{_number('duration_s')} AS seconds"), "trip_id", "seconds")
    present = " AND ".join(f"{c} IS NOT NULL" for c in INPUTS)
    return rows.where(f"seconds > 0 AND seconds < {DAY_S} AND {present}").selectExpr("*", f"ln(seconds) AS {TARGET}")


def fit(rows: DataFrame, seed: int = 42) -> PipelineModel:
    trees = GBTRegressor(labelCol=TARGET, maxIter=20, maxDepth=5, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(INPUTS), outputCol="features"), trees]).fit(rows)


def train_duration_model(spark: SparkSession, trips: DataFrame, root: str, version: int = 1) -> str:
    """Fit on nine tenths of the trips, measure the error on the rest, then fit on all and save; returns the path.

    A trip's part follows from its id, so repeated rows stay together. The
    manifest holds the held-out mean absolute error in seconds, beside that
    of always predicting the median.
    """
    rows = saved(training_trips(trips).selectExpr("*", "pmod(xxhash64(trip_id), 10) = 0 AS held_out"), "trips")
    part = rows.where("NOT held_out")
    median = part.selectExpr("percentile_approx(seconds, 0.5)").first()[0]
    errors = fit(part).transform(rows.where("held_out")).selectExpr(
        "avg(abs(exp(prediction) - seconds)) AS model", f"avg(abs({median or 0!r} - seconds)) AS median").first()
    return store.save_model(spark, fit(rows), root, MODEL_NAME, version, [], {c: "double" for c in INPUTS}, {},
                            {"held_out_error_s": errors["model"], "median_error_s": errors["median"]}, TARGET, list(INPUTS))


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Each trip's id and predicted seconds, NULL exactly where an input is NULL."""
    rows = trip_inputs(trips, "trip_id")
    present = " AND ".join(f"{c} IS NOT NULL" for c in INPUTS)
    filled = rows.selectExpr("trip_id", f"{present} AS known", *[f"coalesce({c}, 0D) AS {c}" for c in INPUTS])
    return model.transform(filled).selectExpr("trip_id", "CASE WHEN known THEN exp(prediction) END AS duration_s")


def score_taxi_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the duration model on the training trips, reload it and predict every test trip."""
    path = train_duration_model(spark, load_log(spark, data_dir, "taxi_train"), fresh_path(spark, "models"))
    model, _ = store.load_model(spark, path)
    return predict_durations(model, load_log(spark, data_dir, "taxi_test"))


def select_model_for_any_table(spark: SparkSession, data_dir: str, long_s: int = 900) -> DataFrame:
    """Which model family best tells trips of over a quarter of an hour; column roles follow from the types.

    fare and the times are left out: they settle when the trip ends.
    """
    trips = clean_trips(checked_trips(load_log(spark, data_dir, "taxi_train"))).where(f"duration_s > 0 AND duration_s < {DAY_S}")
    inputs = ["vendor", "passengers", "pickup_x", "pickup_y", "dropoff_x", "dropoff_y", "stored_flag", "distance_km", "payment"]
    rows = drop_incomplete_rows(trips.selectExpr("trip_id", *inputs, f"CAST(duration_s > {long_s} AS INT) AS long_trip"))
    spec = infer_spec(rows, "long_trip", {"trip_id": "ignored"})
    found = search_families(saved(typed_inputs(rows, spec, "trip_id", "long_trip"), "trips"), spec, "trip_id")
    return spark.createDataFrame([(r["family"], r["log_loss"], r["auc"], r["family"] == found.best) for r in found.board],
                                 "family string, log_loss double, auc double, is_best boolean")
