"""The duration model: typing of its inputs and its error on trips that it has not seen."""

from lakeml.plans import taxi
from lakeml.plans.click import load_log
from lakeml.sources import model_store as store


def test_inputs_that_are_no_number_or_real_time_are_null(spark):
    # Made-up trips.
    rows = [("a", " 1.5 ", "2026-03-01 06:30:00", "0"), ("b", "1e3", "2026-03-01 06:30:00", "0"),
            ("c", "NaN", "2026-02-30 06:30:00", "0"), ("d", "2", "2026-03-01", "0")]
    trips = spark.createDataFrame(rows, "trip_id string, distance_km string, pickup_at string, pickup_x string").selectExpr(
        "*", "pickup_x AS pickup_y", "'3' AS dropoff_x", "'4' AS dropoff_y")
    got = {r["trip_id"]: (r["distance_km"], r["pickup_hour"], r["air_km"]) for r in taxi.trip_inputs(trips, "trip_id").collect()}
    assert got == {"a": (1.5, 6.5, 5.0), "b": (None, 6.5, 5.0), "c": (None, None, 5.0), "d": (2.0, None, 5.0)}


def test_durations_are_predicted_better_than_by_the_median(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    path = taxi.train_duration_model(spark, load_log(spark, folder, "taxi_train"), scratch)
    model, manifest = store.load_model(spark, path)
    assert manifest.metrics["held_out_error_s"] <= 0.6 * manifest.metrics["median_error_s"]
    test = load_log(spark, folder, "taxi_test")
    out = taxi.predict_durations(model, test)
    assert out.count() == test.count()
    missing = " OR ".join(f"{c} IS NULL" for c in taxi.INPUTS)
    assert out.where("duration_s IS NULL").count() == taxi.trip_inputs(test, "trip_id").where(missing).count() > 0
