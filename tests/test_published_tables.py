"""Published tables: late days, unreadable trips, and features that look back in time."""

import datetime

import pytest
from pyspark.sql import functions as F

from lakeml.operators.features import first_per_key, totals_as_of
from lakeml.operators.profiling import value_drift
from lakeml.plans import click, republishing, taxi
from lakeml.sources import day_store

DAY = datetime.date


def test_a_second_run_on_the_same_arrivals_changes_no_day(spark, data_root, scratch):
    typed = click.typed_log(spark, f"{data_root}/odd", click.TRAIN)
    late = F.expr("landed_at >= TIMESTAMP'2026-03-15 00:00:00 UTC'")
    day_store.publish_days(typed.where(~late).dropDuplicates(["line_id"]), scratch, "log_date")
    before = day_store.published_days(spark, scratch)
    touched = republishing.republish_days(typed.where(late), scratch)
    after = day_store.published_days(spark, scratch)
    assert touched and {d for d in after if after[d] != before.get(d)} == touched
    assert republishing.republish_days(typed.where(late), scratch) == set()
    assert day_store.published_days(spark, scratch) == after


def test_a_failed_run_leaves_the_old_days_readable(spark, scratch, monkeypatch):
    schema = "line_id bigint, log_date date"
    old = spark.createDataFrame([(1, DAY(2026, 3, 1)), (2, DAY(2026, 3, 2))], schema)
    day_store.publish_days(old, scratch, "log_date")
    unreadable = spark.createDataFrame([(3, DAY(2026, 3, 1))], schema).withColumn("line_id", F.raise_error(F.lit("lost")).cast("bigint"))
    with pytest.raises(Exception, match="lost"):
        day_store.publish_days(unreadable, scratch, "log_date")
    read = lambda: sorted(tuple(r) for r in day_store.read_days(spark, scratch, old.schema, "log_date").collect())
    assert read() == [(1, DAY(2026, 3, 1), 1), (2, DAY(2026, 3, 2), 1)]
    day_store.publish_days(spark.createDataFrame([(4, DAY(2026, 3, 2))], schema), scratch, "log_date")
    assert read() == [(1, DAY(2026, 3, 1), 1), (4, DAY(2026, 3, 2), 2)]


def test_every_trip_is_either_published_or_in_quarantine(spark, data_root):
    trips = click.load_log(spark, f"{data_root}/sf0.01", "taxi_train")
    name = "trips_for_quarantine_test.trips"
    clean = taxi.publish_trips(spark, trips, name, mode="overwrite")
    quarantine = spark.table(f"{name}_quarantine")
    ids = [r[0] for r in clean.select("trip_id").unionAll(quarantine.select("trip_id")).collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {r[0] for r in trips.select("trip_id").collect()}
    row = quarantine.where("pickup_at LIKE '2026-02-30%'").first()
    assert "pickup_at" in row["failed_columns"] and row["pickup_at"] == "2026-02-30 25:61:00"


def test_unreadable_values_are_named(spark):
    # Made-up trips.
    base = {c: None for c in taxi.TYPED_TRIP} | {"trip_id": "a"}
    cases = [({"passengers": " 2 ", "fare": "-1.50", "vendor": " v1 "}, []), ({"passengers": "2.0", "fare": "1."}, ["fare", "passengers"]),
             ({"duration_s": "3000000000", "pickup_x": "1e3"}, ["duration_s", "pickup_x"]), ({"dropoff_at": "2026-01-01 24:00:00"}, ["dropoff_at"]),
             ({"duration_s": "5\n"}, ["duration_s"])]
    df = spark.createDataFrame([{**base, "trip_id": str(i), **c} for i, (c, _) in enumerate(cases)], ", ".join(f"{c} string" for c in base))
    got = {int(r["trip_id"]): r for r in taxi.checked_trips(df).collect()}
    assert [sorted(got[i]["failed_columns"]) for i in range(len(cases))] == [bad for _, bad in cases]
    assert (got[0]["typed"]["passengers"], got[0]["typed"]["fare"], got[0]["typed"]["vendor"]) == (2, -1.5, "V1")


def test_first_known_values_may_come_from_different_rows(spark):
    rows = [("a", 1, None, 2), ("a", 2, 5, None), ("a", 3, 7, 9), ("b", 1, None, None), (None, 1, 3, 3)]
    df = spark.createDataFrame(rows, "k string, at int, x int, y int")
    got = first_per_key(df, ["k"], "at", {"x": "x", "y": "y"}, ignore_nulls=True)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 5, 2), ("b", None, None)]


def test_totals_leave_out_the_asked_day_itself(spark):
    events = spark.createDataFrame([("a", DAY(2026, 3, d), n) for d, n in ((1, 1), (2, 10), (2, 10), (4, 100))] + [(None, DAY(2026, 3, 1), 5)],
                                   "k string, d date, n bigint")
    asked = spark.createDataFrame([("a", DAY(2026, 3, d)) for d in (1, 2, 3, 3, 9)] + [("b", DAY(2026, 3, 3)), (None, DAY(2026, 3, 3))], "k string, d date")
    got = {(r["k"], r["d"].day): r["n"] for r in totals_as_of(events, asked, "k", "d", ["n"]).collect()}
    assert got == {("a", 1): 0, ("a", 2): 1, ("a", 3): 21, ("a", 9): 121, ("b", 3): 0}


def test_drift_is_symmetric_and_bounds_the_unseen_share(spark):
    a = spark.createDataFrame([("x", 1), ("x", None), ("y", 1), (None, 1)], "s string, n int")
    b = spark.createDataFrame([("x", 2), ("z", 2)], "s string, n int")
    there, back = ({r["column_name"]: r for r in value_drift(*pair, ["s", "n"]).collect()} for pair in ((a, b), (b, a)))
    assert there["s"]["drift"] == back["s"]["drift"] == 0.5 and there["n"]["drift"] == 1.0
    assert (there["s"]["unseen_values"], there["s"]["unseen_fraction"]) == (1, 0.5)
    assert all(r["unseen_fraction"] <= r["drift"] for r in [*there.values(), *back.values()])
