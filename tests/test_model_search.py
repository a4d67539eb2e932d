"""Column roles, searches on tables of any kind, and their record."""

import datetime

import pytest
from lakeml.plans import click, click_models, taxi
from lakeml.plans import layout as L


def test_long_trips_are_told_from_short_ones(spark, data_root):
    rows = taxi.select_model_for_any_table(spark, f"{data_root}/sf0.01").collect()
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["log_loss"] == min(r["log_loss"] for r in rows) and best[0]["auc"] >= 0.85


def test_assembled_features_come_in_order(spark, data_root):
    folder = f"{data_root}/odd"
    _, test = click.complete_train_test(spark, folder)
    numbers = ["_c1", "_c2", "_c3", "_c6", "_c7", "_c8", "_c9", "_c10", "_c89"]
    indices = {tuple(r) for r in click_models.index_categories(spark, folder).collect()}
    known = {(r[L.LINE_ID], *(float(r[c]) for c in numbers)) for r in test.collect()}
    got = [(r[L.LINE_ID], r["features"]) for r in click_models.assemble_features(spark, folder).collect()]
    assert {(i, *f[:9]) for i, f in got} == known and {(i, *f[9:]) for i, f in got} == indices
