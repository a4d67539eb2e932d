"""Model jobs: held-out quality floors, save/load round trips and scoring from keys."""

from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from lakeml.operators import metrics as met
from lakeml.plans import click, click_models
from lakeml.plans import layout as L
from lakeml.sources import model_store as store


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_staged_forest_meets_the_auc_floor_and_is_repeatable(spark, data_dir):
    first = click_models.fit_staged_model(spark, data_dir)
    assert met.roc_auc(first, L.LABEL, "probability") >= 0.75
    second = click_models.fit_staged_model(spark, data_dir)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_scoring_from_keys_equals_scoring_rows_joined_by_hand(spark, data_dir):
    path, lookups = click_models._train_and_save(spark, data_dir)
    raw = click.prune(click.typed_log(spark, data_dir, click.TEST))
    scored = click_models.score_batch(spark, path, raw, "double")
    assert scored.count() == raw.count()
    model, manifest = store.load_model(spark, path)
    joined = click.complete_set(click.typed_log(spark, data_dir, click.TEST), lookups)
    by_hand = {r[L.LINE_ID]: r["prediction"] for r in model.transform(joined).select(L.LINE_ID, "prediction").collect()}
    from_keys = {r[L.LINE_ID]: r["prediction"] for r in scored.select(L.LINE_ID, "prediction").collect()}
    for line_id, pred in by_hand.items():
        assert from_keys[line_id] == pred
    nulls = scored.where("_c89 IS NULL").select("prediction").distinct().collect()
    assert all(r[0] is None for r in nulls)


def test_search_returns_the_best_model_refitted(spark, data_dir):
    sample = click.complete_training_set(spark, data_dir)
    found = click_models.search_forests(sample, [{"num_trees": 2, "max_depth": 1}, {"num_trees": 5, "max_depth": 5}])
    assert len(found.scores) == 4
    assert max(found.means) == found.means[[2, 5].index(found.best["num_trees"])]
    forest = found.model.stages[-1]
    assert forest.getNumTrees == found.best["num_trees"]
    assert forest.getOrDefault("maxDepth") == found.best["max_depth"]
    assert found.model.transform(sample).where("prediction IN (0, 1)").count() == sample.count()


def test_grid_marks_one_best_setting_and_meets_the_floor_on_enough_rows(spark, data_root):
    out = click_models.tune_click_forest_grid(spark, f"{data_root}/sf0.1").collect()
    assert [r["num_trees"] for r in out] == [5, 3]
    assert all(r["auc"] >= 0.65 for r in out)
    assert [r["auc"] for r in out if r["is_best"]] == [max(r["auc"] for r in out)]


def test_logistic_regression_meets_the_floor_on_enough_rows(spark, data_root):
    assert met.roc_auc(click_models.train_logistic_regression(spark, f"{data_root}/sf0.1"), L.LABEL, "probability") >= 0.55


def test_spent_budget_stops_the_family_search_after_one_trial(spark, data_dir):
    board, model, best = click_models.auto_select(click.complete_training_set(spark, data_dir), budget_seconds=0)
    assert [r["family"] for r in board] == [best] and model.stages


def test_auto_selection_beats_the_constant_click_rate(spark, data_dir):
    board = click_models.auto_select_model(spark, data_dir).collect()
    best = [r for r in board if r["is_best"]]
    assert len(best) == 1 and best[0]["log_loss"] == min(r["log_loss"] for r in board)
    train = click.complete_training_set(spark, data_dir)
    rate = train.selectExpr("avg(_c0)").first()[0]
    import math

    baseline = -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate))
    assert best[0]["log_loss"] < baseline


def test_evaluation_scores_each_row_once_over_all_cores(spark):
    scored, tasks = spark.sparkContext.accumulator(0), []

    @F.udf("double")
    def score(p):
        scored.add(1)
        return p

    def transform(df):
        tasks.append(df.rdd.getNumPartitions())
        p = df.withColumn("s", score("p"))
        return p.withColumn("probability", array_to_vector(F.array(1 - F.col("s"), "s"))).withColumn("prediction", F.lit(1.0))

    test = spark.range(0, 400, 1, 1).selectExpr(f"CAST(id % 2 AS INT) AS {L.LABEL}", "id % 2 / 2D AS p")
    report = click_models.evaluate(SimpleNamespace(transform=transform), test)
    assert report["auc"] == 1.0 and report["accuracy"] == 0.5 and report["rows"] == 400
    assert scored.value == 400 and tasks == [spark.sparkContext.defaultParallelism]
