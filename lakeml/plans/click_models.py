"""Click-model jobs: encode, fit, tune, select, save, score and evaluate.

All fits run on the complete training set (pruned, enriched with both
feature lookups, no NULL); test rows are prepared the same way with the
training log's features.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeml.functions import ident, seeded_hash_hex_sql
from lakeml.operators import metrics as met
from lakeml.operators import modeling as mdl
from lakeml.operators import sampling as samp
from lakeml.operators.features import create_training_set
from lakeml.operators.model_search import FAMILIES, search_families
from lakeml.plans import click, landing
from lakeml.plans import layout as L
from lakeml.session import fresh_path
from lakeml.sources import model_store as store

SEED = 42
SPEC = mdl.FeatureSpec(numeric=tuple(L.model_numeric()), categorical=tuple(L.model_categorical()), label=L.LABEL)


def _fit_stages(train: DataFrame, partitions: int | None = None) -> PipelineModel:
    """Indexer, assembler and a default forest (20 trees, depth 5, seed 42) fitted as one unit.

    Bins are the largest fitted vocabulary + 1 (at least 32).
    """
    if partitions:
        train = materialized(mdl.stable_partitions(train, partitions, L.LINE_ID))
    return mdl.fit_tree_unit(SPEC, lambda bins: mdl.random_forest(SPEC, bins, SEED), train)


def _bins_of(model: PipelineModel) -> int:
    return model.stages[-1].getOrDefault("maxBins")


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    Cuts the lineage of the typed-join-aggregate plan, so the several
    passes of a fit or an evaluation do not recompute it, and a lost
    executor costs a re-read, not a recomputation.
    """
    from lakeml.session import workspace

    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


def _sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    train, test = click.complete_train_test(spark, data_dir)
    return materialized(train), materialized(test)


def _probabilities(model: PipelineModel, test: DataFrame) -> DataFrame:
    pred = mdl.with_click_probability(model.transform(test))
    return pred.sparkSession.sql(
        f"SELECT {ident(L.LINE_ID)}, {ident(L.LABEL)}, click_probability AS probability FROM {{p}}", p=pred)


def evaluate(model: PipelineModel, test: DataFrame) -> dict:
    """Test metrics of a model. Rows are spread over all cores and scored once, however many metrics read the scores."""
    spread = test.repartition(test.sparkSession.sparkContext.defaultParallelism)
    scored = mdl.with_click_probability(model.transform(spread)).select(L.LABEL, "click_probability", "prediction")
    return met.evaluation_report(materialized(scored), L.LABEL, "click_probability", "prediction")


# ------------------------------------------------------------------ encoding

def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical input: every training value with its rows and frequency-rank index."""
    return mdl.ranked_vocabulary(click.complete_training_set(spark, data_dir), SPEC.categorical)


def max_bins_requirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per categorical input: vocabulary size, and the bin count every input fits."""
    train = click.complete_training_set(spark, data_dir)
    sizes = mdl.vocabulary_sizes(train, SPEC.categorical)
    need = mdl.required_bins(sizes)
    rows = [(c, sizes.get(c, 0), need) for c in SPEC.categorical]
    return spark.createDataFrame(rows, "column_name string, distinct_values long, required_bins long")


def _indexed_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete test rows with the index of each category among the complete training rows."""
    train, test = click.complete_train_test(spark, data_dir)
    return mdl.with_category_indices(test, mdl.ranked_vocabulary(train, SPEC.categorical), SPEC.categorical)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete test rows' category indices, ranked over complete training rows."""
    return _indexed_test_set(spark, data_dir).select(L.LINE_ID, *SPEC.index_columns)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete test rows' feature vectors: 9 numbers then 12 indices, as an array."""
    rows = mdl.checked_numbers(_indexed_test_set(spark, data_dir), SPEC.numeric)
    return mdl.feature_assembler(SPEC).transform(rows).select(L.LINE_ID, vector_to_array(F.col("features")).alias("features"))


# ------------------------------------------------------------------ fitting

def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest fitted on indexed, assembled training rows; click probability per test row."""
    train, test = _sets(spark, data_dir)
    inputs, largest = mdl.fit_tree_inputs(SPEC, train)
    forest = mdl.fit_persisted(mdl.random_forest(SPEC, max(32, largest + 1), SEED), mdl.tree_rows(SPEC, inputs, train, largest))
    pred = mdl.with_click_probability(forest.transform(inputs.transform(test)))
    return spark.sql(f"SELECT {ident(L.LINE_ID)}, {ident(L.LABEL)}, click_probability AS probability FROM {{p}}",
                     p=pred)


def fit_staged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexer, assembler and forest fitted as one unit, applied to complete test rows."""
    train, test = _sets(spark, data_dir)
    return _probabilities(_fit_stages(train), test)


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scores, class probabilities and predicted class for complete test rows."""
    train, test = _sets(spark, data_dir)
    model = _fit_stages(train)
    return mdl.prediction_arrays(model.transform(test), [L.LINE_ID, L.LABEL])


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (20 rounds, depth 5); click probability per test row."""
    train, test = _sets(spark, data_dir)
    model = mdl.fit_tree_unit(SPEC, lambda bins: mdl.boosted_trees(SPEC, bins, SEED), train)
    return _probabilities(model, test)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on standardized numbers and category indicators."""
    train, test = _sets(spark, data_dir)
    return _probabilities(mdl.fit_persisted(mdl.logistic_pipeline(SPEC), train), test)


# ------------------------------------------------------------------ tuning

def _fold_column(df: DataFrame, folds: int = 2, seed: int = SEED) -> DataFrame:
    """Fold = first hex digit of the seeded row hash, modulo the fold count."""
    h = seeded_hash_hex_sql(L.LINE_ID, seed)
    return df.sparkSession.sql(
        f"SELECT *, CAST(pmod(conv(substr({h}, 1, 1), 16, 10), {int(folds)}) AS INT) AS _fold FROM {{df}}", df=df)


def cross_validate(df: DataFrame, settings: list[dict], folds: int = 2, min_bins: int = 10_000) -> list[dict]:
    """Validation AUC per (setting, fold) of forests fitted on the other folds.

    Indexers are fitted inside each fold; bins are at least ``min_bins`` and
    at least the largest vocabulary + 1.
    """
    data = _fold_column(df, folds).persist()
    results = []
    try:
        for k in range(folds):
            fit_part = data.where(f"_fold <> {k}")
            check_part = data.where(f"_fold = {k}")
            for s in settings:
                model = mdl.fit_tree_unit(SPEC, lambda bins, s=s: _forest_for(s, bins), fit_part, min_bins)
                scored = mdl.with_click_probability(model.transform(check_part))
                auc = met.roc_auc(scored, L.LABEL, "click_probability")
                results.append({**s, "fold": k, "auc": auc})
    finally:
        data.unpersist()
    return results


def _forest_for(setting: dict, bins: int):
    forest = mdl.random_forest(SPEC, bins, SEED, num_trees=setting.get("num_trees", 20),
                               max_depth=setting.get("max_depth", 5))
    if "subsampling_rate" in setting:
        forest.setSubsamplingRate(setting["subsampling_rate"])
    return forest


def _capped(spark: SparkSession, data_dir: str, cap: int = 50_000) -> DataFrame:
    return materialized(samp.class_capped_sample(click.complete_training_set(spark, data_dir), L.LABEL,
                                                 {1: cap, 0: cap}, L.LINE_ID, SEED))


def search_sample(rows: DataFrame, cap: int = 50_000) -> DataFrame:
    """Up to ``cap`` rows per class for a model search.

    Searches tell validation rows and folds by the hash seeded with ``SEED``.
    A sample ordered by that hash would hold only one part of a large class,
    so this one has a seed of its own.
    """
    return materialized(samp.class_capped_sample(rows, L.LABEL, {1: cap, 0: cap}, L.LINE_ID, SEED + 1))


@dataclass(frozen=True)
class ForestSearch:
    """Scores per (setting, fold), each setting's mean AUC, the best setting and its model fitted on all rows."""

    scores: list[dict]
    means: list[float]
    best: dict
    model: PipelineModel


def search_forests(sample: DataFrame, settings: list[dict], folds: int = 2, min_bins: int = 10_000) -> ForestSearch:
    """Cross-validate forest ``settings`` by AUC and refit the best on the whole sample; a tie goes to the first."""
    scores = cross_validate(sample, settings, folds, min_bins)
    means = [sum(r["auc"] for r in scores if s.items() <= r.items()) / folds for s in settings]
    best = settings[means.index(max(means))]
    model = mdl.fit_tree_unit(SPEC, lambda bins: _forest_for(best, bins), sample, min_bins)
    return ForestSearch(scores, means, best, model)


TREE_COUNTS = ({"num_trees": 5}, {"num_trees": 3})


def grid_search_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-fold validation AUC of forests with 5 and 3 trees on the class-capped sample.

    ``search_forests`` returns the refitted best model beside these scores.
    """
    found = search_forests(_capped(spark, data_dir), list(TREE_COUNTS))
    return spark.createDataFrame([(r["num_trees"], r["fold"], r["auc"]) for r in found.scores],
                                 "num_trees int, fold int, auc double")


def tune_click_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 2-fold AUC per tree count (5, 3) with the best marked, best refitted."""
    found = search_forests(search_sample(click.complete_training_set(spark, data_dir)), list(TREE_COUNTS))
    rows = [(s["num_trees"], auc, s == found.best) for s, auc in zip(TREE_COUNTS, found.means)]
    return spark.createDataFrame(rows, "num_trees int, auc double, is_best boolean")


def random_search_cv(spark: SparkSession, data_dir: str, trials: int = 4, seed: int = SEED) -> DataFrame:
    """Cross-validate a seeded random subset of forest settings; keep the best.

    The space: trees 3-20, depth 3-6, row subsampling 0.6-1.0. One row per
    tried setting with its mean 2-fold AUC; the best is refitted.
    """
    space = [{"num_trees": t, "max_depth": d, "subsampling_rate": r}
             for t in (3, 5, 10, 20) for d in (3, 4, 5, 6) for r in (0.6, 0.8, 1.0)]
    tried = random.Random(seed).sample(space, trials)
    found = search_forests(search_sample(click.complete_training_set(spark, data_dir)), tried)
    rows = [(i, *s.values(), auc, s == found.best) for i, (s, auc) in enumerate(zip(tried, found.means))]
    return spark.createDataFrame(
        rows, "trial int, num_trees int, max_depth int, subsampling_rate double, auc double, is_best boolean")


def auto_select(sample: DataFrame, budget_seconds: float = 15 * 60, families=FAMILIES):
    """Try model families on click rows within the budget: (leaderboard rows, best fitted model, its family)."""
    found = search_families(sample, SPEC, L.LINE_ID, budget_seconds, families, SEED)
    return found.board, found.model, found.best


def auto_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of model families on class-capped rows; lowest validation log loss is best."""
    board, _, best = auto_select(search_sample(click.complete_training_set(spark, data_dir)))
    rows = [(r["family"], r["log_loss"], r["auc"], r["family"] == best) for r in board]
    return spark.createDataFrame(rows, "family string, log_loss double, auc double, is_best boolean")


# ------------------------------------------------------------------ save, register, score

MODEL_NAME = "click_model"


def publish_click_features(spark: SparkSession, typed_train: DataFrame, database: str) -> list:
    """Register the features of ``typed_train`` in ``database`` and return lookups that name them."""
    landing.register_lookup_table(spark, click.saved_features(typed_train), database)
    return landing.saved_lookups(database)


def _schema_of(df: DataFrame, columns) -> dict:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return {c: types[c] for c in columns}


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save with lookups and metrics, reload, and predict complete test rows with the reloaded model."""
    from lakeml.session import fresh_name
    from lakeml.sources.catalog import ensure_database

    typed_train = click.typed_log(spark, data_dir, click.TRAIN)
    database = fresh_name("click_models")
    ensure_database(spark, database)
    lookups = publish_click_features(spark, typed_train, database)
    train = materialized(click.complete_set(typed_train, lookups))
    test = materialized(click.complete_set(click.typed_log(spark, data_dir, click.TEST), lookups))
    model = _fit_stages(train)
    bins = _bins_of(model)
    report = evaluate(model, test)
    root = fresh_path(spark, "models")
    path = store.save_model(spark, model, root, MODEL_NAME, 1, lookups,
                            _schema_of(train, [*SPEC.inputs, L.LABEL]),
                            {"num_trees": 20, "max_depth": 5, "max_bins": bins, "seed": SEED}, report,
                            L.LABEL, list(SPEC.numeric))
    loaded, _ = store.load_model(spark, path)
    out = mdl.with_click_probability(loaded.transform(test))
    return spark.sql(f"SELECT {ident(L.LINE_ID)}, {ident(L.LABEL)}, click_probability AS probability, "
                     "prediction FROM {o}", o=out)


def score_batch(spark: SparkSession, model_path: str, rows: DataFrame, result_type: str = "string") -> DataFrame:
    """Score raw rows with a saved model: repeat its lookups by key, predict, cast the prediction.

    Every input row comes out. A row missing a numeric model input (for
    instance after a lookup miss) gets a NULL prediction.
    """
    model, manifest = store.load_model(spark, model_path)
    enriched = create_training_set(rows, manifest.lookups, None).load_df()
    scored = mdl.apply_with_missing(model, enriched, manifest.numeric, "int")
    cols = ", ".join(ident(c) for c in enriched.columns)
    return spark.sql(f"SELECT {cols}, CAST(prediction AS {result_type}) AS prediction FROM {{s}}", s=scored)


def _train_and_save(spark: SparkSession, data_dir: str, partitions: int | None = None):
    from lakeml.session import fresh_name
    from lakeml.sources.catalog import ensure_database

    typed_train = click.typed_log(spark, data_dir, click.TRAIN)
    database = fresh_name("click_models")
    ensure_database(spark, database)
    lookups = publish_click_features(spark, typed_train, database)
    train = materialized(click.complete_set(typed_train, lookups))
    model = _fit_stages(train, partitions)
    bins = _bins_of(model)
    root = fresh_path(spark, "models")
    path = store.save_model(spark, model, root, MODEL_NAME, 1, lookups,
                            _schema_of(train, [*SPEC.inputs, L.LABEL]),
                            {"num_trees": 20, "max_depth": 5, "max_bins": bins, "seed": SEED}, {},
                            L.LABEL, list(SPEC.numeric))
    return path, lookups


def score_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a forest, then score every pruned test row from its keys: line_id, _c17, prediction text."""
    path, _ = _train_and_save(spark, data_dir)
    test = click.prune(click.typed_log(spark, data_dir, click.TEST))
    out = score_batch(spark, path, test, "string")
    return out.select(L.LINE_ID, L.LOOKUP_KEY, "prediction")


def fit_and_evaluate(spark: SparkSession, train: DataFrame, test: DataFrame, lookups: list,
                     cap: int = 14_000_000, partitions: int = 384, test_rows: int | None = 140_000,
                     other_cap: int | None = None) -> dict:
    """Cap classes, spread over ``partitions``, fit, evaluate on a fixed test subset, save with lookups.

    ``cap`` bounds the clicks, and the other rows too unless ``other_cap``
    is given. Rows are hash-spread by ``line_id``.

    Test metrics come from one fixed subset: the first ``test_rows``
    complete test rows by ``line_id`` (None: all of them), scored once so
    every metric sees the same rows.
    """
    train = samp.class_capped_sample(train, L.LABEL, {1: cap, 0: cap if other_cap is None else other_cap}, L.LINE_ID, SEED)
    model = _fit_stages(train, partitions)
    bins = _bins_of(model)
    test = test if test_rows is None else samp.take_ordered(test, test_rows, L.LINE_ID)
    report = evaluate(model, test)
    root = fresh_path(spark, "models")
    report["model_path"] = store.save_model(
        spark, model, root, MODEL_NAME, 1, lookups, _schema_of(train, [*SPEC.inputs, L.LABEL]),
        {"num_trees": 20, "max_depth": 5, "max_bins": bins, "seed": SEED, "partitions": partitions},
        {k: v for k, v in report.items() if k != "model_path"}, L.LABEL, list(SPEC.numeric))
    return report


def _report_frame(spark: SparkSession, report: dict) -> DataFrame:
    return spark.createDataFrame(
        [(report["accuracy"], report["f1"], report["weighted_precision"], report["weighted_recall"], report["auc"])],
        "accuracy double, f1 double, weighted_precision double, weighted_recall double, auc double")


def train_and_evaluate_click_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest on class-capped complete training rows, five test metrics in one row."""
    from lakeml.session import fresh_name
    from lakeml.sources.catalog import ensure_database

    typed_train = click.typed_log(spark, data_dir, click.TRAIN)
    database = fresh_name("click_models")
    ensure_database(spark, database)
    lookups = publish_click_features(spark, typed_train, database)
    train = materialized(click.complete_set(typed_train, lookups))
    test = materialized(click.complete_set(click.typed_log(spark, data_dir, click.TEST), lookups))
    return _report_frame(spark, fit_and_evaluate(spark, train, test, lookups))


def evaluate_saved_sets(spark: SparkSession, database: str) -> dict:
    """Fit and evaluate from the training and test sets saved in ``database``."""
    return fit_and_evaluate(spark, spark.table(f"{database}.click_training_set"),
                            spark.table(f"{database}.click_test_set"), landing.saved_lookups(database))


def run_click_pipeline(spark: SparkSession, train_folder: str, test_folder: str, database: str) -> DataFrame:
    """Landing files to evaluated forest: one row per step with the rows it wrote, and the test AUC of the last.

    The files carry line_id after the 40 fields. Each step reads the tables
    that earlier ones wrote to ``database``; a failed step ends the run.
    """
    def table(name: str) -> DataFrame:
        return spark.table(f"{database}.{name}")

    landing.land_click_folders(spark, train_folder, test_folder, database, extra={L.LINE_ID: "bigint"})
    landing.publish_typed(spark, table(landing.RAW_TEST), f"{database}.{landing.TYPED_TEST}")
    landing.publish_typed(spark, table(landing.RAW_TRAIN), f"{database}.{landing.TYPED_TRAIN}")
    landing.register_feature_tables(spark, table(landing.TYPED_TRAIN), database)
    landing.write_train_test_sets(spark, table(landing.TYPED_TRAIN), table(landing.TYPED_TEST), database)
    written = {"land_click_logs": landing.RAW_TRAIN, "publish_typed_click_logs": landing.TYPED_TRAIN,
               "build_click_feature_tables": landing.FEATURE_TABLE, "assemble_click_train_test_sets": "click_training_set"}
    steps = [(step, table(name).count(), None) for step, name in written.items()]
    steps.append(("train_and_evaluate_click_forest", None, evaluate_saved_sets(spark, database)["auc"]))
    return spark.createDataFrame(steps, "step string, rows_written long, auc double")


def register_auto_selected(spark: SparkSession, typed_train: DataFrame, root: str, database: str,
                           cap: int = 50_000, budget_seconds: float = 15 * 60):
    """Sample, search families, save the winner with its lookups, and promote it to Production."""
    lookups = publish_click_features(spark, typed_train, database)
    sample = search_sample(click.complete_set(typed_train, lookups), cap)
    board, model, best = auto_select(sample, budget_seconds)
    version = store.next_version(spark, root, MODEL_NAME)
    metrics = next(r for r in board if r["family"] == best)
    store.save_model(spark, model, root, MODEL_NAME, version, lookups,
                     _schema_of(sample, [*SPEC.inputs, L.LABEL]), {"family": best, "seed": SEED},
                     {"log_loss": metrics["log_loss"], "auc": metrics["auc"]}, L.LABEL, list(SPEC.numeric))
    store.set_stage(spark, root, MODEL_NAME, version, "Staging")
    store.promote(spark, root, MODEL_NAME, version)
    return board, best, version


def auto_select_and_register_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the family search, with the registered version and its stage."""
    from lakeml.session import fresh_name
    from lakeml.sources.catalog import ensure_database

    database = fresh_name("click_models")
    ensure_database(spark, database)
    root = fresh_path(spark, "registry")
    board, best, version = register_auto_selected(spark, click.typed_log(spark, data_dir, click.TRAIN), root,
                                                  database)
    stage = store.stages(spark, root, MODEL_NAME).where(f"version = {version}").first()["stage"]
    rows = [(r["family"], r["log_loss"], r["auc"], r["family"] == best,
             version if r["family"] == best else None, stage if r["family"] == best else None) for r in board]
    return spark.createDataFrame(
        rows, "family string, log_loss double, auc double, is_best boolean, version int, stage string")


def batch_score_click_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score cleaned test rows with the Production model, repeating its lookups by ``_c17``.

    A forest is trained on complete training rows, registered and promoted;
    scoring then loads whatever version is in Production.
    """
    from lakeml.session import fresh_name
    from lakeml.sources.catalog import ensure_database

    typed_train = click.typed_log(spark, data_dir, click.TRAIN)
    database = fresh_name("click_models")
    ensure_database(spark, database)
    lookups = publish_click_features(spark, typed_train, database)
    train = materialized(click.complete_set(typed_train, lookups))
    model = _fit_stages(train)
    bins = _bins_of(model)
    root = fresh_path(spark, "registry")
    store.save_model(spark, model, root, MODEL_NAME, 1, lookups, _schema_of(train, [*SPEC.inputs, L.LABEL]),
                     {"num_trees": 20, "max_depth": 5, "max_bins": bins, "seed": SEED}, {}, L.LABEL,
                     list(SPEC.numeric))
    store.promote(spark, root, MODEL_NAME, 1)
    version = store.production_version(spark, root, MODEL_NAME)
    rows = click.prune(click.typed_log(spark, data_dir, click.TEST))
    rows = rows.where(" AND ".join(f"{ident(c)} IS NOT NULL" for c in rows.columns))
    return score_batch(spark, store.version_path(root, MODEL_NAME, version), rows, "string")
