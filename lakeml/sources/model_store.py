"""Saved models: files plus a manifest, versioned under ``<root>/<name>/<version>``.

The manifest records the feature lookups the model was trained with, its
input columns and types, its parameters and its metrics, so a later job
can reload the model and score rows that carry only the lookup keys.
Stages (``Staging``, ``Production``, ``Archived``) are an append-only log
beside the versions; the latest entry per version is its stage.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakeml.operators.features import FeatureLookup

MANIFEST_SCHEMA = ("name string, version int, lookups string, input_schema string, params string, "
                   "metrics string, label string, numeric string, saved_at string")


@dataclass
class Manifest:
    name: str
    version: int
    lookups: list[FeatureLookup]
    input_schema: dict
    params: dict
    metrics: dict
    label: str | None
    numeric: list[str] = field(default_factory=list)


def version_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/{int(version)}"


def save_model(spark: SparkSession, model: PipelineModel, root: str, name: str, version: int,
               lookups: list[FeatureLookup], input_schema: dict, params: dict, metrics: dict,
               label: str | None, numeric: list[str]) -> str:
    """Write model files, then the manifest. A version that exists already is refused.

    The model writer fails when its folder exists, before anything is
    written, so a second save of the same version changes nothing.
    """
    path = version_path(root, name, version)
    model.write().save(f"{path}/model")
    row = (name, int(version), json.dumps([lk.describe() for lk in lookups]), json.dumps(input_schema),
           json.dumps(params), json.dumps(metrics), label, json.dumps(list(numeric)),
           datetime.now(timezone.utc).isoformat())
    spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(f"{path}/manifest")
    return path


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    r = spark.read.schema(MANIFEST_SCHEMA).json(f"{path.rstrip('/')}/manifest").first()
    return Manifest(
        name=r["name"], version=r["version"],
        lookups=[FeatureLookup.from_description(d) for d in json.loads(r["lookups"])],
        input_schema=json.loads(r["input_schema"]), params=json.loads(r["params"]),
        metrics=json.loads(r["metrics"]), label=r["label"], numeric=json.loads(r["numeric"] or "[]"))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, Manifest]:
    """The fitted model and its manifest from a version folder."""
    return PipelineModel.load(f"{path.rstrip('/')}/model"), load_manifest(spark, path)


def _registry_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/_stages"


def set_stage(spark: SparkSession, root: str, name: str, version: int, stage: str) -> None:
    """Append a stage entry for one version."""
    at = datetime.now(timezone.utc).isoformat()
    spark.createDataFrame([(name, int(version), stage, at)], "name string, version int, stage string, at string") \
        .coalesce(1).write.mode("append").parquet(_registry_path(root, name))


def stages(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Current stage of every registered version (latest entry wins)."""
    log = spark.read.parquet(_registry_path(root, name))
    return spark.sql("SELECT version, max_by(stage, at) AS stage FROM {log} GROUP BY version", log=log)


def _known_stages(spark: SparkSession, root: str, name: str) -> dict[int, str]:
    """Stage by version; none before the first entry. Any other read error is the caller's to see."""
    try:
        log = stages(spark, root, name)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {int(r["version"]): r["stage"] for r in log.collect()}


def promote(spark: SparkSession, root: str, name: str, version: int) -> None:
    """Mark ``version`` Production and archive versions that were Production before."""
    for v in [v for v, at in _known_stages(spark, root, name).items() if at == "Production"]:
        if v != version:
            set_stage(spark, root, name, v, "Archived")
    set_stage(spark, root, name, version, "Production")


def in_production(spark: SparkSession, root: str, name: str) -> int | None:
    """The version in production, None before the first promotion."""
    return max((v for v, stage in _known_stages(spark, root, name).items() if stage == "Production"), default=None)


def production_version(spark: SparkSession, root: str, name: str) -> int:
    rows = stages(spark, root, name).where("stage = 'Production'").orderBy("version", ascending=False).limit(1).collect()
    if not rows:
        raise LookupError(f"model {name!r} has no Production version")
    return int(rows[0]["version"])


def next_version(spark: SparkSession, root: str, name: str) -> int:
    return max(_known_stages(spark, root, name), default=0) + 1
