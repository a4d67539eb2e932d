"""Classification metrics from one pass over a scored table.

A scored table is reduced once to a *score summary*: row counts per
(score, label, prediction). Everything else - confusion matrix, weighted
precision / recall / F1, accuracy, log loss and ROC AUC - is computed from
that summary, whose size is bounded by the number of distinct scores, not
by the number of rows.

Exact AUC needs running totals of negatives over the score order. A global
window would run in one task, so distinct scores are first cut into about
a thousand ranges at approximate quantiles; range totals come back to the
Spark driver (bounded by the number of ranges) and running totals inside a
range are computed in parallel, one task per range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from lakeml.functions import ident
from lakeml.session import workspace

LOG_LOSS_EPS = 1e-15


def score_summary(df: DataFrame, label: str, score: str | None = None, prediction: str | None = None) -> DataFrame:
    """Rows per (label, score, prediction): the single pass every metric is built on."""
    sc = f"CAST({ident(score)} AS DOUBLE)" if score else "CAST(NULL AS DOUBLE)"
    pr = f"CAST({ident(prediction)} AS INT)" if prediction else "CAST(NULL AS INT)"
    return df.sparkSession.sql(
        f"SELECT CAST({ident(label)} AS INT) AS label, {sc} AS score, {pr} AS prediction, "
        f"CAST(count(1) AS BIGINT) AS rows FROM {{df}} GROUP BY 1, 2, 3", df=df)


# ---------------------------------------------------------------- confusion

def confusion_counts(summary: DataFrame) -> dict[tuple[int, int], int]:
    """(label, prediction) -> rows; at most classes x classes entries reach the driver."""
    rows = summary.sparkSession.sql(
        "SELECT label, prediction, sum(rows) AS n FROM {s} GROUP BY label, prediction", s=summary).collect()
    return {(r["label"], r["prediction"]): int(r["n"]) for r in rows}


def confusion_matrix(df: DataFrame, label: str, prediction: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Rows per (label, prediction) over ``classes`` x ``classes``, zero-filled."""
    counts = confusion_counts(score_summary(df, label, None, prediction))
    data = [(t, p, counts.get((t, p), 0)) for t in classes for p in classes]
    return df.sparkSession.createDataFrame(data, "label int, prediction int, rows long")


@dataclass(frozen=True)
class ClassMetrics:
    label: int
    support: int
    precision: float
    recall: float
    f1: float


def per_class(counts: dict[tuple[int, int], int], classes: Sequence[int]) -> list[ClassMetrics]:
    """Support, precision, recall and F1 per class; a zero denominator gives 0."""
    out = []
    for c in classes:
        tp = counts.get((c, c), 0)
        support = sum(v for (t, _), v in counts.items() if t == c)
        predicted = sum(v for (_, p), v in counts.items() if p == c)
        precision = tp / predicted if predicted else 0.0
        recall = tp / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        out.append(ClassMetrics(c, support, precision, recall, f1))
    return out


def weighted(counts: dict[tuple[int, int], int], classes: Sequence[int]) -> dict[str, float]:
    """Accuracy and class-weighted precision, recall and F1 (weight = share of true labels)."""
    total = sum(v for (t, _), v in counts.items() if t in classes)
    pcs = per_class(counts, classes)
    w = {m.label: (m.support / total if total else 0.0) for m in pcs}
    correct = sum(counts.get((c, c), 0) for c in classes)
    return {
        "rows": total,
        "accuracy": correct / total if total else 0.0,
        "f1": sum(w[m.label] * m.f1 for m in pcs),
        "weighted_precision": sum(w[m.label] * m.precision for m in pcs),
        "weighted_recall": sum(w[m.label] * m.recall for m in pcs),
    }


def per_class_metrics(df: DataFrame, label: str, prediction: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """One row per class: support, precision, recall, F1."""
    counts = confusion_counts(score_summary(df, label, None, prediction))
    data = [(m.label, m.support, m.precision, m.recall, m.f1) for m in per_class(counts, classes)]
    return df.sparkSession.createDataFrame(
        data, "label int, support long, precision double, recall double, f1 double")


def classification_metrics(df: DataFrame, label: str, prediction: str, classes: Sequence[int] = (0, 1)) -> dict:
    """Accuracy and weighted precision / recall / F1 as a dict."""
    return weighted(confusion_counts(score_summary(df, label, None, prediction)), classes)


# ---------------------------------------------------------------- log loss

def log_loss_from_summary(summary: DataFrame, eps: float = LOG_LOSS_EPS) -> float:
    """Mean of -ln(q), q = p for label 1 and 1 - p for label 0, p clipped to [eps, 1 - eps]; rows without a score don't count."""
    p = f"least(greatest(score, {eps!r}D), {1 - eps!r}D)"
    row = summary.sparkSession.sql(
        f"SELECT sum(-ln(CASE WHEN label = 1 THEN {p} ELSE 1 - {p} END) * rows) AS s, sum(rows) AS n FROM {{s}} "
        "WHERE score IS NOT NULL",
        s=summary).first()
    return float(row["s"]) / row["n"] if row["n"] else float("nan")


def log_loss(df: DataFrame, label: str, probability: str, eps: float = LOG_LOSS_EPS) -> float:
    return log_loss_from_summary(score_summary(df, label, probability), eps)


# ---------------------------------------------------------------- ROC AUC

def _positive_negative_by_score(summary: DataFrame) -> DataFrame:
    return summary.sparkSession.sql(
        "SELECT score, sum(CASE WHEN label = 1 THEN rows ELSE 0 END) AS pos, "
        "sum(CASE WHEN label = 0 THEN rows ELSE 0 END) AS neg FROM {s} GROUP BY score", s=summary)


def _splits(values: DataFrame, column: str, n_ranges: int) -> list[float]:
    """Strictly increasing cut points at approximate quantiles, framed by +-inf."""
    probs = ", ".join(repr(i / n_ranges) for i in range(1, n_ranges))
    qs = values.selectExpr(f"percentile_approx({ident(column)}, array({probs}), {10 * n_ranges})").first()[0]
    cuts = sorted({float(q) for q in (qs or []) if q is not None and not math.isnan(q)})
    return [-math.inf, *cuts, math.inf]


def _ranges(frame: DataFrame, splits: list[float]) -> DataFrame:
    return Bucketizer(splits=splits, inputCol="score", outputCol="_range", handleInvalid="keep").transform(frame)


def _auc_from_ranges(ranges: list[tuple[int, int, int]]) -> tuple[dict[int, int], int, int]:
    """Negatives below each range, and the positive / negative totals."""
    below, run = {}, 0
    for b, _, neg in sorted(ranges):
        below[b] = run
        run += neg
    return below, sum(p for _, p, _ in ranges), run


def roc_auc_from_summary(summary: DataFrame, n_ranges: int | None = None) -> float:
    """Exact ROC AUC: P(score of a positive > score of a negative), ties counting one half.

    Distinct scores are range-partitioned (Spark samples the bounds) and
    the partition number is frozen by a checkpoint, so every range keeps
    the same scores in later passes and after executor loss. Range totals
    come back to the driver; running totals inside a range are one task each.
    """
    spark = summary.sparkSession
    workspace(spark)
    n_ranges = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_score = _positive_negative_by_score(summary).where("score IS NOT NULL")
    ranged = spark.sql("SELECT score, pos, neg, spark_partition_id() AS _range FROM {b}",
                       b=by_score.repartitionByRange(n_ranges, "score")).checkpoint()
    totals = [(int(r[0]), int(r[1]), int(r[2])) for r in spark.sql(
        "SELECT _range, sum(pos), sum(neg) FROM {r} GROUP BY _range", r=ranged).collect()]
    below, n_pos, n_neg = _auc_from_ranges(totals)
    if n_pos == 0 or n_neg == 0:
        return float("nan")
    offsets = ", ".join(f"{b}, {v}L" for b, v in below.items())
    wins = spark.sql(
        f"SELECT sum(pos * (element_at(map({offsets}), _range) + inside + 0.5D * neg)) AS w FROM ("
        "SELECT _range, pos, neg, coalesce(sum(neg) OVER (PARTITION BY _range ORDER BY score "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS inside FROM {r})", r=ranged).first()[0]
    return float(wins) / (n_pos * n_neg)


def roc_auc(df: DataFrame, label: str, score: str) -> float:
    return roc_auc_from_summary(score_summary(df, label, score))


def roc_auc_binned(df: DataFrame, label: str, score: str, num_bins: int = 1000) -> float:
    """ROC AUC from about ``num_bins`` score thresholds at quantiles of the scores.

    Scores in one bin count as tied. Two passes, and only per-bin totals
    reach the driver.
    """
    spark = df.sparkSession
    scored = spark.sql(f"SELECT CAST({ident(label)} AS INT) AS label, CAST({ident(score)} AS DOUBLE) AS score "
                       f"FROM {{df}} WHERE {ident(score)} IS NOT NULL", df=df)
    bins = _ranges(scored, _splits(scored, "score", num_bins))
    totals = [(int(r[0]), int(r[1]), int(r[2])) for r in spark.sql(
        "SELECT _range, count_if(label = 1), count_if(label = 0) FROM {b} GROUP BY _range", b=bins).collect()]
    below, n_pos, n_neg = _auc_from_ranges(totals)
    if n_pos == 0 or n_neg == 0:
        return float("nan")
    return sum(p * (below[b] + 0.5 * n) for b, p, n in totals) / (n_pos * n_neg)


# ---------------------------------------------------------------- report

def evaluation_report(df: DataFrame, label: str, score: str, prediction: str,
                      classes: Sequence[int] = (0, 1)) -> dict:
    """rows, accuracy, f1, weighted_precision, weighted_recall, auc and log_loss.

    The scored rows are read once, into the score summary; every metric
    comes from that summary.
    """
    summary = score_summary(df, label, score, prediction).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = weighted(confusion_counts(summary), classes)
        out["auc"] = roc_auc_from_summary(summary)
        out["log_loss"] = log_loss_from_summary(summary)
        return out
    finally:
        summary.unpersist()


REPORT_SCHEMA = ("rows long, accuracy double, f1 double, weighted_precision double, "
                 "weighted_recall double, auc double, log_loss double")


def evaluation_report_frame(df: DataFrame, label: str, score: str, prediction: str) -> DataFrame:
    r = evaluation_report(df, label, score, prediction)
    return df.sparkSession.createDataFrame(
        [(r["rows"], r["accuracy"], r["f1"], r["weighted_precision"], r["weighted_recall"], r["auc"], r["log_loss"])],
        REPORT_SCHEMA)
