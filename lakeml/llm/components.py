"""Connected components of an edge table, by alternating large-star and small-star steps.

Each step links every vertex's neighbours to the smallest of them. A vertex
with very many neighbours is no problem: its minimum is aggregated before
the shuffle, and the join that follows can be split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeml.llm.common import saved

EDGE = "a bigint, b bigint"


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the edges of each batch by one edge from every vertex to the smallest it reaches there."""
    for batch in batches:
        root: dict[int, int] = {}

        def find(x: int) -> int:
            while (up := root.setdefault(x, x)) != x:
                root[x] = x = root[up]
            return x

        for x, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            x, y = find(x), find(y)
            root[max(x, y)] = min(x, y)
        low = {x: find(x) for x in list(root)}
        yield pa.RecordBatch.from_arrays([pa.array(np.fromiter(f, np.int64, len(low))) for f in (low.keys(), low.values())], ["a", "b"])


def star_step(edges: DataFrame, large: bool) -> DataFrame:
    """edges: a > b. Large: link larger neighbours to the smallest; small: the smaller ones and the vertex itself."""
    sides = edges.select(F.col("a").alias("v"), F.col("b").alias("n"))
    if large:
        sides = sides.union(edges.select(F.col("b").alias("v"), F.col("a").alias("n")))
    low = sides.groupBy("v").agg(F.min("n").alias("low")).withColumn("low", F.least("v", "low"))
    met = sides.join(low, "v")
    linked = met.where("n > v" if large else "n > low").select(F.col("n").alias("a"), F.col("low").alias("b"))
    if not large:
        linked = linked.union(low.select(F.col("v").alias("a"), F.col("low").alias("b")))
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) between bigint vertices: each vertex that isn't the smallest of its component, and that one.

    Loops and repeated edges change nothing. Each round is saved, so a lost
    executor costs one round at most.
    """
    edges = edges.where("a <> b").mapInArrow(stars, EDGE).where("a > b").distinct()
    known = None
    while True:
        edges = saved(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        known = state
        edges = star_step(star_step(edges, large=True), large=False)
