"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again along random directions.
Vectors near a split go to both sides: the overlap is so wide that a pair
similar enough to link is hardly ever torn apart in one tree, and practically
never in all of them. Only vectors that share a leaf are compared, exactly
and by blocks of a matrix product. A pair that meets in several leaves counts
in the first of them, which each vector's list of leaves tells.

No split parts a large group of near copies, so it fills a leaf of its own.
Such leaves are cut into blocks, and every pair of blocks is compared by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeml.llm.common import saved
from lakeml.llm.components import components

#: Width of the overlap, in standard deviations of a linking pair's distance along a random direction.
OVERLAP = 4.0
ROWS = 1024
USABLE = """embedding is not null and label is not null and exists(embedding, x -> x <> 0)
    and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"""


class Tree:
    """A tree over unit vectors, fitted to a sample. Leaves are numbered from ``first``."""

    def __init__(self, sample: np.ndarray, small: int, width: float, rng: np.random.Generator, first: int):
        self.next = first
        self.root = self.grow(sample, small, width, rng)

    def grow(self, rows: np.ndarray, small: int, width: float, rng: np.random.Generator):
        for _ in range(3 if len(rows) > small else 0):
            direction = rng.standard_normal(rows.shape[1])
            direction /= np.linalg.norm(direction)
            at = rows @ direction
            low, high = np.median(at) - width / 2, np.median(at) + width / 2
            sides = rows[at <= high], rows[at >= low]
            if max(map(len, sides)) < 0.9 * len(rows):  # else the rows lie too close together along it
                return direction, low, high, *(self.grow(s, small, width, rng) for s in sides)
        self.next += 1
        return self.next - 1

    def leaves(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Each leaf that gets any of the rows, with their positions."""
        queue = [(self.root, np.arange(len(rows)))]
        while queue:
            node, own = queue.pop()
            if isinstance(node, int):
                yield own, node
            elif len(own):
                at = rows[own] @ node[0]
                queue += [(node[3], own[at <= node[2]]), (node[4], own[at >= node[1]])]


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as unit rows in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def by_size(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = np.diff(column.offsets.to_numpy())
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        yield own, matrix(column.take(pa.array(own)))


def compare(ids: np.ndarray, rows: np.ndarray, copies: np.ndarray, other: np.ndarray, leaf: int, leaves: list[list[int]], least: float):
    """Links of each vector that count in this leaf, and pairs that connect the leaf's groups.

    If there are vectors of an ``other`` block, only links between the two blocks count.
    """
    earlier = [[x for x in own if x < leaf] for own in leaves]
    names = {x: i for i, x in enumerate(sorted({x for own in earlier for x in own}))}
    met = np.zeros((len(ids), len(names)), np.float32)
    for i, own in enumerate(earlier):
        met[i, [names[x] for x in own]] = 1
    links, linked = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    parts = [np.flatnonzero(~other), np.flatnonzero(other)]
    for own, others in (parts, parts[::-1]) if other.any() else [(parts[0], parts[0])]:
        for a in (own[i:i + ROWS] for i in range(0, len(own), ROWS)):
            for z in (others[i:i + ROWS] for i in range(0, len(others), ROWS)):
                near = rows[a] @ rows[z].T >= least
                if a[0] == z[0]:
                    np.fill_diagonal(near, False)
                if near.any():
                    linked[a] |= near.any(axis=1)
                    links[a] += (near & (met[a] @ met[z].T == 0)) @ copies[z]
    edges, left = [], np.flatnonzero(linked)
    while len(left):  # each vector is compared with those that its group hasn't reached yet
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = rows[left] @ rows[at] >= least
            edges += [(int(ids[at]), int(ids[i])) for i in left[near]]
            queue += left[near].tolist()
            left = left[~near]
    return links, edges


def in_blocks(placed: DataFrame, block_rows: int) -> DataFrame:
    """A row for each leaf of a vector (id, label, leaves) and each pair of blocks (low, high) to compare it in.

    Leaves of more than ``block_rows`` vectors have several blocks; ``other`` tells the rows of a pair's second one.
    """
    entries = placed.withColumn("leaf", F.explode("leaves"))
    large = saved(entries.groupBy("label", "leaf").count().where(F.col("count") > block_rows)
                  .select("label", "leaf", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")), "large_leaves")
    block = entries.join(large, ["label", "leaf"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    block = block.withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    return (block.withColumn("with", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select(*placed.columns, "leaf", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                    (F.col("block") > F.col("with")).alias("other")))


def embedding_groups(vectors: DataFrame, least: float = 0.98, trees: int = 3, leaf_rows: int = 1000,
                     sample: int = 20000, block_rows: int = 5000, seed: int = 7) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label whose cosine is ``least`` or more.

    Returns per row vec_id, n_links (other vectors linked to it), component_id
    (the smallest vec_id reachable over links) and kept (it is that one).
    Vectors without a label, of another length, all zero, or with a NULL or
    non-finite component link with nothing. Equal vectors are compared once.
    Rows without a vec_id link like any other; component_id is NULL, and all
    rows are kept, only where no vector of the group has one.

    The trees are fitted to at most ``sample`` vectors, chosen at random, and
    hold all. Leaves get about ``leaf_rows`` vectors of the largest label;
    beyond leaf_rows * sample / 16 of these, raise ``sample``, or leaves grow.
    No task compares more than about two times ``block_rows`` vectors.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    usable = vectors.where(USABLE)
    distinct = saved(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                     .withColumn("key", F.monotonically_increasing_id()), "vectors")
    largest, total = distinct.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    chosen = distinct.orderBy(F.xxhash64(F.lit(seed), "embedding")).limit(sample).select("embedding").toArrow()["embedding"].combine_chunks()
    forest: dict[int, list[Tree]] = {}
    leaf, rng = 0, np.random.default_rng(seed)
    small = max(16, int(leaf_rows * len(chosen) / max(largest or 1, 1)))
    for _, rows in by_size(chosen):
        width = OVERLAP * np.sqrt((2 - 2 * least) / rows.shape[1])
        for _ in range(trees):
            forest.setdefault(rows.shape[1], []).append(Tree(rows, small, width, rng, leaf))
            leaf = forest[rows.shape[1]][-1].next

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [[] for _ in range(len(batch))]
            for at, rows in by_size(batch.column("embedding")):
                # A length that the sample lacks is rare: its vectors share one leaf.
                for tree in forest.get(rows.shape[1], []):
                    for part, number in tree.leaves(rows):
                        for i in at[part].tolist():
                            own[i].append(number)
                if rows.shape[1] not in forest:
                    for i in at.tolist():
                        own[i].append(-rows.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])

    kind = distinct.schema["embedding"].dataType.simpleString()
    placed = saved(distinct.select(F.col("key").alias("id"), "copies", F.col("label").cast("string").alias("label"), "embedding").mapInArrow(
        place, f"id bigint, copies bigint, label string, embedding {kind}, leaves array<int>"), "placed")

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        ids, copies = (table[c].to_numpy() for c in ("id", "copies"))
        links, edges = compare(ids, matrix(table["embedding"].combine_chunks()), copies, table["other"].to_numpy(), key[1].as_py(),
                               table["leaves"].to_pylist(), least)
        some = links > 0
        a = np.r_[ids[some], np.array([e[0] for e in edges], np.int64)]
        b = pa.array([None] * int(some.sum()) + [e[1] for e in edges], pa.int64())
        return pa.table([pa.array(a), b, pa.array(np.r_[links[some], np.zeros(len(edges), np.int64)])], ["a", "b", "links"])

    pairs = in_blocks(placed, block_rows).groupBy("label", "leaf", "low", "high")
    found = saved(pairs.applyInArrow(meet, "a bigint, b bigint, links bigint"), "links")
    groups = components(found.where("b is not null").select("a", "b"))
    links = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))
    grouped = (distinct.join(groups, F.col("key") == F.col("vertex"), "left").join(links, F.col("key") == F.col("a"), "left")
               .select(F.col("label").alias("of"), F.col("embedding").alias("vector"), "id", F.coalesce("component", "key").alias("group"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    leaders = grouped.join(grouped.groupBy("group").agg(F.min("id").alias("leader")), "group").drop("id", "group")
    linked = usable.join(leaders, (F.col("label") == F.col("of")) & (F.col("embedding") == F.col("vector"))).select("vec_id", "n_links", "leader")
    alone = vectors.where(f"not coalesce({USABLE}, false)").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("leader"))
    return linked.union(alone).select("vec_id", "n_links", F.col("leader").alias("component_id"),
                                      F.expr("vec_id <=> leader").alias("kept"))
