"""Mixes sources to target weights by capped water-filling.

Every source asks for its weight's share of the mix. A source that would
have to repeat more than ``epochs`` times is clamped there, and what it
leaves is shared among the others by weight, until none is above its limit.
In order of the limits divided by weight, clamped sources come first, so one
pass of running sums over the sources finds the common level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeml.llm.common import saved, words_of


def fill_levels(sizes: DataFrame, weights: Sequence[float], epochs: float, share: float) -> DataFrame:
    """Per source: source_size and target. ``sizes`` has one row per document: source and size."""
    every = Window.partitionBy()
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
               .withColumn("weight", F.array(*map(F.lit, weights))[F.col("n") % len(weights)].cast("double"))
               .withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
               .withColumn("reach", F.col("cap") / F.col("weight")))
    before = Window.orderBy("reach", "n").rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    by = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sources.withColumn("level", left / by)
            .withColumn("open", F.min(F.when(F.col("reach") > F.col("level"), F.struct("reach", "n", "level"))).over(every))
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("open.level") * F.col("weight"), "cap")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), epochs: float = 3.0,
                share: float = 1.0, seed: int = 17) -> DataFrame:
    """How often each document goes into the mix (doc_id, source and text are read).

    Sources in code point order, NULL last, take ``weights`` in turn; the mix
    holds ``share`` of all words. Each document is taken as many times as its
    whole source fits into the target. The rest of the target goes to
    documents in a seeded random order, one more time each; the last of them
    is taken if that brings the source nearer to its target. Documents are
    never cut, so a source misses its target by half of one at most.

    Returns per row doc_id, size, source_size, target, copies and taken =
    copies * size. A document without words has size 0 and is taken as often
    as its whole source. Rows that repeat a doc_id are documents of their
    own; rows without one are ordered by their text. An empty table gives no rows.
    """
    sizes = saved(docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("bigint").alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("place"))
                  .withColumn("cell", F.shiftrightunsigned("place", 48)), "mix-sizes")
    fit = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    levels = (fill_levels(sizes, weights, epochs, share).withColumn("whole", fit)
              .withColumn("need", F.round(F.col("target") - fit * F.col("source_size")).cast("bigint")))
    # The random order has 65,536 cells per source; only their sums are totalled in order.
    cells = sizes.groupBy("source", "cell").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("source", "cell", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    within = (Window.partitionBy("source", "cell").orderBy(F.expr("place - (cell << 48)"), "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sizes.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).alias("d")
    placed = (placed.join(cells.alias("c"), F.expr("d.source <=> c.source and d.cell = c.cell"))
              .join(levels.alias("l"), F.expr("d.source <=> l.source")))
    copies = F.expr("whole + if(size > 0 and 2 * (need - ahead - within) >= size, 1, 0)")
    return (placed.withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the documents' own rows, each as often as ``mix_sources`` takes it.

    Where a doc_id is repeated, each of its rows is taken as often as one of them.
    """
    counts = mix_sources(docs, **settings).groupBy("doc_id").agg(F.max("copies").alias("__copies")).where("__copies > 0")
    return (docs.join(counts, "doc_id").withColumn("__copy", F.explode(F.expr("array_repeat(0, int(__copies))")))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
