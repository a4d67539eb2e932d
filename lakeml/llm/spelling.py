"""Spelling variants: words one edit apart, grouped under their most frequent form.

Two words one edit apart share their first or their last half. Words meet by
these halves and are compared in dense tiles: matrices of code points, padded
to one width, give the common prefix and suffix of every pair of two blocks
at once. Together they cover all but one code point of the longer word
exactly where one edit separates the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeml.llm.common import saved, shuffle_partitions

#: Words a block, and words compared at a time within it.
BLOCK, PART = 2048, 256
WIDTH = 32
NEAR = "word string, near string, near_n bigint"


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters (up to U+00FF) in a text, with only A-Z lower-cased; NULL has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit("([a-zÀ-ÿ]+)"), F.lit(1))


def shared_start(a: list[str], b: list[str]) -> np.ndarray:
    """For each pair of words the length of their common prefix; equal words give their length or more."""

    def columns(words: list[str], at: int) -> np.ndarray:
        text = "".join(w[at:at + WIDTH].ljust(WIDTH, "\0") for w in words)
        return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, WIDTH).T

    length, same = np.zeros((len(a), len(b)), np.int32), np.ones((len(a), len(b)), bool)
    for at in range(0, max(map(len, a + b)), WIDTH):
        for x, y in zip(columns(a, at), columns(b, at)):
            same &= x[:, None] == y
            length += same
        if not same.any():
            break
    return length


def one_edit(a: list[str], b: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The positions in ``a`` and ``b`` of the pairs that differ by one inserted, deleted or replaced code point."""
    sizes = [np.fromiter(map(len, words), np.int32, len(words)) for words in (a, b)]
    longer = np.maximum(sizes[0][:, None], sizes[1])
    start = shared_start(a, b)
    end = shared_start([w[::-1] for w in a], [w[::-1] for w in b])
    return np.nonzero((abs(sizes[0][:, None] - sizes[1]) <= 1) & (start < longer) & (start + end >= longer - 1))


def tiles(rows: Iterator[tuple]) -> Iterator[tuple[list, list]]:
    """The word lists to compare: two blocks of a large group, or whole small groups together, to fill a tile."""
    small: list[tuple] = []
    for (_, low, high), group in groupby(rows, itemgetter(0, 1, 2)):
        members = [(word, n, block) for _, _, _, block, word, n in group]
        if low != high:
            yield tuple([m for m in members if m[2] == side] for side in (low, high))
        elif len(small) + len(members) > PART:
            yield small, small
            small = members
        else:
            small = small + members
    yield small, small


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the rows of each tile, which come in order, and return every pair found in both directions."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for left, right in tiles(rows):
        found = []
        for i in range(0, len(left), PART):
            for j in range(0, len(right), PART):
                a, b = left[i:i + PART], right[j:j + PART]
                for x, y in zip(*(p.tolist() for p in one_edit([w for w, *_ in a], [w for w, *_ in b]))):
                    found += [(a[x][0], b[y][0], b[y][1]), (b[y][0], a[x][0], a[x][1])]
        words, near, n = zip(*set(found)) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near, pa.string()), pa.array(n, pa.int64())],
                                         ["word", "near", "near_n"])


def near_pairs(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """words: word, n; distinct words of two or more code points. Returns (word, near, near_n) in both directions.

    A word of length l can be the shorter or equal one of a pair, which then
    shares a half of l, or the longer one, which shares a half of l - 1. A
    group of words with one half is cut into blocks, and each pair of its
    blocks is a tile of its own.
    """
    keyed = words.selectExpr("word", "n", """explode(flatten(transform(array(length(word) - 1, length(word)), l -> array(
        concat('<', l, ':', left(word, cast(l div 2 as int))), concat('>', l, ':', right(word, cast(l div 2 as int))))))) AS key""")
    groups = keyed.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    dealt = keyed.join(groups, "key").selectExpr("key", "word", "n", "blocks", "cast(pmod(xxhash64(word), blocks) as int) AS block")
    tiled = dealt.selectExpr("key", "block", "word", "n", "explode(sequence(0, cast(blocks as int) - 1)) AS other").selectExpr(
        "key", "least(block, other) AS low", "greatest(block, other) AS high", "block", "word", "n")
    tile = ["key", "low", "high"]
    parts = shuffle_partitions(words.sparkSession)  # a given number: by their few bytes, tiles would gather in too few tasks
    return tiled.repartition(parts, *tile).sortWithinPartitions(*tile).mapInArrow(near_words, NEAR).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """forms: word, form. Each word with the last form that following forms leads to; each step doubles the way."""
    found = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if found.join(ahead, "root", "left_semi").isEmpty():
            return found
        found = saved(found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5, block: int = BLOCK) -> DataFrame:
    """Every frequent word with the form that it is probably a variant of.

    ``words`` has a row for each occurrence of a word; NULL is none, and
    other columns are not read. Words below ``least_length`` (2 or more)
    code points or ``least_count`` occurrences are left out. Returns word, n (occurrences), n_near
    (words one edit apart), form (the most frequent of these, in a tie the
    first by code points, if it is at least ``ratio`` times as frequent as
    the word), form_n and root (where the forms of forms end; the word
    itself without a form). ``ratio`` must be above 1, so forms never circle.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    frequent = saved(counted.where(F.col("n") >= least_count), "words")
    best = near_pairs(frequent, block).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near"))).alias("best"))
    likely = -F.col("best.n") >= ratio * F.col("n")
    variants = saved(frequent.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.n")).alias("form_n")), "variants")
    ends = roots(variants.where("form IS NOT NULL"))
    return variants.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
