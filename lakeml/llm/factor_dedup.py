"""Removes passages that an earlier document already holds, by relative Lempel-Ziv parsing.

The corpus is cut into reference blocks of consecutive document ids. Each
block indexes its windows of consecutive words. A document is then parsed
greedily from left to right: at a word where a window is found in a
reference, a factor begins and runs on for as long as the following windows
are found in that same reference block. Where a factor ends, the windows
across its end are looked up as well, so the next factor may overlap it and
no copied window is missed between two factors. A reference is an earlier
block, or an earlier document of the same block.

Words and windows are compared by 64-bit hashes; among n windows about
n * n / 2**65 pairs agree by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from lakeml.llm import blocks as b
from lakeml.llm.common import mixed

PARSED = ("doc_id bigint, n_words bigint, n_removed bigint, "
          "factors array<struct<start: int, words: int, block: int>>, kept_text string")
PARSED_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
    ("factors", pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("block", pa.int32())]))),
    ("kept_text", pa.string())])


def flat_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words one after another, and where each text's words begin (one more entry: the end)."""
    lists = pc.ascii_split_whitespace(texts)
    words, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    return words.filter(pa.array(full)), np.r_[0, np.cumsum(full)][offsets]


def word_hashes(words: pa.Array) -> np.ndarray:
    coded = words.dictionary_encode()
    known = coded.dictionary.to_pylist()
    return np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))[coded.indices.to_numpy()]


def window_hashes(words: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word's position of each window inside one text, and the windows' hashes."""
    count = max(0, len(words) - window + 1)
    h = np.zeros(count, np.uint64)
    for i in range(window):
        h = mixed(h + words[i:i + count])
    ends = np.repeat(offsets[1:], np.diff(offsets))[:count]
    at = np.flatnonzero(np.arange(count) + window <= ends)
    return at, h[at]


def runs(refs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last position of each run of equal entries of 0 or more."""
    edges = np.flatnonzero(np.r_[True, refs[1:] != refs[:-1], True]) if len(refs) else np.zeros(1, int)
    first, end = edges[:-1], edges[1:]
    found = refs[first] >= 0 if len(first) else np.zeros(0, bool)
    return first[found], end[found]


def parse_against_earlier(docs: DataFrame, window: int = 13, block_bytes: int = b.BLOCK_BYTES) -> DataFrame:
    """Parse each document (doc_id, text; other columns are ignored) against all earlier ones.

    Returns per row doc_id, n_words, the number of words covered by factors of
    at least ``window`` words, these factors (first word, length, reference
    block), and the other words joined by single spaces. A NULL or empty text
    has no words. Rows with the same doc_id are no reference for
    each other. Rows without a doc_id come after all others.
    """
    blocked, shards = b.in_blocks(docs, block_bytes)

    def hashed(table: pa.Table):
        ids, table = b.ordered(table)
        words, offsets = flat_words(table["text"].combine_chunks())
        return ids, words, offsets, *window_hashes(word_hashes(words), offsets, window)

    def ask(table: pa.Table) -> pa.Table:
        keys = np.unique(hashed(table)[-1])
        return b.rows(b.questions(table["block"][0].as_py(), 1, shards, keys), b.ASKED)

    def parse(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return pa.Table.from_pylist([], PARSED_ARROW)
        own = table["block"][0].as_py()
        ids, words, offsets, at, hashes = hashed(table)
        reference = np.full(len(words), -1, np.int64)
        if len(at):
            order = np.argsort(hashes, kind="stable")
            first = b.starts_of(hashes[order])
            number = np.cumsum(first == np.arange(len(first))) - 1
            elsewhere = b.answer_of(told)[number]
            doc_of = np.repeat(ids, np.diff(offsets))[at][order]
            earlier = np.where(doc_of[first] < doc_of, own, -1)
            reference[at[order]] = np.where((elsewhere >= 0) & (elsewhere < own), elsewhere, earlier)
        change = np.zeros(len(words) + 1, np.int64)
        found = []
        for start, end in zip(offsets, offsets[1:]):
            first, last = runs(reference[start:end])
            last = last + window - 1
            np.add.at(change, start + first, 1)
            np.add.at(change, start + last, -1)
            found.append([{"start": s, "words": e - s, "block": r} for s, e, r in
                          zip(first.tolist(), last.tolist(), reference[start + first].tolist())])
        gone = np.cumsum(change[:-1]) > 0
        kept = np.r_[0, np.cumsum(~gone)][offsets]
        lists = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), words.filter(pa.array(~gone)))
        return pa.table([
            pa.array([None if i == b.LAST_ID else i for i in ids.tolist()], pa.int64()),
            pa.array(np.diff(offsets), pa.int64()),
            pa.array(np.diff(offsets) - np.diff(kept), pa.int64()),
            pa.array(found, PARSED_ARROW.field("factors").type),
            pc.binary_join(lists, " "),
        ], schema=PARSED_ARROW)

    told = b.answers(blocked.groupBy("block").applyInArrow(ask, b.ASKED), b.other_block)
    return blocked.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(parse, PARSED)

