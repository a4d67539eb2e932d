"""Near-duplicates by 64-bit SimHash fingerprints and deletion-variant signatures.

Fingerprints that differ in at most r bits are cut into r // 2 + 1 segments;
one of these then differs in one bit at most. Each segment is indexed once
for each of its bits, with that bit left out, so two such fingerprints agree
in at least one signature. Fingerprints that meet there are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeml.functions import ident
from lakeml.llm.common import saved, with_places
from lakeml.llm.components import EDGE, components

#: Buckets up to this size are compared pair by pair at once, larger ones by growing groups.
SMALL = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """Each bit is the majority of that bit in the hashes of all word shingles; no words give 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    line, ends = b" ".join(words), np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:len(words) - size + 1].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends[size - 1:].tolist())),
                         "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle: int = 4, *keep: str) -> DataFrame:
    """doc_id, the fingerprint as a bigint with the same bits, and the bigint columns in ``keep``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64)), *map(batch.column, keep)],
                                             ["doc_id", "print", *keep])

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *keep)
    return docs.mapInArrow(hashed, ", ".join(f"{c} bigint" for c in ("doc_id", "print", *keep)))


def signatures(bits: int):
    """A function that gives each fingerprint its signatures: (signature, fingerprint)."""
    edges = [round(64 * i / (bits // 2 + 1)) for i in range(bits // 2 + 2)]
    masks = [((1 << b) - (1 << a)) & ~(1 << i) for a, b in zip(edges, edges[1:]) for i in range(a, b)]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 10000):
                part = batch.slice(at, 10000)
                prints = part.column("print").to_numpy().view(np.uint64)
                keys = [((prints & np.uint64(m)) * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(i) for i, m in enumerate(masks)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.tile(prints.view(np.int64), len(masks)))], ["sign", "print"])

    return signed


def grown(prints: np.ndarray, bits: int) -> Iterator[tuple[np.uint64, np.uint64]]:
    """Links that connect a bucket's groups: each fingerprint is compared with those not reached yet."""
    while len(prints):
        queue, prints = [prints[0]], prints[1:]
        while queue and len(prints):
            at = queue.pop()
            near = np.bitwise_count(prints ^ at) <= bits
            if near.any():
                yield from ((x, at) for x in prints[near])
                queue.extend(prints[near])
                prints = prints[~near]


def linker(bits: int):
    """A function over rows in the order of their signature that links close fingerprints of each bucket."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        sizes = np.diff(edges)
        size_of = np.repeat(sizes, sizes)
        found = [np.zeros((0, 2), np.uint64)]
        for d in range(1, SMALL):
            x = np.flatnonzero((keys[d:] == keys[:-d]) & (size_of[d:] <= SMALL))
            x = x[np.bitwise_count(prints[x] ^ prints[x + d]) <= bits]
            found.append(np.stack([prints[x], prints[x + d]], axis=1))
        for a, n in zip(edges[:-1][sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
            found.append(np.array(list(grown(prints[a:a + n], bits)), np.uint64).reshape(-1, 2))
        pairs = np.unique(np.concatenate(found), axis=0).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 2
        for batch in batches:
            keys, prints = (np.r_[r, c.to_numpy()] for r, c in zip(rest, batch.columns))
            done = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last bucket may go on in the next batch
            yield links(keys[:done], prints[:done].view(np.uint64))
            rest = [keys[done:], prints[done:]]
        if len(rest[0]):
            yield links(rest[0], rest[1].view(np.uint64))

    return linked


def with_groups(prints: DataFrame, bits: int) -> DataFrame:
    """prints: one row per distinct fingerprint ``print``. The rows with their ``group``, one over links of ``bits`` or fewer bits."""
    signed = prints.select("print").mapInArrow(signatures(bits), "sign bigint, print bigint")
    met = signed.repartition("sign").sortWithinPartitions("sign")
    groups = components(met.mapInArrow(linker(bits), EDGE))
    return (prints.join(groups, prints["print"] == groups["vertex"], "left")
            .select(*prints.columns, F.coalesce("component", "print").alias("group")))


def simhash_groups(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id: the smallest doc_id reachable over links.

    Fingerprints link at ``bits`` or fewer differing bits. Letters A-Z count as
    a-z. A text with fewer words than a shingle is one shingle; texts without
    words, NULL included, have fingerprint 0 and link like any other. Equal
    fingerprints are searched once. A row without a doc_id links like any
    other; component_id is NULL only where no document of the group has one.
    """
    prints = saved(fingerprints(docs, shingle), "simhash")
    grouped = with_groups(prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")), bits)
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    leaders = grouped.join(smallest, "group").select("print", "component_id")
    return prints.join(leaders, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """One row of each group of ``simhash_groups``, with all its columns: one with the smallest doc_id, NULL last."""
    placed = with_places(docs)
    prints = saved(fingerprints(placed, shingle, "in_file", "at_row"), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "in_file", "at_row")).alias("first")
    stay = with_groups(prints.groupBy("print").agg(first), bits).groupBy("group").agg(F.min("first").alias("first"))
    stay = saved(stay.select("first.in_file", "first.at_row"), "stay")
    # Both sides are shuffled at every size; a broadcast would only suit corpora small enough for it.
    return placed.join(stay.hint("merge"), ["in_file", "at_row"], "left_semi").select(*map(ident, docs.columns))
