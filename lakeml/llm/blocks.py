"""Documents in blocks that look their keys up in each other through key shards.

A block holds the documents of one range of ids. It sends each distinct key
it holds once to the shard that owns the key; the shard compares what all
blocks sent and answers every block. However often a key occurs, a block
sends it once, so no shard grows with the number of copies of a passage,
and a block's answer is no larger than its question.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeml.llm.common import pack, pack_sorted, unpack, unpack_sorted

ASKED = "shard int, block int, round int, keys binary, vals binary"
ANSWERED = "block int, shard int, round int, keys binary, vals binary"
LAST_ID = np.iinfo(np.int64).max
BLOCK_BYTES = 4_000_000


def block_cuts(sizes: DataFrame, block_bytes: int) -> list[int]:
    """sizes: doc_id, bytes. The last id of each block but the last, for blocks of about ``block_bytes`` in the order of ids.

    Tasks add up ranges of ids in slices of a quarter of a block, and only
    these sums reach the driver.
    """
    limit = max(1, block_bytes // 4)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = 0
        for batch in batches:
            ids, ends = batch.column(0).to_numpy(), begun + np.cumsum(batch.column(1).to_numpy())
            at = np.flatnonzero(np.r_[ends[1:] // limit != ends[:-1] // limit, True]) if len(ids) else np.zeros(0, int)
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(np.diff(ends[at], prepend=begun))], ["last", "bytes"])
            begun = int(ends[-1]) if len(ids) else begun

    known = sizes.select("doc_id", F.col("bytes").cast("bigint")).where("doc_id IS NOT NULL")
    found = known.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(sums, "last bigint, bytes bigint").toArrow()
    last, size = (found[c].to_numpy() for c in ("last", "bytes"))
    order = np.argsort(last, kind="stable")
    number = np.cumsum(size[order]) // block_bytes
    return np.unique(last[order][:-1][number[1:] != number[:-1]]).tolist()


def range_number(column: str, cuts: list[int]) -> Column:
    """An expression for the number of the range that a bigint falls into; ``cuts`` are the ranges' last values.

    NULL falls into the last one. The cut points are looked up in two steps,
    group and member, so the cost per row is the root of their number.
    """
    if not cuts:
        return F.lit(0)
    width = math.isqrt(len(cuts)) + 1
    groups = [cuts[i:i + width] for i in range(0, len(cuts), width)]
    lasts = "array(" + ",".join(f"{g[-1]}L" for g in groups[:-1]) + ")" if groups[:-1] else "cast(array() as array<bigint>)"
    members = "array(" + ",".join("array(" + ",".join(f"{c}L" for c in g) + ")" for g in groups) + ")"
    group = f"size(filter({lasts}, c -> c < `{column}`))"
    member = f"transform(array({group}), g -> g * {width} + size(filter({members}[g], c -> c < `{column}`)))[0]"
    return F.expr(f"if(`{column}` is null, {len(cuts)}, {member})")


def in_blocks(docs: DataFrame, block_bytes: int, *more: Column) -> tuple[DataFrame, int]:
    """doc_id, text, ``more`` and the block number; also the number of shards, a quarter of that of the blocks.

    Blocks hold about ``block_bytes`` of text. A task needs some 50 times
    that in memory. Each block sends a row to each shard, so on a corpus of
    many terabytes larger blocks, on executors to match, save small rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"), *more)
    cuts = block_cuts(docs.select("doc_id", F.octet_length("text").alias("bytes")), block_bytes)
    return docs.withColumn("block", range_number("doc_id", cuts).cast("int")), (len(cuts) + 1) // 4 + 1


def ordered(table: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """A block's documents by id, NULL last, and their ids with NULL as the largest number."""
    pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left behind
    ids = table["doc_id"].combine_chunks().fill_null(LAST_ID).to_numpy()
    order = np.argsort(ids, kind="stable")
    return ids[order], table.take(pa.array(order))


def questions(block: int, number: int, shards: int, keys: np.ndarray, vals: np.ndarray | None = None) -> list[dict]:
    """A block's ascending distinct keys, cut into one row for each shard."""
    limits = [np.uint64((i << 64) // shards) for i in range(1, shards)]
    at = [0, *np.searchsorted(keys, np.array(limits, np.uint64)).tolist(), len(keys)]
    return [{"shard": i, "block": block, "round": number, "keys": pack_sorted(keys[a:b]),
             "vals": None if vals is None else pack(vals[a:b])} for i, (a, b) in enumerate(zip(at, at[1:])) if b > a]


def rows(found: list[dict], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}
    return pa.Table.from_pylist(found, pa.schema([(n, kinds[t]) for n, t in map(str.split, schema.split(", "))]))


def answers(asked: DataFrame, compare: Callable[[np.ndarray, np.ndarray, np.ndarray | None], np.ndarray]) -> DataFrame:
    """Let each shard compare the keys of all blocks and answer each block.

    compare(keys, blocks, values) gets the shard's keys in ascending order,
    equal ones by block, and returns one number for each of them.
    """

    def answer(table: pa.Table) -> pa.Table:
        got = sorted(table.to_pylist(), key=lambda r: r["block"])
        keys = [unpack_sorted(r["keys"]) for r in got]
        sizes = [len(k) for k in keys]
        blocks = np.repeat(np.array([r["block"] for r in got], np.int32), sizes)
        keys = np.concatenate(keys)
        vals = None if got[0]["vals"] is None else np.concatenate([unpack(r["vals"], np.uint64) for r in got])
        order = np.argsort(keys, kind="stable")
        out = np.empty(len(keys), np.int32)
        out[order] = compare(keys[order], blocks[order], None if vals is None else vals[order])
        parts = np.split(out, np.cumsum(sizes)[:-1])
        return rows([{"block": r["block"], "shard": r["shard"], "round": r["round"], "keys": None, "vals": pack(p)}
                     for r, p in zip(got, parts)], ANSWERED)

    return asked.groupBy("shard").applyInArrow(answer, ANSWERED)


def answer_of(table: pa.Table, number: int = 1) -> np.ndarray:
    """What a block was told about its keys, in the order of the keys."""
    got = sorted((r for r in table.to_pylist() if r["round"] == number), key=lambda r: r["shard"])
    return np.concatenate([unpack(r["vals"], np.int32) for r in got]) if got else np.empty(0, np.int32)


def starts_of(sorted_keys: np.ndarray) -> np.ndarray:
    """For each ascending key the position of the first one equal to it."""
    new = np.r_[True, sorted_keys[1:] != sorted_keys[:-1]] if len(sorted_keys) else np.empty(0, bool)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) if len(new) else np.empty(0, np.int64)


def other_block(keys: np.ndarray, blocks: np.ndarray, _vals=None) -> np.ndarray:
    """For each key the smallest other block that holds it, or -1."""
    first = starts_of(keys)
    following = np.minimum(first + 1, len(keys) - 1)
    second = np.where(keys[following] == keys, blocks[following], -1)
    second[following == first] = -1
    return np.where(first == np.arange(len(keys)), second, blocks[first]).astype(np.int32)
