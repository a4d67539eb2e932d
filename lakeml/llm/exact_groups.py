"""Groups of equal texts, found with a cuckoo filter over the digests of live texts.

Each task first merges the copies among its own documents, so a text that a
third of all documents share leaves every task as few rows. What remains
meets in shards by digest. Both steps use the same index; the first keeps a
bounded number of digests alive and deletes the oldest beyond that.
"""

from __future__ import annotations

from array import array
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeml.llm.common import saved, shuffle_partitions

SLOTS = 4
MOVES = 200
#: One row a text: its digest, its best document (length, id, row) and the number of its documents.
GROUP = "digest binary, n_chars bigint, best_id bigint, best_row bigint, copies bigint"


class DigestIndex:
    """Live digests with a value each.

    A digest has two buckets of four slots. A slot holds a 16-bit tag of the
    digest; the digest itself and its value lie beside it. Lookups read the
    tags and confirm a hit by the whole digest. Where both buckets are full,
    entries move to their other bucket; after too many moves the table is
    doubled and filled again from the stored digests.
    """

    def __init__(self, buckets: int = 64):
        self.clear(buckets)

    def clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = array("H", bytes(2 * SLOTS * buckets))
        self.stored: list[tuple[bytes, list] | None] = [None] * (SLOTS * buckets)

    def other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x9E3779B1 >> 8 & self.mask)

    def place(self, digest: bytes) -> tuple[int, int]:
        """The first bucket and the tag, which is never 0: that marks a free slot."""
        return int.from_bytes(digest[2:10], "little") & self.mask, int.from_bytes(digest[:2], "little") or 1

    def slot(self, digest: bytes) -> int | None:
        bucket, tag = self.place(digest)
        for b in (bucket, self.other(bucket, tag)):
            at = SLOTS * b
            if tag in self.tags[at:at + SLOTS]:
                for i in range(at, at + SLOTS):
                    if self.tags[i] == tag and self.stored[i][0] == digest:
                        return i
        return None

    def get(self, digest: bytes) -> list | None:
        at = self.slot(digest)
        return None if at is None else self.stored[at][1]

    def insert(self, digest: bytes, value: list) -> None:
        """Add a digest that is not live yet."""
        entry = (digest, value)
        bucket, tag = self.place(digest)
        for move in range(MOVES):
            for b in (bucket, self.other(bucket, tag)):
                free = self.tags[SLOTS * b:SLOTS * b + SLOTS]
                if 0 in free:
                    at = SLOTS * b + free.index(0)
                    self.tags[at], self.stored[at] = tag, entry
                    return
            at = SLOTS * bucket + move % SLOTS
            self.tags[at], tag = tag, self.tags[at]
            self.stored[at], entry = entry, self.stored[at]
            bucket = self.other(bucket, tag)
        live = [e for e in self.stored if e] + [entry]
        self.clear(2 * (self.mask + 1))
        for e in live:
            self.insert(*e)

    def delete(self, digest: bytes) -> list | None:
        """Remove a digest and return its value, None if it isn't live."""
        at = self.slot(digest)
        if at is None:
            return None
        value = self.stored[at][1]
        self.tags[at], self.stored[at] = 0, None
        return value

    def items(self) -> Iterator[tuple[bytes, list]]:
        return (e for e in self.stored if e)


def rank(value: list) -> tuple:
    """The longest original text first, then the smallest id, NULL last, then the first row."""
    n_chars, best_id, best_row, _ = value
    return -n_chars, best_id is None, best_id or 0, best_row


def merge(limit: int | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that merges rows of equal digest; beyond ``limit`` live digests, the oldest are sent on."""
    schema = pa.schema([(n, pa.binary() if t == "binary" else pa.int64()) for n, t in map(str.split, GROUP.split(", "))])

    def batch_of(groups: list[tuple[bytes, list]]) -> pa.RecordBatch:
        columns = zip(*((digest, *value) for digest, value in groups)) if groups else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, ages = DigestIndex(), deque()
        for batch in batches:
            for digest, *value in zip(*(c.to_pylist() for c in batch.columns)):
                known = index.get(digest)
                if known is None:
                    index.insert(digest, value)
                    ages.append(digest)
                else:
                    copies = known[3] + value[3]
                    known[:] = min(known, value, key=rank)
                    known[3] = copies
            if limit and len(ages) > limit:
                oldest = [ages.popleft() for _ in range(len(ages) - limit // 2)]
                yield batch_of([(d, index.delete(d)) for d in oldest])
        groups = list(index.items())
        for at in range(0, len(groups), 50_000):
            yield batch_of(groups[at:at + 50_000])

    return merged


def exact_groups(docs: DataFrame, live: int = 100_000, shard_rows: int = 500_000) -> DataFrame:
    """Per document, the document that stays of those with an equal text.

    Texts are equal if they are the same without their white space; NULL
    counts as empty. Of equal texts the longest original stays, then the one
    with the smallest doc_id, NULL last; of rows that repeat both, one.
    Returns doc_id, keep_id, group_size, kept and ``digest`` (SHA-256 of the
    text without white space). Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = saved(docs.select(
        F.col("doc_id").cast("bigint"), F.length(text).cast("bigint").alias("n_chars"), F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(F.translate(text, " \t\n\x0b\x0c\r", "").cast("binary"), 256)).alias("digest")), "digests")
    shards = max(shuffle_partitions(docs.sparkSession), rows.count() // shard_rows + 1)
    single = rows.select("digest", "n_chars", F.col("doc_id").alias("best_id"), F.col("row").alias("best_row"),
                         F.lit(1).cast("bigint").alias("copies"))
    groups = single.mapInArrow(merge(live), GROUP).repartition(shards, "digest").mapInArrow(merge(), GROUP)
    return rows.join(groups.drop("n_chars"), "digest").select(
        "doc_id", F.col("best_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best_row")).alias("kept"), "digest")
