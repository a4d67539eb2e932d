"""Packs tokenised documents into fixed-length sequences by exact-complement hashing.

Only the number of pieces of each length decides how they fit together, and
there are no more lengths than a sequence has tokens. So the plan is made
from that histogram: for the longest pieces first, single lengths, pairs and
triples whose sum fills the gap exactly are looked up and used as often as
there are pieces; what finds no complement is placed by best fit. Spark
then numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeml.llm.common import saved, shuffle_partitions, slices, small_batches

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: Encoded words that a worker keeps, some 90 MB. Frequent words are among the first; later ones are forgotten after their batch.
KNOWN_WORDS = 500_000
PLACED = PIECES + ", sequence_id bigint, offset bigint"


@cache
def loaded(path: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """The tokenizer and the words encoded so far; a Python worker keeps both for its later tasks."""
    return Tokenizer.from_file(path), {}


def stays_letter(char: str) -> bool:
    """Whether the tokenizer sees a single letter; some, like a capital dotted I, become a letter and a mark, which joins what follows."""
    return char.isalpha() and len(unicodedata.normalize("NFC", char).lower()) == 1


def token_ids(texts: pa.Array, tokenizer: Tokenizer, known: dict[str, bytes]) -> Iterator[np.ndarray]:
    """Each text's token ids. The tokenizer drops white space, so each new word is encoded once and kept in ``known``."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    full = len(known) >= KNOWN_WORDS
    # A comma or full stop after a letter is a token of its own, so such words share their stem's ids.
    stems = {w: w[:-1] for w in words if w[-1:] in (",", ".") and stays_letter(w[-2:-1])}
    new = list({s for w in (*words, ",", ".") if (s := stems.get(w, w)) not in known})
    for at in range(0, len(new), 10000):
        part = new[at:at + 10000]
        known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)))
    ids = [known[stems[w]] + known[w[-1]] if w in stems else known[w] for w in words]
    if full:
        for w in new:
            del known[w]
    at, offsets = coded.indices.to_numpy().tolist(), (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
    for a, b in zip(offsets, offsets[1:]):
        yield np.frombuffer(b"".join([ids[i] for i in at[a:b]]), "<u4")


def pieces(docs: DataFrame, tokenizer: str, length: int, end: int) -> DataFrame:
    """Cut each document's ids, closed by the ``end`` id, into pieces of ``length``; the last may be shorter."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model, known = loaded(tokenizer)
        for batch in (s for b in batches for s in slices(b, "text", 2_000_000)):
            pa.default_memory_pool().release_unused()  # also what earlier tasks of this worker left behind
            found = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), token_ids(batch.column("text"), model, known)):
                ids = np.append(ids, np.uint32(end)).astype("<u4")
                for i, at in enumerate(range(0, len(ids), length)):
                    part = ids[at:at + length]
                    found.append((doc, i, at, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def complement(left: np.ndarray, gap: int, most: int) -> tuple[int, ...] | None:
    """Up to ``most`` (3 at most) available lengths that add up to ``gap``, longest first; ``left`` counts by length."""
    if left[gap] and most:
        return (gap,)
    if most < 2:
        return None

    def pair(total: int, top: int) -> tuple[int, int] | None:
        long = np.arange(min(top, total - 1), (total - 1) // 2, -1)
        fits = long[(left[long] > 0) & (left[total - long] > (long * 2 == total))]
        return (int(fits[0]), total - int(fits[0])) if len(fits) else None

    if found := pair(gap, gap):
        return found
    for first in np.flatnonzero(left[:gap - 1])[::-1].tolist():
        if 3 * first < gap or most < 3:
            break
        left[first] -= 1
        found = pair(gap - first, first)
        left[first] += 1
        if found:
            return (first, *found)
    return None


def plan(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences with pieces: (the lengths in a sequence, how many such sequences).

    Long complements use up short pieces that few documents can do without,
    so the plan is also made with shorter ones, and the best is taken.
    """
    return min((filled(counts, length, most) for most in (3, 2, 1, 0)), key=lambda made: sum(n for _, n in made))


def filled(counts: dict[int, int], length: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    left = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        left[size] = n
    full, open_by_gap = Counter(), defaultdict(Counter)
    full[(length,)], left[length] = int(left[length]), 0
    for size in range(length - 1, 0, -1):
        while left[size]:
            left[size] -= 1
            others = complement(left, length - size, most)
            left[size] += 1
            if not others:
                break
            made = (size, *others)
            times = min(int(left[s]) // n for s, n in Counter(made).items())
            full[made] += times
            for s in made:
                left[s] -= times
        while left[size]:  # best fit: the smallest gap that holds it, else a new sequence
            gap = min((g for g, found in open_by_gap.items() if g >= size and found), default=None)
            if gap is None:
                times = min(length // size, int(left[size]))  # as many of them as one sequence holds
                open_by_gap[length - size * times][(size,) * times] += int(left[size]) // times
                left[size] %= times
                continue
            made, n = next(iter(open_by_gap[gap].items()))
            times = min(n, int(left[size]))
            open_by_gap[gap][made] -= times
            open_by_gap[gap] += Counter()
            open_by_gap[gap - size][(*made, size)] += times
            left[size] -= times
    return [(made, n) for found in (full, *open_by_gap.values()) for made, n in found.items() if n]


def slots(made: list[tuple[tuple[int, ...], int]], length: int) -> tuple[np.ndarray, ...]:
    """Per length and first rank of its pieces: the key of both, the first sequence and the offset there."""
    used, found, sequence = Counter(), [], 0
    for lengths, times in made:
        offset = 0
        for size in lengths:
            found.append((size << 48 | used[size], sequence, offset, used[size]))
            used[size] += times
            offset += size
        sequence += times
    return tuple(np.array(c, np.int64) for c in zip(*sorted(found))) if found else (np.empty(0, np.int64),) * 4


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 1) -> DataFrame:
    """Place every document (doc_id, text) in sequences of at most ``length`` tokens.

    Returns per piece doc_id, piece, start and length in its document, the
    CRC-32 of its ids, sequence_id and offset. A NULL or empty text is just
    the ``end`` id. Rows with the same doc_id are packed one by one.
    """
    with small_batches(docs.sparkSession):
        cut = saved(pieces(docs, tokenizer, length, end), "pieces")
    groups = shuffle_partitions(docs.sparkSession)
    cut = cut.withColumn("part", F.expr(f"pmod(xxhash64(doc_id, piece), {groups})"))
    counts = cut.groupBy("length", "part").count()
    made = plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, length)
    keys, sequences, offsets, ranks = slots(made, length)

    # A piece's rank among those of its length: the earlier parts' counts and its number within its part.
    ahead = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("ahead", F.coalesce(F.sum("count").over(ahead), F.lit(0))).drop("count")
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = cut.withColumn("own", F.row_number().over(own) - 1).join(counts, ["length", "part"])
    ranked = ranked.select(*[c.split()[0] for c in PIECES.split(", ")], (F.col("ahead") + F.col("own")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                [c.split()[0] for c in PLACED.split(", ")])

    return ranked.mapInArrow(place, PLACED)
