"""Removes byte strings that occur more than once in a corpus, exact to the byte.

Every string of ``length`` bytes is a candidate, one for each byte of the
corpus. They are compared in three steps, from coarse to fine:

1. Neighbouring candidates form groups of up to STEP. Groups are aligned to
   an anchor inside the text (the k-gram with the smallest hash), so copies
   are grouped alike wherever they stand. All candidates of a group share a
   core; a core that occurs once clears the whole group.
2. The string from the group's first to its last byte is its hull. If all
   groups with one core have one hull, each of their candidates is repeated.
3. What remains are groups at the edges of repeated passages. Only their
   candidates are compared one by one.

Each step compares 64-bit hashes across blocks of documents (see blocks.py).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeml.functions import ident
from lakeml.llm import blocks as b
from lakeml.llm.common import mixed

STEP = 32
GRAM = 32
SLICE = 1 << 20
POSITION = np.uint64((1 << 26) - 1)
BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
ODD = np.uint64(0x9E3779B97F4A7C15)

ALONE, SAME_HULL, SEVERAL_HULLS, FIRST_BLOCK = 0, 1, 2, 4

CUT = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, length: bigint>>, kept binary"
CUT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                       ("spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), ("kept", pa.binary())])


class Scan(NamedTuple):
    """A block's candidates: their hashes by first byte, and the groups with their first and last candidate."""
    window: np.ndarray
    first: np.ndarray
    last: np.ndarray
    core: np.ndarray
    hull: np.ndarray


def doubled(h: np.ndarray, at: int) -> np.ndarray:
    """Hashes of strings twice as long, from those of their halves, ``at`` bytes apart."""
    return h[:len(h) - at] * ODD ** np.uint64(at) + h[at:]


def joined(h: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Hashes of strings of ``length`` bytes, between one and two units, from the units at their start and end."""
    return mixed(h[first] * ODD + h[first + length - 4 * GRAM])


def scan_part(data: np.ndarray, ends: np.ndarray, length: int) -> Scan:
    """data: whole documents one after another; ends: for each byte where its document ends."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return Scan(np.zeros(len(data), np.uint64), none, none, none.astype(np.uint64), none.astype(np.uint64))
    h = BYTES[data]
    for at in (1, 2, 4, 8, 16):
        h = doubled(h, at)
    h = mixed(h)
    low = (h & ~POSITION) | np.arange(len(h), dtype=np.uint64)
    grams, reach = length - GRAM + 1, 1
    while 2 * reach <= grams:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    count = len(data) - length + 1
    low = np.minimum(low[:count], low[grams - reach:grams - reach + count])
    for at in (GRAM, 2 * GRAM):
        h = doubled(h, at)
    start = np.arange(count)
    window = np.zeros(len(data), np.uint64)
    window[:count] = joined(h, start, length)
    valid = np.flatnonzero(start + length <= ends[:count])
    anchor = (low[valid] & POSITION).astype(np.int64)
    part = (anchor - valid) // STEP
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])]) if len(valid) else none
    last = valid[np.r_[new[1:], len(valid)] - 1] if len(valid) else none
    first, part = valid[new], part[new]
    inner = anchor[new] - STEP * part
    core = mixed(joined(h, inner, length - STEP + 1) + part.astype(np.uint64))
    outer = inner - STEP + 1
    whole = (outer >= 0) & (inner + length <= ends[first])
    whole[whole] &= ends[outer[whole]] == ends[first[whole]]
    hull = np.zeros(len(new), np.uint64)  # 0: the hull would leave the document
    hull[whole] = joined(h, outer[whole], length + STEP - 1) | np.uint64(1)
    return Scan(window, first, last, core, hull)


def scan(data: np.ndarray, offsets: np.ndarray, length: int) -> Scan:
    """Scan a block in slices, which keeps temporary arrays small: several whole documents, or a part of a long one.

    A part ends before the first group whose hull it does not hold; the next
    part begins with that group, and reads the bytes before it that its hull
    may take in.
    """
    parts, at = [], 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1)
        a, z = int(offsets[at]), int(offsets[end])
        begin = a
        while begin < z:
            left, until = max(a, begin - STEP), z if z - begin <= 2 * SLICE else begin + SLICE
            ends = np.repeat(offsets[at + 1:end + 1], np.diff(offsets[at:end + 1]))[left - a:until - a]
            part = scan_part(data[left:until], np.minimum(ends, until) - left, length)
            first, last = part.first + left, part.last + left
            mine, following = first >= begin, z
            if until < z:
                mine &= last + length + STEP <= until
                following = int(first[first >= begin][mine.sum()])
            parts.append(Scan(part.window[begin - left:following - left], first[mine], last[mine], part.core[mine], part.hull[mine]))
            begin = following
        at = end
    return Scan(*map(np.concatenate, zip(*parts))) if parts else scan_part(data, offsets[:0], length)


class Cores(NamedTuple):
    """A block's distinct cores: the first group of each, which core each group has, how many have it, and their hull (0: several)."""
    keys: np.ndarray
    first: np.ndarray
    of: np.ndarray
    count: np.ndarray
    hull: np.ndarray


def cores(found: Scan) -> Cores:
    order = np.argsort(found.core, kind="stable")
    keys, first, of, count = np.unique(found.core, return_index=True, return_inverse=True, return_counts=True)
    hulls, at = found.hull[order], np.r_[0, np.cumsum(count)[:-1]].astype(np.int64)
    if not len(keys):
        return Cores(keys, first, of, count, found.hull)
    low, high = np.minimum.reduceat(hulls, at), np.maximum.reduceat(hulls, at)
    return Cores(keys, first, of, count, np.where(low == high, low, np.uint64(0)))


def compare_cores(keys: np.ndarray, blocks: np.ndarray, hulls: np.ndarray) -> np.ndarray:
    """Whether other blocks have the core, and then with one hull or several; FIRST_BLOCK is added for the first of them."""
    first = b.starts_of(keys)
    heads = np.flatnonzero(first == np.arange(len(first)))
    low, high = np.minimum.reduceat(hulls, heads), np.maximum.reduceat(hulls, heads)
    count = np.diff(np.r_[heads, len(keys)])
    state = np.where(count == 1, ALONE, np.where((low == high) & (low > 0), SAME_HULL, SEVERAL_HULLS))
    return np.repeat(state, count) + np.where(first == np.arange(len(first)), FIRST_BLOCK, 0)


def open_windows(found: Scan, known: Cores, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per group whether all its candidates are repeated; the candidates that are still to be compared."""
    state = state % FIRST_BLOCK
    shared = (state != ALONE) | (known.count > 1)
    sure = shared & (state != SEVERAL_HULLS) & (known.hull > 0)
    left = (shared & ~sure)[known.of]
    sizes = (found.last - found.first + 1)[left]
    ahead = np.cumsum(sizes) - sizes
    return sure[known.of], np.repeat(found.first[left] - ahead, sizes) + np.arange(sizes.sum())


def flags_to_spans(found: Scan, sure: np.ndarray, single: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """For each byte whether a repeated candidate covers it."""
    change = np.zeros(offsets[-1] + 1, np.int32)
    np.add.at(change, np.r_[found.first[sure], single], 1)
    np.add.at(change, np.r_[found.last[sure], single] + length, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeats(docs: DataFrame, length: int = 200, block_bytes: int = b.BLOCK_BYTES, first_stays: bool = False,
                   whole_characters: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Cut from each text every byte covered by a ``length``-byte string that also starts anywhere else.

    Reads doc_id and text as UTF-8; a NULL text is empty. Strings don't cross
    documents, occurrences may overlap and may lie in one document, and rows
    with one doc_id are separate documents. ``length`` is 160 to 224.

    With ``first_stays`` a string stays where it occurs first, in the order
    of doc_id (NULL last) and position, so that the corpus loses no text.
    With ``whole_characters`` a character that a cut would split goes too.

    Returns per row doc_id, n_bytes, the removed spans (first byte, length),
    the bytes kept and, as a struct ``row``, the columns named in ``keep``.
    """
    if not 4 * GRAM + STEP <= length <= 8 * GRAM - STEP:
        raise ValueError("length must be from 160 to 224")
    row = F.struct(*map(ident, keep)).alias("row") if keep else F.lit(None).cast("int").alias("row")
    blocked, shards = b.in_blocks(docs, block_bytes, row)
    schema = f"{CUT}, row {blocked.schema['row'].dataType.simpleString()}"

    def scanned(table: pa.Table):
        ids, table = b.ordered(table)
        texts = table["text"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        found = scan(data, offsets, length)
        return ids, data, offsets, found, cores(found)

    def ask_cores(table: pa.Table) -> pa.Table:
        *_, known = scanned(table)
        return b.rows(b.questions(table["block"][0].as_py(), 1, shards, known.keys, known.hull), b.ASKED)

    def ask_windows(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return b.rows([], b.ASKED)
        *_, found, known = scanned(table)
        _, left = open_windows(found, known, b.answer_of(told, 1))
        return b.rows(b.questions(table["block"][0].as_py(), 2, shards, np.unique(found.window[left])), b.ASKED)

    def cut(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return pa.Table.from_pylist([], CUT_ARROW).append_column("row", table["row"])
        ids, data, offsets, found, known = scanned(table)
        state = b.answer_of(told, 1)
        sure, left = open_windows(found, known, state)
        _, first, of, count = np.unique(found.window[left], return_index=True, return_inverse=True, return_counts=True)
        elsewhere = b.answer_of(told, 2)
        repeated = ((elsewhere >= 0) | (count > 1))[of] if len(left) else np.zeros(0, bool)
        if first_stays:
            sure[known.first[state >= FIRST_BLOCK]] = False
            own = table["block"][0].as_py()
            repeated[first[(elsewhere < 0) | (elsewhere > own)]] = False
        gone = flags_to_spans(found, sure, left[repeated], offsets, length)
        if whole_characters and len(data):
            heads = np.flatnonzero((data & 0xC0) != 0x80)
            gone = np.repeat(np.logical_or.reduceat(gone, heads), np.diff(np.r_[heads, len(data)]))
        kept = np.r_[0, np.cumsum(~gone)][offsets]
        bounds = np.zeros(len(data) + 1, bool)
        bounds[offsets] = True
        edge = np.flatnonzero(gone & (bounds[:-1] | ~np.r_[False, gone[:-1]])) if len(data) else np.empty(0, int)
        end = np.flatnonzero(gone & (bounds[1:] | ~np.r_[gone[1:], False])) + 1 if len(data) else edge
        doc = np.searchsorted(offsets, edge, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(edge - offsets[doc], pa.int64()), pa.array(end - edge, pa.int64())], ["start", "length"])
        return pa.table([
            pa.array([None if i == b.LAST_ID else i for i in ids.tolist()], pa.int64()),
            pa.array(np.diff(offsets), pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(edge, offsets), pa.int32()), spans),
            pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(data[~gone].tobytes())]),
        ], schema=CUT_ARROW).append_column("row", b.ordered(table)[1]["row"])

    by_block = blocked.groupBy("block")
    told = b.answers(by_block.applyInArrow(ask_cores, b.ASKED), compare_cores)
    asked = by_block.cogroup(told.groupBy("block")).applyInArrow(ask_windows, b.ASKED)
    told = told.union(b.answers(asked, b.other_block))
    return by_block.cogroup(told.groupBy("block")).applyInArrow(cut, schema)
