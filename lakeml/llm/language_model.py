"""Scores texts by prediction by partial matching, with a model counted over a whole corpus.

The model predicts each byte from the bytes before it. It looks for the
longest context seen in training; a byte that never followed it there costs
an escape to the context one byte shorter, where bytes of the longer context
are excluded. A context's escape counts as often as it has distinct
followers (method C).

The context trie is spread over shards by the last two bytes of the context,
so a context and all longer ones lie together. A block of documents sends its
distinct strings of context and byte with their counts; the shards add up
all blocks' counts and answer with the cost of each string. Contexts of up
to two bytes are few; every block gets all of them and finishes there.

The same exchange counts words, for a plain word-frequency score to compare
with.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeml.llm import blocks as b
from lakeml.llm.common import mixed, pack, pack_sorted, unpack, unpack_sorted

END = b"\n"
#: Rounds of the exchange; answers under the negative number are the same for all blocks.
GRAMS, WORDS = 1, 2
SCORED = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
          "base_score double, score double")
SCORED_ARROW = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                          ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def costs(keys: np.ndarray, counts: np.ndarray, order: int, charged: int, lowest: int) -> tuple[np.ndarray, np.ndarray]:
    """log10 probabilities of strings from orders ``charged`` to ``lowest``, and which are still to be escaped.

    keys: ascending distinct strings of ``order`` context bytes, the nearest
    first, and the byte they predict; all strings of a context seen in
    training must be there. counts: how often training has them.
    """
    cost, pending = np.zeros(len(keys)), np.ones(len(keys), bool)
    longer = None  # of the next longer context: seen strings, the context of each key, distinct followers
    for n in range(order, lowest - 1, -1):
        context = keys >> np.uint64(8 * (order + 1 - n)) if n else np.zeros_like(keys)
        _, string, of = np.unique(context << np.uint64(8) | keys & np.uint64(255), return_index=True, return_inverse=True)
        seen = np.bincount(of, counts, len(string))
        group = np.cumsum(np.r_[False, context[1:] != context[:-1]]) if len(keys) else np.zeros(0, int)
        total = np.bincount(group[string], seen, len(keys))[group]
        kinds = np.bincount(group[string], seen > 0, len(keys))[group]
        followers = kinds
        if longer:
            shown, above, known = longer
            total = total - np.bincount(above[shown], seen[of[shown]], len(keys))[above]
            kinds = kinds - known
        if n <= charged:
            met = pending & (seen[of] > 0)
            escaped = pending & ~met & (kinds > 0)
            cost[met] += np.log10(seen[of[met]] / (total + kinds)[met])
            cost[escaped] += np.log10((kinds / np.maximum(total + kinds, 1))[escaped])
            pending &= ~met
        elif n == order:
            pending &= seen[of] == 0
        longer = string[seen > 0], group, followers
    return cost, pending


def strings(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The string of every byte of every text, one text after another, and where each text's strings begin."""
    data = np.frombuffer(b"".join(END * order + t for t in texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    keys = data.astype(np.uint64)
    for i in range(1, order + 1):
        keys[i:] |= data[:-i].astype(np.uint64) << np.uint64(8 * (order + 1 - i))
    body = np.ones(len(data), bool)
    heads = np.cumsum(sizes + order) - sizes - order
    for i in range(order):
        body[heads + i] = False
    return keys[body], np.cumsum(sizes) - sizes


def counted(values: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values (below 2**63) and how often each occurs in training, which is sorted along in the lowest bit."""
    marked = np.sort(values << np.uint64(1) | train)
    values = marked >> np.uint64(1)
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, int)
    before = np.r_[np.uint64(0), np.cumsum(marked & np.uint64(1))]
    return values[first], np.diff(before[np.r_[first, len(values)]])


def grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and which of them each value is.

    Values are sorted by a hash that carries their position, which is much
    faster than to sort positions by value. Should two values share a hash,
    they are sorted the plain way.
    """
    bits = np.uint64(max(1, len(values).bit_length()))
    marked = np.sort(values * np.uint64(0x9E3779B97F4A7C15) >> bits << bits | np.arange(len(values), dtype=np.uint64))
    first = np.r_[True, marked[1:] >> bits != marked[:-1] >> bits] if len(values) else np.zeros(0, bool)
    order = (marked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    by_hash = values[order]
    if (by_hash[1:] != by_hash[:-1])[~first[1:]].any():
        return np.unique(values, return_inverse=True)
    keys = by_hash[first]
    rank = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[rank] = np.arange(len(keys))
    of = np.empty(len(values), np.int64)
    of[order] = place[np.cumsum(first) - 1]
    return keys[rank], of


def score_texts(docs: DataFrame, held_out: Column, order: int = 6, block_bytes: int = b.BLOCK_BYTES) -> DataFrame:
    """The log10 probability of each text (doc_id, text) under a model of all texts that aren't held out.

    A text is its words (letters A-Z as a-z) joined by single spaces, and an
    end mark; a NULL or empty text is the end mark alone. Rows that repeat a
    doc_id or a text are texts of their own; an empty table gives no rows. ``held_out`` is a
    condition on the documents; NULL means no. ``order`` is the longest
    context in bytes, 2 to 6.

    Returns per row doc_id, held_out, n_tokens (words and end mark), n_known
    (tokens that training has), train_tokens, base_score (word frequencies
    with half a count added) and score.
    """
    if not 2 <= order <= 6:
        raise ValueError("order must be from 2 to 6")
    blocked, shards = b.in_blocks(docs, block_bytes, F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def read(table: pa.Table):
        """Per text its words and bytes; the distinct strings and words with their training counts."""
        _, table = b.ordered(table)
        words = [t.encode().lower().split() for t in table["text"].to_pylist()]
        train = ~table["held_out"].to_numpy()
        keys, starts = strings([b" ".join(w) + END for w in words], order)
        sizes = np.diff(np.r_[starts, len(keys)])
        tokens = [x for w in words for x in (*w, END)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens)) >> np.uint64(1)
        lengths = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
        return table, (keys, starts, np.repeat(train, sizes)), (hashes, np.cumsum(lengths) - lengths, np.repeat(train, lengths))

    def shard_of(keys: np.ndarray, number: int) -> np.ndarray:
        return (mixed(keys >> np.uint64(8 * (order - 1)) if number == GRAMS else keys) % np.uint64(shards)).astype(np.int64)

    def ask(table: pa.Table) -> pa.Table:
        _, grams, words = read(table)
        found = []
        for number, (values, _, train) in ((GRAMS, grams), (WORDS, words)):
            keys, counts = counted(values, train)
            owner = shard_of(keys, number)
            for i in range(shards):  # also without keys: every shard answers every block with its totals
                found.append({"shard": i, "block": table["block"][0].as_py(), "round": number,
                              "keys": pack_sorted(keys[owner == i]), "vals": pack(counts[owner == i])})
        return b.rows(found, b.ASKED)

    def answer(table: pa.Table) -> pa.Table:
        got, out = table.to_pylist(), []
        for number in (GRAMS, WORDS):
            asked = [(r["block"], unpack_sorted(r["keys"]), unpack(r["vals"], np.uint64)) for r in got if r["round"] == number]
            keys, of = grouped(np.concatenate([k for _, k, _ in asked]))
            counts = np.bincount(of, np.concatenate([c for *_, c in asked]), len(keys))
            if number == GRAMS:
                cost, pending = costs(keys, counts, order, order, 2)
                told = cost.astype(np.float32), pending
                low, of = np.unique(keys >> np.uint64(8 * (order - 1)) << np.uint64(8) | keys & np.uint64(255), return_inverse=True)
                common = pack_sorted(low), pack(np.bincount(of, counts, len(low)))
            else:
                told = counts, np.zeros(len(counts), bool)
                common = pack(np.array([counts.sum(), (counts > 0).sum()])), None
            for block, own, _ in asked:
                at = np.searchsorted(keys, own)
                for kind, (k, v) in ((number, (pack(told[1][at]), pack(told[0][at]))), (-number, common)):
                    out.append({"block": block, "shard": got[0]["shard"], "round": kind, "keys": k, "vals": v})
        return b.rows(out, b.ANSWERED)

    def score(table: pa.Table, told: pa.Table) -> pa.Table:
        if not len(table):
            return pa.Table.from_pylist([], SCORED_ARROW)
        table, grams, words = read(table)
        got = sorted(told.to_pylist(), key=lambda r: r["shard"])

        def answered(values: np.ndarray, number: int, kind) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            """The distinct values, the shards' answers to them, and which of them each value is."""
            keys, of = grouped(values)
            by_shard = np.argsort(shard_of(keys, number), kind="stable")
            found, state = np.empty(len(keys)), np.empty(len(keys), bool)
            found[by_shard] = np.concatenate([unpack(r["vals"], kind) for r in got if r["round"] == number])
            state[by_shard] = np.concatenate([unpack(r["keys"], bool) for r in got if r["round"] == number])
            return keys, found, state, of

        keys, cost, pending, of = answered(grams[0], GRAMS, np.float32)
        low = [(unpack_sorted(r["keys"]), unpack(r["vals"], np.float64)) for r in got if r["round"] == -GRAMS]
        low_keys, low_counts = (np.concatenate(x) for x in zip(*low))
        by_key = np.argsort(low_keys)
        low_keys, low_counts = low_keys[by_key], low_counts[by_key]
        low_cost, unseen = costs(low_keys, low_counts, 2, 1, 0)
        symbols = len(np.unique(low_keys[low_counts > 0] & np.uint64(255)))
        low_cost[unseen] -= np.log10(max(1, 256 - symbols))  # a byte that training lacks: any of those is as likely
        short = keys[pending] >> np.uint64(8 * (order - 1)) << np.uint64(8) | keys[pending] & np.uint64(255)
        cost[pending] += low_cost[np.searchsorted(low_keys, short)]

        _, counts, _, word = answered(words[0], WORDS, np.float64)
        total, distinct = np.sum([unpack(r["keys"], np.float64) for r in got if r["round"] == -WORDS], axis=0)
        base = np.log10((counts + 0.5) / (total + 0.5 * (distinct + 1)))
        ends = np.r_[words[1][1:], len(word)]
        return pa.table([
            table["doc_id"].combine_chunks(), table["held_out"].combine_chunks(), pa.array(ends - words[1], pa.int64()),
            pa.array(np.add.reduceat((counts > 0)[word].astype(np.int64), words[1])), pa.array(np.full(len(table), int(total))),
            pa.array(np.add.reduceat(base[word], words[1])), pa.array(np.add.reduceat(cost[of], grams[1])),
        ], schema=SCORED_ARROW)

    by_block = blocked.groupBy("block")
    told = by_block.applyInArrow(ask, b.ASKED).groupBy("shard").applyInArrow(answer, b.ANSWERED)
    return by_block.cogroup(told.groupBy("block")).applyInArrow(score, SCORED)
