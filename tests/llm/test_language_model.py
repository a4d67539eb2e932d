import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeml.llm.language_model import counted, grouped, score_texts


def model_text(text):
    words = (text or "").encode().lower().split()
    return words, b" ".join(words) + b"\n"


class Ppm:
    """Prediction by partial matching as one reads it in a textbook, symbol by symbol."""

    def __init__(self, texts, order):
        self.order, self.seen = order, defaultdict(Counter)
        for t in texts:
            t = b"\n" * order + t
            for i in range(order, len(t)):
                for n in range(order + 1):
                    self.seen[t[i - n:i]][t[i]] += 1

    def probability(self, context, symbol):
        p, excluded = 1.0, set()
        for n in range(self.order, -1, -1):
            left = {s: c for s, c in self.seen.get(context[len(context) - n:], {}).items() if s not in excluded}
            if not left:
                continue
            total = sum(left.values()) + len(left)
            if symbol in left:
                return p * left[symbol] / total
            p *= len(left) / total
            excluded |= set(left)
        return p / (256 - len(excluded))

    def score(self, t):
        t = b"\n" * self.order + t
        return sum(math.log10(self.probability(t[i - self.order:i], t[i])) for i in range(self.order, len(t)))


@pytest.mark.parametrize("order", [2, 3, 5])
def test_scores_equal_a_plain_model(spark, order):
    rng = random.Random(order)
    vocabulary = ["the", "then", "Thé", "a", "b#", "anna", "banana", "nab"]
    docs = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 25)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "zzz\t unseen words"), (103, "the " * 500), (104, "the"), (105, "quiz \x01")]
    held = {i for i, _ in docs if i % 5 == 1 or i in (102, 105)}
    texts = {i: model_text(t) for i, t in docs}
    plain = Ppm([t for i, (_, t) in texts.items() if i not in held], order)
    counts = Counter(w for i, (ws, _) in texts.items() if i not in held for w in (*ws, b"\n"))
    total, distinct = sum(counts.values()), len(counts)
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int")
    got = {r["doc_id"]: r for r in score_texts(df, F.col("doc_id").isin(held), order, block_bytes=700).collect()}
    assert len(got) == len(docs)
    for i, (words, text) in texts.items():
        r, tokens = got[i], [*words, b"\n"]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i in held, len(tokens), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in tokens)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens))
        assert r["score"] == pytest.approx(plain.score(text), rel=1e-5, abs=1e-5)


def test_probabilities_add_up_to_one():
    model = Ppm([b"abracadabra\n", b"banana\n"], 3)
    for context in (b"abr", b"ana", b"xyz", b"\n\n\n"):
        assert sum(model.probability(context, s) for s in range(256)) == pytest.approx(1)


def test_no_training_texts_and_an_empty_table(spark):
    df = spark.createDataFrame([(1, "ab")], "doc_id bigint, text string")
    assert score_texts(df, F.lit(True)).first()["score"] == pytest.approx(3 * math.log10(1 / 256))
    assert score_texts(df.limit(0), F.lit(True)).count() == 0


def test_values_are_grouped_and_counted_like_unique():
    rng = np.random.default_rng(5)
    for size in (0, 1, 2, 5000):
        values = rng.integers(0, 1 + size // 3, size, dtype=np.uint64) << np.uint64(30)
        train = rng.random(size) < 0.7
        keys, of = np.unique(values, return_inverse=True)
        for got, want in zip((*grouped(values), *counted(values, train)), (keys, of, keys, np.bincount(of, train, len(keys)))):
            assert np.array_equal(got, want)


def test_values_with_one_hash_are_told_apart():
    inverse = pow(0x9E3779B97F4A7C15, -1, 2**64)  # these differ only in bits that carry the position
    values = np.array([(1 << 40 | i) * inverse % 2**64 for i in (0, 1, 0, 1, 2)], np.uint64)
    keys, of = grouped(values)
    assert np.array_equal(keys[of], values) and len(keys) == 3


def test_repeated_rows_are_scored_alike(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, "one two three"), (3, "four")]
    got = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") == 3, order=3).collect()
    assert sorted(r["doc_id"] for r in got) == [1, 1, 2, 3] and len({r["score"] for r in got if r["doc_id"] < 3}) == 1
    assert {r["train_tokens"] for r in got} == {12}
