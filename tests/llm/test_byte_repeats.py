import random
from collections import Counter

import numpy as np
import pytest

from lakeml.llm import byte_repeats
from lakeml.llm.byte_repeats import remove_repeats


def expected(docs, length):
    texts = [(i, (t or "").encode()) for i, t in docs]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        runs = [len(r) for r in bytes(gone).split(b"\0") if r]
        out.append((i, len(t), runs, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


def found(df):
    return sorted((r["doc_id"], r["n_bytes"], [s["length"] for s in r["spans"]], bytes(r["kept"])) for r in df.collect())


@pytest.mark.parametrize("seed", range(4))
def test_removes_what_a_full_comparison_removes(spark, seed):
    rng = random.Random(seed)
    alphabet = ["ab", "abcdé ", "abcdefghijklmnop \n", "xyzö"][seed]
    passages = ["".join(rng.choice(alphabet) for _ in range(rng.randint(150, 420))) for _ in range(8)]
    docs = []
    for i in range(50):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(passages)
            a, z = rng.randint(0, 60), len(p) - rng.randint(0, 60)
            parts += [p[a:z], "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 90)))]
        docs.append((i * 3, "".join(parts)))
    docs += [(900, None), (901, ""), (902, "a" * 700), (903, "q" * 201), (904, "r" * 200), (905, "é" * 110)]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, block int, spans string")
    assert found(remove_repeats(df, 200, block_bytes=2000)) == expected(docs, 200)


def test_repeated_rows_are_copies_of_each_other(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(300))
    df = spark.createDataFrame([(1, text), (1, text)], "doc_id bigint, text string")
    assert found(remove_repeats(df)) == [(1, 300, [300], b"")] * 2


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_long_documents_are_scanned_in_parts(spark, monkeypatch):
    monkeypatch.setattr(byte_repeats, "SLICE", 900)
    rng = random.Random(9)
    passage = "".join(rng.choice("abcdé ") for _ in range(1200))
    filler = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    docs = [(1, filler(7000) + passage + filler(5000) + passage[100:900] + filler(333)), (2, passage), (3, "x" * 4000), (4, filler(9000))]
    for i, text in docs:  # in this process, where the smaller slices hold
        data, offsets = np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())])
        got, whole = byte_repeats.scan(data, offsets, 200), byte_repeats.scan_part(data, np.full(len(data), len(data)), 200)
        assert all(np.array_equal(a, b) for a, b in zip(got, whole))


def test_first_occurrence_can_stay(spark):
    rng = random.Random(12)
    texts = lambda n: "".join(rng.choice("abcdefg éö") for _ in range(n))
    passages = [texts(rng.randint(210, 500)) for _ in range(5)]
    docs = [(i, "".join(rng.choice([texts(rng.randint(0, 80)), rng.choice(passages)[rng.randint(0, 9):]]) for _ in range(6))) for i in range(40)]
    docs.append((None, passages[0]))
    seen, want = set(), {}
    for i, text in docs:
        data = text.encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 199):
            if data[k:k + 200] in seen:
                gone[k:k + 200] = b"\1" * 200
            seen.add(data[k:k + 200])
        ends, place = [], 0
        for c in text:  # characters with a removed byte go whole
            ends.append(c if not any(gone[place:place + len(c.encode())]) else "")
            place += len(c.encode())
        want[i] = "".join(ends)
    df = spark.createDataFrame([(*d, f"k{d[0]}") for d in docs], "doc_id bigint, text string, kept string")
    cut = remove_repeats(df, block_bytes=3000, first_stays=True, whole_characters=True, keep=["kept", "doc_id"])
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in cut.collect()} == want
    assert all(r["row"]["kept"] == f"k{r['doc_id']}" for r in cut.collect())
