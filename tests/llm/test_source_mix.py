from collections import Counter, defaultdict

import pytest

from lakeml.llm.source_mix import mix_sources, mixed_documents


def levels(sizes, weights, epochs):
    """Water-filling round by round."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    clamped = {}
    while True:
        left = sum(sizes.values()) - sum(clamped.values())
        total = sum(w for s, w in weight.items() if s not in clamped)
        want = {s: left * w / total for s, w in weight.items() if s not in clamped}
        over = {s: epochs * sizes[s] for s, t in want.items() if t > epochs * sizes[s]}
        if not over:
            return clamped | want
        clamped |= over


@pytest.fixture
def docs(spark):
    rows = [(i, " ".join(["w"] * (i % 23)), s, i) for i, s in enumerate(["b", "a", None, "é", "c", "b", "b", "b"] * 40)]
    rows += [(900, None, "a", 1), (901, "", "only", 2), (902, "one \t two\nthree", "z", 3)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, target int")


def test_each_source_meets_its_target(docs):
    got = mix_sources(docs).collect()
    size, taken, target = Counter(), Counter(), {}
    for r, s in [(r, {d["doc_id"]: d["source"] for d in docs.collect()}[r["doc_id"]]) for r in got]:
        size[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]  # whole documents only
    want = levels(size, (5, 2, 1), 3)
    assert len(got) == docs.count() and target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 22 / 2 + 1 for s in want)  # half of the longest document


def test_the_mix_holds_the_taken_words_and_the_columns(docs):
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(docs).collect()}
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    got = defaultdict(int)
    for r in mix.collect():
        got[r["doc_id"]] += len((r["text"] or "").split())
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in taken.items() if v}


def test_repeated_rows_long_texts_and_rows_without_an_id(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (2, "w " * 200_000, "long"), *[(None, f"one two {i}", "t") for i in range(50)]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and {r["size"] for r in got if r["doc_id"] == 2} == {200_000}
    assert len({r["copies"] for r in got if r["doc_id"] is None}) <= 2
    texts = [r["text"] for r in mixed_documents(docs.where("doc_id is not null")).collect()]
    assert set(texts) <= {r[1] for r in rows}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
