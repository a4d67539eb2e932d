import random

import pytest
from pyspark.sql import functions as F

from lakeml.llm.spelling import letter_runs, near_pairs, one_edit, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def some_words(rng, count, letters, longest):
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(2, longest))) for _ in range(count)})


def test_tile_finds_exactly_the_words_one_edit_apart():
    rng = random.Random(1)
    a, b = some_words(rng, 150, "abé", 7), some_words(rng, 150, "ab😀", 7) + ["x" * 100, "x" * 50 + "y" + "x" * 49, "x" * 99]
    found = {(a[i], b[j]) for i, j in zip(*one_edit(a, b))}
    assert found == {(x, y) for x in a for y in b if one_apart(x, y)}
    assert {(b[i], b[j]) for i, j in zip(*one_edit(b, b))} == {(x, y) for x in b for y in b if one_apart(x, y)}


@pytest.mark.parametrize("block", [2048, 3])
def test_pairs_equal_those_of_all_pairs(spark, block):
    words = some_words(random.Random(2), 400, "abc", 8)
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")
    got = [(r["word"], r["near"], r["near_n"]) for r in near_pairs(df, block).collect()]
    assert sorted(got) == sorted((a, b, j) for a in words for j, b in enumerate(words) if one_apart(a, b))


def test_variants_equal_a_plain_search(spark):
    rng = random.Random(4)
    counts = {w: 5 ** rng.randint(0, 4) + rng.randint(0, 1) for w in some_words(rng, 300, "abc", 6)}
    counts |= {"a" * 20_000: 60, "a" * 20_001: 7, "abab": 5, "ababa": 25, "ababaa": 625, "é": 9}
    rows = spark.createDataFrame([*counts.items(), (None, 3)], "word string, times int").selectExpr("word", "explode(sequence(1, times)) AS n")
    words = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 5}
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: x for w, x in best.items() if words[x] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    got = {tuple(r) for r in spelling_variants(rows, least_length=4, least_count=5, ratio=5).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert any(w in form and form[w] in form for w in words)


def test_letter_runs_and_empty_tables(spark):
    rows = [("Über-ÄPFEL, don't 4x😀y ŁódZ",), (None,), ("",)]
    got = spark.createDataFrame(rows, "t string").select(letter_runs(F.col("t"))).collect()
    assert [r[0] or [] for r in got] == [["Über", "Äpfel", "don", "t", "x", "y", "ódz"], [], []]
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
