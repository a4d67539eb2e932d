import random

import numpy as np
import xxhash

from lakeml.llm.components import components
from lakeml.llm.simhash import fingerprint, simhash_groups


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprint_is_the_majority_of_each_bit():
    text = "One  two\tthree\nfour five ONE"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(3)]
    assert fingerprint(text, 4) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) >= 2)
    assert fingerprint("one two", 4) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghijklmnop") * 3 for _ in range(400)] for _ in range(4)]
    docs = [(1000, None), (1001, ""), (1002, "x"), (1003, "x")]
    for i in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(400)] = rng.choice("qrstuv")
        docs.append((i, " ".join(words)))
    rng.shuffle(docs)
    prints = {i: fingerprint(t, 4) for i, t in docs}
    want = smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    df = spark.createDataFrame([(i, t, 0, "y") for i, t in docs], "doc_id bigint, text string, print int, component_id string")
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash_groups(df).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(want) / 2


def test_rows_without_an_id(spark):
    rows = [(None, "alone here"), (None, "one two three"), (7, "one two three"), (3, "One two three"), (None, "four five"), (None, "four five")]
    got = simhash_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in got) == [(0, 0), (0, 0), (0, 0), (0, 3), (3, 3), (7, 3)]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in np.random.default_rng(1).permutation(200).tolist()]
    star = [(500, i) for i in range(501, 700)] + [(500, 500)]
    df = spark.createDataFrame(chain + star, "a bigint, b bigint").repartition(7)
    got = {r["vertex"]: r["component"] for r in components(df).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {i: 500 for i in range(501, 700)}


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
