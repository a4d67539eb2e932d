import hashlib
import random
import re

import pytest

from lakeml.llm.exact_groups import DigestIndex, exact_groups


def digest_of(i):
    return hashlib.sha256(str(i).encode()).digest()


def test_index_holds_what_a_dictionary_holds():
    rng, index, live = random.Random(3), DigestIndex(2), {}
    for _ in range(30_000):
        key = digest_of(rng.randrange(4000))
        if key in live and rng.random() < 0.5:
            assert index.delete(key) == live.pop(key)
        elif key not in live:
            live[key] = [rng.random()]
            index.insert(key, live[key])
        assert index.get(key) == live.get(key)
    assert dict(index.items()) == live and index.mask > 2 and index.delete(b"x" * 32) is None


def test_digests_with_equal_tag_and_bucket_are_told_apart():
    index, keys = DigestIndex(4), [b"same-start" + bytes([i] * 22) for i in range(8)]
    for key in keys[:-1]:
        index.insert(key, [key])
    assert [index.get(key) for key in keys] == [[key] for key in keys[:-1]] + [None]


def expected(rows):
    groups = {}
    for i, (doc_id, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0, i))
    out = []
    for i, (doc_id, text) in enumerate(rows):
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        best = min(groups[plain])
        out.append((doc_id, rows[best[3]][0], len(groups[plain]), hashlib.sha256(plain.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("live", [100_000, 10])
def test_groups_equal_those_of_a_plain_comparison(spark, live):
    rng = random.Random(8)
    rows = [(i, "".join(rng.choice("ab \t\n é😀") for _ in range(rng.randint(0, 6)))) for i in range(1500)]
    rows += [(2000, None), (2001, " \r\x0b\x0c"), (2002, "x" * 3_000_000), (2003, " " + "x" * 3_000_000)]
    rows += [(3000 + i, "the same text") for i in range(700)] + [(7, "a twin"), (7, "a twin"), (None, "a twin"), (None, "alone")]
    rng.shuffle(rows)
    df = spark.createDataFrame([(a, b, 0, "y") for a, b in rows], "doc_id bigint, text string, digest int, copies string").repartition(5)
    got = exact_groups(df, live=live, shard_rows=300).collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["digest"].hex()) for r in got), key=repr) == expected(rows)
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len({r["digest"] for r in got}) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
