import random
import re

import pytest

from lakeml.llm.factor_dedup import parse_against_earlier

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, window):
    """Every window of every document compared with those of all smaller ids."""
    texts = [(i, WORDS.findall(t or "")) for i, t in docs]
    windows = {}
    for i, w in texts:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            windows[key] = min(windows.get(key, i), i)
    out = []
    for i, w in texts:
        gone = set()
        for k in range(len(w) - window + 1):
            if windows[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def found(df):
    return sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in df.collect())


@pytest.mark.parametrize("seed", range(3))
def test_removes_what_a_full_comparison_removes(spark, seed):
    rng = random.Random(seed)
    passages = [" ".join(rng.choice("abcdefg") for _ in range(rng.randint(3, 12))) for _ in range(12)]
    docs = [(i * 7, "\n".join(rng.choice(passages) for _ in range(rng.randint(0, 6)))) for i in range(60)]
    docs += [(5000, None), (5001, ""), (5002, "\x1c a b \t"), (5003, passages[0] * 200)]
    df = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in docs], "doc_id bigint, text string, block int, round int, keys string")
    assert found(parse_against_earlier(df, 5, block_bytes=300)) == expected(docs, 5)


def test_rows_with_one_id_do_not_remove_each_other(spark):
    text = " ".join("abcdefgh")
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id bigint, text string")
    assert found(parse_against_earlier(df, 5, block_bytes=300)) == [(1, 8, 0, text), (1, 8, 0, text), (2, 8, 8, "")]


def test_a_factor_runs_over_the_whole_copied_passage(spark):
    source, other = " ".join(f"w{i}" for i in range(40)), " ".join(f"v{i}" for i in range(9))
    df = spark.createDataFrame([(1, source), (2, f"{other} {source} {other}")], "doc_id bigint, text string")
    row = parse_against_earlier(df, 13).where("doc_id = 2").first()
    assert [(f["start"], f["words"]) for f in row["factors"]] == [(9, 40)]


def test_empty_table(spark):
    assert parse_against_earlier(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
