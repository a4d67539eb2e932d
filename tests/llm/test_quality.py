import random
import re
from collections import Counter

from lakeml.llm.quality import beta_prior, judge

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORDS.search(line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(3)
    docs = [(1, None, "a"), (2, "", None), (3, "\x1c é \x85𝄞 \t#<b>", "a"), (4, "x " * 3000, "a"), (5, "\n\n x\n x\ny", "b")]
    for i in range(60):
        lines = [" ".join(rng.choice(["a", "b", "#c", "dé"]) for _ in range(rng.randint(0, 9))) for _ in range(4)]
        docs.append((10 + i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 9))), "c"))
    df = spark.createDataFrame([(*d, 1, True) for d in docs], "doc_id long, text string, source string, n_words int, kept boolean")
    got = {r["doc_id"]: r for r in judge(df).collect()}
    for i, text, _ in docs:
        r, want = got[i], measured(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
    assert len(got) == len(docs)


def test_a_bad_host_takes_its_documents_along_but_one_bad_document_does_not(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 10 == 0 else "short", "bad") for i in range(100)]
    rows += [(1000 + i, "short" if i % 50 == 0 else good, f"h{i % 10}") for i in range(500)]
    rows += [(2000, "short", "tiny"), (2001, good, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in judge(df).collect()}
    assert not any(got[i]["kept"] for i in range(100))
    assert all(got[i]["kept"] != got[i]["base_failed"] for i in got if i >= 1000)


def test_prior_matches_mean_and_variance():
    a, b = beta_prior(0.2, 0.01)
    assert abs(a / (a + b) - 0.2) < 1e-9 and abs(a * b / ((a + b) ** 2 * (a + b + 1)) - 0.01) < 1e-9


def test_empty_table(spark):
    assert judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
