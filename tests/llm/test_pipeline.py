import random

from corpus_pipeline import STAGES, run


def corpus(spark, tmp_path):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8)))
    passage = " ".join(word() for _ in range(60))
    rows = []
    for i in range(60):
        text = " ".join(word() for _ in range(rng.randint(60, 300)))
        rows.append((i, text if i % 10 else f"{text} {passage}", "en", f"s{i % 4}", len(text)))
    rows += [(100 + i, rows[1][1], "en", "s1", 1) for i in range(5)] + [(200, "too short", "en", "s0", 9), (201, None, None, None, None)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(path)
    return passage


def test_each_stage_takes_effect(spark, tmp_path):
    passage = corpus(spark, tmp_path)
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for i, (name, stage) in enumerate(STAGES):
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        assert i == len(STAGES) - 1 or docs.columns == columns
        kept.append([r.asDict() for r in docs.collect()])
    ids = [{r["doc_id"] for r in rows} for rows in kept]
    assert ids[0] == {*range(60), *range(100, 105)} and ids[1] == set(range(60)) == ids[2]
    assert sum(passage in r["text"] for r in kept[1]) == 6 and [r["doc_id"] for r in kept[2] if passage in r["text"]] == [0]
    assert len(kept[3]) > len(ids[3]) and {r["doc_id"] for r in kept[4]} == ids[3]


def test_repeated_rows_and_rows_without_an_id_stay_once(spark, tmp_path):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(80))
    rows = [(i, text(), "en", "s", 1) for i in range(6)]
    rows += [rows[2], rows[2], (None, text(), "en", "s", 1), (None, text(), "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=key) == sorted({r[:2] for r in rows}, key=key)
    assert {r["text"] for r in STAGES[3][1](spark, docs, str(tmp_path)).collect()} == {r[1] for r in rows}


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for _, stage in STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.count() == 0


def test_genuine_replacement_characters_stay(spark, tmp_path):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdefghijé") for _ in range(rng.randint(2, 8))) for _ in range(n))
    shared = text(80)
    rows = [(i, f"{text(9)} \ufffd {text(50)} é{shared}é {text(50)} \ufffd {text(9)}", "en", "s", 1) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    got = [r["text"] for r in STAGES[2][1](spark, docs, str(tmp_path)).collect()]
    assert all(t.count("\ufffd") == 2 for t in got) and sum(shared in t for t in got) == 1


def test_run(spark, tmp_path):
    corpus(spark, tmp_path)
    assert run(spark, str(tmp_path)).agg({"length": "max"}).first()[0] <= 4096
