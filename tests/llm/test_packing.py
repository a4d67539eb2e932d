import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeml.llm.common import small_batches
from lakeml.llm.packing import pack, plan, token_ids


def first_fit_decreasing(lengths, size):
    room = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, left in enumerate(room) if left >= n), None)
        if at is None:
            room.append(size - n)
        else:
            room[at] -= n
    return len(room)


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_every_piece_once_and_fills_sequences(seed):
    rng = random.Random(seed)
    counts = Counter(min(256, int(rng.expovariate(1 / 60)) + 1) for _ in range(4000))
    made = plan(counts, 256)
    used = Counter()
    for lengths, n in made:
        assert sum(lengths) <= 256
        for size in lengths:
            used[size] += n
    assert used == counts
    total = sum(k * n for k, n in counts.items())
    assert sum(n for _, n in made) <= min(-(-total // 256) + 1, first_fit_decreasing(counts.elements(), 256))


def test_plan_of_few_or_no_pieces():
    assert plan({}, 100) == []
    assert sorted(plan({100: 2, 60: 2, 40: 1}, 100)) == [((60,), 1), ((60, 40), 1), ((100,), 2)]


def test_pieces_tile_their_documents_and_sequences(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rng = random.Random(1)
    texts = [None, "", " ", "It's <|endoftext|> 42 naïve cafés!", "Same text", "Same text"]
    texts += [" ".join(rng.choice(["Alpha", "béta,", "x9", "don't"]) for _ in range(rng.randint(1, 90))) for _ in range(80)]
    docs = [(i if i != 5 else 4, t, 0) for i, t in enumerate(texts)]
    got = pack(spark.createDataFrame(docs, "doc_id long, text string, length int"), path, length=64, end=1).collect()
    model, want = Tokenizer.from_file(path), Counter()
    for i, t, _ in docs:
        ids = model.encode(t or "", add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), 64):
            want[i, k // 64, k, len(ids[k:k + 64]), zlib.crc32(np.array(ids[k:k + 64], "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= first_fit_decreasing([r["length"] for r in got], 64)


def test_every_letter_before_a_mark_gets_the_tokenizers_ids():
    model = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    words = ["TARİHİ.", "TARİHİ,"] + [f"ab{c}{mark}" for c in map(chr, range(0x10000)) if c.isalpha() for mark in ",."]
    got = [ids.tolist() for ids in token_ids(pa.array(words), model, {})]
    assert got == [e.ids for e in model.encode_batch(words, add_special_tokens=False)]


def test_empty_table(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    assert pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_workers_get_few_rows_at_once(spark):
    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"n": [b.num_rows]})

    given = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with small_batches(spark, 100):
        assert {r.n for r in spark.range(0, 250, 1, 1).mapInArrow(sizes, "n bigint").collect()} == {100, 50}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == given
