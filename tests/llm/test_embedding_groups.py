import numpy as np
import pytest

from lakeml.llm.embedding_groups import embedding_groups, in_blocks


def expected(rows, least):
    ok = [i for i, (_, e, label) in enumerate(rows) if label is not None and e and all(x is not None and np.isfinite(x) for x in e) and any(e)]
    links = {i: [] for i in range(len(rows))}
    for i in ok:
        for j in ok:
            a, b = rows[i], rows[j]
            if i != j and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1], np.float64), np.array(b[1], np.float64)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[i].append(j)
    out = []
    for i, (vec, _, _) in enumerate(rows):
        reached, queue = {i}, [i]
        while queue:
            for j in links[queue.pop()]:
                if j not in reached:
                    reached.add(j)
                    queue.append(j)
        first = min(rows[j][0] for j in reached)
        out.append((vec, len(links[i]), first, vec == first))
    return sorted(out)


@pytest.mark.parametrize("leaf_rows, block_rows", [(20, 5000), (1000, 5000), (100, 30)])
def test_links_equal_those_of_all_pairs(spark, leaf_rows, block_rows):
    rng = np.random.default_rng(leaf_rows)
    centers = rng.standard_normal((40, 32))
    rows = []
    for i in range(500):
        v = centers[int(rng.integers(40)) if i % 3 else 0] + rng.standard_normal(32) * 0.1
        rows.append((1000 - i, v.astype(np.float32).tolist(), int(rng.integers(2))))
    rows += [(2000 + i, rows[3][1], rows[3][2]) for i in range(5)]
    rows += [(3000, None, 1), (3001, [0.0] * 32, 1), (3002, [float("nan")] * 32, 1), (3003, rows[0][1], None), (3004, [1.0, None], 1),
             (3005, [1.0, 2.0], 1), (3006, [2.0, 4.0], 1), (3007, [], 1)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<float>, label int, links int")
    got = sorted(tuple(r) for r in embedding_groups(df, leaf_rows=leaf_rows, block_rows=block_rows).collect())
    assert got == expected(rows, 0.98)


def test_no_task_gets_all_of_a_large_leaf(spark):
    placed = spark.range(3000).selectExpr("id", "'x' as label", "if(id % 3 = 0, array(1, 2), array(cast(3 + id % 50 as int))) as leaves")
    pairs = in_blocks(placed, block_rows=100)
    assert pairs.groupBy("label", "leaf", "low", "high").count().agg({"count": "max"}).first()[0] < 300
    within = pairs.where("low = high").groupBy("leaf").count().where("leaf < 3").collect()
    assert sorted(map(tuple, within)) == [(1, 1000), (2, 1000)]
    assert pairs.where("leaf = 1").select("low", "high").distinct().count() == 55  # of 10 blocks


def test_rows_without_an_id(spark):
    rows = [(None, [1.0, 0.0], 1), (5, [1.0, 0.01], 1), (None, [0.0, 1.0], 1), (None, [0.01, 1.0], 1), (2**60 + 1, [-1.0, 0.0], 1), (None, None, 1)]
    got = embedding_groups(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    want = [(None, 1, 5, False), (5, 1, 5, True), (None, 1, None, True), (None, 1, None, True), (2**60 + 1, 0, 2**60 + 1, True), (None, 0, None, True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_empty_table(spark):
    assert embedding_groups(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
