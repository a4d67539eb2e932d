import numpy as np
from pyspark.sql import functions as F

from lakeml.llm.blocks import block_cuts, in_blocks


def test_very_many_blocks_are_even(spark):
    sizes = spark.range(300_000).select(F.col("id").alias("doc_id"), F.lit(100).alias("bytes"))
    cuts = block_cuts(sizes, 300)
    rows = np.diff([-1, *cuts, 299_999])
    assert 95_000 < len(rows) < 105_000 and rows.max() <= 6


def test_blocks_hold_text_not_rows(spark):
    rows = [(i, "x" * (1000 if i < 20 else 10)) for i in range(1000)] + [(None, "n"), (5, None), (5, "y" * 3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    blocked, _ = in_blocks(docs, 5000)
    found = blocked.groupBy("block").agg(F.sum(F.length("text")).alias("size"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    got = sorted(found.collect(), key=lambda r: r["block"])
    assert len(got) >= 5 and max(r["size"] for r in got) <= 10_000
    assert all(a["high"] < b["low"] for a, b in zip(got, got[1:]))
