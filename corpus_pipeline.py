"""Prepares a text corpus for training: filter, deduplicate, mix and pack.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns the packed pieces. Stages
are written as Parquet and read again, so a failed one restarts from its
predecessor's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeml.llm.byte_repeats import remove_repeats
from lakeml.llm.common import saved
from lakeml.llm.packing import pack
from lakeml.llm.quality import judge
from lakeml.llm.simhash import distinct_documents
from lakeml.llm.source_mix import mixed_documents


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, or whose source does."""
    return judge(docs, host="source", keep=docs.columns).where("kept").select("row.*")


def near_distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest doc_id."""
    return distinct_documents(docs, shingle=4, bits=4)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep strings of 200 bytes only where they occur first; documents of which nothing is left go."""
    others = [c for c in docs.columns if c != "text"]
    cut = remove_repeats(docs, length=200, first_stays=True, whole_characters=True, keep=others)
    kept = cut.select("row.*", F.col("kept").cast("string").alias("text")).where("text <> ''")
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their weights.

    The key is made of id and text, so that the same documents give the same mix in any order.
    """
    rows = docs.withColumn("given_id", F.col("doc_id")).withColumn("doc_id", F.xxhash64("doc_id", "text"))
    mixed = mixed_documents(rows, weights=(5, 2, 1), epochs=3.0)
    return mixed.withColumn("doc_id", F.col("given_id")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in sequences of 4,096 tokens."""
    return pack(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", length=4096)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", near_distinct_documents),
    ("repeated passages", without_repeats),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
