"""The corpus operators over the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeml.llm.byte_repeats import remove_repeats
from lakeml.llm.embedding_groups import embedding_groups
from lakeml.llm.exact_groups import exact_groups
from lakeml.llm.factor_dedup import parse_against_earlier
from lakeml.llm.language_model import score_texts
from lakeml.llm.licenses import find_licenses
from lakeml.llm.main_text import extract_main_text
from lakeml.llm.packing import pack
from lakeml.llm.quality import judge
from lakeml.llm.simhash import simhash_groups
from lakeml.llm.source_mix import mix_sources


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what stays after passages of 13 or more words known from earlier documents are removed."""
    parsed = parse_against_earlier(documents(spark, data_dir), window=13)
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its 4-word SimHash fingerprint and the group of documents within 4 bits of each other."""
    return simhash_groups(documents(spark, data_dir), shingle=4, bits=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn, repeated 3 times at most."""
    return mix_sources(documents(spark, data_dir), weights=(5, 2, 1), epochs=3.0)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its quality measures, whether it fails a rule itself, and whether it is kept."""
    return judge(documents(spark, data_dir), host="source").drop("host")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4,096 tokens."""
    return pack(documents(spark, data_dir), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", length=4096)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what stays after every byte of strings of 200 bytes that occur more than once is removed."""
    cut = remove_repeats(documents(spark, data_dir), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document; a fifth of the documents, chosen by id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(documents(spark, data_dir), held_out, order=6)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector how many others of its label have a cosine of 0.98 or more with it, and its group over such links."""
    return embedding_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"), least=0.98)


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without what its site puts around it."""
    pages = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in the documents, with the words in which it departs from the usual wording."""
    return find_licenses(documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the one that stays of all documents with the same text but for white space."""
    groups = exact_groups(documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
