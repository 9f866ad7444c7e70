"""Corpus jobs over stored tables: each takes (spark, data_dir) and returns one row per document, page or query hit."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm import licenses, mixing, near_copies, packing, passages, quality_rules, suffixes, token_counts, url_rules, vector_search
from leadloom.session import read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by host and path rules."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULES_SCHEMA)
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the base rules and the decision list learned from the labels."""
    judged = quality_rules.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix whose sources weigh 1, 2 and 3 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized, [1, 2, 3], size=F.col("size"))
    return mixed.groupBy("doc.doc_id").agg(
        F.max("size").alias("size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"), F.sum("taken").alias("taken"), F.min("slot").alias("first_slot")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document, with the vocabulary in the folder ``TOKENIZER_DIR``."""
    pieces = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), pieces)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    vectors = vector_search.integer_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 100 = 0"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 2048 words that never hold two copies of one text."""
    docs = read_table(spark, data_dir, "documents")
    text = F.col("text")
    return packing.pack_documents(docs.select("doc_id", "source", F.xxhash64(F.lower(text)).alias("cluster"), mixing.word_count(text).alias("size")))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier ones."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "row")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share four fifths or more of their word pairs, and keep the first of each group."""
    return near_copies.group_near_copies(read_table(spark, data_dir, "documents"), k=2)


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    return suffixes.without_repeated_strings(read_table(spark, data_dir, "documents"))


def license_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))
