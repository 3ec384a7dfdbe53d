"""Corpus jobs over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .boilerplate import without_boilerplate
from .contamination import benchmark_overlap, is_contaminated
from .exact_copies import exact_copies
from .languages import held_out, language, learn_languages
from .lexical_search import best_documents
from .licenses import find_licenses, license_templates
from .packing import sequence_digests
from .quality import quality_verdicts
from .simhash import near_duplicates
from .storage import new_path, read_table
from .token_counts import token_count
from .token_files import read_token_file, write_token_file
from .tokens import tokenizer_path

SEQUENCE_TOKENS = 1024
BYTE_BPE, BYTE_BPE_END = "byte_bpe_50k.json", 0
WORD_BPE, WORD_BPE_END = "word_bpe_49k.json", 2


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    docs = read_table(spark, folder, "documents")
    tokens = token_count("text", tokenizer_path(BYTE_BPE)).alias("n_tokens")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", n_bytes, tokens).withColumn(
        "over_limit", F.col("n_tokens") > SEQUENCE_TOKENS
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into training sequences of power-of-two lengths."""
    docs = read_table(spark, folder, "documents")
    return sequence_digests(docs, tokenizer_path(BYTE_BPE), BYTE_BPE_END, SEQUENCE_TOKENS)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file, read it back and report each document's ids."""
    path = new_path(spark, "token-file")
    docs = read_table(spark, folder, "documents")
    write_token_file(docs, path, tokenizer_path(WORD_BPE), WORD_BPE_END)
    return read_token_file(spark, path).select(
        F.col("id").alias("doc_id"),
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    labels = read_table(spark, folder, "labels")
    return quality_verdicts(read_table(spark, folder, "documents"), labels)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document and how sure the model is."""
    docs = read_table(spark, folder, "documents")
    found = language("text", learn_languages(docs)).alias("found")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and whether that is too much."""
    docs, items = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return benchmark_overlap(docs, items).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many of its pages."""
    docs = read_table(spark, folder, "documents")
    return without_boilerplate(docs).select("doc_id", "source", "text")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices and texts in every document."""
    found = find_licenses(read_table(spark, folder, "documents"), license_templates(spark))
    return found.withColumnRenamed("id", "doc_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays, and how many copies there are."""
    found = exact_copies(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, rare words counting most."""
    docs, items = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return best_documents(docs, items).select(
        F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score"
    )
