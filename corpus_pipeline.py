"""From raw documents to training sequences, in stages that each write a table.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.boilerplate import without_boilerplate
from bazaar.llm.contamination import benchmark_overlap, is_contaminated, text_key
from bazaar.llm.jobs import BYTE_BPE, BYTE_BPE_END, SEQUENCE_TOKENS
from bazaar.llm.languages import UNKNOWN, has_letters, language, learn_languages, least_score
from bazaar.llm.packing import training_sequences
from bazaar.llm.simhash import near_duplicates
from bazaar.llm.storage import delete, new_path, read_table, stored
from bazaar.llm.tokens import tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in which no language can be made out.

    Those are null texts, texts without letters and texts on which the model's
    score is too low.  Where no language could be learned, all texts with letters stay.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(has_letters("text"))
    found = language("text", model)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= least_score(docs, model)))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts the lines that a source repeats on many of its documents."""
    cleaned = without_boilerplate(docs, site_column="source")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near copies, the one with the smallest id.

    Ids may repeat or be null, so each row gets a key of its own; null ids come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.withColumn("row_key", key), "keyed-documents")
    first = near_duplicates(rows, id_column="row_key").where("id = component").select(F.col("id.row").alias("row"))
    return rows.join(first, rows["row_key.row"] == first["row"], "left_semi").drop("row_key")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which too much repeats benchmark items, whatever their ids."""
    overlap = benchmark_overlap(docs, read_table(spark, folder, "benchmark"))
    dropped = overlap.where(is_contaminated()).select(F.col("text_key").alias("dropped"))
    return docs.join(dropped, text_key(docs["text"]) == dropped["dropped"], "left_anti")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts the documents' tokens into training sequences."""
    return training_sequences(docs, tokenizer_path(BYTE_BPE), BYTE_BPE_END, SEQUENCE_TOKENS)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the packed sequences."""
    docs, before = read_table(spark, folder, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        path = new_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            delete(spark, before)
        before = path
    return docs
