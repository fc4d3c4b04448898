"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, is written as
Parquet and read again.  All stages but the last return documents with their
columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeweave.llm import decontaminate, exact_dedup, language_id, packing, simhash
from edgeweave.llm.rows import free_name, read_table
from edgeweave.session import scratch_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: null texts and texts without letters.

    Without labels to learn from, all other texts stay too."""
    network = language_id.train(language_id.training_rows(docs))
    if not network.languages:
        return docs.where(language_id.has_letters(docs["text"]))
    language = free_name(docs, "lang_pred")
    found = language_id.identify(docs, network, language, free_name(docs, "score"))
    return found.where(found[language] != language_id.UNKNOWN).select(*docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=3)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    return decontaminate.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", exact_copies),
    ("near-duplicate removal", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
