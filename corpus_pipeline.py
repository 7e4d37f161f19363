"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pantrylens.llm.cluster import store
from pantrylens.llm.decontamination import drop_contaminated
from pantrylens.llm.language import filter_by_language
from pantrylens.llm.near_duplicates import drop_near_duplicates
from pantrylens.llm.queries import (
    train_corpus_language_model,
    pack_documents,
    read_table,
)
from pantrylens.llm.secrets import redact_secrets


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or no confident match to a labelled language."""
    return filter_by_language(docs, train_corpus_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).rows
    return docs
