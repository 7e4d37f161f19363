"""Tests for prefiltering rows before a join with an intermediate table too large to broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from pantrylens.llm.cluster import BROADCAST_LIMIT, store
from pantrylens.llm.columns import row_key
from tests.llm.corpus import DOCUMENT_SCHEMA, collect_multiset


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, configure):
    configure({BROADCAST_LIMIT: 8_000})
    table = store(spark.range(0, 20_000, 20))
    int_keys_df = spark.range(20_000).select(F.col("id").cast("int"))
    candidate_ids = {row.id for row in table.screen(int_keys_df, "id").collect()}
    assert candidate_ids >= set(range(0, 20_000, 20))
    assert len(candidate_ids) < 1_500


def test_saturated_prefilter_has_no_false_negatives(spark, configure):
    configure({BROADCAST_LIMIT: 0})
    assert store(spark.range(5_000)).screen(spark.range(5_000), "id").count() == 5_000


def test_prefilter_keeps_null_ids_and_duplicate_rows(frame, configure):
    configure({BROADCAST_LIMIT: 0})
    documents_df = frame([(None, "a"), (1, "b"), (1, "b"), (2, None)], DOCUMENT_SCHEMA)
    keyed_df = documents_df.withColumn("key", row_key(documents_df))
    filtered_df = store(keyed_df.select("key")).screen(keyed_df, "key")
    assert collect_multiset(filtered_df, "doc_id", "text") == collect_multiset(
        documents_df, "doc_id", "text"
    )
