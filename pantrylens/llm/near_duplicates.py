"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Identical texts are deduplicated into one node. Each node is first compared with one leader of its
posting lists, which connects most of any group in a linear number of comparisons. Lists that still
span several components are then merged with a growing search budget until no candidate pairs
remain. Every edge is verified on the full shingle sets, and each group is a connected component.

Null texts and texts without words have no shingles and never match. Each row is evaluated on its
own text, even if its id is null or duplicated. Null ids sort last.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.batches import map_texts
from pantrylens.llm.cluster import MaterializedTable, store
from pantrylens.llm.columns import digest, or_empty
from pantrylens.llm.components import add_edges, empty_forest, with_root
from pantrylens.llm.minhash import SKETCH, SimilaritySettings
from pantrylens.llm.postings import (
    pair_with_leaders,
    merge_posting_lists,
    build_prefix_postings,
)

_FIRST_EFFORT = 8
_EFFORT_GROWTH = 16
_DIGEST_BYTES = 16


def group_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the row's group; ``kept`` is true if the row has that id.
    """
    groups = _groups(documents, similarity)
    doc_id = F.col("doc_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        doc_id
    )
    return (
        documents.select("doc_id", _text_digest(documents).alias("digest"))
        .join(groups.lookup, "digest")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            doc_id.eqNullSafe(component_id).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns."""
    groups = _groups(documents, similarity).rows
    needs_dedup = (F.col("n_shingles") > 0) & ((F.col("copies") > 1) | ~F.col("leads"))
    duplicate_texts = groups.filter(needs_dedup).select(
        "digest", "leads", "component_id"
    )
    duplicates = store(duplicate_texts, _DIGEST_BYTES)
    rows = documents.select(
        _text_digest(documents).alias("digest"), F.struct("*").alias("row")
    )
    passthrough_rows = rows.join(duplicates.lookup, "digest", "left_anti")
    canonical_rows = (
        rows.join(duplicates.lookup.filter("leads"), "digest")
        .filter(F.col("row.doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("digest")
        .agg(F.first("row").alias("row"))
    )
    return passthrough_rows.unionByName(canonical_rows).select("row.*")


def _text_digest(documents: DataFrame) -> Column:
    return digest(or_empty(documents["text"]))


def _groups(documents: DataFrame, similarity: SimilaritySettings) -> MaterializedTable:
    """Compute the ``component_id`` and number of ``copies`` of each distinct text.

    ``leads`` marks the canonical text of each group.
    """
    sketch = map_texts(documents, similarity.sketch, SKETCH)
    texts = store(
        documents.select(
            "doc_id", _text_digest(documents).alias("digest"), sketch.alias("sketch")
        )
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .select("digest", "doc_id", "copies", "sketch.*")
        .withColumn("node", F.monotonically_increasing_id())
    ).rows
    forest = _build_components(documents, texts, similarity)
    members = with_root(
        texts.select("node", "digest", "doc_id", "copies", "n_shingles"), forest
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    canonical = store(
        members.groupBy("root").agg(F.min(sort_key).alias("first")), 3 * _DIGEST_BYTES
    )
    groups = members.join(canonical.lookup, "root").select(
        "digest",
        "n_shingles",
        "copies",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.digest") == F.col("digest")).alias("leads"),
    )
    return store(groups, _DIGEST_BYTES)


def _build_components(
    documents: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> MaterializedTable:
    """Build a forest of the connected components in the similarity graph of ``texts``."""
    forest = empty_forest(documents.sparkSession)
    prefixes = build_prefix_postings(texts, similarity)
    if not prefixes.count:
        return forest
    postings = prefixes.rows
    node_texts = _fetch_node_texts(
        documents, texts.join(postings.select("node").distinct(), "node")
    )
    forest = add_edges(
        forest, _confirmed(pair_with_leaders(postings), node_texts, similarity)
    )
    budget = _FIRST_EFFORT
    while True:
        pairs, pending = merge_posting_lists(
            with_root(postings, forest), texts, similarity, budget
        )
        forest = add_edges(forest, _confirmed(pairs, node_texts, similarity))
        pending_lists = store(pending)
        if not pending_lists.count:
            return forest
        postings = store(postings.join(pending_lists.lookup, "list")).rows
        budget *= _EFFORT_GROWTH


def _fetch_node_texts(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize the ``text`` of each ``node`` in ``texts`` to avoid rescanning the corpus."""
    node_digests = store(texts.select("node", "digest"), _DIGEST_BYTES)
    text = or_empty(documents["text"])
    matched = documents.select(digest(text).alias("digest"), text.alias("text")).join(
        node_digests.lookup, "digest"
    )
    return store(matched.groupBy("node").agg(F.first("text").alias("text"))).rows


def _confirmed(
    pairs: DataFrame, wordings: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the candidate ``pairs`` whose full shingle sets meet the similarity threshold."""

    def is_similar(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        return similarity.links(texts_a, texts_b)

    candidates = store(pairs)
    endpoints = candidates.lookup.select(F.explode(F.array("a", "b")).alias("node"))
    candidate_texts = wordings.join(endpoints, "node", "left_semi").hint("merge")
    return (
        candidates.rows.join(candidate_texts.toDF("a", "text_a"), "a")
        .join(candidate_texts.toDF("b", "text_b"), "b")
        .filter(F.arrow_udf(is_similar, "boolean")("text_a", "text_b"))
        .select("a", "b")
    )
