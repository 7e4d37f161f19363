"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pantrylens.llm import norm_buckets
from pantrylens.llm.norm_buckets import Vectors, search_shard
from pantrylens.llm.search import quantize, top_inner_products
from tests.llm.corpus import collect_multiset, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    expected = Counter()
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        expected.update(
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        )
    return expected


def make_vectors(distribution: str, count: int) -> list[tuple[int, list[int]]]:
    rng = np.random.default_rng(7)
    noise = rng.normal(size=(count, 12))
    values = {
        "even": 100 * noise,
        "skewed": 30 * noise * rng.lognormal(0, 1.5, (count, 1)),
        "clustered": 300 * noise[rng.integers(0, 9, count)] + 4 * noise,
        "tied": np.where(rng.random((count, 1)) < 0.34, 2, noise),
        "opposed": np.abs(100 * noise)
        * np.where(np.arange(count) % 50, 1, -1)[:, None],
    }[distribution]
    return list(enumerate(values.astype(int).tolist()))


def search_in_task(rows, k):
    def to_vectors(batch):
        return Vectors.of(
            pa.table(list(zip(*batch, strict=True)), ["id", "vector"]), 12
        )

    queries = to_vectors(rows[::50])
    hits = search_shard(
        queries, np.full(len(queries.ids), -np.inf), to_vectors(rows), k
    )
    ranks = np.arange(len(hits.ids)) % k + 1
    return Counter(
        zip(queries.ids[hits.query], ranks, hits.ids, hits.scores, strict=True)
    )


@pytest.mark.parametrize("shape", ["even", "skewed", "clustered", "tied", "opposed"])
def test_pruned_shard_search_matches_brute_force(shape):
    rows = make_vectors(shape, 3000)
    assert search_in_task(rows, 5) == brute_force_top_k(rows[::50], rows, 5)


def test_coordinate_pruning_reduces_candidates_for_tight_clusters(monkeypatch):
    original = norm_buckets._TopKSearch._by_coordinates
    retained_fractions = []

    def spy(search, bucket, rows, cosines):
        candidates = original(search, bucket, rows, cosines)
        retained_fractions.append(len(candidates[0]) / (len(rows) * len(bucket.ids)))
        return candidates

    monkeypatch.setattr(norm_buckets._TopKSearch, "_by_coordinates", spy)
    search_in_task(make_vectors("clustered", 3000), 5)
    assert retained_fractions and np.mean(retained_fractions) < 0.5


@pytest.mark.parametrize("shape", ["skewed", "tied"])
def test_search_across_blocks_and_shards_matches_brute_force(frame, shape):
    rows = make_vectors(shape, 600)
    queries = frame(rows[::4], VECTOR_SCHEMA)
    candidates = with_clashing_columns(frame(rows, VECTOR_SCHEMA))
    result = top_inner_products(queries, candidates, 3, block_cells=12 * 60)
    assert collect_multiset(result) == brute_force_top_k(rows[::4], rows, 3)


def test_search_handles_ragged_null_duplicate_and_empty_inputs(frame):
    valid_rows = [
        (1, [3, 4]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [0, 0]),
        (5, [-1, -1, 9]),
        (6, [2**40]),
    ]
    df = frame([*valid_rows, (7, None), (8, [1, None]), (None, [9, 9])], VECTOR_SCHEMA)
    distinct_rows = valid_rows[:2] + valid_rows[3:]
    assert collect_multiset(top_inner_products(df, df, 9)) == brute_force_top_k(
        distinct_rows, valid_rows, 9
    )
    assert top_inner_products(df, df.limit(0), 5).count() == 0
    assert top_inner_products(df.limit(1), df.limit(1), 5).count() == 0


def test_scores_are_clamped_to_int64_range(frame):
    df = frame([(1, [2**40]), (2, [2**41]), (3, [-(2**40)])], VECTOR_SCHEMA)
    result = top_inner_products(df.filter("vec_id = 1"), df, 2)
    assert collect_multiset(result) == Counter(
        [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**63))]
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_input(frame):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = frame([(embedding,) for embedding in embeddings], "embedding array<float>")
    actual = [row[0] for row in df.select(quantize(F.col("embedding"))).collect()]
    assert actual == [[128, -1], [], None, None, None, None]
