"""Exact top-k inner product search of a query block against a vector shard, within one task.

The shard is bucketed by norm, in descending order. A query's current k-th best score sets the
minimum cosine similarity required in the next bucket. Above 1 the bucket is skipped; a high
threshold allows pruning on the query's largest coordinates; a low one only allows pruning by norm.
Remaining candidates are verified in integer arithmetic (Teflioudi, Gemulla and Mykytiuk, 2015).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pantrylens.llm import batches

_BUCKET_VECTORS = 512
_QUERY_BATCH_SIZE = 1024
_MAX_BATCH_CELLS = 2**21
# At or above this local cosine threshold, coordinate pruning outperforms a norm-based scan.
_COORDINATE_COSINE = 0.9
_FOCUS_COORDINATES = 6
# Relative tolerance that widens every floating-point bound, well beyond its rounding error.
_TOLERANCE = 1e-9
_LONG = np.iinfo(np.int64)


class Vectors(NamedTuple):
    """Integer vectors, zero-padded to a common width, with their ids and Euclidean norms."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> Vectors:
        """Build vectors from the ``id`` and ``vector`` columns of an Arrow table."""
        lists = rows["vector"].combine_chunks()
        values = np.zeros((len(rows), width), np.int64)
        values[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
            lists.flatten()
        )
        return cls(
            rows["id"].to_numpy(), values, np.linalg.norm(values.astype(float), axis=1)
        )

    def take(self, rows: np.ndarray | slice) -> Vectors:
        """Return the vectors selected by ``rows``."""
        return Vectors(*(field[rows] for field in self))

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length. Zero vectors are unchanged."""
        return self.values / np.maximum(self.lengths, 1)[:, None]


class Hits(NamedTuple):
    """Search results as parallel arrays of query row indices, vector ids and scores."""

    query: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def search_shard(
    queries: Vectors, min_scores: np.ndarray, shard: Vectors, k: int
) -> Hits:
    """Return each query's top ``k`` hits, excluding self-matches and scores below its minimum."""
    shard = shard.take(np.lexsort((shard.ids, -shard.lengths)))
    results = []
    for start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        hits = _TopKSearch(queries.take(batch), min_scores[batch], k).run(shard)
        results.append(hits._replace(query=hits.query + start))
    return Hits(*map(np.concatenate, zip(*results, strict=True)))


class _TopKSearch:
    """Running top-k results for a query batch, with the score and id a new hit must beat."""

    def __init__(self, queries: Vectors, min_scores: np.ndarray, k: int) -> None:
        self._queries, self._k = queries, k
        self._floors = min_scores.astype(float)
        self._last_ids = np.full(len(min_scores), _LONG.max)
        self._best = Hits(*np.zeros((3, 0), np.int64))

    def run(self, shard: Vectors) -> Hits:
        for start in range(0, len(shard.ids), _BUCKET_VECTORS):
            bucket = shard.take(slice(start, start + _BUCKET_VECTORS))
            max_scores = np.maximum(
                self._queries.lengths * bucket.lengths[0], _TOLERANCE
            )
            min_cosines = self._floors / max_scores - _TOLERANCE
            if (min_cosines > 1).all():
                break
            coord_rows = np.flatnonzero(
                (min_cosines >= _COORDINATE_COSINE) & (min_cosines <= 1)
            )
            if coord_rows.size:
                self._verify(
                    bucket,
                    *self._by_coordinates(bucket, coord_rows, min_cosines[coord_rows]),
                )
            norm_rows = np.flatnonzero(min_cosines < _COORDINATE_COSINE)
            if norm_rows.size:
                self._verify(bucket, *self._by_length(bucket, norm_rows))
        return self._best

    def _by_coordinates(
        self, bucket: Vectors, rows: np.ndarray, min_cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select candidate pairs using per-coordinate bounds.

        The angles that a vector and a query make with any axis differ by at most the angle
        between the two.
        """
        directions = self._queries.take(rows).directions()
        candidates = bucket.directions().T
        max_angle = np.arccos(min_cosines)
        feasible = np.ones((len(rows), len(bucket.ids)), bool)
        for axis in np.argsort(-np.abs(directions), axis=1).T[:_FOCUS_COORDINATES]:
            angle = np.arccos(directions[np.arange(len(rows)), axis].clip(-1, 1))
            low = np.cos(np.minimum(angle + max_angle, np.pi)) - _TOLERANCE
            high = np.cos(np.maximum(angle - max_angle, 0)) + _TOLERANCE
            feasible &= (candidates[axis] >= low[:, None]) & (
                candidates[axis] <= high[:, None]
            )
        query_idx, vector_idx = np.nonzero(feasible)
        return rows[query_idx], vector_idx

    def _by_length(
        self, bucket: Vectors, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune vectors by norm, then select candidate pairs by approximate inner product."""
        queries = self._queries.take(rows)
        min_scores = self._floors[rows, None]
        max_scores = np.outer(queries.lengths, bucket.lengths)
        eligible_idx = np.flatnonzero(
            (max_scores * (1 + _TOLERANCE) >= min_scores).any(axis=0)
        )
        vectors = bucket.take(eligible_idx)
        error = max_scores[:, eligible_idx] * _TOLERANCE
        products = queries.values.astype(float) @ vectors.values.astype(float).T
        upper_bounds = np.floor(products + error).clip(_LONG.min, _LONG.max)
        wins_tie = vectors.ids <= self._last_ids[rows, None]
        is_candidate = (upper_bounds > min_scores) | (
            (upper_bounds == min_scores) & wins_tie
        )
        if len(eligible_idx) > self._k:
            lower_bounds = (products - error).clip(_LONG.min, _LONG.max)
            lower_bounds[queries.ids[:, None] == vectors.ids] = -np.inf
            is_candidate &= (
                upper_bounds
                >= np.partition(lower_bounds, -self._k, axis=1)[:, [-self._k]]
            )
        query_idx, vector_idx = np.nonzero(is_candidate)
        return rows[query_idx], eligible_idx[vector_idx]

    def _verify(
        self, bucket: Vectors, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> None:
        not_self_match = self._queries.ids[query_idx] != bucket.ids[vector_idx]
        query_idx = query_idx[not_self_match]
        vector_idx = vector_idx[not_self_match]
        step = max(1, _MAX_BATCH_CELLS // bucket.values.shape[1])
        for start in range(0, len(query_idx), step):
            rows = query_idx[start : start + step]
            vectors = bucket.take(vector_idx[start : start + step])
            self._keep_best(
                Hits(
                    rows,
                    vectors.ids,
                    _exact_inner_products(self._queries.take(rows), vectors),
                )
            )

    def _keep_best(self, hits: Hits) -> None:
        query_idx, ids, scores = map(np.concatenate, zip(self._best, hits, strict=True))
        order = np.lexsort((ids, ~scores, query_idx))
        ranks = batches.positions_in_runs(query_idx[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._best = Hits(query_idx[top_k], ids[top_k], scores[top_k])
        kth = kth[scores[kth] >= self._floors[query_idx[kth]]]
        self._floors[query_idx[kth]], self._last_ids[query_idx[kth]] = (
            scores[kth],
            ids[kth],
        )


def _exact_inner_products(left: Vectors, right: Vectors) -> np.ndarray:
    """Compute the exact inner product of each pair, clamped to the int64 range."""
    scores = np.einsum("ij,ij->i", left.values, right.values)
    may_overflow = left.lengths * right.lengths >= 2.0**62
    exact = (
        left.values[may_overflow].astype(object)
        * right.values[may_overflow].astype(object)
    ).sum(axis=1)
    scores[may_overflow] = [min(max(score, _LONG.min), _LONG.max) for score in exact]
    return scores
