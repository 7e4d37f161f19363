"""Jaccard similarity for near-duplicate detection, and MinHash sketches to prune pairs cheaply.

Words are split on ASCII whitespace, with A-Z lowercased. Each text is represented by its set of
shingles of consecutive words; a text shorter than the shingle size is a single shingle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pantrylens.llm import batches

#: ``signature`` holds the minimum hash per permutation, and ``marks`` one byte of each minimum.
#: Each shingle flips one bit of ``parity``, so the Hamming distance between two parity bitmaps is a
#: lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
SKETCH = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("signature", pa.list_(pa.int64())),
        ("marks", pa.binary()),
        ("parity", pa.binary()),
    ]
)

_PARITY_BITS = 2048
_SHINGLE_BATCH_SIZE = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``min_percent``.

    ``miss_rate`` bounds the false negative rate for pairs exactly at the threshold, for signatures
    of length ``coordinates``. It drops sharply for more similar texts. There are no false positives.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 96
    miss_rate: float = 1e-6

    @cached_property
    def min_collisions(self) -> int:
        """The minimum number of matching signature positions for a pair to be a candidate."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        multipliers = [
            xxhash.xxh64_intdigest(b"", seed) | 1 for seed in range(self.coordinates)
        ]
        return np.array(multipliers, np.uint64)[:, None]

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute a ``SKETCH`` over the full content of each text."""
        words = batches.split_tokens(pc.ascii_lower(texts))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.vocabulary), np.uint64)
        hashes_per_text = np.split(hashes[words.codes], np.cumsum(words.counts)[:-1])
        sizes = np.zeros(len(texts), np.int64)
        signatures = np.full(
            (len(texts), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        parities = np.zeros((len(texts), _PARITY_BITS // 8), np.uint8)
        for row in np.flatnonzero(words.counts):
            shingles = self._shingle_hashes(hashes_per_text[row])
            sizes[row] = len(shingles)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    self._multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                signatures[row] = np.minimum(signatures[row], permuted.min(axis=1))
            flips = np.bincount(
                (shingles % _PARITY_BITS).view(np.int64), minlength=_PARITY_BITS
            )
            parities[row] = np.packbits(flips & 1)
        columns = [
            sizes,
            pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * self.coordinates,
                signatures.view(np.int64).ravel(),
            ),
            batches.to_binary((signatures >> 24).astype(np.uint8)),
            batches.to_binary(parities),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(SKETCH))

    def links(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets the threshold, using exact Jaccard similarity."""
        get_shingles = lru_cache(maxsize=3)(self._shingles)
        matches = []
        for left_text, right_text in zip(left_texts, right_texts, strict=True):
            left = get_shingles(left_text.as_py())
            right = get_shingles(right_text.as_py())
            overlap = len(left & right)
            matches.append(
                100 * overlap >= self.min_percent * (len(left) + len(right) - overlap)
            )
        return pa.array(matches, pa.bool_())

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*(words[start:] for start in range(width)), strict=False))

    def _shingle_hashes(self, word_hashes: np.ndarray) -> np.ndarray:
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for start in range(width):
            hashes = (
                hashes ^ word_hashes[start : start + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


class Sketches:
    """A table's ``n_shingles``, ``marks`` and ``parity`` columns, for filtering candidate pairs."""

    def __init__(self, rows: pa.Table, similarity: SimilaritySettings) -> None:
        self._similarity = similarity
        self._sizes = rows["n_shingles"].to_numpy()
        self._marks = batches.from_binary(rows["marks"])[0].reshape(len(rows), -1)
        self._parity = (
            batches.from_binary(rows["parity"])[0]
            .view(np.uint64)
            .reshape(len(rows), -1)
        )

    def plausible(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that could match, sorted by ``left``, then by collisions descending."""
        collisions = (self._marks[left] == self._marks[right]).sum(
            axis=1, dtype=np.int32
        )
        is_candidate = collisions >= self._similarity.min_collisions
        left = left[is_candidate]
        right = right[is_candidate]
        collisions = collisions[is_candidate]
        hamming = np.bitwise_count(self._parity[left] ^ self._parity[right]).sum(
            1, dtype=np.int64
        )
        min_diff = np.maximum(hamming, np.abs(self._sizes[left] - self._sizes[right]))
        total = self._sizes[left] + self._sizes[right]
        can_match = 100 * (total - min_diff) >= self._similarity.min_percent * (
            total + min_diff
        )
        candidates = np.flatnonzero(can_match)
        candidates = candidates[np.lexsort((-collisions[candidates], left[candidates]))]
        return left[candidates], right[candidates]
