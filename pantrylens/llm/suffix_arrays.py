"""Sample and compare suffixes within a single task.

A window is a substring of the minimum match length. Each window has one anchor (its minimizer):
the suffix with the smallest hash among those whose ``head``-byte prefix lies inside the window.
This depends only on the window's content, so equal windows have anchors with equal prefixes at
equal offsets, and a suffix array of just the anchors misses no matches (Grabowski and Raniszewski,
2015). Consecutive windows usually share an anchor, and the bytes they cover are its context.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from pantrylens.llm import batches

_CHUNK_BYTES = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SuffixSampling:
    """Minimizer-based suffix sampling that finds every repeat of at least ``window`` bytes."""

    window: int

    @property
    def head(self) -> int:
        """Length in bytes of the prefix used as the index sort key."""
        return max(1, self.window // 5)

    @property
    def _longest_lead(self) -> int:
        return self.window - self.head

    def anchors(self, segments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sample suffixes from rows of ``key``, ``offset`` and ``content`` (at least one window).

        Each output row has the suffix's prefix (``head``) and describes the windows it anchors:
        their ``start``, their count (``windows``) and the suffix's offset in the first one
        (``lead``). ``twin`` numbers suffixes with the same prefix in a chunk, to salt hot keys.
        """
        for batch in segments:
            content, sizes = batches.from_binary(batch["content"])
            offsets = batches.run_offsets(sizes)
            for chunk in batches.chunk_slices(sizes, _CHUNK_BYTES):
                chunk_content = content[offsets[chunk.start] : offsets[chunk.stop]]
                yield self._anchors(batch[chunk], chunk_content, sizes[chunk])

    def compare(self, suffixes: pa.Table, width: int) -> pa.Table:
        """Return the duplicate spans among ``suffixes``, then the rows that need another pass.

        Suffixes are sorted forwards and backwards from their anchors. Two windows with the same
        lead are equal if and only if they are in the same run of sufficiently long common prefixes
        in both orders. Span rows populate only ``key``, ``start`` and ``end``.

        ``crowded`` marks suffixes whose group is split across several calls. Their windows are
        deduplicated and emitted for the next pass in bins of ``width`` leads. The windows in a bin
        share more bytes than ``head``, and these are hashed into a new, finer ``group`` key.
        """
        aligned = _AlignedSuffixes(suffixes, self._longest_lead, self.window)
        first = np.full(len(suffixes), -1)
        last = np.full(len(suffixes), -1)
        keep_mask = np.zeros((self._longest_lead // width + 1, len(suffixes)), bool)
        for lead in range(self._longest_lead + 1):
            rows, class_ids = aligned.windows_at(lead)
            keep_mask[lead // width, rows[~class_ids.duplicated()]] = True
            rows = rows[class_ids.duplicated(keep=False)]
            first[rows] = aligned.leads[rows] - lead
            last[rows] = np.maximum(last[rows], first[rows])
        # All windows of an anchor overlap, so its duplicate windows merge into a single span.
        starts = aligned.starts + first
        ends = aligned.starts + last + self.window
        spans = pa.table({"key": suffixes["key"], "start": starts, "end": ends}).filter(
            first >= 0
        )
        pending = [
            aligned.narrowed(
                np.flatnonzero(mask), lead_bin * width, (lead_bin + 1) * width - 1
            )
            for lead_bin, mask in enumerate(keep_mask & np.asarray(suffixes["crowded"]))
        ]
        return pa.concat_tables(
            [spans, *pending], promote_options="default"
        ).combine_chunks()

    def _anchors(
        self, batch: pa.RecordBatch, content: np.ndarray, sizes: np.ndarray
    ) -> pa.RecordBatch:
        offsets = batches.run_offsets(sizes)
        starts = batches.concat_ranges(offsets[:-1], sizes - self.window + 1)
        minimizers = self._least_suffixes(content)[starts]
        run_starts = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        )
        anchors = minimizers[run_starts].astype(np.int64)
        first_starts = starts[run_starts]
        segment = np.searchsorted(offsets, anchors, "right") - 1
        prefixes = batches.to_binary(sliding_window_view(content, self.head)[anchors])
        codes = prefixes.dictionary_encode().indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        salt = np.empty(len(codes), np.int32)
        salt[order] = batches.positions_in_runs(codes[order])
        return pa.record_batch(
            {
                "head": prefixes,
                "twin": salt,
                "matched": np.bincount(codes)[codes] > 1,
                "key": batch["key"].take(segment),
                "start": first_starts
                - offsets[segment]
                + batch["offset"].to_numpy()[segment],
                "windows": np.diff(run_starts, append=len(starts)).astype(np.int32),
                "lead": (anchors - first_starts).astype(np.int32),
            }
        )

    def _least_suffixes(self, content: np.ndarray) -> np.ndarray:
        """Return the anchor position for each window start. Hash ties go to the leftmost."""
        words = np.ndarray(len(content), "<u8", np.pad(content, (0, 7)), strides=1)
        min_hashes = (
            words if self.head >= 8 else words % 256**self.head
        ) * _HASH_MULTIPLIER
        min_hashes &= ~_LOW_32_MASK
        min_hashes |= np.arange(len(content), dtype=np.uint64)
        covered = 1
        while step := min(covered, self._longest_lead + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return min_hashes.astype(np.uint32)


class _AlignedSuffixes:
    """A byte matrix with one suffix context per row, aligned so all anchors share a column."""

    def __init__(self, suffixes: pa.Table, max_lead: int, window: int) -> None:
        self._keys = suffixes["key"]
        self._anchor = max_lead
        self._window = window
        self.starts = suffixes["start"].to_numpy()
        self.leads = suffixes["lead"].to_numpy()
        self._shortest_leads = self.leads - suffixes["windows"].to_numpy() + 1
        content, sizes = batches.from_binary(suffixes["context"])
        padded = np.pad(content, (max_lead, window))
        slices = sliding_window_view(padded, max_lead + window)
        self._bytes = slices[batches.run_offsets(sizes)[:-1] + self.leads]
        self._forwards = _SortedRows(self._bytes[:, max_lead:])
        self._backwards = _SortedRows(self._bytes[:, max_lead::-1])

    def windows_at(self, lead: int) -> tuple[np.ndarray, pd.Index]:
        """Return the rows with a window at ``lead``, and each window's equivalence class id."""
        rows = np.flatnonzero((self._shortest_leads <= lead) & (lead <= self.leads))
        forward_ids = self._forwards.classes(rows, self._window - lead)
        return rows, pd.Index(
            forward_ids * len(self.leads) + self._backwards.classes(rows, lead + 1)
        )

    def narrowed(self, rows: np.ndarray, low: int, high: int) -> pa.Table:
        """Restrict ``rows`` to windows with leads ``low`` to ``high`` and recompute group keys."""
        high = min(high, self._anchor)
        max_leads = np.minimum(self.leads[rows], high)
        min_leads = np.maximum(self._shortest_leads[rows], low)
        contexts = self._bytes[rows]
        offsets = np.arange(self._bytes.shape[1]) - self._anchor
        in_context = (offsets >= -max_leads[:, None]) & (
            offsets < self._window - min_leads[:, None]
        )
        shared_bytes = contexts[
            :, self._anchor - low : self._anchor + self._window - high
        ]
        group_keys = (xxhash.xxh3_64_intdigest(shared, low) for shared in shared_bytes)
        return pa.table(
            {
                "group": np.fromiter(group_keys, np.uint64).view(np.int64),
                "key": self._keys.take(rows),
                "start": self.starts[rows] + self.leads[rows] - max_leads,
                "windows": max_leads - min_leads + 1,
                "lead": max_leads,
                "context": batches.to_binary(
                    contexts[in_context], in_context.sum(axis=1)
                ),
            }
        )


class _SortedRows:
    """Lexicographic ranks and longest common prefix (LCP) array for the rows of a byte matrix."""

    def __init__(self, matrix: np.ndarray) -> None:
        matrix = np.ascontiguousarray(matrix)
        order = np.argsort(matrix.view(f"S{matrix.shape[1]}").ravel(), kind="stable")
        mismatches = np.diff(matrix[order], axis=0) != 0
        lcp = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), matrix.shape[1]
        )
        self._common = np.concatenate([[0], lcp])
        self._rank = np.argsort(order)

    def classes(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return equivalence class ids for ``rows``, comparing the first ``prefix_length`` bytes."""
        return np.cumsum(self._common < prefix_length)[self._rank[rows]]
