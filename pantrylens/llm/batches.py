"""Vectorized helpers for processing Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pantrylens.llm.cluster import ship_code
from pantrylens.llm.columns import or_empty

# Intermediate arrays are tens of times larger than the input text, so process it in small chunks.
_CHUNK_BYTES = 2 * 2**20


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` consists of ``counts[i]`` consecutive ``codes``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    counts: np.ndarray


def map_texts(
    documents: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` as an Arrow UDF to each document's full ``text``, treating null as empty."""
    ship_code(documents.sparkSession)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        slices = chunk_slices(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES)
        return pa.chunked_array(
            [func(texts[s]) for s in slices], return_type
        ).combine_chunks()

    return F.arrow_udf(apply_in_chunks, from_arrow_type(return_type))(
        or_empty(documents["text"])
    )


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Oversized items get their own."""
    offsets, start = run_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_tokens(
    texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
) -> Tokens:
    """Split on ASCII whitespace and dictionary-encode, so each distinct token is processed once.

    ``normalize`` is applied to the vocabulary, and tokens that become equal are merged.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    if normalize:
        encoded = (
            normalize(encoded.dictionary).dictionary_encode().take(encoded.indices)
        )
    counts = run_sums(
        is_nonempty.astype(np.int64), token_lists.value_lengths().to_numpy()
    )
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return Tokens(vocabulary, encoded.indices.to_numpy(), counts)


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_indices(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``counts[i]``."""
    offsets = run_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of ``counts[i]`` rows. An empty run sums to zero."""
    sums = np.zeros((len(counts), *values.shape[1:]), values.dtype)
    sums[counts > 0] = np.add.reduceat(values, run_offsets(counts)[:-1][counts > 0])
    return sums


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's 0-based position within its run of equal keys. ``keys`` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def to_binary(values: np.ndarray, counts: np.ndarray | None = None) -> pa.Array:
    """Serialize each run of ``counts[i]`` values (by default, each matrix row) to a byte string."""
    if counts is None:
        counts = np.full(len(values), values.shape[1])
    offsets = (run_offsets(counts) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_binary(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the byte length of each string."""
    binary = strings.cast(pa.large_binary())
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offset_buf, data_buf = binary.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )
