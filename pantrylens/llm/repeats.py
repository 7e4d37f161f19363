"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

A byte is removed if it lies in a substring of ``min_bytes`` that also occurs at another position,
in the same text or another. All occurrences are removed; they may overlap but never cross a
document boundary. The suffix index finds suffixes with a common prefix; this module compares the
surrounding bytes to determine exactly which windows repeat, and removes them.

Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Each row is a
separate document, even if its id is null or duplicated, so duplicate rows count as repeats of each
other.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.cluster import MaterializedTable, bundled, ship_code, store
from pantrylens.llm.columns import ROW_KEY, row_key
from pantrylens.llm.suffix_arrays import SuffixSampling
from pantrylens.llm.suffix_index import SEGMENT_BYTES, SuffixIndex, split_into_segments

# Groups larger than _LARGEST_GROUP are salted and compared in parts, then split into runs of
# windows that are shorter by a factor of _NARROWING.
_LARGEST_GROUP = 2000
_NARROWING = 6
_COMPARED = f"key {ROW_KEY}, start long, end long, group long, windows int, lead int, context binary"
_KEY_BYTES = 24


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, batches: int = 4
) -> DataFrame:
    """Index ``documents`` in ``batches`` id ranges, then run ``remove_indexed_repeats`` on all.

    More batches reduce peak shuffle space proportionally and never change the result.
    """
    index = SuffixIndex(documents.sparkSession, min_bytes=min_bytes)
    doc_id = documents["doc_id"].cast("long")
    probabilities = [i / batches for i in range(1, batches)]
    boundaries = documents.select(doc_id.alias("id")).approxQuantile(
        "id", probabilities, 0.01
    )
    for low, high in pairwise([None, *sorted(set(map(int, boundaries))), None]):
        lower_filter = F.lit(True) if low is None else doc_id > low
        upper_filter = (
            F.lit(True) if high is None else (doc_id <= high) | doc_id.isNull()
        )
        index.add(documents.filter(lower_filter & upper_filter))
    return remove_indexed_repeats(documents, index)


def remove_indexed_repeats(documents: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row.

    ``documents`` must be all the rows added to ``index``. Spans are maximal and sorted, with a
    ``start`` and an exclusive ``end`` in UTF-8 bytes. They may split a character, so pass
    ``kept`` through ``make_valid_utf8`` to use it as text.
    """
    repeats = _find_repeated_spans(
        split_into_segments(documents, index.sampling.window), index
    )
    content = F.coalesce(documents["text"].cast("string"), F.lit("")).cast("binary")
    spans = F.col("spans")
    n_bytes = F.octet_length("content").cast("long")

    def slice_content(start: Column, end: Column) -> Column:
        substring = F.substring(
            "content", (start + 1).cast("int"), (end - start).cast("int")
        )
        return substring.cast("string")

    kept_slices = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], n_bytes),
        slice_content,
    )
    kept_bytes = F.array_join(kept_slices, "").cast("binary")
    return (
        documents.select(
            "doc_id", row_key(documents).alias("key"), content.alias("content")
        )
        .join(repeats.lookup, "key", "left")
        .withColumn("spans", F.coalesce(spans, F.array()))
        .select("doc_id", n_bytes.alias("n_bytes"), "spans", kept_bytes.alias("kept"))
    )


def _find_repeated_spans(segments: DataFrame, index: SuffixIndex) -> MaterializedTable:
    """Return the ``key`` and maximal repeated ``spans`` of each document containing a repeat."""
    groups = index.matches
    width = index.sampling.window
    span_dfs = []
    suffixes = _with_context(segments, index.matches, index.sampling.window)
    while True:
        width = max(1, width // _NARROWING)
        n_salts = F.ceil(F.count("*") / _LARGEST_GROUP).alias("salts")
        skewed_groups = store(
            groups.groupBy("group").agg(n_salts).filter(F.col("salts") > 1)
        )
        compared = _compare_suffixes(
            suffixes, skewed_groups, groups.count(), index.sampling, width
        )
        span_dfs.append(
            compared.filter(F.col("end").isNotNull()).select("key", "start", "end")
        )
        if not skewed_groups.count:
            break
        groups = suffixes = compared.filter(F.col("end").isNull()).drop("end")
    spans = F.collect_set(F.struct("start", "end")).alias("spans")
    merged = (
        reduce(DataFrame.unionByName, span_dfs)
        .groupBy("key", _segment_offset())
        .agg(spans)
        .transform(_merge_spans)
        .select("key", F.inline("spans"))
        .groupBy("key")
        .agg(spans)
        .transform(_merge_spans)
    )
    return store(merged, _KEY_BYTES + 32 * F.size("spans"))


def _compare_suffixes(
    suffixes: DataFrame,
    crowded: MaterializedTable,
    count: int,
    sampling: SuffixSampling,
    width: int,
) -> DataFrame:
    """Sort each group's suffixes to their full depth, salting the skewed groups in ``crowded``."""

    def compare(rows: pa.Table) -> pa.Table:
        return sampling.compare(rows, width)

    ship_code(suffixes.sparkSession)
    # The partition id distinguishes suffixes of duplicate rows, which are otherwise identical.
    salt = F.pmod(F.xxhash64("key", "start", F.spark_partition_id()), F.col("salts"))
    return store(
        suffixes.join(crowded.lookup, "group", "left")
        .withColumns({"salt": salt, "crowded": F.col("salts").isNotNull()})
        .transform(bundled, count, "group", "salt")
        .drop("group", "salt", "salts")
        .groupBy("bundle")
        .applyInArrow(compare, _COMPARED)
    ).rows


def _with_context(segments: DataFrame, matches: DataFrame, window: int) -> DataFrame:
    """Return each matched suffix with the bytes of its windows, once per row that contains it."""
    suffix_columns = ["group", "start", "windows", "lead"]
    segment_matches = store(
        matches.groupBy("key", _segment_offset()).agg(
            F.collect_set(F.struct(*suffix_columns)).alias("suffixes")
        ),
        _KEY_BYTES + 48 * F.size("suffixes"),
    )
    relative_start = (F.col("start") - F.col("offset") + 1).cast("int")
    context = F.substring("content", relative_start, F.col("windows") + window - 1)
    return (
        segment_matches.screen(segments, "key", "offset")
        .join(segment_matches.lookup, ["key", "offset"])
        .select("key", "offset", "content", F.inline("suffixes"))
        .select("key", *suffix_columns, context.alias("context"))
    )


def _segment_offset() -> Column:
    return (F.col("start") - F.col("start") % SEGMENT_BYTES).alias("offset")


def _merge_spans(rows: DataFrame) -> DataFrame:
    """Return each ``key`` with its ``spans`` sorted, merging overlapping or adjacent ones.

    With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    """
    starts, ends = F.col("starts"), F.col("ends")

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(F.get(ends, index - 1) < F.get(starts, index), F.lit(True))

    sorted_bounds = F.struct(
        F.sort_array("spans.start").alias("starts"),
        F.sort_array("spans.end").alias("ends"),
    )
    merged = F.zip_with(
        F.filter(starts, lambda _, index: has_gap_before(index)),
        F.filter(ends, lambda _, index: has_gap_before(index + 1)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    # Explode so the bounds are evaluated once; Spark might otherwise re-sort them for each element.
    return rows.select("key", F.inline(F.array(sorted_bounds))).select(
        "key", merged.alias("spans")
    )
