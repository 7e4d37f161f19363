"""Tests for exact substring deduplication against a brute-force reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pantrylens.llm import repeats, suffix_index
from pantrylens.llm.cluster import BROADCAST_LIMIT
from pantrylens.llm.repeats import remove_indexed_repeats, remove_repeats
from pantrylens.llm.suffix_index import SuffixIndex
from pantrylens.sources.files import Journal
from tests.failures import Stopped, simulate_executor_loss, inject_failure
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    random_text,
    with_clashing_columns,
)


def brute_force_repeats(rows, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[i : i + size] for _, text in texts for i in range(len(text) - size + 1)
    )
    expected = Counter()
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if window_counts[text[i : i + size]] > 1:
                repeat_mask[i : i + size] = b"x" * size
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        remaining_bytes = bytes(
            byte for byte, masked in zip(text, repeat_mask, strict=True) if not masked
        )
        expected[doc_id, len(text), spans, remaining_bytes] += 1
    return expected


def collect_results(result_df):
    rows = result_df.collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


def test_edge_case_rows_and_boundary_repeats_match_brute_force(spark, frame):
    passage = random_text(1, 100).replace("é", "e")
    long_text = random_text(2, 30_000)
    segment_end = len(
        long_text.encode()[: suffix_index.SEGMENT_BYTES].decode(errors="ignore")
    )
    rows = [
        (1, f"A{passage[:200]}A"),
        (2, f"B{passage[:200]}B"),
        (3, f"C{passage[250:449]}C"),
        (4, f"D{passage[250:449]}D"),
        (5, long_text),
        (6, long_text[segment_end - 400 : segment_end + 400]),
        (7, replace_random_words(long_text[:9000], 1, 30)),
        (8, "z" * 201),
        (9, "y" * 200),
        (10, "ab\0" * 30_000),
        (11, f"é{random_text(3, 60)}é"),
        (12, f"©{random_text(3, 60)}è"),
        (13, random_text(4, 60)),
        (13, random_text(4, 60)),
        (13, random_text(5, 60)),
        (None, random_text(6, 60) * 2),
        (None, random_text(7, 60)),
        (14, passage[:120]),
        (15, passage[120:240]),
        (16, ""),
        (17, None),
    ]
    result_df = remove_repeats(with_clashing_columns(frame(rows, DOCUMENT_SCHEMA)))
    simulate_executor_loss(spark)
    assert collect_results(result_df) == brute_force_repeats(rows, 200)


@pytest.mark.parametrize(("size", "largest_group"), [(14, 2000), (45, 3)])
def test_removes_dense_repeats_with_and_without_group_splitting(
    frame, configure, monkeypatch, size, largest_group
):
    monkeypatch.setattr(repeats, "_LARGEST_GROUP", largest_group)
    configure({BROADCAST_LIMIT: 0})
    rng = random.Random(size)
    fragments = ["a", "b", "\0", "ab" * 4, "é", random_text(1, 3), random_text(2, 6)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for n in range(60)
    ]
    result_df = remove_repeats(frame(rows, DOCUMENT_SCHEMA), size, batches=2)
    assert collect_results(result_df) == brute_force_repeats(rows, size)


def test_index_merges_levels_geometrically_and_recovers_from_failure(
    spark, frame, tmp_path
):
    rows = [
        (
            n,
            f"{random_text(n, 30)} {random_text(100 + n % 4, 15)} {random_text(50 + n, 9)}",
        )
        for n in range(5)
    ]
    level_sizes = []
    for row in rows:
        index = SuffixIndex(spark, str(tmp_path), min_bytes=50, buckets=2)
        if row is rows[2]:
            with inject_failure(Journal, "append"), pytest.raises(Stopped):
                index.add(frame([row], DOCUMENT_SCHEMA))
        index.add(frame([row], DOCUMENT_SCHEMA))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert collect_results(
        remove_indexed_repeats(frame(rows, DOCUMENT_SCHEMA), index)
    ) == brute_force_repeats(rows, 50)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    for merge_fn in (suffix_index._merge_scan, suffix_index._merge_levels):
        rows = merge_fn(*map(index._read_level, index._state["levels"]))
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="50 bytes"):
        SuffixIndex(spark, str(tmp_path))
