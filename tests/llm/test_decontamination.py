"""Tests for benchmark decontamination against a brute-force reference."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from pantrylens.llm import decontamination
from pantrylens.llm.cluster import BROADCAST_LIMIT, store
from pantrylens.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    measure_contamination,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_multiset,
    random_text,
    uses_python_worker,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = random_text(1, 20)
WINDOW = " ".join(QUESTION.split()[:13])
ITEMS = [(10, QUESTION), (9, WINDOW), (9, WINDOW), (3, "Two, Words")]
ITEMS += [(4, " ?"), (5, None), (None, "Éx")]
ROWS = [
    (
        1,
        f"{random_text(2, 250)} {QUESTION.replace(' ', ' -\n').replace('k', 'K')} {random_text(3, 40)}",
    ),
    (2, f"{random_text(4, 247)} {WINDOW}"),
    (3, f"{WINDOW} {random_text(4, 248)}"),
    (4, " ".join(QUESTION.split()[:12])),
    (5, "two words two_words éx"),
    (5, "two words two_words éx"),
    (5, "two swords"),
    (None, "ÉX"),
    (6, f"{random_text(5, 100_000)} {QUESTION}"),
    (7, ""),
    (8, None),
]


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(text):
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in ITEMS):
        size = min(13, len(item))
        ngrams = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words) if size else 0):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        tuple(sorted(hit_positions)),
        tuple(sorted(item_ids - {None})),
        is_contaminated,
    )


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_broadcast_and_shuffle_joins_match_brute_force(
    frame, configure, broadcast_limit
):
    configure({BROADCAST_LIMIT: broadcast_limit})
    documents_df = with_clashing_columns(frame(ROWS, DOCUMENT_SCHEMA))
    result_df = measure_contamination(
        documents_df, with_clashing_columns(frame(ITEMS, BENCHMARK_SCHEMA))
    )
    actual = [
        (*row[:2], tuple(row[2]), tuple(row[3]), row[4]) for row in result_df.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS
    )


def test_drop_contaminated_preserves_clean_rows_without_python_workers(
    frame, monkeypatch
):
    def store_with_plan_check(df, *args):
        assert not uses_python_worker(df)
        return store(df, *args)

    monkeypatch.setattr(decontamination, "store", store_with_plan_check)
    documents_df = with_clashing_columns(frame(ROWS, DOCUMENT_SCHEMA))
    clean_df = drop_contaminated(documents_df, frame(ITEMS, BENCHMARK_SCHEMA))
    assert clean_df.columns == documents_df.columns and not uses_python_worker(clean_df)
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        row for row in ROWS if not brute_force_contamination(row[1])[3]
    )


def test_span_removal_deletes_only_matched_words(frame):
    rows = [
        (1, f"  Keep: TWO words! This, {WINDOW}"),
        (2, "two words"),
        (3, " as is "),
        (4, None),
    ]
    documents_df = with_clashing_columns(frame(rows, DOCUMENT_SCHEMA))
    clean_df = remove_contaminated_spans(documents_df, frame(ITEMS, BENCHMARK_SCHEMA))
    assert clean_df.columns == documents_df.columns
    assert set(collect_multiset(clean_df, "doc_id", "text")) == {
        (1, "  Keep: This, "),
        (2, ""),
        *rows[2:],
    }


def test_empty_benchmark_drops_no_rows(frame):
    assert (
        drop_contaminated(
            frame(ROWS[:3], DOCUMENT_SCHEMA), frame([], BENCHMARK_SCHEMA)
        ).count()
        == 3
    )
