"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pantrylens.llm import near_duplicates, postings
from pantrylens.llm.cluster import BROADCAST_LIMIT
from pantrylens.llm.components import add_edges, empty_forest
from pantrylens.llm.minhash import SimilaritySettings
from pantrylens.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.failures import simulate_executor_loss
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_multiset,
    replace_random_words,
    random_text,
    with_clashing_columns,
)

BASE_TEXT = random_text(1, 104)
EDGE_CASE_ROWS = [
    (1, BASE_TEXT),
    (2, " ".join(BASE_TEXT.split()[:84])),
    (3, " ".join(BASE_TEXT.split()[21:])),
    (4, BASE_TEXT.replace(" ", "\x0b\n").replace("k", "K")),
    (5, "Two words"),
    (6, " two\tWORDS "),
    (7, "two\xa0words"),
    (8, "Été"),
    (9, "été"),
    (10, random_text(2, 30)),
    (10, random_text(2, 30)),
    (10, random_text(3, 30)),
    (None, random_text(2, 30)),
    (None, random_text(4, 30)),
    (11, random_text(5, 60_000)),
    (12, replace_random_words(random_text(5, 60_000), 1, 500)),
    (13, f"{random_text(5, 40_000)} {random_text(6, 20_000)}"),
    (14, ""),
    (15, ""),
    (16, " \n"),
    (17, None),
]


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_duplicates(rows):
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    expected = Counter()
    for (doc_id, _), doc_shingles, label in zip(
        rows, shingle_sets, labels, strict=True
    ):
        member_ids = {
            row[0] for row, other in zip(rows, labels, strict=True) if other == label
        }
        component_id = min(member_ids - {None}, default=None)
        expected[doc_id, len(doc_shingles), component_id, doc_id == component_id] += 1
    return expected


def test_groups_edge_case_rows_and_pairs_at_similarity_threshold(spark, frame):
    groups_df = group_near_duplicates(
        with_clashing_columns(frame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA))
    )
    simulate_executor_loss(spark)
    actual = collect_multiset(groups_df)
    assert actual == brute_force_near_duplicates(EDGE_CASE_ROWS)
    assert actual[2, 80, 1, False] and actual[3, 79, 3, True]


def test_keeps_exactly_one_row_per_group(frame):
    documents_df = with_clashing_columns(frame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected_ids = [1, 3, 5, 7, 8, 9, 10, 10, None, 11, 13, 14, 15, 16, 17]
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_matches_brute_force_with_small_blocks_and_low_initial_budget(
    frame, configure, monkeypatch
):
    monkeypatch.setattr(postings, "_BLOCK_TEXTS", 8)
    monkeypatch.setattr(near_duplicates, "_FIRST_EFFORT", 1)
    configure({BROADCAST_LIMIT: 0})
    rng = random.Random(4)
    texts = [random_text(7, 150), random_text(8, 90)]
    for seed in range(150):
        texts.append(replace_random_words(rng.choice(texts), seed, rng.randint(1, 5)))
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert collect_multiset(
        group_near_duplicates(frame(rows, DOCUMENT_SCHEMA))
    ) == brute_force_near_duplicates(rows)


def test_large_group_needs_about_one_comparison_per_text(frame, monkeypatch):
    original = near_duplicates._confirmed
    pair_counts = []

    def counting_wrapper(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", counting_wrapper)
    base_text = random_text(9, 200)
    rows = [(i, replace_random_words(base_text, i, i % 3)) for i in range(3000)]
    assert collect_multiset(
        group_near_duplicates(frame(rows, DOCUMENT_SCHEMA)), "component_id"
    ) == {(0,): 3000}
    assert sum(pair_counts) <= 2200


def test_minhash_collisions_follow_binomial_distribution():
    similarity = SimilaritySettings()
    texts = [random_text(seed, 104) for seed in range(1500)]
    truncated_texts = [" ".join(text.split()[:84]) for text in texts]
    full_signatures, truncated_signatures = (
        np.array(similarity.sketch(pa.array(batch)).field("signature").to_pylist())
        for batch in (texts, truncated_texts)
    )
    collisions = (full_signatures == truncated_signatures).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.8, abs=0.4)
    assert collisions.var() == pytest.approx(96 * 0.8 * 0.2, rel=0.15)
    assert collisions.min() > similarity.min_collisions


def test_long_shuffled_chain_forms_one_connected_component(spark, frame):
    nodes = random.Random(6).sample(range(60), 60)
    edges_df = frame(zip(nodes, nodes[1:], strict=False), "a long, b long")
    forest = add_edges(empty_forest(spark), edges_df)
    assert collect_multiset(forest.rows, "node", "root") == Counter(
        (node, 0) for node in range(1, 60)
    )
