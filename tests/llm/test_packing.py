"""Tests for sequence packing plans and the tokenize, pack and unpack round trip."""

from __future__ import annotations

import os
import random
from collections import Counter
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from pantrylens.llm import tokenization
from pantrylens.llm.packing import assemble_sequences, place_pieces
from pantrylens.llm.packing_plan import best_fit_decreasing, plan_layouts
from pantrylens.llm.tokenization import ID_TYPE, TextEncoder, tokenize_into_pieces
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_multiset,
    random_text,
    with_clashing_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [*"aZ9'.Σİß日😀 \t\n\x0b\x1c\x85\xa0́ ", "'s", "<|endoftext|>", "the"]


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_sequences(layouts):
    return sum(layout.sequences for layout in layouts)


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_places_every_piece_and_is_no_worse_than_best_fit(histogram):
    layouts = plan_layouts(histogram, 40)
    placed_counts = Counter()
    for pieces, n_sequences in layouts:
        assert n_sequences > 0 and sum(pieces.elements()) <= 40
        placed_counts.update(
            {length: count * n_sequences for length, count in pieces.items()}
        )
    assert placed_counts == histogram
    assert count_sequences(layouts) <= count_sequences(
        best_fit_decreasing(histogram, 40)
    )


@pytest.mark.parametrize(
    ("lengths", "capacity"), [([5, 4, 3, 3, 3, 2], 10), ([9, 9, 8, 6, 6, 6, 6, 4], 27)]
)
def test_packing_pairs_and_triples_improves_on_best_fit(lengths, capacity):
    assert count_sequences(best_fit_decreasing(Counter(lengths), capacity)) == 3
    assert count_sequences(plan_layouts(Counter(lengths), capacity)) == 2


def test_lognormal_lengths_pack_with_minimal_padding():
    lengths = np.random.default_rng(3).lognormal(6.3, 1, 200_000).astype(int) % 4096 + 1
    n_sequences = count_sequences(plan_layouts(Counter(lengths.tolist()), 4096))
    assert n_sequences <= 1.0001 * lengths.sum() / 4096 + 1


def test_wordwise_encoding_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 300)
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = TextEncoder.from_file(tokenizer_file(), 1, wordwise=True)
    for size in [0, *range(1, 30)]:
        texts = ["".join(rng.choices(FRAGMENTS, k=size)) for _ in range(40)]
        texts += ["a \x01 b\x01"] * (size == 9)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, counts.cumsum()[:-1])
        ] == expected


@pytest.mark.parametrize(
    "parts",
    [
        {},
        {"normalizer": normalizers.NFC()},
        {"pre_tokenizer": pre_tokenizers.WhitespaceSplit()},
    ],
    ids=["as given", "keeps case", "keeps punctuation on"],
)
def test_case_and_punctuation_handling_follows_tokenizer_config(parts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for name, component in parts.items():
        setattr(tokenizer, name, component)
    texts = [
        f"Word{mark} WORD{mark}s{mark}{mark} é{mark}a 9{mark}" for mark in punctuation
    ]
    texts += ["a", ".b", "", ",", "IT'S we'Re", "J\u030c j\u030c", "a=\u0338", "Été,"]
    texts += ["a<|endoftext|>.", "<|ENDOFTEXT|>", "<|Endoftext|>"]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    ids, counts = TextEncoder(tokenizer.to_str(), 1, wordwise=True).encode(
        pa.array(["x", *texts])[1:]
    )
    assert [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])] == expected


def test_word_variants_share_one_cache_entry():
    encoder = TextEncoder.from_file(tokenizer_file(), 1, wordwise=True)
    encoder.encode(pa.array(["Word, word. WORD", "word,"]))
    assert set(encoder._remembered) == {"word", ",", "."}


@pytest.mark.parametrize(
    ("name", "wordwise"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_every_token_exactly_once(frame, name, wordwise):
    rows = [(i, random_text(i, i)) for i in range(60)]
    rows += [
        (60, None),
        (None, "no id"),
        rows[9],
        (61, random_text(61, 20_000)),
        (62, "a " * 63),
    ]
    encoder = TextEncoder.from_file(tokenizer_file(name), 1, wordwise)
    pieces_df = tokenize_into_pieces(
        with_clashing_columns(frame(rows, DOCUMENT_SCHEMA)), encoder, 64
    )
    actual = Counter()
    for sequence in assemble_sequences(place_pieces(pieces_df, 64)).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert len(ids) == sequence.length <= 64
        for offset, doc_id, piece, length in sequence.pieces:
            actual[doc_id, piece, *ids[offset : offset + length]] += 1
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, i // 64, *ids[i : i + 64]) for i in range(0, len(ids), 64)
        )
    assert actual == expected


def test_skewed_lengths_pack_contiguously_regardless_of_partitioning(frame):
    rows = [(i, 0, 7 if i % 3 else i % 50 + 1) for i in range(3000)]
    pieces_df = frame(rows, PIECE_SCHEMA)
    placements = collect_multiset(
        place_pieces(pieces_df, 50), "sequence_id", "offset", "length", "doc_id"
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length, _ in sorted(placements.elements()):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert placements.total() == 3000 and max(sequence_lengths.values()) == 50
    repartitioned_df = place_pieces(pieces_df.repartition(5), 50)
    assert (
        collect_multiset(repartitioned_df, "sequence_id", "offset", "length", "doc_id")
        == placements
    )


def test_rejects_pieces_with_invalid_lengths(frame):
    with pytest.raises(ValueError, match="3 pieces"):
        place_pieces(
            frame([(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], PIECE_SCHEMA), 8
        )
