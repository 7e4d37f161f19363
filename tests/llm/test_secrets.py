"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pantrylens.llm.secrets import (
    CharacterClass,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_multiset,
    random_text,
    with_clashing_columns,
)

HIGH_ENTROPY_TOKEN = "q7Zk2LwX9vB4nTy8RcM1dHs6JfG3"


def detected_secrets(text):
    (spans,) = SecretScanner().scan(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


@given(st.text("abcdef", max_size=60))
def test_sliding_window_entropy_matches_reference(candidate):
    windows = [
        Counter(candidate[start : start + 8]) for start in range(len(candidate) - 7)
    ]
    expected = [
        -sum(n / 8 * math.log2(n / 8) for n in counts.values()) for counts in windows
    ]
    actual = list(CharacterClass("letters", "a-f", 8, 2.0).entropies(candidate))
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "😀 API_Key' : 'made.up-value=' x",
            [("assign", "API_Key' : 'made.up-value=")],
        ),
        ("passwd=elevenchars", []),
        ("token=secret: made.up-value", []),
        ("to\N{KELVIN SIGN}en=made.up-value", []),
        ("xAKIAMADEUPMADEUP00 AKIAMADEUPMADEUP0", [("access", "AKIAMADEUPMADEUP00")]),
        ("g00000000ffffffffg 00000000fffffff", [("hex", "00000000ffffffff")]),
        ("secret=" + "0f" * 8, [("assign", "secret=" + "0f" * 8), ("hex", "0f" * 8)]),
        (f"Bearer {HIGH_ENTROPY_TOKEN}.", [("entropy_base64", HIGH_ENTROPY_TOKEN)]),
        (
            f"{'z' * 90}{HIGH_ENTROPY_TOKEN}{'z' * 90}",
            [("entropy_base64", f"{'z' * 90}{HIGH_ENTROPY_TOKEN}{'z' * 90}")],
        ),
        ("9F3A71C0E5B82D64A1F7093CBE", [("entropy_hex", "9F3A71C0E5B82D64A1F7093CBE")]),
        (f"token={HIGH_ENTROPY_TOKEN}", [("assign", f"token={HIGH_ENTROPY_TOKEN}")]),
    ],
)
def test_scanner_detects_expected_secrets(text, expected):
    assert detected_secrets(text) == expected


@pytest.mark.parametrize(
    "harmless",
    [
        "org/wiki/Quick_brown-fox_jumps/2019",
        "quickBrownFoxJumpsOverTheLazyDog",
        string.ascii_letters,
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert SecretScanner(allow_list=()).scan(pa.array([harmless])) != [[]]
    assert detected_secrets(harmless) == []


def test_scanner_has_high_recall_on_random_tokens():
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    tokens = ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    assert sum(map(bool, SecretScanner().scan(pa.array(tokens)))) >= 490


def test_redaction_changes_only_the_secrets(frame):
    long_text = random_text(1, 500_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, "clean", "clean"),
        (3, "clean", "clean"),
        (
            None,
            f"é secret=00000000ffffffff, {HIGH_ENTROPY_TOKEN}",
            "é [REDACTED], [REDACTED]",
        ),
        (4, f"{long_text} {HIGH_ENTROPY_TOKEN}", f"{long_text} [REDACTED]"),
    ]
    input_rows = [(doc_id, text, 0) for doc_id, text, _ in cases]
    documents = with_clashing_columns(
        frame(input_rows, f"{DOCUMENT_SCHEMA}, n_chars long")
    )
    redacted = redact_secrets(documents)
    assert redacted.columns == documents.columns
    assert collect_multiset(redacted, "doc_id", "text", "n_chars") == Counter(
        (doc_id, text, None if text is None else len(text)) for doc_id, _, text in cases
    )
    assert [len(row.spans) for row in find_secrets(documents).collect()] == [
        0,
        0,
        0,
        0,
        3,
        1,
    ]
    assert not any(row.spans for row in find_secrets(redacted).collect())
