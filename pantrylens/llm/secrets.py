"""Detect and redact credentials using known patterns and entropy checks.

A candidate is a run of characters from one class, such as hexadecimal or base64. It is reported
if any sliding window over it reaches the Shannon entropy typical of random text in that class,
unless it matches the allow-list.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.batches import map_texts
from pantrylens.llm.columns import with_text

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """A detected secret, with 0-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format. It must be valid in both RE2 and Python.

    Matches are leftmost and non-overlapping. The full match is reported if capture group ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the matching spans in ``text`` from left to right."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield Span(self.kind, *match.span())


@dataclass(frozen=True)
class CharacterClass:
    """ASCII ``characters`` with an entropy threshold: ``min_bits`` per character in a ``window``."""

    kind: str
    characters: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        """Regex matching runs of at least ``window`` characters from this class."""
        return f"[{self.characters}]{{{self.window},}}"

    @cached_property
    def _steps(self) -> list[float]:
        """Lookup table of the change in ``c * log2(c)`` when a count ``c`` is incremented."""
        terms = [count * math.log2(max(count, 1)) for count in range(self.window + 1)]
        return np.diff(terms).tolist()

    def entropies(self, candidate: str) -> Iterator[float]:
        """Yield the Shannon entropy of each sliding window, computed incrementally."""
        codes = candidate.encode("ascii")
        deltas = self._steps
        window = self.window
        counts = [0] * 128
        term_sum = 0.0
        max_entropy = math.log2(window)
        for i, incoming in enumerate(codes):
            if i >= window:
                outgoing = codes[i - window]
                counts[outgoing] -= 1
                term_sum -= deltas[counts[outgoing]]
            term_sum += deltas[counts[incoming]]
            counts[incoming] += 1
            if i >= window - 1:
                yield max_entropy - term_sum / window

    def spans(self, text: str) -> Iterator[Span]:
        """Yield each run with a high-entropy window in full, to avoid partial redaction."""
        for match in re.finditer(self.pattern, text):
            if any(bits >= self.min_bits for bits in self.entropies(match[0])):
                yield Span(self.kind, *match.span())


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=24, min_bits=4.0),
    CharacterClass("entropy_base32", "A-Z2-7", window=24, min_bits=3.65),
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.1),
)

# Common false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^(([A-Z]?[a-z]+|[A-Z]+|[0-9]+)?([/_+-]|$))+$",  # words, numbers, slugs and paths
    r"^[a-z]*([A-Z][a-z]{2,})+[0-9]*$",  # camelCase identifiers
    r"(?i)abcdefgh|01234567",  # sequential characters
    r"(?i)example|placeholder|changeme",  # documentation placeholders
)


@dataclass(frozen=True)
class SecretScanner:
    """A set of secret detectors. The allow-list applies to entropy findings, not known patterns."""

    patterns: tuple[SecretPattern, ...] = KNOWN_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the findings for each text, sorted by start offset and then by detector order.

        Entropy findings that are fully covered by earlier findings are skipped.
        """
        findings: list[list[Span]] = [[] for _ in range(len(texts))]
        for pattern in self.patterns:
            for row, text in _texts_matching(texts, pattern.pattern):
                findings[row].extend(pattern.spans(text))
        for character_class in self.classes:
            for row, text in _texts_matching(texts, character_class.pattern):
                covered = np.zeros(len(text), bool)
                for span in findings[row]:
                    covered[span.start : span.end] = True
                findings[row].extend(
                    span
                    for span in character_class.spans(text)
                    if not covered[span.start : span.end].all()
                    and not self._allows(text[span.start : span.end])
                )
        return [sorted(spans, key=lambda span: span.start) for spans in findings]

    def _allows(self, candidate: str) -> bool:
        return any(re.search(pattern, candidate) for pattern in self.allow_list)


def find_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and a ``spans`` array of ``kind``, ``start`` and ``end`` for every row.

    Null or empty texts have no spans. Rows with null or duplicate ids are processed normally, and
    other columns are ignored. Does not shuffle.
    """
    spans = map_texts(
        documents, lambda texts: pa.array(scanner.scan(texts), _SPANS_TYPE), _SPANS_TYPE
    )
    return documents.select("doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each group of overlapping findings with ``marker``, keeping all rows and columns.

    Texts without findings, including null texts, are unchanged. ``n_chars`` is recomputed.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _redact_spans(texts[row].as_py(), spans, marker) if spans else None
            for row, spans in enumerate(scanner.scan(texts))
        ]
        return pa.array(redacted_texts, pa.string())

    redacted = map_texts(documents, redact_batch, pa.string())
    return with_text(documents, F.coalesce(redacted, documents["text"]))


def _texts_matching(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield matching (index, text) pairs, filtering in Arrow to avoid converting the rest."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], marker]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
