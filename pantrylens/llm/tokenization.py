"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import ascii_letters, ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pantrylens.llm import batches

#: Token ids are stored contiguously as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 600_000
_LONGEST_REMEMBERED_WORD = 32
_WORDS_PER_CALL = 512
_DIVIDER = "\x01"
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_PIECE = pa.struct(
    [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
)


@dataclass(frozen=True)
class TextEncoder:
    """A text encoder built from a ``tokenizers`` definition and an end-of-document token id.

    Set ``wordwise`` if the tokenizer drops whitespace and never uses context across it. Each
    distinct word is then encoded once and cached, which gives the same ids much faster. If the
    tokenizer also lowercases or splits off punctuation, "Word," and "word" share a cache entry.
    """

    definition: str
    end_id: int
    wordwise: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, wordwise: bool = False) -> TextEncoder:
        """Load the tokenizer definition on the driver. Executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, wordwise)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _remembered(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _ignores_case(self) -> bool:
        normalizer = self._tokenizer.normalizer
        if normalizer is None or any(map(str.isalpha, self._added_tokens)):
            return False
        return normalizer.normalize_str(ascii_uppercase) == ascii_lowercase

    @cached_property
    def _is_cut_off(self) -> np.ndarray:
        """Mask of punctuation bytes that the pre-tokenizer splits from a preceding letter."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_split = np.zeros(256, bool)
        if pre_tokenizer is not None:
            for punct in set(punctuation).difference(*self._added_tokens):
                parts = [
                    part
                    for part, _ in pre_tokenizer.pre_tokenize_str(
                        f"a{punct}a a {punct}"
                    )
                ]
                is_split[ord(punct)] = parts == ["a", punct, "a", "a", punct]
        return is_split

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Mask of token ids whose token has the model's end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            ends_word[list(vocabulary.values())] = [
                token.endswith(suffix) for token in vocabulary
            ]
        return ends_word

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        if self.wordwise:
            words = batches.split_tokens(self._spaced(texts), self._folded)
            encoded_vocab = pa.array(
                self._encode_words(words.vocabulary), pa.large_binary()
            )
            content, sizes = batches.from_binary(encoded_vocab.take(words.codes))
            ids = content.view(ID_TYPE)
            counts = batches.run_sums(sizes, words.counts) // ID_TYPE.itemsize
        else:
            ids, counts = self._encode_each(texts.to_pylist())
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

    def _spaced(self, texts: pa.Array) -> pa.Array:
        """Insert a space wherever the tokenizer would split punctuation from a preceding letter."""
        content, sizes = batches.from_binary(texts)
        punct_indices = np.flatnonzero(self._is_cut_off[content[1:]]) + 1
        splits = punct_indices[_IS_LETTER[content[punct_indices - 1]]]
        offsets = batches.run_offsets(sizes)
        spaced = np.insert(content, splits, ord(" "))
        n_inserted = np.diff(np.searchsorted(splits, offsets))
        return batches.to_binary(spaced, sizes + n_inserted).view(pa.string())

    def _folded(self, words: pa.Array) -> pa.Array:
        """Lowercase alphabetic words if the tokenizer is case-insensitive.

        Other words are unchanged because case matters in special tokens and next to accents.
        """
        if not self._ignores_case:
            return words
        return pc.if_else(pc.utf8_is_alpha(words), pc.ascii_lower(words), words)

    def _encode_text(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
            map(len, ids), np.int64
        )

    def _encode_divided(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` as one delimited string, at half the cost of ``_encode_each``.

        Falls back to ``_encode_each`` if the delimiter is not a single id or a word has that id.
        """
        delimiter_ids = self._encode_text(_DIVIDER)
        ids = self._encode_text(f" {_DIVIDER} ".join([*words, ""]))
        is_delimiter = np.isin(ids, delimiter_ids)
        if len(delimiter_ids) != 1 or is_delimiter.sum() != len(words):
            return self._encode_each(words)
        return ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words, omitting delimiters if each has exactly one end-of-word token."""
        ids = self._encode_text(" ".join(words))
        word_ends = np.flatnonzero(self._ends_word[ids])
        if len(word_ends) != len(words):
            return self._encode_divided(words)
        return ids, np.diff(word_ends, prepend=-1)

    def _encode_unknown(self, words: np.ndarray) -> np.ndarray:
        encoded = np.empty(len(words), object)
        use_fast_path = (
            np.fromiter(map(str.isalpha, words), bool, len(words))
            & self._ends_word.any()
        )
        for mask, encode in (
            (use_fast_path, self._encode_letters),
            (~use_fast_path, self._encode_divided),
        ):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                encoded_batch = batches.to_binary(
                    *encode(words[batch_indices].tolist())
                )
                encoded[batch_indices] = encoded_batch.to_numpy(zero_copy_only=False)
        return encoded

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        cache = self._remembered
        encoded = np.fromiter(map(cache.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(encoded, None))
        encoded[misses] = self._encode_unknown(words[misses])
        # Evict the newest entries first, since frequent words tend to be cached early.
        while cache and len(cache) + len(misses) > _REMEMBERED_WORDS:
            cache.popitem()
        cache.update(
            (word, ids)
            for word, ids in zip(words[misses], encoded[misses], strict=True)
            if len(word) <= _LONGEST_REMEMBERED_WORD
        )
        return encoded


def tokenize_into_pieces(
    documents: DataFrame, encoder: TextEncoder, max_tokens: int
) -> DataFrame:
    """Return ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and binary ``ids`` per piece.

    Only documents longer than ``max_tokens`` are split, and only their last piece can be shorter.
    A null or empty text yields one piece containing the end-of-document id. Rows with null or
    duplicate ids are processed normally, and other columns are ignored. Does not shuffle.
    """
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids, counts = broadcast_encoder.value.encode(texts)
        n_pieces = -(-counts // max_tokens)
        starts = batches.positions_in_runs(batches.run_indices(n_pieces)) * max_tokens
        lengths = np.minimum(np.repeat(counts, n_pieces) - starts, max_tokens)
        columns = [starts, lengths, batches.to_binary(ids, lengths)]
        pieces = pa.StructArray.from_arrays(columns, fields=list(_PIECE))
        return pa.ListArray.from_arrays(batches.run_offsets(n_pieces), pieces)

    pieces = F.posexplode_outer(
        batches.map_texts(documents, tokenize_batch, pa.list_(_PIECE))
    )
    exploded = documents.select("doc_id", pieces.alias("piece", "cut"))
    return exploded.select("doc_id", "piece", "cut.*")
