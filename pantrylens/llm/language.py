"""Language identification by word frequencies, backing off to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its known n-grams, using the longest n-gram size with a match. Each text is
assigned the language with the highest total word score (Jauhiainen, Lindén and Jauhiainen, 2016).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.llm import batches
from pantrylens.llm.cluster import store
from pantrylens.operators.keyed import top_per_key
from pantrylens.runtime import shuffle_partitions

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
# Longer words are learned and scored only by their n-grams, which bounds the model size in bytes.
_LONGEST_STORED_WORD = 40
# The value of ``gram`` for features that are whole words.
_WHOLE_WORD = 0
# A feature unseen in a language scores this far below the rarest known feature, in log space.
_UNSEEN_PENALTY = 2.0
_GUESS = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("n_words", pa.int64())]
)


class _FeatureTable:
    """Sparse per-language scores for one feature type: whole words or n-grams of one size."""

    def __init__(self, entries: pa.Table, languages: list[str]) -> None:
        entries = entries.sort_by("feature")
        features = entries["feature"].combine_chunks().dictionary_encode()
        self._numbers = {
            name: i for i, name in enumerate(features.dictionary.to_pylist())
        }
        self._edges = batches.run_offsets(np.bincount(features.indices))
        self._language = pc.index_in(entries["lang"], pa.array(languages)).to_numpy()
        log_frequency = np.log(entries["frequency"].to_numpy())
        self._gain = log_frequency - log_frequency.min() + _UNSEEN_PENALTY
        self._width = len(languages)

    def mean_gains(self, features: Iterable[str], counts: np.ndarray) -> np.ndarray:
        """Return the mean score per language for each run of ``counts[i]`` features.

        Unknown features are ignored, and a run with no known features scores 0.
        """
        codes = np.fromiter(map(self._numbers.get, features, repeat(-1)), np.int32)
        run_ids = batches.run_indices(counts)[codes >= 0]
        codes = codes[codes >= 0]
        entry_counts = self._edges[codes + 1] - self._edges[codes]
        entries = batches.concat_ranges(self._edges[codes], entry_counts)
        flat_indices = (
            np.repeat(run_ids, entry_counts) * self._width + self._language[entries]
        )
        sums = np.bincount(flat_indices, self._gain[entries], len(counts) * self._width)
        known_counts = np.bincount(run_ids, minlength=len(counts))
        return sums.reshape(-1, self._width) / np.maximum(known_counts, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Relative frequencies: a table of ``lang``, ``gram`` (0: word), ``feature``, ``frequency``."""

    frequencies: pa.Table

    @cached_property
    def languages(self) -> list[str]:
        """The model's languages in lexicographic order, which is also the tie-breaking order."""
        return sorted(self.frequencies["lang"].unique().to_pylist())

    @cached_property
    def _tables(self) -> dict[int, _FeatureTable]:
        """The feature tables in backoff order: whole words, then n-grams by decreasing size."""
        gram_sizes = self.frequencies["gram"].unique().to_pylist()
        return {
            size: _FeatureTable(
                self.frequencies.filter(pc.field("gram") == size), self.languages
            )
            for size in sorted(
                gram_sizes, key=lambda size: (size != _WHOLE_WORD, -size)
            )
        }

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language, confidence score and word count for each text."""
        tokens = batches.split_tokens(pc.utf8_lower(texts))
        words = [_WORD.findall(token) for token in tokens.vocabulary]
        word_counts = np.fromiter(map(len, words), np.int64)
        n_words = batches.run_sums(word_counts[tokens.codes], tokens.counts)
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.languages:
            gains = batches.run_sums(
                self._gains(list(chain.from_iterable(words))), word_counts
            )
            has_words = n_words > 0
            totals = np.column_stack(
                [
                    batches.run_sums(gain[tokens.codes], tokens.counts)
                    for gain in gains.T
                ]
            )[has_words]
            # Words in a text are not independent, so evidence grows only with sqrt(n_words).
            logits = (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(
                n_words[has_words, None]
            )
            language[has_words] = np.array(self.languages, object)[
                totals.argmax(axis=1)
            ]
            score[has_words] = 1 / np.exp(logits).sum(axis=1)
        columns = [pa.array(language, pa.string()), score, n_words]
        return pa.StructArray.from_arrays(columns, fields=list(_GUESS))

    def _gains(self, words: list[str]) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for gram_size, table in self._tables.items():
            pending = [words[index] for index in unscored.tolist()]
            if gram_size == _WHOLE_WORD:
                gains[unscored] = table.mean_gains(
                    pending, np.ones(len(pending), np.int64)
                )
            else:
                padded = [f" {word} " for word in pending]
                counts = np.maximum(
                    np.fromiter(map(len, padded), np.int64) - gram_size + 1, 0
                )
                gains[unscored] = table.mean_gains(
                    _char_ngrams(padded, gram_size), counts
                )
            unscored = unscored[~gains[unscored].any(axis=1)]
        return gains


def train_language_model(
    labelled: DataFrame,
    documents_per_language: int = 4000,
    max_features: int = 1_000_000,
    max_gram_size: int = 5,
) -> LanguageModel:
    """Learn word and n-gram frequencies from ``text`` and ``lang``, skipping rows with a null.

    Each language is trained on full, deduplicated texts, downsampled by hash to about
    ``documents_per_language`` if it has more. The model keeps the most frequent features per
    language and feature type, up to ``max_features`` in total, which bounds its broadcast size.
    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels, which suggests the wrong column.
    """
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    sizes = store(
        rows.dropna(subset="lang").groupBy("lang").count(), F.octet_length("lang")
    )
    if sizes.count > MAX_LANGUAGES:
        raise ValueError(
            f"Found {sizes.count} languages, but at most {MAX_LANGUAGES} fit a model."
        )
    sample = (
        rows.dropna()
        .join(sizes.lookup, "lang")
        .filter(F.pmod(F.xxhash64("text"), F.col("count")) < documents_per_language)
        .select("lang", "text")
        .distinct()
    )
    words = batches.map_texts(sample, _extract_words, pa.list_(pa.string()))
    occurrences = sample.select("lang", F.explode_outer(words).alias("word"))
    word_counts = occurrences.groupBy("lang", "word").agg(F.count("word").alias("uses"))
    counts = store(_count_features(word_counts, max_gram_size))
    keys = ["lang", "gram"]
    totals = counts.rows.groupBy(*keys).agg(F.sum("uses").alias("total"))
    limit = max(1, max_features // (max(sizes.count, 1) * (max_gram_size + 1)))
    top_features = top_per_key(
        counts.rows, keys, [F.desc("uses"), F.asc("feature")], limit, "place"
    )
    frequency = (F.col("uses") / F.col("total")).alias("frequency")
    return LanguageModel(
        top_features.join(totals, keys).select(*keys, "feature", frequency).toArrow()
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``n_words`` for each row's text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    is empty. Ties are broken by lexicographic language order. Rows with null or duplicate ids are
    processed like any other row, extra columns are ignored, and no shuffle is needed.
    """
    predictions = documents.select(
        "doc_id", _predict_language(documents, model).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return, unchanged, the rows predicted to be in ``languages`` (default: all in the model).

    Texts with no letters and predictions below ``min_score`` are dropped. An empty model cannot
    make predictions, so it keeps every text that has letters.
    """
    prediction = _predict_language(documents, model)
    if not model.languages:
        return documents.filter(prediction["n_words"] > 0)
    is_allowed = prediction["lang_pred"].isin(
        model.languages if languages is None else list(languages)
    )
    return documents.filter(is_allowed & (prediction["score"] >= min_score))


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return batches.map_texts(
        documents, lambda texts: broadcast_model.value.guess(texts), _GUESS
    )


def _count_features(word_counts: DataFrame, max_gram_size: int) -> DataFrame:
    """Count whole words and the character n-grams of space-padded words, per language."""
    words = word_counts.filter(F.col("uses") > 0)
    word = F.col("word")
    gram_size = F.col("gram")
    longest_ngram = F.col("start")
    whole_words = words.filter(F.length(word) <= _LONGEST_STORED_WORD).select(
        "lang", F.lit(_WHOLE_WORD).alias("gram"), word.alias("feature"), "uses"
    )
    # Extract the longest n-gram at each position in one pass; the shorter ones are its prefixes.
    longest_ngrams = F.regexp_extract_all(
        F.concat(F.lit(" "), word, F.lit(" ")), F.lit(f"(?=(.{{1,{max_gram_size}}})).")
    )
    ngrams = (
        words.repartition(shuffle_partitions(words), "word")
        .select("lang", "uses", F.explode(longest_ngrams).alias("start"))
        .withColumn("gram", F.explode(F.sequence(F.lit(1), F.length(longest_ngram))))
        .select(
            "lang",
            "gram",
            F.substring(longest_ngram, 1, gram_size).alias("feature"),
            "uses",
        )
    )
    features = whole_words.unionByName(ngrams).groupBy("lang", "gram", "feature")
    return features.agg(F.sum("uses").alias("uses"))


def _extract_words(texts: pa.Array) -> pa.Array:
    words = [_WORD.findall(text) for text in pc.utf8_lower(texts).to_pylist()]
    return pa.array(words, pa.list_(pa.string()))


def _char_ngrams(words: list[str], size: int) -> Iterator[str]:
    return (
        word[start : start + size]
        for word in words
        for start in range(len(word) - size + 1)
    )
