"""Detect and remove benchmark passages in training data using only built-in Spark functions.

A word is a run of letters, digits and non-ASCII characters, with A-Z lowercased. Each sequence of
``window`` consecutive words in a benchmark item is an n-gram; a shorter item is a single n-gram.
The n-grams are broadcast as a hash set, every word position in every document is probed against
it, and hits are verified word by word. A benchmark that exceeds the broadcast limit falls back to
a shuffle join, with the same result.

Null texts have no words. Items with no words are ignored, and an item with a null id produces hits
but is not listed. Each document row is evaluated on its own text, even with a null or duplicate id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.llm.cluster import MaterializedTable, store
from pantrylens.llm.columns import ascii_lower, or_empty, row_key, with_text

WINDOW = 13

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
# Hashing a prefix of this many words filters out most positions before the full n-gram is built.
_OPENING_WORDS = 3
# Scan texts in overlapping chunks so that the exploded per-word rows don't carry the full text.
_STRETCH_WORDS = 256


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``items`` and ``contaminated`` for each row.

    ``hit_words`` holds the zero-based positions of the words covered by a benchmark n-gram, and
    ``items`` the sorted ids of the matching benchmark items. A document is contaminated if it has
    at least one hit and the hits cover at least ``min_percent`` of its words.
    """
    hits = _find_ngram_hits(documents, benchmark, window)
    n_words = F.regexp_count(or_empty(documents["text"]), F.lit(_WORD)).cast("long")
    counts = documents.select(
        "doc_id", row_key(documents).alias("key"), n_words.alias("n_words")
    )
    return (
        counts.join(hits.lookup.drop("n_words"), "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("hit_words", F.array()).alias("hit_words"),
            F.coalesce("items", F.array()).alias("items"),
        )
        .withColumn("contaminated", _is_contaminated(min_percent))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags and return the rest unchanged."""
    hits = _find_ngram_hits(documents, benchmark, window)
    contaminated = store(
        hits.rows.filter(_is_contaminated(min_percent)).select("key"), 24
    ).lookup
    return documents.join(
        contaminated, row_key(documents) == contaminated["key"], "left_anti"
    )


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Remove matched words and their trailing separators, keeping all rows and columns."""
    hits = _find_ngram_hits(documents, benchmark, window).lookup
    packed = documents.select(
        row_key(documents).alias("key"), F.struct("*").alias("row")
    )
    text = F.col("row.text")
    hit_words = F.col("hit_words")
    tokens = F.col("pieces")
    tokenized = F.regexp_extract_all(text, F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    # The explode forces a single evaluation; otherwise Spark would re-tokenize for every word.
    joined = packed.join(hits, "key", "left").withColumn(
        "pieces", F.explode(F.array(F.when(hit_words.isNotNull(), tokenized)))
    )
    clean_positions = F.array_except(
        F.sequence(F.lit(0), F.col("n_words") - 1), hit_words
    )
    clean_text = F.concat(
        F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        F.array_join(
            F.transform(clean_positions, lambda position: F.get(tokens, position)), ""
        ),
    )
    rows = joined.select(
        F.col("row").withField("text", F.coalesce(clean_text, text)).alias("row")
    )
    return with_text(rows.select("row.*"), F.col("text"))


def _is_contaminated(min_percent: int) -> Column:
    n_hits = F.size("hit_words").cast("long")
    return (n_hits > 0) & (100 * n_hits >= min_percent * F.col("n_words").cast("long"))


def _find_ngram_hits(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> MaterializedTable:
    """Return ``key``, ``n_words``, ``hit_words`` and ``items`` for documents with a match."""
    ngrams = _build_benchmark_ngrams(benchmark, window)
    min_length = ngrams.rows.agg(F.min(F.size("gram"))).first()[0] or window
    prefix_length = min(min_length, _OPENING_WORDS)
    prefixes = ngrams.rows.select(
        _prefix_hash(F.col("gram"), F.lit(0), prefix_length),
        F.size("gram").alias("length"),
    )
    windows = _explode_word_windows(
        documents.select(row_key(documents).alias("key"), "text"), window
    )
    matches = (
        windows.select(
            "key",
            "n_words",
            "place",
            "ahead",
            _prefix_hash(F.col("stretch"), F.col("step"), prefix_length),
        )
        .join(store(prefixes.distinct()).lookup, "opening")
        .withColumn("ahead", F.slice("ahead", 1, F.col("length")))
        .withColumn("hash", F.xxhash64("ahead"))
        .join(ngrams.lookup, "hash")
        .filter(F.col("ahead") == F.col("gram"))
    )
    hit_positions = F.sequence("place", F.col("place") + F.size("gram") - 1)
    per_document = (
        matches.select(
            "key", "n_words", "items", F.explode(hit_positions).alias("word")
        )
        .groupBy("key", "n_words")
        .agg(
            F.sort_array(F.collect_set("word")).alias("hit_words"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "items"
            ),
        )
    )
    return store(per_document, 4 * F.size("hit_words") + _array_bytes("items"))


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> MaterializedTable:
    """Return each distinct n-gram as an array of words, with its ``hash`` and source ``items``."""
    windows = _explode_word_windows(
        benchmark.select(F.col("item_id").alias("key"), "text"), window
    )
    ngrams = (
        windows.filter((F.col("place") == 0) | (F.size("ahead") == window))
        .groupBy(F.col("ahead").alias("gram"))
        .agg(F.sort_array(F.collect_set("key")).alias("items"))
        .withColumn("hash", F.xxhash64("gram"))
    )
    return store(ngrams, _array_bytes("gram") + _array_bytes("items"))


def _explode_word_windows(texts: DataFrame, window: int) -> DataFrame:
    """Emit a row per word position (``place``) with up to ``window`` words from it (``ahead``)."""
    words = F.col("words")
    chunk_start = F.col("first")
    offset = F.col("step")
    tokenized = F.regexp_extract_all(
        ascii_lower(or_empty(F.col("text"))), F.lit(_WORD), 0
    )
    chunk_starts = F.sequence(F.lit(0), F.size(words), F.lit(_STRETCH_WORDS))
    n_offsets = F.least(F.size("stretch"), F.lit(_STRETCH_WORDS))
    return (
        texts.select("key", tokenized.alias("words"))
        .withColumn("first", F.explode(chunk_starts))
        .select(
            "key",
            "first",
            F.size(words).alias("n_words"),
            F.slice(words, chunk_start + 1, _STRETCH_WORDS + window - 1).alias(
                "stretch"
            ),
        )
        .withColumn(
            "step",
            F.explode(F.when(n_offsets > 0, F.sequence(F.lit(0), n_offsets - 1))),
        )
        .withColumns(
            {
                "place": chunk_start + offset,
                "ahead": F.slice("stretch", offset + 1, window),
            }
        )
    )


def _prefix_hash(words: Column, start: Column, count: int) -> Column:
    return F.xxhash64(*(F.get(words, start + offset) for offset in range(count))).alias(
        "opening"
    )


def _array_bytes(name: str) -> Column:
    return 16 * F.size(name) + F.octet_length(F.col(name).cast("string"))
