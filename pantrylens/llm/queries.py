"""Queries that run the corpus operators with production settings, given a session and a folder.

Tables are stored at ``<folder>/<name>.parquet``. Each query reports on every row of its table,
replacing large outputs with digests so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.llm.chat import format_chats
from pantrylens.llm.decontamination import measure_contamination
from pantrylens.llm.html_extraction import extract_main_text
from pantrylens.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from pantrylens.llm.minhash import SimilaritySettings
from pantrylens.llm.near_duplicates import group_near_duplicates
from pantrylens.llm.packing import place_pieces
from pantrylens.llm.repeats import remove_repeats
from pantrylens.llm.search import quantize, top_inner_products
from pantrylens.llm.secrets import KNOWN_PATTERNS, find_secrets
from pantrylens.llm.tokenization import TextEncoder, tokenize_into_pieces
from pantrylens.llm.url_filter import ALLOW, BLOCK, build_rule_index, classify_urls
from pantrylens.runtime import summary_frame

SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# URL filter rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbors of each embedding whose id is a multiple of ``every``.

    All other embeddings are searched and ranked by inner product.
    """
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    documents = read_table(spark, folder, "documents")
    predictions = identify_languages(documents, train_corpus_language_model(documents))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def train_corpus_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on the corpus labels, holding out a quarter of the documents for evaluation."""
    return train_language_model(documents.filter(~_is_held_out()))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Unmatched pages are allowed."""
    rules = summary_frame(spark, URL_RULES, "host string, path string, verdict string")
    classified = classify_urls(
        read_table(spark, folder, "pages"), build_rule_index(rules)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's known-pattern match counts and digest, plus all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return measure_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_dir)


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, split and pack ``documents``, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoder = TextEncoder.from_file(path, END_OF_DOCUMENT, wordwise=True)
    pieces = tokenize_into_pieces(documents, encoder, SEQUENCE_TOKENS)
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, without site boilerplate, and its length in code points."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations with their training spans, dropping prefixes of longer conversations."""
    return format_chats(read_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's repeats of 200 bytes or more, with a digest of the bytes kept."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag which ones are kept."""
    documents = read_table(spark, folder, "documents")
    return group_near_duplicates(documents, SimilaritySettings(shingle_words=4))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
