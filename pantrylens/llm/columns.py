"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "struct<doc_id: long, text_hash: long>"

_URL = "://([^/?#]*)([^?#]*)"


def or_empty(text: Column) -> Column:
    """Convert ``text`` to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def digest(content: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to make collisions negligible in any corpus."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def row_key(documents: DataFrame) -> Column:
    """Build a join key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return F.struct(
        documents["doc_id"], F.xxhash64(documents["text"].cast("string"))
    ).cast(ROW_KEY)


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = documents.withColumn("text", text)
    if "n_chars" not in updated.columns:
        return updated
    return updated.withColumn("n_chars", F.length("text").cast("long"))


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``.

    Returns an empty string if there is no ``://``.
    """
    return ascii_lower(F.regexp_extract(or_empty(url), _URL, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no ``://``."""
    return F.regexp_extract(or_empty(url), _URL, 2)
