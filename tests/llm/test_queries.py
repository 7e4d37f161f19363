"""Tests for the corpus queries and pipeline on sample and empty tables."""

from __future__ import annotations

import os
import re
from collections import Counter
from html import unescape

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pantrylens.llm import equivalent_sql, queries
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    collect_multiset,
    replace_random_words,
    random_text,
)

TABLES = ("documents", "embeddings", "pages", "benchmark", "conversations")


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "name",
    [
        "nearest_embeddings",
        "url_verdicts",
        "benchmark_contamination",
        "near_duplicate_groups",
    ],
)
def test_query_matches_equivalent_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(equivalent_sql, name.upper()))
        actual_df = getattr(queries, name)(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert collect_multiset(actual_df) == Counter(expected.fetchall())


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    corpus_dir = os.path.join(os.path.dirname(sample_dir), "sf0.01")
    predictions_df = queries.document_languages(spark, corpus_dir).filter("held_out")
    documents_df = queries.read_table(spark, corpus_dir, "documents")
    confusion = collect_multiset(
        predictions_df.join(documents_df, "doc_id"), "lang", "lang_pred"
    )
    assert confusion.total() > 200
    assert (
        sum(n for (lang, pred), n in confusion.items() if lang == pred)
        >= 0.97 * confusion.total()
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = Counter()
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert collect_multiset(queries.page_texts(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_embeddings,
        queries.document_languages,
        queries.url_verdicts,
        queries.secret_findings,
        queries.benchmark_contamination,
        queries.packed_pieces,
        queries.page_texts,
        queries.chat_transcripts,
        queries.repeated_passages,
        queries.near_duplicate_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_pipeline_stage_produces_expected_output(spark, frame, tmp_path):
    question = random_text(1, 30)
    benchmark_df = frame([(1, question)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [
        random_text(2, 300),
        "12345 !!!",
        None,
        replace_random_words(random_text(2, 300), 1, 2),
        f"{random_text(3, 100)} {question}",
        # Dummy password, not a real credential.
        f"{random_text(4, 50)} password=made.up-value",
        random_text(5, 3000),
    ]
    rows = [(n, text, "xx", None, len(text or "")) for n, text in enumerate(texts)]
    documents_df = frame(
        [*rows, rows[0]], f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars long"
    )
    expected_dtypes = documents_df.dtypes
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == expected_dtypes
        stage(spark, documents_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        documents_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs[name] = sorted(documents_df.collect(), key=lambda row: row.doc_id)
    assert [[row.doc_id for row in rows] for rows in stage_outputs.values()] == [
        [0, 0, 3, 4, 5, 6],
        [0, 4, 5, 6],
        [0, 5, 6],
        [0, 5, 6],
        [0, 5, 6, 6],
    ]
    redacted = f"{random_text(4, 50)} [REDACTED]"
    assert [row.text for row in stage_outputs["secret_scan"]] == [
        texts[0],
        redacted,
        texts[6],
    ]
