"""Tests for language identification on two synthetic languages."""

from __future__ import annotations

import pyarrow as pa
import pytest

from pantrylens.llm import language
from pantrylens.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from pantrylens.runtime import summary_frame
from tests.llm.corpus import DOCUMENT_SCHEMA, collect_multiset, with_clashing_columns

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    ("kala maka lama kama zorzo", "aa"),
    ("Kala, lala! mala", "aa"),
    ("zorz rozo orzo zoro zorr", "zz"),
    ("rorzo zorzor ozzo", "zz"),
    (None, "aa"),
    ("qqq qqq", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_clashing_columns(summary_frame(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    )


def guess(model, text):
    return model.guess(pa.array([text]))[0].as_py()


def test_frequencies_are_normalized_per_language(model):
    frequencies = {
        tuple(row.values())[:3]: row["frequency"]
        for row in model.frequencies.to_pylist()
    }
    assert model.languages == ["aa", "zz"]
    assert frequencies["aa", 0, "kala"] == 2 / 8
    assert frequencies["aa", 5, " kala"] == 2 / 17


def test_known_word_takes_precedence_over_character_ngrams(model):
    assert guess(model, "zorzo")["lang_pred"] == "aa"
    assert guess(model, "zorzoro")["lang_pred"] == "zz"


def test_unseen_words_back_off_to_character_unigrams(model):
    assert guess(model, "XKXMX")["lang_pred"] == "aa"
    assert guess(model, "xzxrx")["lang_pred"] == "zz"


def test_scores_long_text_without_truncation(model):
    prediction = guess(model, "kala " * 200_000 + "zorz " * 400_000)
    assert prediction == {"lang_pred": "zz", "score": 1.0, "n_words": 600_000}


def test_classifies_each_edge_case_row(frame, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "Kala"),
        (4, "Kala"),
        (None, "zorz"),
        (5, "日本"),
    ]
    documents_df = with_clashing_columns(frame(rows, DOCUMENT_SCHEMA))
    predictions = identify_languages(documents_df, model).collect()
    assert [row.lang_pred for row in predictions[:6]] == [
        "und",
        "und",
        "und",
        "aa",
        "aa",
        "zz",
    ]
    assert predictions[6].lang_pred in model.languages
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    assert all(0.5 <= row.score <= 1 for row in predictions[3:])
    filtered_df = filter_by_language(documents_df, model, ["aa"], min_score=0.6)
    assert collect_multiset(filtered_df) == collect_multiset(
        documents_df.filter("doc_id = 4")
    )


def test_breaks_ties_alphabetically_and_respects_max_features(frame):
    tied_df = frame([("one two three", "bb"), ("one two three", "aa")], LABELLED_SCHEMA)
    model = train_language_model(tied_df, max_features=24)
    assert len(model.frequencies) == 24
    assert guess(model, "one") == {"lang_pred": "aa", "score": 0.5, "n_words": 1}


def test_empty_model_drops_only_texts_without_letters(frame):
    model = train_language_model(frame([], LABELLED_SCHEMA))
    documents_df = frame([(1, "kala"), (2, "42")], DOCUMENT_SCHEMA)
    assert collect_multiset(identify_languages(documents_df, model), "lang_pred") == {
        ("und",): 2
    }
    assert collect_multiset(filter_by_language(documents_df, model)) == {(1, "kala"): 1}


def test_training_rejects_too_many_languages(frame, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="2 languages"):
        train_language_model(frame(TRAINING_ROWS, LABELLED_SCHEMA))
