"""Tests for language identification: parity with a reference implementation and held-out accuracy."""

import math
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
import regex

from tests.builders import collect_sorted_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_from_texts,
    generate_text,
    read_stored_documents,
    with_conflicting_columns,
)
from wardlake.llm.language_id import PENALTY, LanguageModel, identify_languages
from wardlake.llm.queries import document_languages

TRAINING = [
    (1, generate_text(1, 300, "abcde"), "one"),
    (2, generate_text(2, 300, "cdefé"), "two"),
    (3, generate_text(3, 50, "abcde"), "one"),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(make_corpus(spark, [*TRAINING, (4, "xyz xyz", None)]))


def features(word: str, length: int) -> list[str]:
    """Return the word's character n-grams, or the word itself if ``length`` is zero."""
    ngrams = (f" {word} "[i : i + length] for i in range(len(word) + 3 - length))
    return [ngram for ngram in ngrams if ngram != " "] if length else [word]


def reference_prediction(text: str) -> tuple[str, float]:
    counts = {
        (lang, length): Counter() for lang in ("one", "two") for length in range(6)
    }
    for _, train_text, lang in TRAINING:
        for word, length in product(regex.findall(r"\p{L}+", train_text), range(6)):
            counts[lang, length].update(features(word, length))

    words = regex.findall(r"\p{L}+", text.lower())
    totals = {"one": 0.0, "two": 0.0}
    for word in words:
        for length in (0, 5, 4, 3, 2, 1):
            if matched := [
                feature
                for feature in features(word, length)
                if any(counts[lang, length][feature] for lang in totals)
            ]:
                for lang in totals:
                    freqs = (
                        counts[lang, length][feature] / counts[lang, length].total()
                        for feature in matched
                    )
                    totals[lang] += sum(
                        math.log10(freq) if freq else -PENALTY for freq in freqs
                    ) / len(matched)
                break
    best_lang = max(totals, key=totals.get)
    return best_lang, 1 / sum(
        10 ** ((total - totals[best_lang]) / math.sqrt(len(words)))
        for total in totals.values()
    )


def test_scores_match_reference_for_known_words_and_all_backoff_levels(model):
    texts = [
        TRAINING[0][1][:30].upper(),
        "qaq",
        "qéq 12 qqq",
        *(generate_text(seed, 2, "abcdeféq") for seed in range(30)),
    ]
    for text, prediction in zip(
        texts, model.predict(pa.array(texts)).to_pylist(), strict=True
    ):
        lang, score = reference_prediction(text)
        assert (prediction["lang_pred"], prediction["score"]) == (
            lang,
            pytest.approx(score),
        )


def test_long_text_is_not_truncated_and_text_without_letters_is_undetermined(
    spark, model
):
    long_text = f"{generate_text(7, 20_000, 'abcde')} {generate_text(8, 60_000, 'cdefé')} {'f' * 100_000}"
    docs = with_conflicting_columns(
        make_corpus_from_texts(spark, [None, "", "12 -- ́", "日本語", long_text]),
        "score",
    )
    assert collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    ) == [
        *((doc_id, "und", 0.0) for doc_id in range(3)),
        (3, "one", 0.5),
        (4, "two", 1.0),
    ]


def test_fit_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))
    empty_df = make_corpus(spark, [])
    actual = collect_sorted_rows(
        identify_languages(edge_case_df, LanguageModel.fit(edge_case_df)),
        "doc_id",
        "lang_pred",
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and {
        (7, "en"),
        (8, "de"),
        (None, "de"),
        (None, "und"),
    } <= set(actual)
    untrained = LanguageModel.fit(empty_df)
    assert set(
        collect_sorted_rows(
            identify_languages(edge_case_df, untrained), "lang_pred", "score"
        )
    ) == {("und", 0.0)}
    assert identify_languages(empty_df, untrained).collect() == []


def test_sampling_keeps_rare_language_and_model_respects_max_features(spark):
    rows = [
        *((doc_id, generate_text(doc_id, 40), "common") for doc_id in range(500)),
        (500, "xyz zyx xyz", "rare"),
    ]
    capped_model = LanguageModel.fit(
        make_corpus(spark, rows), max_documents=20, max_features=50
    )
    assert len(capped_model.words) <= 2 * 50 and len(capped_model.grams) <= 2 * 5 * 50
    assert capped_model.predict(pa.array(["zyx", generate_text(900, 9)])).field(
        "lang_pred"
    ).to_pylist() == ["rare", "common"]


def test_held_out_accuracy_meets_threshold(spark, medium_data):
    labels = {row["doc_id"]: row["lang"] for row in read_stored_documents(medium_data)}
    rows = document_languages(spark, medium_data).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0.25 * len(labels)
