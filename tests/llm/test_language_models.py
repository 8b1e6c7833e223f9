"""Tests for prediction by partial matching (PPM) and the unigram baseline against reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, shiftright, when

from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    make_corpus_from_texts,
    read_stored_documents,
    with_conflicting_columns,
    split_words,
)
from wardlake.llm.counting import ROWS_PER_SALT, get_most_frequent, with_item_values
from wardlake.llm.ppm import PpmModel
from wardlake.llm.queries import language_model_scores
from wardlake.llm.unigram import UnigramModel

TRAINING = [
    "abracadabra",
    "Abra cadabra abra",
    "",
    None,
    EDGE_CASE_ROWS[3][1],
    EDGE_CASE_ROWS[3][1],
]


def build_reference_ppm(train_texts: list[str | None], order: int):
    """Return a function that computes a text's PPM code length using an explicit byte exclusion set."""

    def extract_ngrams(text: str | None) -> list[tuple[bytes, int]]:
        padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    trie = defaultdict(Counter)
    for (context, byte), count in Counter(
        ngram for text in train_texts for ngram in extract_ngrams(text)
    ).items():
        for start in range(order + 1):
            trie[context[start:]][byte] += count

    @cache
    def compute_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for successors in filter(
            None, (trie.get(context[start:]) for start in range(order + 1))
        ):
            denominator = sum(
                count for symbol, count in successors.items() if symbol not in excluded
            ) + len(successors)
            if byte in successors:
                return escape_prob * successors[byte] / denominator
            escape_prob *= len(successors) / denominator
            excluded |= set(successors)
        return escape_prob / (256 - len(excluded))

    return lambda text: -sum(
        math.log2(compute_probability(*ngram)) for ngram in extract_ngrams(text)
    )


def build_reference_unigram(train_texts: list[str | None]):
    """Return a scorer mapping text to (n_tokens, n_known, log10_probability), and the training token count."""

    def tokenize(text: str | None) -> list[str | None]:
        return [*split_words(ascii_lower(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1

    def score(text: str | None) -> tuple:
        freqs = [counts[token] for token in tokenize(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / denominator) for count in freqs),
        )

    return score, counts.total()


def assert_close(actual: list[tuple], expected) -> None:
    assert actual == [pytest.approx(row) for row in sort_rows(expected)]


@pytest.mark.parametrize(("order", "broadcast_items"), [(0, 5), (3, 0), (6, 1000)])
def test_edge_case_code_lengths_are_independent_of_broadcast_limit(
    spark, order, broadcast_items
):
    model = PpmModel.fit(make_corpus_from_texts(spark, TRAINING), order)
    score_ppm = build_reference_ppm(TRAINING, order)
    scores_df = model.score(
        with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS), "bits"),
        broadcast_items,
    )
    assert_close(
        collect_sorted_rows(scores_df, "doc_id", "bits"),
        ((doc_id, score_ppm(text)) for doc_id, text, *_ in EDGE_CASE_ROWS),
    )


def test_probabilities_sum_to_one_for_each_context(spark):
    model = PpmModel.fit(make_corpus_from_texts(spark, TRAINING), order=3)
    contexts = lit(
        [
            int.from_bytes(context, "big")
            for context in (b"abr", b"xbr", b"xxa", b"xxx", b"\xff" * 3)
        ]
    )
    ngrams_df = spark.range(256).select("id", explode(contexts).alias("context"))
    lengths_df = model.code_lengths(
        ngrams_df.select(
            (col("context").cast("bigint") * 256 + col("id")).alias("item")
        )
    )
    totals_df = lengths_df.groupBy(shiftright("item", 8)).agg(
        F.sum(F.pow(2.0, -col("bits")))
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1.0] * 5)


def test_edge_case_unigram_scores_match_reference_with_low_broadcast_limit(spark):
    docs = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))
    score_unigram, train_tokens = build_reference_unigram(
        [text for _, text, lang, _ in EDGE_CASE_ROWS if lang != "de"]
    )
    model = UnigramModel.fit(docs.filter(~col("lang").eqNullSafe("de")))
    actual = collect_sorted_rows(
        model.score(docs, broadcast_items=100),
        "doc_id",
        "n_tokens",
        "n_known",
        "log10_probability",
    )
    assert model.tokens == train_tokens
    assert_close(
        actual, ((doc_id, *score_unigram(text)) for doc_id, text, *_ in EDGE_CASE_ROWS)
    )


def test_join_salts_only_hot_keys_without_duplicating_rows(spark):
    join_key = (
        when(col("id") < 400, "known")
        .when(col("id") < 800, "unseen" * 50)
        .otherwise(F.hex("id"))
    )
    skewed_df = spark.range(810).select(col("id").alias("row"), join_key.alias("item"))
    lookup_df = spark.sql(
        "VALUES ('known', 1), (hex(800), 2), ('unused', 3) AS known(item, value)"
    )
    joined = with_item_values(skewed_df, lookup_df, rows_per_salt=20).collect()
    assert Counter(row.value for row in joined) == {1: 400, 2: 1, None: 409}
    assert max(Counter((row.item, row.salt) for row in joined).values()) < 40
    assert {row.salt for row in joined if row.row >= 800} == {0}


def test_scores_match_reference_for_seen_and_unseen_hot_keys(spark):
    texts = [f"unseen abra {i}" for i in range(2 * ROWS_PER_SALT + 1)]
    train_df = make_corpus_from_texts(spark, TRAINING)
    docs = make_corpus_from_texts(spark, texts)
    (score_unigram, _), score_ppm = build_reference_unigram(
        TRAINING
    ), build_reference_ppm(TRAINING, order=2)
    for model, column, reference_fn in (
        (
            UnigramModel.fit(train_df),
            "log10_probability",
            lambda text: score_unigram(text)[2],
        ),
        (PpmModel.fit(train_df, order=2), "bits", score_ppm),
    ):
        assert_close(
            collect_sorted_rows(model.score(docs, broadcast_items=0), "doc_id", column),
            enumerate(map(reference_fn, texts)),
        )


def test_models_fitted_on_empty_input_fall_back_to_uniform(spark):
    empty_df = make_corpus(spark, [])
    docs = make_corpus_from_texts(spark, ["é b"])
    untrained = PpmModel.fit(empty_df, order=1)
    assert collect_sorted_rows(untrained.score(docs), "bits", "bits_per_byte") == [
        (40.0, 8.0)
    ]
    assert untrained.score(empty_df).collect() == []
    assert collect_sorted_rows(
        UnigramModel.fit(empty_df).score(docs),
        "n_tokens",
        "n_known",
        "log10_probability",
    ) == [(3, 0, 0.0)]


def test_broadcast_limit_is_respected_when_counts_tie(spark):
    counts_df = spark.range(1000).withColumn(
        "count", when(col("id") < 7, 50).otherwise(1)
    )
    assert [
        get_most_frequent(counts_df, limit).count() for limit in (6, 999, 1000)
    ] == [0, 7, 1000]


def test_corpus_is_scored_by_models_fitted_on_training_split(spark, small_data):
    texts = {row["doc_id"]: row["text"] for row in read_stored_documents(small_data)}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    (score_unigram, train_tokens), score_ppm = build_reference_unigram(
        train_texts
    ), build_reference_ppm(train_texts, order=4)
    columns = [
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    assert_close(
        collect_sorted_rows(language_model_scores(spark, small_data), *columns),
        (
            (
                doc_id,
                held_out[doc_id],
                train_tokens,
                *score_unigram(text),
                -score_ppm(text) * math.log10(2),
            )
            for doc_id, text in texts.items()
        ),
    )
