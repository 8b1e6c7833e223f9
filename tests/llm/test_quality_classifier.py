"""Tests for the factorisation machine and the quality filter built on it. Low-quality samples are synthetic."""

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from tests.builders import make_df, collect_sorted_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_from_texts,
    generate_text,
    with_conflicting_columns,
)
from wardlake.llm.factorisation import FactorisationMachine
from wardlake.llm.quality_classifier import QualityClassifier
from wardlake.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(50, 5))
    indices = np.arange(0, 50, 4)
    values = rng.normal(size=13)
    pairs = combinations(zip(indices, values), 2)
    interactions = sum(
        parameters[i, 1:] @ parameters[j, 1:] * x * y for (i, x), (j, y) in pairs
    )
    assert FactorisationMachine(parameters).margin(indices, values) == pytest.approx(
        parameters[indices, 0] @ values + interactions
    )


def test_sharded_training_learns_xor_and_is_deterministic(spark):
    cases = [
        {"indices": [a, 2 + b], "values": [1.0, 1.0], "label": a ^ b}
        for a, b in product((0, 1), repeat=2)
    ]
    rows = [
        case | {"values": [1.0, 1.0 + i / 10_000]}
        for i in range(1100)
        for case in cases
    ]
    train_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    model = FactorisationMachine.fit(train_df, features=4, passes=2)
    assert [
        round(model.probability(np.array(case["indices"]), np.ones(2)))
        for case in cases
    ] == [0, 1, 1, 0]
    refitted_model = FactorisationMachine.fit(
        train_df.repartition(3), features=4, passes=2
    )
    assert np.array_equal(model.parameters, refitted_model.parameters)


def test_metadata_features_distinguish_identical_texts(spark):
    docs = make_corpus_from_texts(spark, ["the same"] * 40).withColumn(
        "links", when(col("doc_id") % 2 == 1, 1000)
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(30)]
    )
    filtered_df = QualityClassifier.fit(
        docs, labels_df, metadata=["links", "source"], max_examples=20
    ).keep_good(docs)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(1, 40, 2)
    ]


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    low_quality_rows = [
        (100 + seed, generate_text(seed, 60).replace(" ", "### ")) for seed in range(10)
    ]
    prose_rows = [(200 + seed, generate_text(seed, 60)) for seed in range(10)]
    docs = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_ROWS, *low_quality_rows, *prose_rows]),
        "score",
        "features",
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (4, 1),
        (8, 0),
        (8, 1),
        (7, 1),
        (999, 0),
    ]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [
            *edge_case_labels,
            *(
                (row[0], int(row[0] >= 200))
                for row in low_quality_rows[1:] + prose_rows[1:]
            ),
        ],
    )
    classifier = QualityClassifier.fit(docs, labels_df)

    scores = set(
        collect_sorted_rows(classifier.score(docs), coalesce("text", lit("")), "score")
    )
    assert len(scores) == len(dict(scores)) and all(
        0 <= score <= 1 for _, score in scores
    )
    filtered_df = classifier.keep_good(docs)
    retained_ids = [row.doc_id for row in filtered_df.collect()]
    assert filtered_df.columns == docs.columns
    assert (
        retained_ids.count(4) == 2
        and {None, 7, 200} <= set(retained_ids)
        and 100 not in retained_ids
    )


def test_classifier_without_labels_rejects_no_rows(spark):
    classifier = QualityClassifier.fit(
        make_corpus(spark, []), make_df(spark, LABEL_SCHEMA, [])
    )
    assert set(
        collect_sorted_rows(
            classifier.score(make_corpus(spark, EDGE_CASE_ROWS)), "score"
        )
    ) == {(0.5,)}
    assert classifier.keep_good(make_corpus(spark, [])).collect() == []


def test_held_out_recall_meets_threshold_for_each_class(spark, medium_data):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    }
    held_out = [
        row
        for row in quality_scores(spark, medium_data).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in held_out if labels[row.doc_id] == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0
