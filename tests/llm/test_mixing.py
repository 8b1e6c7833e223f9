"""Tests for mixing sources to target weights."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.builders import collect_sorted_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_corpus,
    get_physical_plan,
    read_stored_documents,
    with_conflicting_columns,
    split_words,
)
from wardlake.llm.mixing import MixPlan, Mixture, water_fill
from wardlake.llm.queries import source_mix, build_standard_mixture
from wardlake.session import defaults


def reference_targets(
    sizes: list[int], weights: list[int], budget, max_epochs: int
) -> list[float]:
    """Compute water-filling targets in exact arithmetic, capping one over-allocated source at a time."""
    capped = set()
    while True:
        remaining_budget = Fraction(budget) - sum(sizes[i] * max_epochs for i in capped)
        level = remaining_budget / (
            sum(weight for i, weight in enumerate(weights) if i not in capped) or 1
        )
        targets = [
            size * max_epochs if i in capped else level * weights[i]
            for i, size in enumerate(sizes)
        ]
        over_cap = [
            i for i, target in enumerate(targets) if target > sizes[i] * max_epochs
        ]
        if not over_cap:
            return list(map(float, targets))
        capped.add(over_cap[0])


def assert_standard_mix(decisions: list, rows: list[tuple]) -> None:
    """Assert that ``decisions`` match the standard mixture for ``rows``, one (text, source) tuple per document."""
    sizes = defaultdict(list)
    for text, source in rows:
        sizes[source].append(len(split_words(text)))
    names = sorted(sizes, key=lambda name: (name is None, name))
    totals = [sum(sizes[name]) for name in names]
    targets = reference_targets(
        totals, [(3, 1, 2)[i % 3] for i in range(len(names))], 1.5 * sum(totals), 2
    )
    for name, total, target in zip(names, totals, targets, strict=True):
        source_rows = [row for row in decisions if row.source == name]
        assert sorted(row.size for row in source_rows) == sorted(sizes[name])
        assert all(
            (row.source_size, row.target) == (total, pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= max(sizes[name]) / 2
        )


@pytest.mark.parametrize("budget", [0, 30, 900, 2000, 10**6])
def test_water_fill_redistributes_excess_from_capped_sources(spark, budget):
    sizes = [1, 10, 100, 1000, 0, 50]
    weights = [8, 4, 2, 1, 5, 0]
    sources_df = spark.createDataFrame(
        list(zip(range(6), sizes, weights)), "place int, source_size long, weight int"
    )
    targets = [
        target
        for _, target in collect_sorted_rows(
            water_fill(sources_df.coalesce(1), budget, 2), "place", "target"
        )
    ]
    assert targets == pytest.approx(reference_targets(sizes, weights, budget, 2))


def test_each_source_is_within_half_a_document_of_target(spark, medium_data):
    mix_df = source_mix(spark, medium_data)
    assert not re.search("Python|Arrow", get_physical_plan(mix_df))
    assert_standard_mix(
        mix_df.collect(),
        [(row["text"], row["source"]) for row in read_stored_documents(medium_data)],
    )


def test_mix_depends_on_seed_not_row_order_or_partitioning(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id % 7), None, "abc"[doc_id % 3])
        for doc_id in range(900)
    ]

    def collect_mix(docs, seed: int, **options) -> list[tuple]:
        plan = MixPlan(
            docs,
            Mixture({"a": 1, "b": 3}, budget=0.6, max_epochs=4, seed=seed),
            **options,
        )
        return collect_sorted_rows(plan.mixed(), "doc_id", "source")

    baseline = collect_mix(make_corpus(spark, rows), seed=1)
    assert baseline == collect_mix(
        make_corpus(spark, rows[::-1]).repartition(5), seed=1, broadcast_sources=0
    )
    assert baseline != collect_mix(make_corpus(spark, rows), seed=2)
    assert {(source, copies) for (_, source), copies in Counter(baseline).items()} == {
        ("a", 1),
        ("b", 1),
        ("b", 2),
    }


def test_weights_follow_source_name_order_across_partitions(spark):
    names = [*sorted(f"{letter}{i}" for letter in "aZé𐐀" for i in range(100)), None]
    docs = make_corpus(
        spark,
        [
            (doc_id, "some words", None, name)
            for doc_id, name in enumerate(reversed(names))
        ],
    )
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sources_df = MixPlan(docs, build_standard_mixture()).sources
    expected = [(rank, name, (3, 1, 2)[rank % 3]) for rank, name in enumerate(names)]
    assert collect_sorted_rows(sources_df, "place", "source", "weight") == expected


def test_edge_case_mix_preserves_columns_and_matches_decisions(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_ROWS), "copies", "target"
    )
    plan = MixPlan(docs, build_standard_mixture())
    decisions = plan.decisions().collect()
    mixed_df = plan.mixed()
    assert_standard_mix(
        decisions, [(text, source) for _, text, _, source in EDGE_CASE_ROWS]
    )
    assert mixed_df.columns == docs.columns
    expected_counts = Counter(
        row.doc_id for row in decisions for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_corpus_without_words_produces_empty_mix(spark):
    for rows in ([], [(1, None), (2, " ")]):
        assert (
            MixPlan(make_corpus(spark, rows), build_standard_mixture())
            .mixed()
            .collect()
            == []
        )
