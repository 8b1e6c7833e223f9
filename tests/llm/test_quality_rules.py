"""Tests for text metrics and the quality rule cascade. All low-quality samples are synthetic."""

import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import assert_true, isnull

from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_corpus_from_texts,
    get_physical_plan,
    generate_text,
    read_stored_documents,
    with_conflicting_columns,
    split_words,
)
from wardlake.llm.corpus import sanitized_text
from wardlake.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    RuleEstimate,
    apply_rules,
    order_rules_for_cascade,
    estimate_rules,
    run_cascade,
)
from wardlake.llm.queries import quality_rule_verdicts
from wardlake.llm.text_measures import text_metrics


def plain_measures(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_implementation(spark):
    rng, fragments = Random(7), [
        "a ",
        "a ",
        "b ",
        "A",
        "é𐐀",
        "\n",
        "\n",
        "\r",
        "\xa0",
        "#",
        "<|>",
        "\x0b",
    ]
    texts = [
        *(row[1] for row in EDGE_CASE_ROWS),
        *("".join(rng.choices(fragments, k=size // 4)) for size in range(300)),
    ]
    actual = collect_sorted_rows(
        make_corpus_from_texts(spark, texts), "doc_id", text_metrics(sanitized_text())
    )
    assert [tuple(metrics) for _, metrics in actual] == list(map(plain_measures, texts))


def test_each_default_rule_rejects_its_target_defect(spark):
    clean_text = generate_text(1, 200)
    lines = [generate_text(seed, 12) for seed in range(10)]
    text_by_rule = {
        None: clean_text,
        "few_words": generate_text(1, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "repeated_lines": "\n".join(
            [generate_text(2, 60), *["Supercalifragilistic"] * 20]
        ),
        "odd_word_length": " ".join(word * 5 for word in clean_text.split()),
        "many_symbols": clean_text.replace(" ", " | "),
        "mostly_capitals": clean_text.upper(),
        "mostly_digits": generate_text(1, 200, "0123456789"),
        "exclamation_runs": clean_text.replace(" ", "!! "),
        "broken_encoding": clean_text.replace("a", "�"),
        "bullet_list": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}.. " for line in lines),
        "placeholder_text": f"{clean_text} Lorem ipsum",
    }
    assert set(text_by_rule) == {None, *(rule.name for rule in DEFAULT_RULES)}
    verdicts = collect_sorted_rows(
        run_cascade(
            make_corpus_from_texts(spark, text_by_rule.values()), DEFAULT_RULES
        ),
        "doc_id",
        "rejected_by",
        "kept",
    )
    assert verdicts == [
        (doc_id, name, name is None) for doc_id, name in enumerate(text_by_rule)
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    raises_on_empty = Rule("later", lambda text: assert_true(text != "").isNotNull())
    docs_df = make_corpus_from_texts(spark, ["", "a"]).repartition(1)
    verdicts_df = run_cascade(
        docs_df, [Rule("empty", lambda text: text == ""), raises_on_empty]
    )
    assert collect_sorted_rows(verdicts_df, "rejected_by") == [("empty",), (None,)]


def test_orders_rules_by_rejection_rate_per_unit_cost():
    stats_by_rule = {
        "slow": (0.9, 10),
        "useless": (0, 2),
        "sharp": (0.2, 1),
        "idle": (0, 1),
    }
    estimates = [
        RuleEstimate(Rule(name, isnull), *stats)
        for name, stats in stats_by_rule.items()
    ]
    assert [rule.name for rule in order_rules_for_cascade(estimates)] == [
        "sharp",
        "slow",
        "idle",
        "useless",
    ]


def test_selectivity_estimate_uses_requested_sample_size(spark):
    docs_df = make_corpus_from_texts(spark, ["" if i % 4 else "a" for i in range(1000)])
    (estimate,) = estimate_rules(
        docs_df, [Rule("empty", lambda text: text == "")], sample_size=101
    )
    assert 0.6 < estimate.rejected_share < 0.9 and estimate.seconds > 0
    assert round(estimate.rejected_share * 101, 6).is_integer()


def test_rejects_only_short_edge_case_rows(spark):
    verdicts_df = apply_rules(
        with_conflicting_columns(
            make_corpus(spark, EDGE_CASE_ROWS), "kept", "rejected_by"
        )
    )
    assert collect_sorted_rows(verdicts_df, "doc_id", "kept") == sort_rows(
        (row[0], len(split_words(row[1])) >= 50) for row in EDGE_CASE_ROWS
    )
    assert apply_rules(make_corpus(spark, []), DEFAULT_RULES[:2]).collect() == []


def test_report_matches_reference_metrics_and_quality_labels(spark, medium_data):
    report_df = quality_rule_verdicts(spark, medium_data)
    assert not re.search("Python|Arrow", get_physical_plan(report_df))
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    for row in read_stored_documents(medium_data):
        counts = plain_measures(row["text"])
        assert rows_by_id[row["doc_id"]][1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())

    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    labelled_rows = [(rows_by_id[row["doc_id"]], row["quality"]) for row in labels]
    label_matches = [
        row.kept == quality for row, quality in labelled_rows if not row.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
