"""Heuristic quality rules applied as a short-circuit cascade, using only DataFrame operations.

A text is rejected by the first rule it fails, and the remaining rules are skipped. Rule order affects
runtime but not which texts are kept. Each rule is therefore timed on a sample, and the
rules with the most rejections per second run first.

The default thresholds follow Rae et al., Scaling Language Models (2021), relaxed to suit any
language with space-delimited words.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    try_divide,
    when,
)

from wardlake.llm.corpus import (
    bounded_sample,
    deterministic_uniform,
    sanitized_text,
    word_count,
    words,
)
from wardlake.llm.text_measures import (
    duplicate_count,
    non_blank_lines,
    evaluate_once,
    repeated_word_count,
    symbol_count,
    total_length,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_NUM_SAMPLE_TASKS = 4

# Rule timings below this, over the whole sample, are indistinguishable from scheduling noise.
_TIMER_RESOLUTION_SECONDS = 0.005


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` builds a predicate from non-null text; a null result counts as a pass."""

    name: str
    rejects: Callable[[Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    rule: Rule
    rejected_share: float
    seconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / self.seconds


def is_too_short(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def is_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    return 100 * n_repeat_words.cast("bigint") > MAX_REPEATED_PERCENT * n_words.cast(
        "bigint"
    )


def _match_ratio_exceeds(pattern: str, max_ratio: float) -> Callable[[Column], Column]:
    """Build a predicate that is true when ``pattern`` matches more than ``max_ratio`` of a text's characters."""
    return lambda text: total_length(
        regexp_extract_all(text, lit(pattern), 0)
    ) > max_ratio * length(text)


def _line_ratio_exceeds(pattern: str, max_ratio: float) -> Callable[[Column], Column]:
    """Build a predicate that is true when over ``max_ratio`` of non-blank lines, and at least three, match ``pattern``."""

    def exceeds_threshold(lines: Column) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern))) > greatest(
            max_ratio * size(lines), lit(2)
        )

    return lambda text: evaluate_once(non_blank_lines(text), exceeds_threshold)


def _has_repeated_phrases(text: Column) -> Column:
    return evaluate_once(
        words(text),
        lambda tokens: is_repetitive(size(tokens), repeated_word_count(tokens)),
    )


def _has_repeated_lines(text: Column) -> Column:
    def exceeds_thresholds(lines: Column) -> Column:
        too_many_duplicates = duplicate_count(lines) > 0.3 * size(lines)
        return too_many_duplicates & (
            total_length(array_distinct(lines)) < 0.7 * total_length(lines)
        )

    return evaluate_once(non_blank_lines(text), exceeds_thresholds)


def _has_abnormal_word_length(text: Column) -> Column:
    return evaluate_once(
        words(text),
        lambda tokens: ~try_divide(total_length(tokens), size(tokens)).between(2, 15),
    )


BASE_RULES = (
    Rule("few_words", lambda text: is_too_short(word_count(text))),
    Rule("repeated_phrases", _has_repeated_phrases),
)

STYLE_RULES = (
    Rule("repeated_lines", _has_repeated_lines),
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("many_symbols", lambda text: symbol_count(text) > 0.04 * length(text)),
    Rule("mostly_capitals", _match_ratio_exceeds(r"\p{Lu}+", 0.4)),
    Rule("mostly_digits", _match_ratio_exceeds(r"[0-9]+", 0.3)),
    Rule("exclamation_runs", _match_ratio_exceeds(r"[!?]{2,}", 0.05)),
    Rule("broken_encoding", _match_ratio_exceeds(r"[�\x00-\x08\x0E-\x1F]+", 0.01)),
    Rule("bullet_list", _line_ratio_exceeds(r"^\s*+[-*•‣◦]", 0.9)),
    Rule("cut_off_lines", _line_ratio_exceeds(r"(?:\.\.\.|…)\s*+$", 0.3)),
    Rule("placeholder_text", lambda text: text.rlike("(?i)lorem ipsum")),
)

DEFAULT_RULES = BASE_RULES + STYLE_RULES


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_size: int = 2000,
    seed: int = 0,
) -> list[RuleEstimate]:
    """Measure each rule's rejection rate and runtime on a cached sample, excluding the baseline scan time."""
    sampled_docs = bounded_sample(
        docs, sample_size, deterministic_uniform(seed, "doc_id")
    )
    sample = (
        sampled_docs.select(sanitized_text().alias("text"))
        .repartition(_NUM_SAMPLE_TASKS)
        .persist()
    )

    def run_timed_count(condition: Column) -> tuple[int, float]:
        count_df = sample.filter(condition).agg(F.count("*"))
        start_time = time.perf_counter()
        return count_df.collect()[0][0], time.perf_counter() - start_time

    try:
        n_rows = max(sample.count(), 1)
        scan_seconds = min(
            run_timed_count(octet_length("text") > bound)[1] for bound in (0, 1)
        )
        measurements = [
            (rule, *run_timed_count(rule.rejects(col("text")))) for rule in rules
        ]
    finally:
        sample.unpersist()
    return [
        RuleEstimate(
            rule, count / n_rows, max(elapsed - scan_seconds, _TIMER_RESOLUTION_SECONDS)
        )
        for rule, count, elapsed in measurements
    ]


def order_rules_for_cascade(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending ``rejection_per_cost``. Rules that rejected nothing are ordered cheapest first."""
    return [
        estimate.rule
        for estimate in sorted(
            estimates, key=lambda e: (-e.rejection_per_cost, e.seconds)
        )
    ]


def run_cascade(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rejected_by`` (the name of the first failed rule) and ``kept`` (true if all rules pass)."""
    failures = [when(rule.rejects(sanitized_text()), rule.name) for rule in rules]
    rejected_by = coalesce(*failures, lit(None).cast("string"))
    return docs.withColumn("rejected_by", rejected_by).withColumn(
        "kept", col("rejected_by").isNull()
    )


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_size: int = 2000
) -> DataFrame:
    """Order the rules by profiling them on a sample, then run the cascade on all rows.

    ``kept`` depends only on the text. If a text fails several rules, ``rejected_by`` depends on the measured
    timings; use ``run_cascade`` for a deterministic order. Null or empty text fails only ``few_words``.
    """
    return run_cascade(
        docs, order_rules_for_cascade(estimate_rules(docs, rules, sample_size))
    )
