"""Tests for the date, text, metric and masking column expressions."""

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.builders import make_df, sha
from wardlake.errors import MissingColumnsError
from wardlake.functions import dates, metrics, text
from wardlake.functions.masking import (
    MASK_TEXT,
    Hash,
    MaskDigits,
    Nullify,
    Redact,
    mask,
)


def evaluate_expression(spark, expression, values, dtype="string") -> list:
    df = make_df(spark, {"value": dtype}, [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


def assert_expression_results(
    spark, expression, expected: dict, dtype="string"
) -> None:
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, expression, expected, dtype),
                strict=True,
            )
        )
        == expected
    )


def test_parses_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "05/01/2024",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        dates.parse_iso_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_parses_only_valid_compact_dates_and_timestamps(spark):
    assert_expression_results(
        spark,
        dates.parse_compact_date,
        {"20240229": date(2024, 2, 29), "20240230": None, "202402": None},
    )
    invalid = ["20240105240000", "20240105236000", "20240105", "202401050930001"]
    assert_expression_results(
        spark,
        dates.parse_compact_time,
        {"20240105235959": datetime(2024, 1, 5, 23, 59, 59), **dict.fromkeys(invalid)},
    )


def test_timestamp_literal_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    naive = datetime(2024, 3, 10, 2, 30)
    aware = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    assert tuple(
        session.range(1)
        .select(dates.timestamp_literal(naive), dates.timestamp_literal(aware))
        .first()
    ) == (naive, naive)


def test_micros_between_ignores_session_daylight_saving_time(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    in_dst_gap = dates.timestamp_literal(datetime(2024, 3, 10, 2, 30))
    after_dst_gap = dates.timestamp_literal(datetime(2024, 3, 10, 3, 30, 0, 1))
    assert (
        session.range(1)
        .select(dates.micros_between(in_dst_gap, after_dst_gap))
        .first()[0]
        == 3_600_000_001
    )


def test_age_in_years_increments_on_birthday(spark):
    ages = {
        "2021-02-28": 0,
        "2021-03-01": 1,
        "2024-02-29": 4,
        "2020-02-29": 0,
        "2020-02-28": None,
    }
    assert_expression_results(
        spark,
        lambda as_of: dates.age_in_years(lit(date(2020, 2, 29)), as_of),
        ages,
        "date",
    )


def test_weeks_start_on_monday(spark):
    assert_expression_results(
        spark,
        dates.week_start,
        {"2024-01-07": date(2024, 1, 1), "2024-01-08": date(2024, 1, 8)},
        "date",
    )


def test_canonical_flag_maps_only_known_truthy_values_to_y(spark):
    negative_cases = dict.fromkeys(["true", "no", "\tY", "", None], "N")
    assert_expression_results(
        spark, text.canonical_flag, {" yes ": "Y", "y": "Y", "1": "Y", **negative_cases}
    )


def test_upper_trim_strips_only_ascii_spaces(spark):
    assert_expression_results(
        spark,
        text.upper_trim,
        {" pédiatrie ": "PÉDIATRIE", "er\t": "ER\t", "er\xa0": "ER\xa0", "  ": ""},
    )


def test_plain_letters_lowercases_and_strips_accents_and_punctuation(spark):
    assert_expression_results(
        spark,
        text.plain_letters,
        {"O'Née": "onee", " Smith-JONES ": "smithjones", "Łoś": "los", None: None},
    )


def test_tier_lower_bounds_are_inclusive(spark):
    risk_tiers = {
        20.0: "HIGH",
        19.99: "MEDIUM",
        10.0: "MEDIUM",
        9.99: "LOW",
        None: "LOW",
    }
    assert_expression_results(spark, metrics.risk_tier, risk_tiers, "double")
    outcome_tiers = {
        90.0: "EXCELLENT",
        89.99: "GOOD",
        75.0: "GOOD",
        60.0: "FAIR",
        59.99: "NEEDS_IMPROVEMENT",
    }
    assert_expression_results(spark, metrics.outcome_tier, outcome_tiers, "double")


def test_rate_pct_rounds_half_away_from_zero(spark):
    assert_expression_results(
        spark,
        lambda numerator: metrics.rate_pct(numerator, lit(160)),
        {23: 14.38, -23: -14.38},
        "bigint",
    )


def test_growth_pct_is_null_when_previous_value_is_zero_or_null(spark):
    assert_expression_results(
        spark,
        lambda previous: metrics.growth_pct(lit(15), previous),
        {10: 50.0, 0: None, None: None},
        "int",
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**12)),
        min_size=20,
        max_size=60,
    )
)
def test_rate_pct_matches_decimal_arithmetic(spark, counts):
    df = make_df(spark, "part bigint, whole bigint", counts).select(
        metrics.rate_pct(col("part"), col("whole"))
    )
    expected = [
        (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for part, total in counts
    ]
    assert [row[0] for row in df.collect()] == list(map(float, expected))


def test_hash_preserves_nulls_and_is_whitespace_sensitive(spark):
    assert_expression_results(
        spark, Hash(), {"P1": sha("P1"), " P1": sha(" P1"), None: None}
    )
    assert_expression_results(spark, Hash("s:"), {"P1": sha("s:P1"), None: None})
    assert "s:" not in repr(Hash("s:"))


def test_redact_also_masks_nulls(spark):
    assert_expression_results(spark, Redact(), {"Jane": MASK_TEXT, None: MASK_TEXT})


def test_non_ascii_digits_are_masked_only_when_enabled(spark):
    assert_expression_results(
        spark, MaskDigits(), {"+1 (555) ５": "+* (***) ５", None: None}
    )
    assert_expression_results(
        spark, MaskDigits(any_script=True), {"+1 (555) ５": "+* (***) *"}
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text(), min_size=10, max_size=40))
def test_mask_digits_preserves_non_digit_characters(spark, values):
    translation_table = str.maketrans("0123456789", "*" * 10)
    assert evaluate_expression(spark, MaskDigits(), values) == [
        value.translate(translation_table) for value in values
    ]


def test_mask_preserves_column_order_and_types(spark):
    df = make_df(spark, "born date, name string, ward int", [("1980-01-02", "Jane", 4)])
    masked_df = mask(df, {"name": Redact(), "born": Nullify()})
    assert masked_df.dtypes == df.dtypes
    assert tuple(masked_df.first()) == (None, MASK_TEXT, 4)


def test_mask_rejects_policy_with_unknown_column(spark):
    with pytest.raises(MissingColumnsError, match="emial"):
        mask(make_df(spark, "email string", []), {"emial": Redact()})
