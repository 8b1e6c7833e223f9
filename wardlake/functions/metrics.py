"""Rates, growth and tiers.

Published metrics are ratios of integers. They use decimal division because floating-point error
can make a tie round the wrong way: 23 of 160 is 14.375 percent, but
``23 / 160 * 100`` is 14.374999999999998.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Minimum percentage for each tier, and the default tier for values below all thresholds.
RISK_TIERS = ((20, "HIGH"), (10, "MEDIUM"))
LOWEST_RISK = "LOW"
OUTCOME_TIERS = ((90, "EXCELLENT"), (75, "GOOD"), (60, "FAIR"))
LOWEST_OUTCOME = "NEEDS_IMPROVEMENT"


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers and round to 2 decimals, with ties away from zero; null if undefined."""
    quotient = try_divide(
        numerator.cast("decimal(21,0)"), denominator.cast("decimal(16,0)")
    )
    return F.round(quotient, 2).cast("double")


def rate_pct(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded to 2 decimals."""
    return rounded_ratio(numerator * 100, denominator)


def unrounded_pct(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null on division by zero."""
    return try_divide(numerator * 100.0, denominator)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``; null if ``previous`` is null or 0."""
    return rate_pct(current - previous, previous)


def outcome_score(readmissions: Column, cases: Column) -> Column:
    """Return the percentage of cases that were not readmissions."""
    return rate_pct(cases - readmissions, cases)


def assign_tier(
    value: Column, tiers: Sequence[tuple[float, str]], default_tier: str
) -> Column:
    """Return the highest tier whose threshold ``value`` meets, or ``default_tier`` if it meets none or is null."""
    tier_exprs = (
        when(value >= threshold, name)
        for threshold, name in sorted(tiers, reverse=True)
    )
    return coalesce(*tier_exprs, lit(default_tier))


def risk_tier(readmission_rate: Column) -> Column:
    return assign_tier(readmission_rate, RISK_TIERS, LOWEST_RISK)


def outcome_tier(score: Column) -> Column:
    return assign_tier(score, OUTCOME_TIERS, LOWEST_OUTCOME)
