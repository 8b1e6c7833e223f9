"""Estimate the match probability of two ids from field comparisons (Fellegi and Sunter, 1969).

Agreement on a rare value carries more weight, and the prior odds that two random ids match fall
as the population grows. Evidence that is sufficient in a small population therefore does not
cause false matches in a large one, and no rule depends on a hard size or frequency cutoff.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    least,
    levenshtein,
    lit,
    log,
    soundex,
    struct,
    when,
)

NAME_FIELDS = ("first_name", "surname")
DISTINCTIVE_FIELDS = ("birth_date", "phone", "email")
MATCH_FIELDS = (*NAME_FIELDS, *DISTINCTIVE_FIELDS)

# These fields are correlated within a household, so only the strongest agreement among them counts.
HOUSEHOLD_FIELDS = ("surname", "phone", "email")

SAME, CLOSE, DIFFERENT = OUTCOMES = ("same", "close", "different")

# At this multiple of the average frequency, a distinctive field's value is equally likely to be a default or real.
_DEFAULT_VALUE_FACTOR = 10


def holders(detail: str) -> str:
    """Return the name of the profile column that counts the ids sharing its value of ``detail``."""
    return f"{detail}_holders"


def compare_field(left: Column, right: Column, detail: str) -> Column:
    """Compare one field of two profiles; null if either value is null. Only names can be ``CLOSE``."""
    left_value = left[detail]
    right_value = right[detail]
    outcome = when(left_value == right_value, SAME)
    if detail in NAME_FIELDS:
        outcome = outcome.when(
            (levenshtein(left_value, right_value, 2) >= 0)
            | (soundex(left_value) == soundex(right_value)),
            CLOSE,
        )
    return outcome.when(left_value != right_value, DIFFERENT)


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter model for scoring pairs of profiles.

    Per field, ``shares`` holds the m-probabilities (the rate of each outcome among true matches),
    ``known`` the number of ids with a non-null value, and ``usual_holders`` the average ids per value.
    """

    prior_log_odds: float
    shares: Mapping[str, Mapping[str, float]]
    known: Mapping[str, int]
    usual_holders: Mapping[str, float]

    @classmethod
    def fit(cls, profiles: DataFrame, confirmed_pairs: DataFrame) -> "MatchModel":
        """Fit the model from all profiles and the ``one``/``other`` pairs confirmed by registration desks.

        Pairs that differ in both names and birth date are excluded as mislabeled. Training on them
        would weaken the penalty for a mismatched field.
        """
        comparisons = {
            detail: compare_field(col("one"), col("other"), detail)
            for detail in MATCH_FIELDS
        }
        is_mislabeled = least(
            *(
                comparisons[detail].eqNullSafe(DIFFERENT)
                for detail in (*NAME_FIELDS, "birth_date")
            )
        )
        field_outcomes = [
            (detail, outcome) for detail in MATCH_FIELDS for outcome in OUTCOMES
        ]
        count_exprs = (
            count_if(comparisons[detail] == outcome)
            for detail, outcome in field_outcomes
        )
        num_pairs, *counts = (
            confirmed_pairs.filter(~is_mislabeled)
            .agg(F.count("*"), *count_exprs)
            .first()
        )
        if not num_pairs:
            raise ValueError(
                "no merge notice joins two known patient ids, so there is nothing to learn from"
            )
        smoothed_counts = {key: count + 1 for key, count in zip(field_outcomes, counts)}
        totals = {
            detail: sum(smoothed_counts[detail, outcome] for outcome in OUTCOMES)
            for detail in MATCH_FIELDS
        }

        stat_exprs = (
            struct(F.count(detail), F.sum(1 / col(holders(detail))))
            for detail in MATCH_FIELDS
        )
        num_ids, *field_stats = profiles.agg(F.count("*"), *stat_exprs).first()
        non_null_counts, distinct_counts = (
            dict(zip(MATCH_FIELDS, column)) for column in zip(*field_stats)
        )
        return cls(
            prior_log_odds=math.log(2 * num_pairs / num_ids**2),
            shares={
                detail: {
                    outcome: smoothed_counts[detail, outcome] / totals[detail]
                    for outcome in OUTCOMES
                }
                for detail in MATCH_FIELDS
            },
            known=non_null_counts,
            usual_holders={
                detail: (
                    non_null_counts[detail] / distinct_counts[detail]
                    if non_null_counts[detail]
                    else 1.0
                )
                for detail in MATCH_FIELDS
            },
        )

    def probability(self, left: Column, right: Column) -> Column:
        """Return the match probability of two profiles. Agreement on only names or default values is insufficient."""
        weights = {detail: self._weight(left, right, detail) for detail in MATCH_FIELDS}
        household_weights = [weights.pop(detail) for detail in HOUSEHOLD_FIELDS]
        household_total = sum(
            (least(weight, lit(0.0)) for weight in household_weights),
            greatest(*household_weights, lit(0.0)),
        )
        log_odds = sum(weights.values(), household_total) + self.prior_log_odds
        no_evidence_prob = math.prod(
            1 - self._trust(left, right, detail) for detail in DISTINCTIVE_FIELDS
        )
        return (1 - no_evidence_prob) / (1 + exp(-log_odds))

    def _weight(self, left: Column, right: Column, detail: str) -> Column:
        """Return the log-likelihood ratio of the field's comparison outcome, for a match versus a non-match."""
        outcome = compare_field(left, right, detail)
        m_probs = self.shares[detail]
        left_count = left[holders(detail)]
        right_count = right[holders(detail)]
        return (
            when(
                outcome == SAME,
                log(
                    m_probs[SAME]
                    * self.known[detail]
                    / greatest(left_count - 1, lit(1))
                ),
            )
            .when(
                outcome == CLOSE,
                log(m_probs[CLOSE] * self.known[detail] / (left_count + right_count)),
            )
            .when(outcome == DIFFERENT, math.log(m_probs[DIFFERENT]))
            .otherwise(0.0)
        )

    def _trust(self, left: Column, right: Column, detail: str) -> Column:
        frequency_ratio = left[holders(detail)] / (
            _DEFAULT_VALUE_FACTOR * self.usual_holders[detail]
        )
        return when(
            left[detail] == right[detail], 1 / (1 + frequency_ratio * frequency_ratio)
        ).otherwise(0.0)
