"""Treatment outcome indicators. A stay that is not flagged as a readmission counts as a recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, when

from wardlake.functions.dates import age_in_years, nullify_placeholder_birth_date
from wardlake.functions.metrics import (
    outcome_score,
    outcome_tier,
    assign_tier,
    unrounded_pct,
)
from wardlake.functions.text import diagnosis_category
from wardlake.indicators.tallies import mean_length_of_stay, aggregate_stay_totals
from wardlake.operators.ranking import top_n_rows

DIAGNOSIS_GROUP = ("diagnosis_code", "diagnosis_desc", "department")

# Lower bound of each age band. Ages 90 and over share one band because so few people reach them.
AGE_BANDS = ((0, "0-17"), (18, "18-44"), (45, "45-64"), (65, "65-89"), (90, "90+"))


def aggregate_outcomes(stays: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the case count, mean length of stay, readmissions, outcome score and tier per group."""
    return (
        aggregate_stay_totals(stays, *group_cols)
        .select(
            *stays.select(*group_cols).columns,
            col("stays").alias("total_cases"),
            mean_length_of_stay().alias("avg_los_days"),
            col("flagged").alias("readmissions"),
            outcome_score(col("flagged"), col("stays")).alias("outcome_score"),
        )
        .withColumn("outcome_category", outcome_tier(col("outcome_score")))
    )


def treatment_outcomes(stays: DataFrame) -> DataFrame:
    """Aggregate outcomes by diagnosis code, description and department."""
    return aggregate_outcomes(stays, *DIAGNOSIS_GROUP)


def compute_category_recovery(stays: DataFrame) -> DataFrame:
    """Compute recovery rates per diagnosis category."""
    return aggregate_outcomes(
        stays, diagnosis_category("diagnosis_code").alias("diagnosis_category")
    ).select(
        "diagnosis_category",
        "total_cases",
        "readmissions",
        "avg_los_days",
        col("outcome_score").alias("recovery_rate_pct"),
        "outcome_category",
    )


def commonest_diagnoses(stays: DataFrame, count: int = 50) -> DataFrame:
    """Return the top diagnosis and department groups by case count, with their share of all stays."""
    case_counts = aggregate_stay_totals(stays, *DIAGNOSIS_GROUP).select(
        *DIAGNOSIS_GROUP, col("stays").alias("total_cases")
    )
    grand_total = case_counts.agg(F.sum("total_cases")).scalar()
    top_groups = top_n_rows(
        case_counts, [desc("total_cases"), *map(asc_nulls_last, DIAGNOSIS_GROUP)], count
    )
    return top_groups.withColumn(
        "share_pct", unrounded_pct(col("total_cases"), grand_total)
    )


def compute_demographic_outcomes(
    unmasked_stays: DataFrame, min_stays: int = 11
) -> DataFrame:
    """Compute readmission rates per department, age band and gender.

    Metrics are suppressed (null) for groups with fewer than ``min_stays`` stays. The input must be
    unmasked because silver has no birth dates. The output exposes only the age band.
    """
    age = age_in_years(nullify_placeholder_birth_date(), col("admission_date"))
    stays_with_age_band = unmasked_stays.withColumn("age", age).withColumn(
        "age_band", assign_tier(col("age"), AGE_BANDS, "unknown")
    )
    meets_min_stays = col("stays") >= min_stays
    return aggregate_stay_totals(
        stays_with_age_band, "department", "age_band", "gender"
    ).select(
        "department",
        "age_band",
        "gender",
        when(meets_min_stays, col("stays")).alias("stays"),
        when(meets_min_stays, unrounded_pct(col("flagged"), col("stays"))).alias(
            "readmission_rate_pct"
        ),
        (~meets_min_stays).alias("suppressed"),
    )
