"""Admission trends. All window functions run over per-period aggregates, not individual stays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lag,
    month,
    sqrt,
    unix_date,
    year,
    zeroifnull,
)

from wardlake.functions.dates import (
    month_from_number,
    month_number,
    month_start,
    week_start,
)
from wardlake.functions.metrics import growth_pct
from wardlake.indicators.tallies import mean_length_of_stay, aggregate_stay_totals
from wardlake.operators.series import fill_gaps, previous_value
from wardlake.schema import HOSPITAL_DEPARTMENT

PERIOD_START_FUNCTIONS = {"day": col, "week": week_start, "month": month_start}


def admission_trends(stays: DataFrame, grain: str) -> DataFrame:
    """Compute admissions and growth per hospital department by ``day``, ``week`` or ``month``.

    Growth is measured against the most recent earlier period with admissions, skipping empty
    periods. Use ``calendar_trends`` to compare consecutive calendar months.
    """
    if grain not in PERIOD_START_FUNCTIONS:
        raise ValueError(
            f"grain must be one of {', '.join(PERIOD_START_FUNCTIONS)}, not {grain!r}"
        )
    period = PERIOD_START_FUNCTIONS[grain]("admission_date").alias("period_start")
    unique_diagnoses = count_distinct("diagnosis_code").alias("unique_diagnoses")
    return (
        aggregate_stay_totals(
            stays, *HOSPITAL_DEPARTMENT, period, also=(unique_diagnoses,)
        )
        .withColumn(
            "prev_admissions",
            previous_value("stays", HOSPITAL_DEPARTMENT, "period_start"),
        )
        .select(
            *HOSPITAL_DEPARTMENT,
            "period_start",
            col("stays").alias("total_admissions"),
            mean_length_of_stay().alias("avg_length_of_stay"),
            "unique_diagnoses",
            "prev_admissions",
            growth_pct(col("stays"), col("prev_admissions")).alias("growth_pct"),
        )
    )


def monthly_admission_trends(stays: DataFrame) -> DataFrame:
    """Return monthly admission trends in the gold table's schema."""
    return admission_trends(stays, "month").select(
        *HOSPITAL_DEPARTMENT,
        year("period_start").alias("admission_year"),
        month("period_start").alias("admission_month"),
        "total_admissions",
        "avg_length_of_stay",
        "unique_diagnoses",
        col("prev_admissions").alias("prev_month_admissions"),
        col("growth_pct").alias("mom_growth_pct"),
    )


def calendar_trends(stays: DataFrame) -> DataFrame:
    """Compute gap-filled monthly admissions with month-over-month and year-over-year growth."""
    monthly = stays.groupBy(
        *HOSPITAL_DEPARTMENT, month_number("admission_date").alias("month")
    ).agg(F.count("*").alias("total_admissions"))
    window = Window.partitionBy(*HOSPITAL_DEPARTMENT).orderBy("month")
    total = col("total_admissions")
    return (
        fill_gaps(monthly, HOSPITAL_DEPARTMENT, "month")
        .select(
            *HOSPITAL_DEPARTMENT,
            month_from_number(col("month")).alias("month_start"),
            total,
            lag(total, 1).over(window).alias("prev_month_admissions"),
            lag(total, 12).over(window).alias("prev_year_admissions"),
        )
        .withColumns(
            {
                "mom_growth_pct": growth_pct(total, col("prev_month_admissions")),
                "yoy_growth_pct": growth_pct(total, col("prev_year_admissions")),
            }
        )
    )


def spikes(
    stays: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_admissions: int = 3,
) -> DataFrame:
    """Find days when a hospital's admissions are over ``z_threshold`` standard deviations above its trailing mean.

    Days without admissions count as 0 and add nothing to either sum, so no gap filling is needed. The
    comparison is rearranged to use exact integer arithmetic, so that square root rounding error
    cannot flag a day that is exactly on the threshold.
    """
    daily = stays.groupBy("hospital_id", "admission_date").agg(
        F.count("*").alias("admissions")
    )
    baseline_window = (
        Window.partitionBy("hospital_id")
        .orderBy(unix_date("admission_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("admissions").cast("decimal(14,0)")
    total = col("total")
    sum_squares = col("squares")
    scaled_excess = count * baseline_days - total
    scaled_variance = sum_squares * baseline_days - total * total
    return (
        daily.withColumns(
            {
                "total": zeroifnull(F.sum(count).over(baseline_window)),
                "squares": zeroifnull(F.sum(count * count).over(baseline_window)),
            }
        )
        .filter(
            (count >= min_admissions)
            & (scaled_excess > 0)
            & (scaled_excess * scaled_excess > scaled_variance * z_threshold**2)
        )
        .select(
            "hospital_id",
            "admission_date",
            "admissions",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )
