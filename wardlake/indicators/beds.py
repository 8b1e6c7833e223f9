"""Bed occupancy and length-of-stay indicators."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    unix_date,
    when,
)

from wardlake.functions.text import diagnosis_category
from wardlake.operators.series import fill_gaps
from wardlake.schema import HOSPITAL_DEPARTMENT


def census(stays: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute daily admissions, discharges, occupied beds and open stays per hospital for a date range.

    Each stay is exploded into two events rather than one row per night, so a discharge date that is
    off by decades does not inflate the row count. Events outside the range are clamped to the day
    before or after it, and occupancy is a running sum over the days. Stays with a discharge date
    before their admission date are excluded.
    """
    day_before = unix_date(lit(first_day)) - 1
    day_after = unix_date(lit(last_day)) + 1
    is_open = col("discharge_date").isNull()
    event_dates = posexplode(array("admission_date", "discharge_date")).alias(
        "position", "event_date"
    )
    is_admission = col("position") == 0
    clamped_day = greatest(day_before, least(unix_date("event_date"), day_after))
    daily_counts = (
        stays.filter(is_open | (col("discharge_date") >= col("admission_date")))
        .select("hospital_id", "discharge_date", event_dates)
        .filter(col("event_date").isNotNull())
        .groupBy("hospital_id", clamped_day.alias("day"))
        .agg(
            count_if(is_admission).alias("admissions"),
            count_if(~is_admission).alias("discharges"),
            count_if(is_open).alias("opened"),
        )
    )
    cumulative_window = Window.partitionBy("hospital_id").orderBy("day")
    return (
        fill_gaps(
            daily_counts, ["hospital_id"], "day", first=day_before, last=day_after
        )
        .select(
            "hospital_id",
            date_from_unix_date("day").alias("census_date"),
            "admissions",
            "discharges",
            F.sum(col("admissions") - col("opened") - col("discharges"))
            .over(cumulative_window)
            .alias("occupied"),
            F.sum("opened").over(cumulative_window).alias("open_stays"),
        )
        .filter(col("census_date").between(first_day, last_day))
    )


def compute_exact_stay_percentiles(stays: DataFrame) -> DataFrame:
    """Compute exact length-of-stay percentiles and extreme outlier counts per hospital department.

    Uses the nearest-rank method on a histogram of lengths, which remains small regardless of the
    number of stays.
    """
    length_of_stay = col("length_of_stay_days")
    cumulative_window = Window.partitionBy(*HOSPITAL_DEPARTMENT).orderBy(length_of_stay)
    department_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("no_longer") * 100 >= col("stays") * percent, length_of_stay)
        ).over(department_window)

    percentiles = {
        f"p{percent}_days": percentile(percent) for percent in (25, 50, 75, 95)
    }
    outlier_threshold = col("p75_days") + 3 * (col("p75_days") - col("p25_days"))
    return (
        stays.filter(length_of_stay >= 0)
        .groupBy(*HOSPITAL_DEPARTMENT, length_of_stay)
        .agg(count("*").alias("of_length"))
        .withColumns(
            {
                "no_longer": F.sum("of_length").over(cumulative_window),
                "stays": F.sum("of_length").over(department_window),
            }
        )
        .withColumns(percentiles)
        .groupBy(*HOSPITAL_DEPARTMENT, "stays", *percentiles)
        .agg(
            F.max(length_of_stay).alias("max_days"),
            F.sum(
                when(length_of_stay > outlier_threshold, col("of_length")).otherwise(0)
            ).alias("long_outliers"),
        )
    )


def estimate_stay_quantiles(
    stays: DataFrame, percents: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate length-of-stay quantiles per diagnosis category, with relative rank error up to ``1 / accuracy``."""
    length_of_stay = col("length_of_stay_days")
    quantiles = percentile_approx(
        length_of_stay, [percent / 100 for percent in percents], accuracy
    )
    return (
        stays.filter(length_of_stay >= 0)
        .groupBy(diagnosis_category("diagnosis_code").alias("diagnosis_category"))
        .agg(
            count("*").alias("stays"),
            *(
                quantiles[index].alias(f"p{percent}_days")
                for index, percent in enumerate(percents)
            ),
        )
    )
