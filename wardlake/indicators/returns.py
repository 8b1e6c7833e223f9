"""Readmissions derived from admission and discharge dates, across all hospitals."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    least,
    lit,
    product,
    try_divide,
    zeroifnull,
)

from wardlake.functions.metrics import rate_pct, unrounded_pct
from wardlake.functions.text import is_missing, lower_trim
from wardlake.indicators.readmissions import with_rate_and_risk
from wardlake.operators.series import fill_gaps
from wardlake.operators.stays import is_flagged_readmission, patient_timeline_window
from wardlake.schema import HOSPITAL_DEPARTMENT

READMISSION_WINDOW_DAYS = 30

# These admission types are arranged in advance, so they do not reflect the quality of prior care.
PLANNED_ADMISSION_TYPES = ("elective", "transfer")


def mark_readmissions(
    stays: DataFrame, within_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Mark readmissions by comparing each stay with the patient's previous stay.

    ``gap_days`` is the number of days from the previous discharge to this admission. ``is_return``
    is true when that gap is between 0 and ``within_days`` inclusive, and false if the previous stay
    is open or overlaps this one.
    """
    timeline_window = patient_timeline_window()
    return stays.withColumns(
        {
            "previous_hospital_id": lag("hospital_id").over(timeline_window),
            "gap_days": datediff(
                "admission_date", lag("discharge_date").over(timeline_window)
            ),
        }
    ).withColumn(
        "is_return", coalesce(col("gap_days").between(0, within_days), lit(False))
    )


def return_rates(
    stays: DataFrame, within_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Compute the date-derived readmission rate and risk tier per hospital department."""
    counts = (
        mark_readmissions(stays, within_days)
        .groupBy(*HOSPITAL_DEPARTMENT)
        .agg(
            count("*").alias("total_stays"), count_if("is_return").alias("readmissions")
        )
    )
    return with_rate_and_risk(counts, "readmissions", "total_stays")


def compute_unplanned_readmission_rates(
    stays: DataFrame, within_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Compute planned and unplanned readmission counts and the unplanned rate per hospital and payer.

    The rate's denominator, ``stays``, only counts stays with an admission type; the rest are counted
    in ``untyped_stays``. The stay preceding a readmission can have any admission type, or none.
    """
    is_planned = lower_trim("admission_type").isin(*PLANNED_ADMISSION_TYPES)
    has_admission_type = ~is_missing("admission_type")
    is_eligible_readmission = col("is_return") & has_admission_type
    return (
        mark_readmissions(stays, within_days)
        .groupBy("hospital_id", "payer")
        .agg(
            count_if(has_admission_type).alias("stays"),
            count_if(~has_admission_type).alias("untyped_stays"),
            count_if(is_eligible_readmission & is_planned).alias("planned_returns"),
            count_if(is_eligible_readmission & ~is_planned).alias("unplanned_returns"),
        )
        .withColumn(
            "unplanned_rate_pct", rate_pct(col("unplanned_returns"), col("stays"))
        )
    )


def flag_agreement(
    stays: DataFrame, within_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Cross-tabulate reported flags against date-derived readmissions per hospital.

    ``missed_pct`` is the percentage of date-derived readmissions that were not flagged.
    """
    is_flagged = is_flagged_readmission()
    is_readmission = col("is_return")
    missed_count = col("return_only")
    return (
        mark_readmissions(stays, within_days)
        .groupBy("hospital_id")
        .agg(
            count_if(is_flagged & is_readmission).alias("flag_and_return"),
            count_if(is_flagged & ~is_readmission).alias("flag_only"),
            count_if(~is_flagged & is_readmission).alias("return_only"),
            count_if(~is_flagged & ~is_readmission).alias("neither"),
        )
        .withColumn(
            "missed_pct",
            unrounded_pct(missed_count, missed_count + col("flag_and_return")),
        )
    )


def return_flows(
    stays: DataFrame, within_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Aggregate readmissions by discharging and readmitting hospital."""
    diagnosis_code = col("diagnosis_code")
    from_hospital_window = Window.partitionBy("from_hospital_id")
    return (
        mark_readmissions(stays, within_days)
        .withColumn(
            "previous_code", lag(diagnosis_code).over(patient_timeline_window())
        )
        .filter("is_return")
        .groupBy(
            col("previous_hospital_id").alias("from_hospital_id"),
            col("hospital_id").alias("to_hospital_id"),
        )
        .agg(
            count("*").alias("readmissions"),
            count_if(col("gap_days") == 0).alias("same_day"),
            count_if(
                (diagnosis_code == col("previous_code")) & (diagnosis_code != "")
            ).alias("same_diagnosis"),
            avg("gap_days").alias("avg_gap_days"),
        )
        .withColumn(
            "share_pct",
            unrounded_pct(
                col("readmissions"), F.sum("readmissions").over(from_hospital_window)
            ),
        )
    )


def compute_survival_curve(
    stays: DataFrame, study_end: date, max_follow_up_days: int = 90
) -> DataFrame:
    """Compute the Kaplan-Meier share not yet readmitted, per department and day after discharge.

    A stay with no later admission by ``study_end`` is censored at that date. Stays that overlap the
    next one are excluded. Follow-up beyond ``max_follow_up_days`` goes into a single bucket, since
    it only contributes to the at-risk count.
    """
    discharge_date = col("discharge_date")
    next_admission = col("next_admission")
    censor_date = lit(study_end)
    follow_up_days = datediff(least(next_admission, censor_date), discharge_date)
    overflow_day = lit(max_follow_up_days + 1)
    daily_exit_counts = (
        stays.withColumn(
            "next_admission", lead("admission_date").over(patient_timeline_window())
        )
        .filter((discharge_date >= col("admission_date")) & (follow_up_days >= 0))
        .groupBy("department", least(follow_up_days, overflow_day).alias("day_no"))
        .agg(
            count("*").alias("leaving"),
            count_if(next_admission <= censor_date).alias("readmitted"),
        )
    )
    daily_window = Window.partitionBy("department").orderBy("day_no")
    hazard = zeroifnull(try_divide("readmitted", "at_risk"))
    return (
        fill_gaps(
            daily_exit_counts, ["department"], "day_no", first=lit(0), last=overflow_day
        )
        .withColumn(
            "at_risk",
            F.sum("leaving").over(
                daily_window.rowsBetween(0, Window.unboundedFollowing)
            ),
        )
        .filter(col("day_no") <= max_follow_up_days)
        .withColumn("not_readmitted", product(1 - hazard).over(daily_window))
        .select("department", "day_no", "at_risk", "readmitted", "not_readmitted")
    )
