"""Patient-level aggregations of stays across hospitals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    max_by,
    unix_date,
    when,
)

from wardlake.operators.stays import is_flagged_readmission, patient_timeline_window


def utilization_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for hospital utilization. Open and negative-length stays add no bed days."""
    return {
        "stays": count("*"),
        "flagged_stays": count_if(is_flagged_readmission()),
        "bed_days": F.sum(greatest("length_of_stay_days", lit(0))),
    }


def summarize_patients(stays: DataFrame) -> DataFrame:
    """Return one row per patient with utilization metrics and peak admissions in any 365-day window."""
    rolling_365d_window = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("admission_date"))
        .rangeBetween(-364, 0)
    )
    utilization = utilization_aggregates()
    return (
        stays.withColumn("stays_in_year", count("*").over(rolling_365d_window))
        .groupBy("patient_id")
        .agg(
            utilization["stays"].alias("stays"),
            utilization["flagged_stays"].alias("flagged_stays"),
            count_distinct("hospital_id").alias("hospitals"),
            F.min("admission_date").alias("first_admission"),
            F.max("admission_date").alias("last_admission"),
            max_by("department", "admission_date").alias("last_department"),
            utilization["bed_days"].alias("bed_days"),
            F.max("stays_in_year").alias("peak_stays_365d"),
        )
    )


def build_care_episodes(stays: DataFrame, max_gap_days: int = 1) -> DataFrame:
    """Merge overlapping and adjacent stays into episodes so that transfers are not double-counted.

    If the discharge date is null or before admission, the stay ends on its admission date. The
    window functions and the aggregation share a single shuffle on ``patient_id``.
    """
    timeline_window = patient_timeline_window()
    admission_date = col("admission_date")
    max_previous_end = F.max("stay_end").over(
        timeline_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_episode = coalesce(
        datediff(admission_date, max_previous_end) <= max_gap_days, lit(False)
    )
    return (
        stays.withColumn("stay_end", greatest(admission_date, "discharge_date"))
        .withColumn("opened_on", when(~is_same_episode, admission_date))
        .withColumn("episode_start", F.max("opened_on").over(timeline_window))
        .groupBy("patient_id", "episode_start")
        .agg(
            F.max("stay_end").alias("episode_end"),
            count("*").alias("stays"),
            count_distinct("hospital_id").alias("hospitals"),
            max_by("hospital_id", admission_date).alias("last_hospital_id"),
        )
    )
