"""Report conflicts hidden by stay deduplication and overlapping stays that remain after it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from wardlake.operators.stays import (
    drop_incomplete,
    latest_state,
    patient_timeline_window,
    recency,
    record_identity_columns,
)
from wardlake.schema import SOURCE_COLUMNS, STAY_KEY
from wardlake.storage.scratch import Scratch

COMPARED_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name not in STAY_KEY)


def count_column_conflicts(bronze: DataFrame) -> DataFrame:
    """For each column, count the stays with conflicting values and those whose latest record nulls out a value.

    Values conflict exactly when their min and max differ, so each stay needs only a few aggregates
    rather than a collected set of values.
    """

    def has_conflict(column: Column | str) -> Column:
        return F.min(column) != F.max(column)

    latest_is_null = latest_state(
        bronze, struct(*(col(name).isNull().alias(name) for name in COMPARED_COLUMNS))
    )
    column_metrics = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("duplicate_stays"),
            count_if(f"varies_{name}").alias("conflicting_stays"),
            count_if(f"lost_{name}").alias("lost_values"),
        )
        for name in COMPARED_COLUMNS
    ]
    return (
        drop_incomplete(bronze)
        .groupBy(*STAY_KEY)
        .agg(
            has_conflict(struct(*record_identity_columns(bronze))).alias("duplicated"),
            *(has_conflict(name).alias(f"varies_{name}") for name in COMPARED_COLUMNS),
            *(
                (latest_is_null[name] & F.max(name).isNotNull()).alias(f"lost_{name}")
                for name in COMPARED_COLUMNS
            ),
        )
        .filter("duplicated")
        .agg(array(*column_metrics).alias("findings"))
        .select(inline("findings"))
    )


def shared_stays(bronze: DataFrame) -> DataFrame:
    """Count stays reported by multiple hospitals, by the hospital kept and each one dropped in deduplication.

    Each stay is pre-aggregated to one row per hospital, which bounds the window partition size.
    """
    latest_first = Window.partitionBy(*STAY_KEY).orderBy(desc("latest"))
    return (
        drop_incomplete(bronze)
        .groupBy(*STAY_KEY, "hospital_id")
        .agg(F.max(struct(*recency(bronze))).alias("latest"))
        .withColumn("kept_hospital_id", first("hospital_id").over(latest_first))
        .filter(col("hospital_id") != col("kept_hospital_id"))
        .groupBy("kept_hospital_id", col("hospital_id").alias("dropped_hospital_id"))
        .agg(
            count("*").alias("stays"),
            F.min("admission_date").alias("first_admission"),
            F.max("admission_date").alias("last_admission"),
        )
    )


def overlaps(stays: DataFrame, scratch: Scratch) -> DataFrame:
    """Return pairs of a patient's stays where the second admission precedes the first discharge.

    One window pass filters to the few stays involved in any overlap. A sweep line over each patient's
    admission and discharge events then keeps a running count of admissions. A stay overlaps those
    numbered between its admission and its discharge, so only overlapping pairs are generated. Each
    patient's window partition has at most two events per calendar day.
    """
    patient_window = patient_timeline_window()
    preceding_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    has_overlap = (
        col("admission_date") < F.max("discharge_date").over(preceding_window)
    ) | (lead("admission_date").over(patient_window) < col("discharge_date"))
    flagged = stays.select(
        *STAY_KEY, "discharge_date", "hospital_id", has_overlap.alias("takes_part")
    )
    overlapping_stays = scratch.save(flagged.filter("takes_part"))

    is_admission = col("is_admission") == 1
    events = overlapping_stays.select(
        *STAY_KEY,
        "discharge_date",
        "hospital_id",
        posexplode(array("discharge_date", "admission_date")).alias(
            "is_admission", "day"
        ),
    )
    event_window = Window.partitionBy("patient_id").orderBy("day", "is_admission")
    numbered_stays = (
        events.withColumn("admitted_so_far", F.sum("is_admission").over(event_window))
        .groupBy(*STAY_KEY, "discharge_date", "hospital_id")
        .agg(
            F.max(when(is_admission, col("admitted_so_far"))).alias("stay_no"),
            F.max(when(~is_admission, col("admitted_so_far"))).alias("last_overlapped"),
        )
    )
    earlier_stays = numbered_stays.filter(
        col("last_overlapped") > col("stay_no")
    ).withColumn("stay_no", explode(sequence(col("stay_no") + 1, "last_overlapped")))
    overlap_days = datediff(
        least("first.discharge_date", "second.discharge_date"), "second.admission_date"
    )
    return (
        earlier_stays.alias("first")
        .join(numbered_stays.alias("second"), ["patient_id", "stay_no"])
        .select(
            "patient_id",
            col("first.admission_date").alias("first_admission"),
            col("second.admission_date").alias("second_admission"),
            col("first.hospital_id").alias("first_hospital_id"),
            col("second.hospital_id").alias("second_hospital_id"),
            greatest(overlap_days, lit(0)).alias("overlap_days"),
        )
    )
