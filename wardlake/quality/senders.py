"""Source system consistency checks: feed reconciliation, distribution drift and spelling variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    regexp_replace,
    sqrt,
    struct,
    upper,
    when,
    zeroifnull,
)

from wardlake.functions.dates import month_from_number, month_number
from wardlake.operators.joins import join_null_safe, with_group_aggregates
from wardlake.operators.stays import drop_incomplete, latest_state, normalize
from wardlake.schema import STAY_KEY, TRACKED_COLUMNS
from wardlake.storage.scratch import Scratch

# Low-cardinality categorical columns whose distribution should change only slowly.
CODED_COLUMNS = ("gender", "department", "readmission_flag")

# Grouping keys of the gold tables, where each spelling variant creates a separate group.
GROUPING_COLUMNS = ("hospital_id", "department", "diagnosis_code")


def compare_feeds(bronze_df: DataFrame) -> DataFrame:
    """Count, per hospital, the stays found in one or both feeds and the mismatches in each tracked column.

    The comparison uses the latest record of a stay from each feed. A stay found in both feeds is
    attributed to the hospital in the CSV record.
    """
    csv, hl7 = col("csv"), col("hl7")
    in_both = csv.isNotNull() & hl7.isNotNull()
    state = struct(*TRACKED_COLUMNS)
    mismatches = {
        name: in_both & ~csv[name].eqNullSafe(hl7[name]) for name in TRACKED_COLUMNS
    }
    return (
        normalize(drop_incomplete(bronze_df))
        .groupBy(*STAY_KEY)
        .agg(
            *(
                latest_state(bronze_df, state, among=col("feed") == feed).alias(feed)
                for feed in ("csv", "hl7")
            )
        )
        .groupBy(coalesce(csv, hl7)["hospital_id"].alias("hospital_id"))
        .agg(
            count_if(hl7.isNull()).alias("csv_only"),
            count_if(csv.isNull()).alias("hl7_only"),
            count_if(in_both).alias("in_both"),
            *(
                count_if(condition).alias(f"{name}_differs")
                for name, condition in mismatches.items()
            ),
        )
    )


def compute_value_drift(
    bronze_df: DataFrame,
    scratch: Scratch,
    columns: Sequence[str] = CODED_COLUMNS,
    baseline_months: int = 6,
    tolerance_pct: float = 10,
) -> DataFrame:
    """Compare each hospital's monthly distribution of raw values with a baseline of the preceding months.

    ``shift_pct`` is the total variation distance: the percentage of the month's records that would
    have to change value to match the baseline. ``alert`` is true when it exceeds the expected sampling
    noise by more than ``tolerance_pct``. This catches upstream changes such as sending ``true``
    instead of ``Y``, which load without errors but leave the indicators empty.
    """
    series_keys = ["hospital_id", "column_name"]

    def baseline_window(*extra_keys: str) -> WindowSpec:
        return (
            Window.partitionBy(*series_keys, *extra_keys)
            .orderBy("month")
            .rangeBetween(-baseline_months, -1)
        )

    counts_df = scratch.save(
        bronze_df.withColumn("month", month_number("ingestion_timestamp"))
        .unpivot(["hospital_id", "month"], list(columns), "column_name", "value")
        .groupBy(*series_keys, "month", "value")
        .count()
    )
    totals_df = (
        counts_df.groupBy(*series_keys, "month")
        .agg(F.sum("count").alias("records"))
        .withColumn("baseline_records", F.sum("records").over(baseline_window()))
        .filter(col("baseline_records").isNotNull())
    )
    with_baseline_df = counts_df.withColumn(
        "earlier", zeroifnull(F.sum("count").over(baseline_window("value")))
    )
    month_total = col("records").cast("double")
    baseline_total = col("baseline_records").cast("double")
    scaled_excess = greatest(
        col("count") * baseline_total - col("earlier") * month_total, lit(0)
    )
    shift_pct = 100 * F.sum(scaled_excess) / (month_total * baseline_total)
    sampling_noise_pct = 50 * sqrt(count("*") * (1 / month_total + 1 / baseline_total))
    return (
        join_null_safe(with_baseline_df, totals_df, [*series_keys, "month"])
        .groupBy(
            *series_keys,
            month_from_number(col("month")).alias("month_start"),
            "records",
            "baseline_records",
        )
        .agg(
            F.sum(when(col("earlier") == 0, col("count")).otherwise(0)).alias(
                "new_value_records"
            ),
            shift_pct.alias("shift_pct"),
            (shift_pct > sampling_noise_pct + tolerance_pct).alias("alert"),
        )
    )


def find_spelling_variants(
    stays_df: DataFrame, scratch: Scratch, columns: Sequence[str] = GROUPING_COLUMNS
) -> DataFrame:
    """Pair values that differ only in case, whitespace or punctuation with their most frequent spelling.

    Silver trims only spaces, so a trailing tab creates a separate department in every report.
    The result lists the corrections to request from the source systems.
    """
    normalized_spelling = upper(regexp_replace("spelling", r"[^\p{L}\p{N}]+", ""))
    counts_df = scratch.save(
        stays_df.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("stays"))
        .withColumn("bare", normalized_spelling)
    ).filter(col("bare") != "")
    most_frequent = F.min(struct((-col("stays")).alias("fewer"), "spelling")).alias(
        "usual"
    )
    return (
        with_group_aggregates(
            counts_df, ["column_name", "bare"], most_frequent, spread_by="spelling"
        )
        .filter(col("spelling") != col("usual.spelling"))
        .select(
            "column_name",
            "spelling",
            "stays",
            col("usual.spelling").alias("usual_spelling"),
            (-col("usual.fewer")).alias("usual_stays"),
        )
    )
