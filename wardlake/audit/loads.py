"""Row count reconciliation and ingestion latency metrics for bronze loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    zeroifnull,
)

from wardlake.functions.dates import month_start
from wardlake.operators.stays import (
    drop_incomplete,
    is_complete,
    deduplicate_stays,
    record_identity_columns,
)

# Inclusive upper bounds, in days, for the "on_time" and "late" delay buckets.
ON_TIME_DAYS = 1
LATE_DAYS = 7


def reconcile_files(bronze: DataFrame) -> DataFrame:
    """Count each source file's rows by outcome: duplicate, incomplete, retained in silver or superseded."""
    file_counts = (
        bronze.groupBy(
            *record_identity_columns(bronze),
            "source_file",
            "ingestion_timestamp",
            is_complete().alias("complete"),
        )
        .agg(count("*").alias("copies"))
        .groupBy("source_file")
        .agg(
            F.sum("copies").alias("bronze_rows"),
            count_distinct("ingestion_timestamp").alias("loads"),
            count_if(~col("complete")).alias("incomplete"),
            count_if("complete").alias("complete"),
        )
    )
    silver_counts = (
        deduplicate_stays(drop_incomplete(bronze))
        .groupBy("source_file")
        .agg(count("*").alias("kept"))
    )
    retained_count = zeroifnull("kept")
    return file_counts.join(silver_counts, "source_file", "left").select(
        "source_file",
        "bronze_rows",
        "loads",
        (col("bronze_rows") - col("complete") - col("incomplete")).alias(
            "repeated_rows"
        ),
        "incomplete",
        retained_count.alias("kept"),
        (col("complete") - retained_count).alias("superseded"),
    )


def lateness(bronze: DataFrame) -> DataFrame:
    """Summarize the delay from each record's latest event to ingestion, by hospital and ingestion month."""
    ingestion_date = col("ingestion_timestamp").cast("date")
    delay = col("delay")
    return (
        bronze.select(
            *record_identity_columns(bronze),
            "hospital_id",
            month_start(ingestion_date).alias("month_start"),
            datediff(
                ingestion_date, coalesce("discharge_date", "admission_date")
            ).alias("delay"),
        )
        .filter(delay.isNotNull())
        .distinct()
        .groupBy("hospital_id", "month_start")
        .agg(
            count("*").alias("records"),
            count_if(delay < 0).alias("future_dated"),
            count_if(delay.between(0, ON_TIME_DAYS)).alias("on_time"),
            count_if(delay.between(ON_TIME_DAYS + 1, LATE_DAYS)).alias("late"),
            count_if(delay > LATE_DAYS).alias("very_late"),
            F.max(delay).alias("max_delay_days"),
        )
    )
