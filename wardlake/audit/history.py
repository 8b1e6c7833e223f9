"""Point-in-time queries for silver, rebuilt from bronze records and their ingestion timestamps."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    lag,
    last_day,
    lead,
    posexplode,
    row_number,
    struct,
    when,
)

from wardlake.functions.dates import timestamp_literal, month_start
from wardlake.functions.masking import pseudonym
from wardlake.functions.text import concat_true_condition_names
from wardlake.operators.ranking import latest_per_key
from wardlake.operators.stays import (
    build_silver_stays,
    drop_incomplete,
    is_flagged_readmission,
    latest_state,
    normalize,
    recency,
)
from wardlake.schema import STAY_KEY, TRACKED_COLUMNS


def get_stays_as_of(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Rebuild silver as of the given timestamp, ignoring corrections ingested later."""
    return build_silver_stays(
        bronze.filter(col("ingestion_timestamp") <= timestamp_literal(as_of)),
        run_time=as_of,
    )


def get_changes_between(bronze: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the stays inserted or updated between two timestamps, with the columns that changed."""
    if end < start:
        raise ValueError(f"{end} lies before {start}")
    ingested_at = col("ingestion_timestamp")
    state = struct(*TRACKED_COLUMNS, ingested_at)
    old, new = col("old"), col("new")
    changed_columns = concat_true_condition_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in TRACKED_COLUMNS}
    )
    return (
        normalize(drop_incomplete(bronze.filter(ingested_at <= timestamp_literal(end))))
        .groupBy(*STAY_KEY)
        .agg(
            latest_state(
                bronze, state, among=ingested_at <= timestamp_literal(start)
            ).alias("old"),
            latest_state(bronze, state).alias("new"),
        )
        .filter(old.isNull() | (changed_columns != ""))
        .select(
            pseudonym().alias("patient_id"),
            "admission_date",
            when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            when(old.isNotNull(), changed_columns).alias("changed_columns"),
            old["ingestion_timestamp"].alias("old_ingestion"),
            new["ingestion_timestamp"].alias("new_ingestion"),
        )
    )


def versions(bronze: DataFrame) -> DataFrame:
    """Return every version of each stay with its validity interval (SCD Type 2).

    Records are first deduplicated to one per stay and load, both before and after the shuffle. This
    bounds each window partition by the number of loads, regardless of how many duplicates bronze has.
    """
    latest_per_load = latest_per_key(
        drop_incomplete(bronze), [*STAY_KEY, "ingestion_timestamp"], recency(bronze)
    )
    stay_window = Window.partitionBy(*STAY_KEY).orderBy("ingestion_timestamp")
    state = struct(*TRACKED_COLUMNS)
    return (
        normalize(latest_per_load)
        .withColumn("opens_version", ~state.eqNullSafe(lag(state).over(stay_window)))
        .filter("opens_version")
        .select(
            pseudonym().alias("patient_id"),
            "admission_date",
            row_number().over(stay_window).alias("version_no"),
            *TRACKED_COLUMNS,
            col("ingestion_timestamp").alias("valid_from"),
            lead("ingestion_timestamp").over(stay_window).alias("valid_to"),
        )
    )


def restatements(bronze: DataFrame, report_day: int = 6) -> DataFrame:
    """Compare initially reported and current admission and readmission counts per hospital and month.

    A month's initial report covers records ingested before ``report_day`` of the following month.
    """
    in_first_report = col("ingestion_timestamp").cast("date") < date_add(
        last_day("admission_date"), report_day
    )
    state = struct("hospital_id", is_flagged_readmission().alias("flagged"))
    snapshots = array(
        latest_state(bronze, state, among=in_first_report), latest_state(bronze, state)
    )
    is_initial = col("view_no") == 0
    is_flagged = col("view.flagged")
    return (
        normalize(drop_incomplete(bronze))
        .groupBy(*STAY_KEY)
        .agg(snapshots.alias("views"))
        .select("admission_date", posexplode("views").alias("view_no", "view"))
        .filter(col("view").isNotNull())
        .groupBy("view.hospital_id", month_start("admission_date").alias("month_start"))
        .agg(
            count_if(is_initial).alias("first_admissions"),
            count_if(~is_initial).alias("final_admissions"),
            count_if(is_initial & is_flagged).alias("first_readmitted"),
            count_if(~is_initial & is_flagged).alias("final_readmitted"),
        )
    )
