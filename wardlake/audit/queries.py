"""Audit queries over a directory of datasets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardlake.audit import history, loads, retention, rollback, sampling, steps
from wardlake.operators.stays import build_silver_stays
from wardlake.schema import STAY_COLUMNS
from wardlake.sources.datasets import read_bronze, read_stays
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import per_task
from wardlake.storage.table import as_computed


def audit_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and return the input, output and changed row counts logged for each step."""
    lake = Lake.temporary(spark)
    audit_log = lake.table("audit", "silver_steps")
    steps.build_audited_silver(read_bronze(spark, data_dir), lake.silver, audit_log)
    return audit_log.read().drop("run_id", "run_time")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts for each source file."""
    return loads.reconcile_files(read_bronze(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bronze ingestion delays by hospital and month."""
    return loads.lateness(read_bronze(spark, data_dir))


def silver_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of silver."""
    return history.get_stays_as_of(read_bronze(spark, data_dir), as_of).select(
        *STAY_COLUMNS
    )


def silver_changes_between(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Return the stays inserted or updated between two timestamps."""
    return history.get_changes_between(read_bronze(spark, data_dir), start, end)


def stay_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each stay with its validity interval."""
    history_table = Lake.temporary(spark).table("audit", "stay_versions")
    history_table.overwrite(history.versions(read_bronze(spark, data_dir)), as_computed)
    return history_table.read()


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare initially reported monthly KPIs with their values after late and corrected records."""
    return history.restatements(read_bronze(spark, data_dir))


def rollback_bad_loads(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 1),
    end: datetime = datetime(2024, 4, 1),
    month_folders: bool = False,
) -> DataFrame:
    """Roll back a range of loads in the bronze and silver tables, and return the affected stays."""
    lake = Lake.temporary(spark, month_folders)
    lake.bronze.append(read_bronze(spark, data_dir), per_task)
    lake.silver.overwrite(build_silver_stays(lake.bronze.read()), per_task)
    return rollback.roll_back(lake.bronze, lake.silver, start, end, Scratch(spark))


def bronze_archive_history(
    spark: SparkSession, data_dir: str, horizon: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Archive old superseded and incomplete bronze records, and report which table holds each record."""
    bronze = Lake.temporary(spark).bronze
    bronze.append(read_bronze(spark, data_dir), per_task)
    retention.archive_history(bronze, horizon)
    retained_records = bronze.read().withColumn("stored_in", lit("bronze"))
    archived_records = (
        retention.get_archive_table(bronze)
        .read()
        .withColumn("stored_in", lit("archive"))
    )
    return (
        retained_records.unionByName(archived_records, allowMissingColumns=True)
        .groupBy(
            "record_id", "hospital_id", "ingestion_timestamp", "stored_in", "reason"
        )
        .agg(count("*").alias("copies"))
    )


def audit_sample(
    spark: SparkSession, data_dir: str, draw_name: str = "review-1"
) -> DataFrame:
    """Return a deterministic sample of each hospital's flagged and unflagged stays for chart review."""
    return sampling.draw_stratified_sample(read_stays(spark, data_dir), draw_name)
