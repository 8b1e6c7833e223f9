"""Data-quality reports over a folder of datasets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.plans.bronze import ingest_csv
from wardlake.quality import (
    codes,
    duplicates,
    files,
    open_stays,
    profile,
    rules,
    senders,
)
from wardlake.sources.archive import restore_landing
from wardlake.sources.csv_feed import CsvFeed
from wardlake.sources.datasets import read_bronze, read_dataset, read_stays
from wardlake.sources.feed import read_feed
from wardlake.sources.hl7_feed import Hl7Feed, split_archived_files
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch


def csv_header_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check landed CSV files for missing required columns, schema drift, emptiness and row count mismatches."""
    lake = Lake.temporary(spark)
    report_table = lake.table("quality", "csv_files")
    files.check_csv_files(
        restore_landing(lake, data_dir, "csv_files"), report_table, strict
    )
    return report_table.read()


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed CSV lines into bronze and return the quarantined lines with their location and reason."""
    lake = Lake.temporary(spark)
    landing = restore_landing(lake, data_dir, "csv_files")
    ingest_csv(spark, landing.path, lake.bronze.path, lake.bronze.name, quarantine=True)
    line_no = col("source_position").cast("int").alias("line_no")
    return (
        lake.bronze.companion("quarantine")
        .read()
        .select("source_file", line_no, "reason", "raw_line")
    )


def hl7_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each HL7 file against its batch trailer, and count incomplete and resent messages."""
    return files.check_hl7_batches(
        split_archived_files(read_dataset(spark, data_dir, "hl7_files"))
    )


def dq_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that fail each data-quality rule, per hospital."""
    quality_log = Lake.temporary(spark).table("quality", "rule_log")
    rules.log_rule_report(
        read_bronze(spark, data_dir), rules.encounter_rules(), quality_log
    )
    return quality_log.read().drop("run_time")


def dq_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into accepted and quarantined rows, and return each quarantined row's failed rules."""
    lake = Lake.temporary(spark)
    accepted_table = lake.table("bronze", "accepted")
    quarantine_table = lake.table("bronze", "quarantined")
    rules.split_by_rules(
        read_bronze(spark, data_dir),
        rules.encounter_rules(),
        accepted_table,
        quarantine_table,
    )
    return quarantine_table.read().select(
        "record_id", "hospital_id", "source_file", "failed_rules"
    )


def reference_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stays against the hospital reference table and the diagnosis codes effective at admission."""
    hospitals_df, codes_df = (
        read_dataset(spark, data_dir, name) for name in ("hospitals", "diagnosis_codes")
    )
    return codes.check_reference_data(
        read_stays(spark, data_dir), hospitals_df, codes_df, Scratch(spark)
    )


def standardize_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map diagnoses to their canonical code and description so that variants do not split outcome groups."""
    codes_df = read_dataset(spark, data_dir, "diagnosis_codes")
    return codes.standard_diagnoses(
        read_stays(spark, data_dir), codes_df, Scratch(spark)
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct counts, lengths and ranges for each bronze source column."""
    return profile.profile(read_bronze(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder IDs, birth dates, phone numbers and emails by frequency."""
    return profile.find_frequent_values(read_bronze(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column conflicts among a stay's records, and the data lost by deduplicating to the latest."""
    return duplicates.count_column_conflicts(read_bronze(spark, data_dir))


def cross_hospital_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stays reported by multiple hospitals, by which hospital's record is kept and which is dropped."""
    return duplicates.shared_stays(read_bronze(spark, data_dir))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stays for the same patient with overlapping date ranges."""
    return duplicates.overlaps(read_stays(spark, data_dir), Scratch(spark))


def stale_open_stays(
    spark: SparkSession, data_dir: str, as_of_date: date = date(2025, 1, 1)
) -> DataFrame:
    """List open stays that are likely missing a discharge record, for hospitals to follow up."""
    return open_stays.find_missing_discharges(read_stays(spark, data_dir), as_of_date)


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stays and column values reported by each hospital's CSV and HL7 feeds."""
    lake = Lake.temporary(spark)
    csv_df = read_feed(
        spark, restore_landing(lake, data_dir, "csv_files").path, CsvFeed()
    )
    hl7_df = read_feed(
        spark, restore_landing(lake, data_dir, "hl7_files").path, Hl7Feed()
    )
    return senders.compare_feeds(csv_df.unionByName(hl7_df, allowMissingColumns=True))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly distribution drift in each hospital's categorical columns and flag large shifts."""
    return senders.compute_value_drift(read_bronze(spark, data_dir), Scratch(spark))


def stray_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hospital, department and code variants that split gold groups, with their most frequent spelling."""
    return senders.find_spelling_variants(read_stays(spark, data_dir), Scratch(spark))
