"""Queries that run each layer's jobs against a dataset folder, writing to a temporary lake.

Every query returns its job's stored output. Production runs call the jobs with their own paths.
"""

from contextlib import nullcontext, suppress
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from wardlake.errors import EmptySourceError
from wardlake.functions.dates import timestamp_literal, utc_now
from wardlake.operators.joins import salted_left_join
from wardlake.operators.stays import build_silver_stays
from wardlake.plans import gold, star
from wardlake.plans.audited import rejected_records_table, run_audited
from wardlake.plans.bronze import BronzeLoader, ingest_csv, ingest_hl7
from wardlake.plans.daily import run_daily
from wardlake.plans.silver import build_silver, merge_batch
from wardlake.plans.visits import VISIT_COLUMNS, apply_visit_events
from wardlake.privacy.leaks import get_silver_policy
from wardlake.schema import (
    BRONZE_COLUMNS,
    LINEAGE_COLUMNS,
    OPTIONAL_COLUMNS,
    SILVER_COLUMNS,
    SOURCE_COLUMNS,
    STAY_COLUMNS,
    STAY_KEY,
)
from wardlake.sources.archive import land_files, restore_landing
from wardlake.sources.csv_feed import CsvFeed
from wardlake.sources.datasets import read_bronze, read_dataset, register_dataset
from wardlake.sources.hl7_feed import MESSAGE_COLUMNS, Hl7Feed, split_archived_files
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch

SECOND_DELIVERY_CUTOFF = datetime(2024, 10, 1)

# Maps each gold table's measures to the shared column names of the combined report.
_REPORT_COLUMN_ALIASES = {
    "admission_trends": {"avg_length_of_stay": "avg_days", "mom_growth_pct": "pct"},
    "readmission_rates": {
        "readmitted_patients": "readmissions",
        "readmission_rate_pct": "pct",
        "risk_category": "category",
    },
    "treatment_outcomes": {
        "avg_los_days": "avg_days",
        "outcome_score": "pct",
        "outcome_category": "category",
    },
}


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files that have the standard header into bronze."""
    lake = Lake.temporary(spark)
    ingest_csv(
        spark,
        restore_landing(lake, data_dir, "csv_files").path,
        lake.bronze.path,
        lake.bronze.name,
    )
    return lake.bronze.read().select(*BRONZE_COLUMNS)


def bronze_ingest_drifted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files by header name to tolerate schema drift (added, dropped or reordered columns)."""
    lake = Lake.temporary(spark)
    landing = restore_landing(lake, data_dir, "csv_files")
    ingest_csv(
        spark, landing.path, lake.bronze.path, lake.bronze.name, match_by_name=True
    )
    return lake.bronze.read().select(
        *SOURCE_COLUMNS, *OPTIONAL_COLUMNS, *LINEAGE_COLUMNS
    )


def bronze_ingest_hl7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed HL7 files into bronze, one row per message."""
    lake = Lake.temporary(spark)
    ingest_hl7(
        spark,
        restore_landing(lake, data_dir, "hl7_files").path,
        lake.bronze.path,
        lake.bronze.name,
    )
    origin_columns = [
        "source_file",
        col("source_position").cast("int").alias("message_no"),
    ]
    return lake.bronze.read().select(
        *origin_columns, *MESSAGE_COLUMNS, *SOURCE_COLUMNS, "ingestion_timestamp"
    )


def bronze_ingest_restart(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_DELIVERY_CUTOFF
) -> DataFrame:
    """Simulate a load that fails before confirming its files, and return row counts per file after recovery."""
    lake = Lake.temporary(spark)
    first_batch, second_batch = _split_files_by_cutoff(
        read_dataset(spark, data_dir, "csv_files"), cutoff
    )
    loader = BronzeLoader(
        land_files(first_batch, lake.folder("landing")), CsvFeed(), lake.bronze
    )
    loader.run()

    land_files(second_batch, loader.landing.path)
    with Scratch(spark) as scratch:
        loader.write_rows(scratch)
    # The first rerun recovers the interrupted load, and the second is a no-op.
    loader.run()
    loader.run()
    return (
        loader.stored_rows()
        .groupBy("source_file", "hospital_id")
        .agg(
            count("*").alias("row_count"),
            F.max("ingestion_timestamp").alias("ingestion_timestamp"),
        )
    )


def silver_patient_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver: the latest complete record of each stay, normalised and masked."""
    return (
        _prepare_silver(Lake.temporary(spark), data_dir)
        .silver.read()
        .select(*SILVER_COLUMNS)
    )


def silver_from_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one silver table from the CSV and HL7 feeds, deduplicating stays across them."""
    lake = Lake.temporary(spark)
    bronze = lake.bronze
    BronzeLoader(restore_landing(lake, data_dir, "csv_files"), CsvFeed(), bronze).run()
    BronzeLoader(restore_landing(lake, data_dir, "hl7_files"), Hl7Feed(), bronze).run(
        require_rows=not bronze.exists()
    )
    build_silver(spark, bronze.name, lake.silver.path, lake.silver.name)
    return lake.silver.read().select(*STAY_COLUMNS, "feed")


def silver_upsert_increment(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Upsert the next bronze batch into silver, and return each stay with its merge action."""
    silver = _prepare_silver(Lake.temporary(spark, month_folders), data_dir).silver
    changes = merge_batch(
        silver, read_dataset(spark, data_dir, "patient_increment"), Scratch(spark)
    )
    merged = silver.read().join(
        changes.rows.select(*STAY_KEY, "action"), list(STAY_KEY), "left"
    )
    return merged.select(
        *STAY_COLUMNS, coalesce("action", lit("unchanged")).alias("action")
    )


def gold_admission_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly admissions per hospital department, with month-over-month growth."""
    return _publish_indicator(spark, data_dir, gold.ADMISSION_TRENDS)


def gold_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flagged readmission rate and risk tier of each hospital department."""
    return _publish_indicator(spark, data_dir, gold.READMISSION_RATES)


def gold_treatment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish case count, average length of stay, readmissions and outcome tier per diagnosis and department."""
    return _publish_indicator(spark, data_dir, gold.TREATMENT_OUTCOMES)


def gold_publish_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three gold tables from one silver snapshot, and return totals per table."""
    return _compute_gold_totals(
        _prepare_gold(Lake.temporary(spark), data_dir, *gold.INDICATORS)
    )


def gold_refresh_increment(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Incrementally refresh the published admission trends with the next batch."""
    lake = _prepare_gold(
        Lake.temporary(spark, month_folders), data_dir, gold.ADMISSION_TRENDS
    )
    batch = read_dataset(spark, data_dir, "patient_increment")
    gold.merge_and_refresh(lake, batch, indicators=[gold.ADMISSION_TRENDS])
    return _read_indicator(lake, gold.ADMISSION_TRENDS)


def gold_refresh_all(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Incrementally refresh all three gold tables with the next batch."""
    lake = _prepare_gold(
        Lake.temporary(spark, month_folders), data_dir, *gold.INDICATORS
    )
    gold.merge_and_refresh(lake, read_dataset(spark, data_dir, "patient_increment"))
    return _build_gold_report(
        lake, "readmissions", "unique_diagnoses", "prev_month_admissions"
    )


def publish_redacted_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver and gold with notes redacted and the doctor masked, and return each stay's outcome group."""
    lake = _prepare_gold(
        replace(Lake.temporary(spark), redacted=True), data_dir, *gold.INDICATORS
    )
    join_key = struct(*gold.TREATMENT_OUTCOMES.key).alias("group")
    outcomes = _read_indicator(lake, gold.TREATMENT_OUTCOMES).select(
        join_key, "total_cases", "outcome_score"
    )
    return salted_left_join(
        lake.silver.read().select("*", join_key), outcomes, "group", spread_by=STAY_KEY
    ).select(
        *STAY_KEY,
        *(
            "first_name",
            "last_name",
            "date_of_birth",
            "contact_number",
            "email",
            "attending_doctor",
        ),
        *(
            "hospital_id",
            "department",
            "diagnosis_code",
            "diagnosis_desc",
            "readmission_flag",
        ),
        *("total_cases", "outcome_score"),
    )


def gold_star_schema(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Publish stays as a star schema, load the next batch, and return the facts joined to their dimensions."""
    lake = _prepare_silver(Lake.temporary(spark, month_folders), data_dir)
    lookup_tables = [
        read_dataset(spark, data_dir, name) for name in ("hospitals", "diagnosis_codes")
    ]
    star.load_star(lake, lake.silver.read(), *lookup_tables)
    with Scratch(spark) as scratch:
        changes = merge_batch(
            lake.silver, read_dataset(spark, data_dir, "patient_increment"), scratch
        )
        star.load_star(lake, changes.stays, *lookup_tables)
    dimension_columns = (
        "hospital_id",
        "hospital_name",
        "region",
        "department",
        "diagnosis_code",
        "description",
    )
    return star.read_star(lake).select(
        *star.KEYS, "patient_id", *star.MEASURES, *dimension_columns
    )


def gold_backfill_hospital(
    spark: SparkSession,
    data_dir: str,
    hospital_id: str = "H007",
    published_at: datetime = datetime(2024, 7, 1),
) -> DataFrame:
    """Publish admission trends as of ``published_at``, then backfill one hospital with current data."""
    lake = Lake.temporary(spark)
    bronze = read_bronze(spark, data_dir)
    trends = gold.ADMISSION_TRENDS.table_in(lake)
    prior_stays = build_silver_stays(
        bronze.filter(col("ingestion_timestamp") < timestamp_literal(published_at))
    )
    trends.overwrite(
        gold.ADMISSION_TRENDS.compute(prior_stays).withColumns(
            gold.gold_timestamp_columns(published_at)
        )
    )
    gold.backfill_hospital(build_silver_stays(bronze), trends, hospital_id)
    return _read_indicator(lake, gold.ADMISSION_TRENDS)


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily workflow from landed CSV files, and return the three gold tables as one report."""
    lake = Lake.temporary(spark)
    run_daily(
        spark,
        restore_landing(lake, data_dir, "csv_files").path,
        lake.root,
        utc_now(),
        lake.prefix,
    )
    return _build_gold_report(lake)


def daily_run_audited(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_DELIVERY_CUTOFF
) -> DataFrame:
    """Run the audited workflow on both feeds for two days, and return the gold report with row counts per layer."""
    lake = Lake.temporary(spark)
    archives = ("csv_files", "hl7_files")
    deliveries = zip(
        *(
            _split_files_by_cutoff(read_dataset(spark, data_dir, name), cutoff)
            for name in archives
        )
    )
    for day, delivery in enumerate(deliveries):
        folders = [
            land_files(files, lake.folder("landing", name)).path
            for name, files in zip(archives, delivery)
        ]
        # If no valid data landed before the cutoff, the second run performs the initial load.
        with suppress(EmptySourceError) if day == 0 else nullcontext():
            run_audited(
                spark, *folders, lake.root, cutoff + timedelta(days=day), lake.prefix
            )
    layers = {
        "bronze": lake.bronze,
        "quarantine": rejected_records_table(lake),
        "silver": lake.silver,
    }
    layer_counts = [
        table.read()
        .groupBy("hospital_id")
        .agg(lit(name).alias("table_name"), count("*").alias("stays"))
        for name, table in layers.items()
    ]
    return _union_by_name([_build_gold_report(lake), *layer_counts])


def daily_run_resume(
    spark: SparkSession, data_dir: str, cutoff: datetime = SECOND_DELIVERY_CUTOFF
) -> DataFrame:
    """Simulate a daily run that stops after bronze, resume it, and return totals per table."""
    lake = Lake.temporary(spark)
    first_batch, second_batch = _split_files_by_cutoff(
        read_dataset(spark, data_dir, "csv_files"), cutoff
    )
    landing = land_files(first_batch, lake.folder("landing")).path
    # If no valid data landed before the cutoff, the second run performs the initial load.
    with suppress(EmptySourceError):
        run_daily(spark, landing, lake.root, cutoff, lake.prefix)

    land_files(second_batch, landing)
    next_run = cutoff + timedelta(days=1)
    run_daily(spark, landing, lake.root, next_run, lake.prefix, stop_after="bronze")
    run_daily(spark, landing, lake.root, next_run, lake.prefix)
    totals = [
        _compute_totals("bronze", lake.bronze.read()),
        _compute_totals("silver", lake.silver.read(), stays=count("*")),
    ]
    return _union_by_name([*totals, _compute_gold_totals(lake)]).select(
        "table_name", "row_count", "stays"
    )


def hl7_apply_visit_events(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = SECOND_DELIVERY_CUTOFF,
    month_folders: bool = False,
) -> DataFrame:
    """Apply two successive batches of HL7 messages, and return the current state of each visit."""
    lake = Lake.temporary(spark, month_folders)
    visits = lake.table("silver", "visits", lake.by_month("sent_at"))
    for delivery in _split_files_by_cutoff(
        read_dataset(spark, data_dir, "hl7_files"), cutoff
    ):
        apply_visit_events(visits, Hl7Feed().parse(split_archived_files(delivery)))
    return visits.read().select(*VISIT_COLUMNS)


def _split_files_by_cutoff(
    files: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("landed_at") < timestamp_literal(cutoff)
    return files.filter(is_before_cutoff), files.filter(~is_before_cutoff)


def _prepare_silver(lake: Lake, data_dir: str) -> Lake:
    bronze_name = register_dataset(lake, data_dir, "patient_raw")
    silver = lake.silver
    build_silver(
        lake.spark,
        bronze_name,
        silver.path,
        silver.name,
        None,
        get_silver_policy(lake),
        silver.partitioning,
    )
    return lake


def _prepare_gold(lake: Lake, data_dir: str, *indicators: gold.Indicator) -> Lake:
    silver = _prepare_silver(lake, data_dir).silver
    gold.publish_gold(
        lake.spark,
        silver.name,
        lake.folder("gold"),
        utc_now(),
        lake.database("gold"),
        indicators,
    )
    return lake


def _publish_indicator(
    spark: SparkSession, data_dir: str, indicator: gold.Indicator
) -> DataFrame:
    return _read_indicator(
        _prepare_gold(Lake.temporary(spark), data_dir, indicator), indicator
    )


def _read_indicator(lake: Lake, indicator: gold.Indicator) -> DataFrame:
    df = indicator.table_in(lake).read()
    return df.select(*indicator.key, *df.drop(*indicator.key, "gold_timestamp").columns)


def _build_gold_report(lake: Lake, *extra_measures: str) -> DataFrame:
    dfs = [
        _read_indicator(lake, indicator)
        .withColumnsRenamed(
            {indicator.stays_column: "stays", **_REPORT_COLUMN_ALIASES[indicator.name]}
        )
        .withColumn("table_name", lit(indicator.name))
        for indicator in gold.INDICATORS
    ]
    keys = (*gold.TREND_KEY, "diagnosis_code", "diagnosis_desc")
    return _union_by_name(dfs).select(
        "table_name", *keys, "stays", "avg_days", "pct", "category", *extra_measures
    )


def _compute_totals(name: str, rows: DataFrame, **aggs: Column) -> DataFrame:
    aliased_aggs = (expr.alias(column) for column, expr in aggs.items())
    return rows.agg(
        lit(name).alias("table_name"), count("*").alias("row_count"), *aliased_aggs
    )


def _compute_gold_totals(lake: Lake) -> DataFrame:
    def sum_column(column: str | None) -> Column:
        return (zeroifnull(F.sum(column)) if column else lit(None)).cast("bigint")

    def compute_indicator_totals(indicator: gold.Indicator) -> DataFrame:
        aggs = {
            "stays": sum_column(indicator.stays_column),
            "readmissions": sum_column(indicator.readmissions_column),
        }
        return _compute_totals(indicator.name, _read_indicator(lake, indicator), **aggs)

    return _union_by_name(
        [compute_indicator_totals(indicator) for indicator in gold.INDICATORS]
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
