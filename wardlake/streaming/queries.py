"""Queries that replay historical data from a dataset directory through the streaming jobs.

Each dataset is streamed in place. Because it may be a single file, the masked columns that a job needs
are hash-partitioned into several deliveries, regardless of event time. After each delivery the job
resumes from its checkpoint and stops once it has caught up, as it would under a scheduler. Every query
returns its job's target table.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from wardlake.plans.bronze import BronzeLoader
from wardlake.schema import (
    ARCHIVED_FILE_SCHEMA,
    BRONZE_COLUMNS,
    RECORD_SCHEMA,
    SILVER_COLUMNS,
)
from wardlake.sources.archive import land_files
from wardlake.sources.csv_feed import CsvFeed
from wardlake.sources.datasets import dataset_path, split_by_arrival_time, read_dataset
from wardlake.sources.hl7_feed import Hl7Feed, split_archived_files
from wardlake.sources.landing import LandingFolder
from wardlake.storage import files
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch
from wardlake.streaming import jobs, layers, monitors, readmissions
from wardlake.streaming.runner import MicroBatch, Schedule, read_parquet_stream, start

NUM_DELIVERIES = 3

_SCHEMAS = {"patient_raw": RECORD_SCHEMA, "hl7_files": ARCHIVED_FILE_SCHEMA}


def replay(
    job: jobs.StreamJob,
    data_dir: str,
    dataset: str = "patient_raw",
    to_records: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run ``job`` over an entire dataset and return its target table."""
    spark = job.table.spark
    # The file stream source needs a glob pattern to accept either a single file or a directory.
    pattern = (
        files.escape_glob(dataset_path(data_dir, dataset)).removesuffix(".parquet")
        + "[.]parquet"
    )
    prepared_df = job.prepare(
        to_records(read_parquet_stream(spark, pattern, _SCHEMAS[dataset]))
    )
    with Scratch(spark) as scratch:
        input_dir = f"{scratch.path}/inbox"
        schedule = Schedule(f"{scratch.path}/checkpoint")

        def write_deliveries(batch: MicroBatch) -> None:
            delivery_id = pmod(F.hash(*prepared_df.columns), lit(NUM_DELIVERIES))
            batch.rows.withColumn("delivery", delivery_id).write.parquet(
                input_dir, "append", partitionBy="delivery"
            )
            if not files.has_data_files(spark, input_dir):
                batch.rows.write.parquet(f"{input_dir}/delivery=0")

        start(
            prepared_df, write_deliveries, Schedule(f"{scratch.path}/dealt")
        ).awaitTermination()
        for last_delivery in range(NUM_DELIVERIES):
            stream_df = read_parquet_stream(
                spark, f"{input_dir}/delivery=[0-{last_delivery}]", prepared_df.schema
            )
            job.start(stream_df, schedule).awaitTermination()
    return job.table.read()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into bronze as they land, exactly once across restarts."""
    lake = Lake.temporary(spark)
    schedule = Schedule(lake.folder("checkpoints", "bronze_ingest"))
    loader = BronzeLoader(
        LandingFolder(spark, lake.folder("landing")), CsvFeed(), lake.bronze
    )
    for delivery_df in split_by_arrival_time(
        read_dataset(spark, data_dir, "csv_files"), "landed_at", NUM_DELIVERIES
    ):
        land_files(delivery_df, loader.landing.path)
        layers.start_bronze_ingest(loader, schedule).awaitTermination()
    return loader.stored_rows().select(*BRONZE_COLUMNS)


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Upsert masked records from the bronze stream into silver, with corrections replacing earlier records."""
    return replay(
        jobs.silver_upsert(Lake.temporary(spark, month_folders)), data_dir
    ).select(*SILVER_COLUMNS)


def stream_readmission_rates(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Incrementally update readmission rates and risk tiers, retracting the counts of corrected stays."""
    job = jobs.readmission_rates(Lake.temporary(spark, month_folders))
    return replay(job, data_dir).drop("gold_timestamp", "batch_number")


def stream_readmission_alerts(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Emit an alert for each readmission within 30 days, and retract it if a correction invalidates it."""
    job = jobs.readmission_alerts(Lake.temporary(spark, month_folders))
    return replay(job, data_dir).select(*readmissions.ALERT_COLUMNS)


def stream_daily_admissions(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Incrementally count network-wide admissions per day, deduplicating stays reported more than once."""
    return replay(jobs.daily_admissions(Lake.temporary(spark, month_folders)), data_dir)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Monitor each hospital's rate of incomplete records over a 7-day sliding window, alerting when it is high."""
    return replay(jobs.quality_monitor(Lake.temporary(spark, month_folders)), data_dir)


def stream_admit_discharge_match(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Match admit and discharge messages from the HL7 feed, flagging visits that are missing either one."""
    job = jobs.visit_matching(Lake.temporary(spark, month_folders))
    return replay(
        job,
        data_dir,
        "hl7_files",
        lambda files_df: Hl7Feed().parse(split_archived_files(files_df)),
    )


def stream_feed_outages(
    spark: SparkSession,
    data_dir: str,
    longer_than: timedelta = monitors.OUTAGE_THRESHOLD,
) -> DataFrame:
    """Detect periods exceeding ``longer_than`` in which a hospital sent no records."""
    job = jobs.feed_outages(Lake.temporary(spark)).with_options(longer_than=longer_than)
    return replay(job, data_dir).select(*monitors.OUTAGE_COLUMNS)
