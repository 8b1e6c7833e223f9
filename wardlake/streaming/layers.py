"""Streaming ingestion into bronze and upserts into silver."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.dates import run_timestamp
from wardlake.plans.bronze import BronzeLoader
from wardlake.plans.silver import apply_changes, find_changes
from wardlake.storage.table import Table
from wardlake.streaming.runner import MicroBatch, Schedule, start


def start_bronze_ingest(loader: BronzeLoader, schedule: Schedule) -> StreamingQuery:
    """Ingest files as they land. Rejected files are recorded in the load log and do not stop the stream."""
    landing = loader.landing
    return start(
        landing.arrivals(),
        lambda batch: loader.run(listing=landing.listing_of(batch.rows)),
        schedule,
    )


def start_silver_upsert(
    masked: DataFrame, silver: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert a stream of ``masked_records`` into silver."""

    def upsert_batch(batch: MicroBatch) -> None:
        records_df = batch.rows.withColumn("transformed_timestamp", run_timestamp())
        apply_changes(
            silver, find_changes(silver, records_df, batch.scratch, is_saved=True)
        )

    return start(masked, upsert_batch, schedule)
