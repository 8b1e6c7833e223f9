"""Shared utilities for the streaming jobs.

Hospitals send corrections months late, so no job sets a watermark and late data is never dropped.
State therefore grows with the data; it is stored in RocksDB or in tables, never on the heap.
Spark may replay a batch after a restart, so every sink is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlake.errors import RewrittenSourceError
from wardlake.session import (
    SCAN_SETTINGS,
    WRITE_SETTINGS,
    defaults,
    file_lookup_settings,
)
from wardlake.storage import files
from wardlake.storage.changes import upsert
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """A job's checkpoint location and trigger interval, such as ``"5 minutes"``.

    Without ``every``, the job processes all available data and stops; a restart resumes from the checkpoint.
    ``guard`` is called before each batch, and may stop the job by raising an error.
    """

    checkpoint: str
    every: str | None = None
    guard: Callable[[], None] | None = None

    def only_while_appended_to(self, source: Table) -> "Schedule":
        """Return a copy of this schedule that fails if ``source`` has been rewritten since the job first started."""
        version_path = f"{self.checkpoint}/source_version"
        if not files.exists(source.spark, version_path):
            files.write_text_atomic(
                source.spark, version_path, source.staging.last_rewrite()
            )

        def check_source_version() -> None:
            if (
                files.read_text(source.spark, version_path)
                != source.staging.last_rewrite()
            ):
                raise RewrittenSourceError(
                    f"{source.name} was rewritten, so its rows would be counted again; "
                    f"recount them with another checkpoint than {self.checkpoint}"
                )

        check_source_version()
        return replace(self, guard=check_source_version)


@dataclass(frozen=True)
class MicroBatch:
    """A streaming micro-batch, with a scratch directory that is deleted after processing."""

    rows: DataFrame
    number: int
    scratch: Scratch


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream, regardless of file age."""
    reader = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", "36500d")
    )
    return reader.parquet(folder)


def start(
    rows: DataFrame, batch_handler: Callable[[MicroBatch], None], schedule: Schedule
) -> StreamingQuery:
    """Start a stream that passes each batch of new or updated rows to ``batch_handler``."""
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        if schedule.guard:
            schedule.guard()
        with Scratch(spark) as scratch:
            batch_handler(MicroBatch(batch_df, batch_number, scratch))

    trigger = (
        {"processingTime": schedule.every} if schedule.every else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A stream copies the session config when it starts, so these settings can be reverted afterwards.
    with defaults(
        spark,
        _STATE_SETTINGS | WRITE_SETTINGS | SCAN_SETTINGS | file_lookup_settings(spark),
    ):
        return writer.option("checkpointLocation", schedule.checkpoint).start()


def start_upserts(
    rows: DataFrame, table: Table, key: Sequence[str], schedule: Schedule
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the groups updated in each batch."""
    return start(
        rows, lambda batch: upsert(table, batch.scratch.save(batch.rows), key), schedule
    )
