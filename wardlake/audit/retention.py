"""Bronze retention: limit table size by archiving old superseded and incomplete records."""

from datetime import datetime

from pyspark.sql.functions import col, lit, when

from wardlake.functions.dates import timestamp_literal, run_timestamp
from wardlake.operators.joins import join_null_safe, bloom_semi_join
from wardlake.operators.literals import create_single_row_df
from wardlake.operators.stays import (
    drop_incomplete,
    is_complete,
    deduplicate_stays,
    record_identity_columns,
)
from wardlake.storage.changes import delete_rows
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table, as_computed


def get_archive_table(bronze: Table) -> Table:
    return bronze.companion("archive")


def archive_history(
    bronze: Table, horizon: datetime, run_time: datetime | None = None
) -> int:
    """Archive incomplete and superseded records ingested up to ``horizon``, and return the row count.

    Each stay's latest record as of the horizon is retained, so silver can still be rebuilt for any
    later timestamp. Full rows are written to the archive atomically before being deleted from bronze,
    so an interrupted run is safe to retry. Each run is logged in ``<bronze>_archive_log``.
    """
    archive = get_archive_table(bronze)
    for table in (bronze, archive):
        table.recover()
    old_records = bronze.read().filter(
        col("ingestion_timestamp") <= timestamp_literal(horizon)
    )
    key_columns = [*record_identity_columns(old_records), "ingestion_timestamp"]
    retained_keys = deduplicate_stays(drop_incomplete(old_records)).select(key_columns)
    reason = when(is_complete(), "superseded").otherwise("incomplete")

    with Scratch(bronze.spark) as scratch:
        obsolete_keys = scratch.save(
            join_null_safe(
                old_records.select(key_columns).distinct(),
                retained_keys,
                key_columns,
                "anti",
            )
        )
        unarchived_keys = (
            scratch.save(
                join_null_safe(obsolete_keys, archive.read(), key_columns, "anti")
            )
            if archive.exists()
            else obsolete_keys
        )
        archived_count = 0
        if not archive.exists() or not unarchived_keys.isEmpty():
            records_to_archive = bloom_semi_join(
                old_records, unarchived_keys
            ).withColumn("reason", reason)
            archived_count = archive.replace_partitions(records_to_archive, ())
        log_entry = create_single_row_df(
            bronze.spark,
            horizon=timestamp_literal(horizon),
            rows_moved=lit(archived_count).cast("bigint"),
        )
        archive.companion("log").append(
            log_entry.withColumn("run_time", run_timestamp(run_time)), as_computed
        )
        delete_rows(bronze, obsolete_keys)
    return archived_count
