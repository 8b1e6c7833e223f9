"""Streaming job definitions, each of which updates a target table from bronze records."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.operators.stays import masked_records
from wardlake.plans.gold import READMISSION_RATES
from wardlake.privacy.leaks import get_silver_policy
from wardlake.storage.lake import Lake
from wardlake.storage.partitioning import from_stored
from wardlake.storage.table import Table
from wardlake.streaming import layers, monitors, readmissions
from wardlake.streaming.runner import Schedule, read_parquet_stream


@dataclass(frozen=True)
class StreamJob:
    """A streaming job and its target table.

    ``prepare`` masks each record and keeps only the required data before any write or shuffle.
    Most jobs tolerate duplicate records; those with ``counts_rows`` set would double-count them.
    """

    table: Table
    prepare: Callable[[DataFrame], DataFrame]
    starter: Callable[[DataFrame, Table, Schedule], StreamingQuery]
    counts_rows: bool = False

    def with_options(self, **options) -> "StreamJob":
        """Return a copy of the job with ``options`` applied; see its ``start_...`` function for supported options."""
        return replace(self, starter=partial(self.starter, **options))

    def start(self, prepared_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        return self.starter(prepared_df, self.table, schedule)

    def follow(self, source: Table, schedule: Schedule) -> StreamingQuery:
        """Stream the rows appended to ``source``. Rewrites, such as compaction, redeliver the rewritten rows."""
        source.register()
        records_df = from_stored(
            read_parquet_stream(source.spark, source.path, source.read_stored().schema)
        )
        if self.counts_rows:
            schedule = schedule.only_while_appended_to(source)
        return self.start(self.prepare(records_df), schedule)


def silver_upsert(lake: Lake) -> StreamJob:
    return StreamJob(
        lake.silver,
        partial(masked_records, policy=get_silver_policy(lake)),
        layers.start_silver_upsert,
    )


def readmission_rates(lake: Lake) -> StreamJob:
    job = StreamJob(
        READMISSION_RATES.table_in(lake),
        readmissions.flag_reports,
        readmissions.start_readmission_rates,
    )
    return job.with_options(stays_partitioning=lake.by_month("admission_date"))


def readmission_alerts(lake: Lake) -> StreamJob:
    alerts_table = lake.table(
        "monitoring", "readmission_alerts", lake.by_month("admission_date")
    )
    job = StreamJob(
        alerts_table, readmissions.stay_reports, readmissions.start_readmission_alerts
    )
    return job.with_options(stays_partitioning=alerts_table.partitioning)


def daily_admissions(lake: Lake) -> StreamJob:
    job = StreamJob(
        lake.table("monitoring", "daily_admissions"),
        monitors.stay_keys,
        monitors.start_daily_admissions,
    )
    return job.with_options(stays_partitioning=lake.by_month("admission_date"))


def quality_monitor(lake: Lake) -> StreamJob:
    completeness_table = lake.table(
        "monitoring", "completeness", lake.by_month("window_start")
    )
    return StreamJob(
        completeness_table,
        monitors.arrivals,
        monitors.start_quality_monitor,
        counts_rows=True,
    )


def visit_matching(lake: Lake) -> StreamJob:
    """Build the visit matching job. It requires HL7 records; CSV records have no visit ID and are skipped."""
    visits_table = lake.table(
        "monitoring", "visit_matches", lake.by_month("admitted_at")
    )
    return StreamJob(visits_table, monitors.visit_events, monitors.start_visit_matching)


def feed_outages(lake: Lake) -> StreamJob:
    outages_table = lake.table("monitoring", "feed_outages")
    return StreamJob(
        outages_table,
        monitors.arrivals,
        monitors.start_outage_detection,
        counts_rows=True,
    )


STREAM_JOBS = (
    silver_upsert,
    readmission_rates,
    readmission_alerts,
    daily_admissions,
    quality_monitor,
    visit_matching,
    feed_outages,
)
