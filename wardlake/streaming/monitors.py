"""Streaming counts and feed monitors, each consuming only the masked columns it needs."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    min_by,
    pmod,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.dates import epoch_micros, micros_between, run_timestamp
from wardlake.functions.masking import pseudonym
from wardlake.operators.stays import drop_incomplete, is_complete
from wardlake.plans.visits import VISIT_KEY, filter_valid_visit_messages
from wardlake.sources.hl7_feed import ADMIT, DISCHARGE
from wardlake.storage.changes import read_matching_rows, synchronize, upsert
from wardlake.storage.partitioning import Partitioning
from wardlake.storage.table import Table, as_computed, balanced
from wardlake.streaming.readmissions import BY_ADMISSION_MONTH
from wardlake.streaming.runner import MicroBatch, Schedule, start, start_upserts

OUTAGE_COLUMNS = ("hospital_id", "last_seen", "resumed_at", "backlog_rows")

# Long enough that a weekend without nightly loads is not reported as an outage.
OUTAGE_THRESHOLD = timedelta(hours=84)

# Only the first and last load in each time bucket are stored.
_BUCKET_DURATION = timedelta(hours=1)
_BUCKET_KEY = ("hospital_id", "span")
_MICROSECOND = timedelta(microseconds=1)


def stay_keys(records: DataFrame) -> DataFrame:
    return drop_incomplete(records).select(
        unhex(pseudonym()).alias("patient"), "admission_date"
    )


def arrivals(records: DataFrame) -> DataFrame:
    return records.select(
        "hospital_id", "ingestion_timestamp", is_complete().alias("is_complete")
    )


def visit_events(messages: DataFrame) -> DataFrame:
    events_df = filter_valid_visit_messages(messages).filter(
        col("event_type").isin(ADMIT, DISCHARGE)
    )
    return events_df.select(*VISIT_KEY, "event_type", "sent_at")


def start_daily_admissions(
    keys: DataFrame,
    counts: Table,
    schedule: Schedule,
    stays_partitioning: Partitioning = BY_ADMISSION_MONTH,
) -> StreamingQuery:
    """Count network-wide admissions per day from deduplicated ``stay_keys``.

    Previously seen stays are stored in ``<counts>_stays``. Streaming ``dropDuplicates`` would send
    every duplicate of a hot key to one task, whereas batch ``distinct`` drops them before the shuffle.
    New stays are appended last, so a retried batch recomputes the same days.
    """
    stays_table = counts.companion("stays", stays_partitioning)

    def process_batch(batch: MicroBatch) -> None:
        new_df = stays_df = batch.scratch.save(batch.rows.distinct())
        if stays_table.exists():
            stored_df = stays_table.read_near(new_df)
            new_df = batch.scratch.save(new_df.join(stored_df, new_df.columns, "anti"))
            stays_df = new_df.unionByName(
                stored_df.join(
                    new_df.select("admission_date").distinct(), "admission_date", "semi"
                )
            )
        daily_counts_df = stays_df.groupBy("admission_date").agg(
            count("*").alias("admissions")
        )
        upsert(counts, batch.scratch.save(daily_counts_df), ["admission_date"])
        stays_table.append(
            new_df, balanced if stays_partitioning.folders else as_computed
        )

    return start(keys, process_batch, schedule)


def start_quality_monitor(
    records: DataFrame,
    windows: Table,
    schedule: Schedule,
    window_days: int = 7,
    alert_pct: int = 5,
) -> StreamingQuery:
    """Monitor each hospital's rate of incomplete ``arrivals`` over sliding windows that start every midnight."""
    window = F.window("ingestion_timestamp", f"{window_days} days", "1 day")
    completeness_df = (
        records.groupBy("hospital_id", window)
        .agg(
            count("*").alias("records"),
            count_if(~col("is_complete")).alias("incomplete"),
        )
        .select(
            "hospital_id",
            col("window.start").cast("date").alias("window_start"),
            "records",
            "incomplete",
            (col("incomplete") * 100 > col("records") * alert_pct).alias("alert"),
        )
    )
    return start_upserts(
        completeness_df, windows, ["hospital_id", "window_start"], schedule
    )


def start_visit_matching(
    events: DataFrame, visits: Table, schedule: Schedule
) -> StreamingQuery:
    """Match each visit's admit and discharge in ``visit_events``, regardless of arrival order.

    Only the earliest timestamp per event type is kept. A stream-stream join would keep every duplicate
    of a resent message in state, and could emit an unmatched event only after the watermark had passed.
    """
    event_type = col("event_type")
    admitted = col("admitted_at")
    discharged = col("discharged_at")
    status = (
        when(discharged.isNull(), "admit_only")
        .when(admitted.isNull(), "discharge_only")
        .otherwise("matched")
    )
    visits_df = (
        events.groupBy(*VISIT_KEY)
        .agg(
            F.min(when(event_type == ADMIT, col("sent_at"))).alias("admitted_at"),
            F.min(when(event_type == DISCHARGE, col("sent_at"))).alias("discharged_at"),
        )
        .withColumns(
            {"status": status, "stay_seconds": (discharged - admitted).cast("bigint")}
        )
    )
    return start_upserts(visits_df, visits, VISIT_KEY, schedule)


def start_outage_detection(
    records: DataFrame,
    outages: Table,
    schedule: Schedule,
    longer_than: timedelta = OUTAGE_THRESHOLD,
) -> StreamingQuery:
    """Track gaps in each hospital's ``arrivals`` as outages. Late data can split or remove an outage.

    An outage cannot fit inside a shorter time bucket, so ``<outages>_spans`` stores only each hospital's
    first and last load per hour, or per ``longer_than`` if that is shorter. The state a batch reads is
    therefore bounded by elapsed time, regardless of how often a hospital sends data.
    """
    buckets_table = outages.companion("spans")
    load_ts = col("ingestion_timestamp")
    bucket = epoch_micros(load_ts) - pmod(
        epoch_micros(load_ts), lit(min(_BUCKET_DURATION, longer_than) // _MICROSECOND)
    )

    def process_batch(batch: MicroBatch) -> None:
        loads_df = batch.rows.withColumns(
            {"span": bucket, "resumed_at": load_ts, "latest": load_ts}
        )
        updates_df = batch.scratch.save(_aggregate_loads_by_bucket(loads_df))
        buckets_table.recover()
        if buckets_table.exists():
            updates_df = batch.scratch.save(
                _aggregate_loads_by_bucket(
                    updates_df,
                    read_matching_rows(buckets_table, updates_df.select(*_BUCKET_KEY)),
                )
            )
        upsert(buckets_table, updates_df, _BUCKET_KEY)
        hospitals_df = updates_df.select("hospital_id").distinct()
        outages_df = _find_outages(
            read_matching_rows(buckets_table, hospitals_df), longer_than
        )
        synchronize(
            outages,
            hospitals_df,
            outages_df,
            ["hospital_id", "last_seen"],
            {"detected_at": run_timestamp()},
        )

    valid_df = records.filter(col("hospital_id").isNotNull())
    return start(
        valid_df.groupBy("hospital_id", load_ts).agg(count("*").alias("backlog_rows")),
        process_batch,
        schedule,
    )


def _aggregate_loads_by_bucket(*load_dfs: DataFrame) -> DataFrame:
    """Return each bucket's first and last load time, with the latest row count for its first load.

    ``load_dfs`` must be ordered from newest to oldest.
    """
    ranked_dfs = (df.withColumn("age", lit(age)) for age, df in enumerate(load_dfs))
    return (
        reduce(DataFrame.unionByName, ranked_dfs)
        .groupBy(*_BUCKET_KEY)
        .agg(
            F.min("resumed_at").alias("resumed_at"),
            min_by("backlog_rows", struct("resumed_at", "age")).alias("backlog_rows"),
            F.max("latest").alias("latest"),
        )
    )


def _find_outages(buckets_df: DataFrame, longer_than: timedelta) -> DataFrame:
    return (
        buckets_df.withColumn(
            "last_seen",
            lag("latest").over(Window.partitionBy("hospital_id").orderBy("resumed_at")),
        )
        .filter(
            micros_between(col("last_seen"), col("resumed_at"))
            > longer_than // _MICROSECOND
        )
        .select(*OUTAGE_COLUMNS)
    )
