"""Streaming jobs that maintain readmission rates and alerts from bronze records, including corrections."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wardlake.functions.dates import run_timestamp
from wardlake.functions.masking import pack_pseudonyms, unpack_pseudonyms
from wardlake.indicators.readmissions import readmission_rates, with_rate_and_risk
from wardlake.indicators.returns import READMISSION_WINDOW_DAYS, mark_readmissions
from wardlake.operators.joins import apply_bloom_filter
from wardlake.operators.stays import (
    TIE_BREAKERS,
    is_flagged_readmission,
    masked_records,
)
from wardlake.plans.gold import gold_timestamp_columns
from wardlake.plans.silver import StayChanges, apply_changes, find_changes
from wardlake.schema import HOSPITAL_DEPARTMENT, STAY_COLUMNS, STAY_KEY
from wardlake.storage.changes import synchronize
from wardlake.storage.partitioning import Partitioning
from wardlake.storage.table import Table, per_task
from wardlake.streaming.runner import MicroBatch, Schedule, start

ALERT_COLUMNS = (*STAY_KEY, "hospital_id", "previous_hospital_id", "gap_days")
BY_ADMISSION_MONTH = Partitioning(month_of="admission_date")
_COUNT_COLUMNS = ("total_patients", "readmitted_patients")

UpdateCallback = Callable[[MicroBatch, StayChanges, DataFrame], None]


def stay_reports(records: DataFrame) -> DataFrame:
    """Mask complete records and select the input columns for this module's streaming jobs."""
    masked = masked_records(records)
    return masked.select(
        *(name for name in masked.columns if name in (*STAY_COLUMNS, *TIE_BREAKERS))
    )


def flag_reports(records: DataFrame) -> DataFrame:
    """Return ``stay_reports`` without the columns that rates don't need, reducing per-batch shuffle and write volume."""
    return stay_reports(records).drop(
        "discharge_date", "diagnosis_code", "length_of_stay_days"
    )


def _start_stay_change_stream(
    reports: DataFrame, known: Table, update: UpdateCallback, schedule: Schedule
) -> StreamingQuery:
    """Start a stream that calls ``update(batch, changes, stays)`` with each batch's changes and all resulting stays.

    ``known`` is the state table, holding a subset of each stay's columns. If it is partitioned by month, a batch
    rewrites only the affected partitions. State is written after ``update``, so a retried batch finds the same changes.
    """

    def process_batch(batch: MicroBatch) -> None:
        changes = find_changes(known, batch.rows, batch.scratch, is_saved=True)
        update(
            batch,
            changes,
            changes.applied_to(known.read()) if known.exists() else changes.stays,
        )
        apply_changes(known, changes)

    return start(reports, process_batch, schedule)


def start_readmission_rates(
    reports: DataFrame,
    rates: Table,
    schedule: Schedule,
    stays_partitioning: Partitioning = BY_ADMISSION_MONTH,
) -> StreamingQuery:
    """Start a stream that maintains the unpartitioned readmission rates table, with state in ``<rates>_stays``.

    Each batch updates the counts incrementally, adding its stays and subtracting the records they replace.
    This is only valid if the table's batch number is that of the preceding batch. Otherwise, such as
    when a batch is replayed after a restart, the rates are recomputed from all stays.
    """

    def update_rates(batch: MicroBatch, changes: StayChanges, stays: DataFrame) -> None:
        rates.recover()
        is_next_batch = _get_last_batch_number(rates) == batch.number - 1
        updated_rates = (
            _apply_changes_to_rates(rates.read(), changes)
            if is_next_batch
            else _recompute_rates(stays)
        )
        metadata_columns = {
            **gold_timestamp_columns(),
            "batch_number": lit(batch.number).cast("bigint"),
        }
        rates.replace_partitions(updated_rates.withColumns(metadata_columns), [()])

    return _start_stay_change_stream(
        reports, rates.companion("stays", stays_partitioning), update_rates, schedule
    )


def start_readmission_alerts(
    reports: DataFrame,
    alerts: Table,
    schedule: Schedule,
    within_days: int = READMISSION_WINDOW_DAYS,
    stays_partitioning: Partitioning = BY_ADMISSION_MONTH,
) -> StreamingQuery:
    """Start a stream that maintains one alert per readmission within ``within_days`` of a discharge.

    State is stored in ``<alerts>_stays``. A new or corrected stay can create, update or delete the alert for the next
    stay, so each batch re-evaluates all stays of the affected patients. Alerts that remain valid keep their timestamp.
    """

    def update_alerts(
        batch: MicroBatch, changes: StayChanges, stays: DataFrame
    ) -> None:
        patient_ids = changes.rows.select("patient_id")
        alerts.recover()
        # Bloom filter false positives are the same patients in both tables, so their alerts are unchanged.
        scope = (
            apply_bloom_filter(alerts.read().select("patient_id"), patient_ids)
            if alerts.exists()
            else patient_ids
        )
        readmissions = unpack_pseudonyms(
            mark_readmissions(
                pack_pseudonyms(apply_bloom_filter(stays, patient_ids)), within_days
            ).filter("is_return")
        )
        synchronize(
            alerts,
            scope,
            readmissions.select(*ALERT_COLUMNS),
            STAY_KEY,
            {"raised_at": run_timestamp()},
            per_task,
        )

    return _start_stay_change_stream(
        reports, alerts.companion("stays", stays_partitioning), update_alerts, schedule
    )


def _get_last_batch_number(rates: Table) -> int | None:
    first_row = rates.read().first() if rates.exists() else None
    return first_row and first_row.asDict().get("batch_number")


def _recompute_rates(stays: DataFrame) -> DataFrame:
    """Recompute rates from all stays. The aggregation requires a length-of-stay column, though it is unused here."""
    return readmission_rates(
        stays.withColumn("length_of_stay_days", lit(None).cast("int"))
    )


def _apply_changes_to_rates(rates: DataFrame, changes: StayChanges) -> DataFrame:
    def to_count_deltas(stays: DataFrame, sign: int) -> DataFrame:
        return stays.select(
            *HOSPITAL_DEPARTMENT, lit(sign), is_flagged_readmission().cast("int") * sign
        )

    counts = (
        rates.select(*HOSPITAL_DEPARTMENT, *_COUNT_COLUMNS)
        .union(to_count_deltas(changes.stays, 1))
        .union(to_count_deltas(changes.replaced, -1))
        .groupBy(*HOSPITAL_DEPARTMENT)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter(col("total_patients") > 0)
    )
    return with_rate_and_risk(counts, "readmitted_patients", "total_patients")
