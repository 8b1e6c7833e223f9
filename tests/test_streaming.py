"""Tests for streaming jobs with late-arriving rows, corrections and mid-batch crashes."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    RECORD_TYPES,
    bronze,
    csv_text,
    write_landing_file,
    make_df,
    make_record,
    collect_sorted_rows,
    sha,
    stop,
)
from wardlake.errors import RewrittenSourceError
from wardlake.plans.bronze import BronzeLoader
from wardlake.sources.csv_feed import CsvFeed
from wardlake.sources.landing import LandingFolder
from wardlake.storage import layout
from wardlake.storage.table import Table
from wardlake.streaming import jobs, layers, monitors, readmissions, runner
from wardlake.streaming.layers import start_bronze_ingest
from wardlake.streaming.monitors import OUTAGE_COLUMNS
from wardlake.streaming.runner import Schedule

LATER_LOAD_DATE = "2024-03-02"


def append_and_run_stream(lake, job: jobs.StreamJob, *records: dict) -> Table:
    """Append records to bronze and run the job from its checkpoint until they are processed."""
    if records:
        lake.bronze.append(bronze(lake.spark, *records))
    job.follow(lake.bronze, Schedule(lake.folder("checkpoint"))).awaitTermination()
    return job.table


def crash_before_commit(
    lake, job: jobs.StreamJob, monkeypatch, module, writer_name: str, *records: dict
) -> None:
    """Crash the job after it writes a batch but before Spark commits the batch to the checkpoint."""
    original_write = getattr(module, writer_name)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(module, writer_name, lambda *args: stop(original_write(*args)))
        append_and_run_stream(lake, job, *records)


def test_prepared_job_input_contains_no_plaintext_pii(spark, lake):
    records_df = bronze(spark, make_record("P12345")).selectExpr(
        "*", "'V' visit_number", "'A01' event_type", "now() sent_at"
    )
    for make_job in jobs.STREAM_JOBS:
        (prepared_row,) = make_job(lake).prepare(records_df).collect()
        assert not any(
            value in str(prepared_row)
            for value in ("P12345", "Jane", "Doe", "555-010", "jane@", "1980, 1")
        )


def test_silver_upsert_ignores_stale_record_even_on_batch_replay(lake, monkeypatch):
    job = jobs.silver_upsert(lake)
    append_and_run_stream(
        lake,
        job,
        make_record("P1", department="ICU", ingestion_timestamp=LATER_LOAD_DATE),
    )
    crash_before_commit(
        lake,
        job,
        monkeypatch,
        layers,
        "apply_changes",
        make_record("P1"),
        make_record("P2"),
    )
    stays = collect_sorted_rows(
        append_and_run_stream(lake, job).read(), "department", "patient_id"
    )
    assert stays == [("ER", sha("P2")), ("ICU", sha("P1"))]


def test_quality_monitor_counts_late_row_once_and_rejects_compacted_source(
    lake, monkeypatch
):
    def read_first_window() -> list[tuple]:
        return collect_sorted_rows(
            job.table.read().filter("window_start = '2024-02-28'"),
            "records",
            "incomplete",
        )

    job = jobs.quality_monitor(lake)
    append_and_run_stream(lake, job, make_record(ingestion_timestamp=LATER_LOAD_DATE))
    crash_before_commit(lake, job, monkeypatch, runner, "upsert", make_record(None))
    append_and_run_stream(lake, job)
    assert read_first_window() == [(2, 1)]

    layout.compact(lake.bronze)
    with pytest.raises(RewrittenSourceError):
        append_and_run_stream(lake, job)
    job.follow(lake.bronze, Schedule(lake.folder("new checkpoint"))).awaitTermination()
    assert read_first_window() == [(2, 1)]


def test_out_of_order_discharge_is_matched_after_crash(spark, lake, monkeypatch):
    def append_event(event_type: str, day: str) -> None:
        schema = RECORD_TYPES | {
            "visit_number": "string",
            "event_type": "string",
            "sent_at": "timestamp_ntz",
        }
        lake.bronze.append(
            make_df(
                spark,
                schema,
                [make_record(visit_number="V1", event_type=event_type, sent_at=day)],
            )
        )

    job = jobs.visit_matching(lake)
    append_event("A03", "2024-01-06")
    append_and_run_stream(lake, job)
    append_event("A01", "2024-01-05")
    crash_before_commit(lake, job, monkeypatch, runner, "upsert")
    assert collect_sorted_rows(
        append_and_run_stream(lake, job).read(), "status", "stay_seconds"
    ) == [("matched", 86_400)]


def test_readmission_rates_retract_corrected_stay_once_even_on_batch_replay(
    lake, monkeypatch
):
    job = jobs.readmission_rates(lake)
    append_and_run_stream(
        lake,
        job,
        make_record("P1", department="ICU", readmission_flag="Y"),
        make_record("P2"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(readmissions, "apply_changes", stop)
        append_and_run_stream(
            lake,
            job,
            make_record(
                "P1", readmission_flag="Y", ingestion_timestamp=LATER_LOAD_DATE
            ),
        )
    rates_df = append_and_run_stream(
        lake,
        job,
        make_record("P2", readmission_flag="Y", ingestion_timestamp="2024-02-01"),
    ).read()
    assert collect_sorted_rows(
        rates_df, "department", "total_patients", "readmitted_patients", "risk_category"
    ) == [("ER", 2, 1, "HIGH")]


def test_readmission_rates_resume_from_state_with_extra_columns(lake):
    job = jobs.readmission_rates(lake)
    append_and_run_stream(
        lake,
        replace(job, prepare=readmissions.stay_reports),
        make_record("P1", department="ICU"),
        make_record("P2"),
    )
    append_and_run_stream(lake, job, make_record("P3"))
    corrections = (
        make_record(
            patient_id, readmission_flag="Y", ingestion_timestamp=LATER_LOAD_DATE
        )
        for patient_id in ("P1", "P3")
    )
    rates_df = append_and_run_stream(lake, job, *corrections).read()
    assert collect_sorted_rows(
        rates_df, "department", "total_patients", "readmitted_patients"
    ) == [("ER", 3, 2)]


def test_readmission_alert_is_raised_by_late_stay_and_retracted_by_correction(
    lake, monkeypatch
):
    def run_and_collect_alerts(*records: dict) -> list[tuple]:
        return collect_sorted_rows(
            append_and_run_stream(lake, job, *records).read(),
            *readmissions.ALERT_COLUMNS,
        )

    job = jobs.readmission_alerts(lake)
    assert run_and_collect_alerts(make_record("P1", "2024-02-09")) == []
    late_record = make_record("P1", discharge_date="2024-01-10", hospital_id=None)
    crash_before_commit(
        lake, job, monkeypatch, readmissions, "synchronize", late_record
    )
    assert run_and_collect_alerts() == [(sha("P1"), "2024-02-09", "H1", None, 30)]
    assert (
        run_and_collect_alerts(
            make_record(
                "P1", discharge_date="2024-01-09", ingestion_timestamp=LATER_LOAD_DATE
            )
        )
        == []
    )


def test_late_row_splits_outage_even_on_batch_replay(lake, monkeypatch):
    def make_records(*days: int) -> list[dict]:
        return [
            make_record(ingestion_timestamp=date(2024, 3, day).isoformat())
            for day in days
        ]

    def run_and_collect_outages(*records: dict) -> list[tuple]:
        rows = (
            append_and_run_stream(lake, job, *records)
            .read()
            .select(*OUTAGE_COLUMNS)
            .collect()
        )
        return sorted(
            (row.last_seen.day, row.resumed_at.day, row.backlog_rows) for row in rows
        )

    job = jobs.feed_outages(lake)
    assert run_and_collect_outages(*make_records(1, 11, 11, 16)) == [
        (1, 11, 2),
        (11, 16, 1),
    ]
    crash_before_commit(
        lake, job, monkeypatch, monitors, "upsert", *make_records(6, 11, 13)
    )
    assert run_and_collect_outages() == [(1, 6, 1), (6, 11, 3)]


def test_outage_state_stores_one_row_per_hospital_per_hour(lake):
    def make_records(day: int, minutes: range) -> list[dict]:
        return [
            make_record(ingestion_timestamp=f"2024-03-0{day} 10:{minute:02}:00")
            for minute in minutes
        ]

    job = jobs.feed_outages(lake)
    append_and_run_stream(
        lake, job, *make_records(1, range(20, 40)), *make_records(9, range(20, 40))
    )
    (outage,) = (
        append_and_run_stream(
            lake, job, *make_records(1, range(30)), *make_records(9, range(5, 50))
        )
        .read()
        .collect()
    )
    assert (outage.last_seen.minute, outage.resumed_at.minute, outage.backlog_rows) == (
        39,
        5,
        1,
    )
    assert job.table.companion("spans").read().count() == 2


def test_stay_is_counted_once_across_restarts_and_failed_batch(lake, monkeypatch):
    job = jobs.daily_admissions(lake)
    append_and_run_stream(
        lake, job, make_record("P1"), make_record("P1"), make_record(None)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(monitors, "upsert", stop)
        append_and_run_stream(
            lake,
            job,
            make_record("P1", hospital_id="H2"),
            make_record("p1", ingestion_timestamp="2020-01-01"),
        )
    assert collect_sorted_rows(append_and_run_stream(lake, job).read()) == [
        ("2024-01-05", 2)
    ]


def test_file_stream_handles_rejected_file_and_crash_after_write(
    spark, lake, landing, monkeypatch
):
    def run_ingest() -> None:
        start_bronze_ingest(
            loader, Schedule(lake.folder("checkpoint"))
        ).awaitTermination()

    loader = BronzeLoader(LandingFolder(spark, str(landing)), CsvFeed(), lake.bronze)
    write_landing_file(
        landing, "good.csv", csv_text(make_record("P1"), make_record("P1"))
    )
    write_landing_file(landing, "other.csv", "a,b\n1,2\n")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BronzeLoader, "confirm", stop)
        run_ingest()
    run_ingest()
    assert collect_sorted_rows(lake.bronze.read(), "patient_id") == [("P1",), ("P1",)]
    assert collect_sorted_rows(
        loader.load_log.read().filter("state = 'refused'"), "file_name"
    ) == [("other.csv",)]
