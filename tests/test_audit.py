"""Tests for rollbacks, audit logs and sender data quality checks."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    SimulatedCrash,
    bronze,
    data_files,
    make_record,
    collect_sorted_rows,
    stop,
)
from wardlake.audit import rollback
from wardlake.audit.steps import build_audited_silver
from wardlake.operators.stays import build_silver_stays
from wardlake.quality.rules import SplitReport, log_rule_report, split_by_rules
from wardlake.quality.senders import compute_value_drift
from wardlake.schema import SILVER_COLUMNS


def test_interrupted_rollback_retries_idempotently_and_matches_rebuild(
    spark, lake, scratch, monkeypatch
):
    def run_rollback() -> None:
        rollback.roll_back(
            lake.bronze,
            lake.silver,
            datetime(2024, 3, 1),
            datetime(2024, 4, 1),
            scratch,
        )

    good_records = [
        make_record("P1", ingestion_timestamp="2024-02-29"),
        make_record("P3", ingestion_timestamp="2024-04-01"),
    ]
    bad_records = [make_record("P1", department="ICU"), *[make_record("P2")] * 2]
    lake.bronze.append(bronze(spark, *good_records, *bad_records))
    lake.silver.overwrite(build_silver_stays(lake.bronze.read()))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(rollback, "delete_where", stop)
        run_rollback()

    run_rollback()
    withdrawn_table = rollback.get_withdrawn_table(lake.bronze)
    assert collect_sorted_rows(
        lake.silver.read(), *SILVER_COLUMNS
    ) == collect_sorted_rows(
        build_silver_stays(bronze(spark, *good_records)), *SILVER_COLUMNS
    )
    assert collect_sorted_rows(lake.bronze.read(), "patient_id") == [("P1",), ("P3",)]
    assert collect_sorted_rows(withdrawn_table.read(), "patient_id") == [
        ("P1",),
        ("P2",),
        ("P2",),
    ]

    files_before = list(map(data_files, (lake.bronze, lake.silver, withdrawn_table)))
    run_rollback()
    assert (
        list(map(data_files, (lake.bronze, lake.silver, withdrawn_table)))
        == files_before
    )


def test_each_run_appends_its_steps_to_audit_log(spark, lake):
    audit_log = lake.table("audit", "steps")
    build_audited_silver(
        bronze(spark, make_record()), lake.silver, audit_log, run_id="first"
    )
    build_audited_silver(
        bronze(spark, make_record(), make_record(), make_record(None)),
        lake.silver,
        audit_log,
        run_id="second",
    )
    dedup_steps_df = audit_log.read().filter("step_name = 'deduplicate'")
    assert collect_sorted_rows(dedup_steps_df, "run_id", "rows_in", "rows_out") == [
        ("first", 1, 1),
        ("second", 2, 1),
    ]


def test_custom_rules_are_reported_and_enforced(spark, lake):
    records_df = bronze(
        spark, make_record("P1", gender="?", email=None), make_record("P2", gender=None)
    )
    rules = {
        "odd_gender": ~col("gender").isin("F", "M"),
        "no_email": col("email").isNull(),
    }
    log_table, accepted_table, quarantine_table = (
        lake.table("quality", name) for name in ("log", "accepted", "quarantine")
    )

    log_rule_report(records_df, rules, log_table)
    assert collect_sorted_rows(log_table.read(), "rule_name", "failed_pct") == [
        ("no_email", 50.0),
        ("odd_gender", 50.0),
    ]
    assert split_by_rules(
        records_df, rules, accepted_table, quarantine_table
    ) == SplitReport(accepted=1, quarantined=1)
    assert collect_sorted_rows(
        quarantine_table.read(), "patient_id", "failed_rules"
    ) == [("P1", "no_email,odd_gender")]
    assert collect_sorted_rows(accepted_table.read()) == collect_sorted_rows(
        records_df.filter("patient_id = 'P2'")
    )


def test_value_drift_alerts_on_new_flag_value_but_not_low_volume_month(spark, scratch):
    flags_by_month = {
        "2024-01-01": ["Y", "N"] * 100,
        "2024-02-01": ["N"],
        "2024-03-01": ["true", "N"] * 100,
    }
    records = [
        make_record(readmission_flag=flag, ingestion_timestamp=month_start)
        for month_start in flags_by_month
        for flag in flags_by_month[month_start]
    ]
    drift_df = compute_value_drift(
        bronze(spark, *records), scratch, columns=["readmission_flag"]
    )
    assert collect_sorted_rows(
        drift_df, "month_start", "new_value_records", "shift_pct", "alert"
    ) == [
        ("2024-02-01", 0, 50.0, False),
        ("2024-03-01", 100, 50.0, True),
    ]
