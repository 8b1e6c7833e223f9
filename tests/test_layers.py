"""Tests for the silver and gold layers and the daily run, using hand-computed expected results."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    bronze,
    csv_text,
    data_files,
    write_landing_file,
    make_df,
    sort_rows,
    make_record,
    collect_sorted_rows,
    sha,
)
from wardlake.errors import MissingColumnsError
from wardlake.functions.masking import MASK_TEXT
from wardlake.operators.stays import build_silver_stays
from wardlake.plans import daily, gold
from wardlake.plans.silver import SilverReport, build_silver, merge_batch
from wardlake.plans.visits import apply_visit_events
from wardlake.schema import SILVER_COLUMNS

RUN_TIME = datetime(2024, 3, 3, 6)
LATER_LOAD_DATE = "2024-03-02"
CARDIAC_DIAGNOSIS = {"diagnosis_code": " I21 ", "diagnosis_desc": "Infarction"}
RECORDS = [
    make_record(
        "P1",
        discharge_date="2024-01-10",
        department="Cardio ",
        hospital_id="H2",
        readmission_flag="1",
        **CARDIAC_DIAGNOSIS,
    )
    | {
        "ingestion_timestamp": LATER_LOAD_DATE,
        "gender": " m",
        "contact_number": "+1 (555) 0101",
    },
    make_record(
        "P1",
        discharge_date="2024-01-09",
        department=" cardio",
        readmission_flag="yes",
        **CARDIAC_DIAGNOSIS,
    ),
    make_record(
        " P1",
        discharge_date="2024-01-06",
        department="CARDIO",
        readmission_flag=" y ",
        **CARDIAC_DIAGNOSIS,
    ),
    make_record("P2", readmission_flag=None, contact_number=None, first_name=None),
    make_record(
        "P4", "2024-03-01", discharge_date="2024-02-28", readmission_flag="true"
    ),
    make_record(
        "P5",
        "2024-02-01",
        discharge_date="2024-02-01",
        department="   ",
        diagnosis_code=None,
        diagnosis_desc=None,
    ),
    make_record(None),
    make_record("P3", None),
    make_record("P6", department=None),
]


def store_silver(lake, *records) -> SilverReport:
    lake.bronze.append(bronze(lake.spark, *records))
    source, silver = lake.bronze.name, lake.silver
    return build_silver(
        lake.spark,
        source,
        silver.path,
        silver.name,
        RUN_TIME,
        partitioning=silver.partitioning,
    )


def publish_indicators(lake, *indicators) -> dict[str, int]:
    selected = indicators or gold.INDICATORS
    return gold.publish_gold(
        lake.spark,
        lake.silver.name,
        lake.folder("gold"),
        RUN_TIME,
        lake.database("gold"),
        selected,
    )


def read_published_rows(lake, indicator: gold.Indicator) -> list[tuple]:
    gold_df = indicator.table_in(lake).read()
    return collect_sorted_rows(
        gold_df, *indicator.key, *gold_df.drop(*indicator.key, "gold_timestamp").columns
    )


def test_silver_keeps_latest_complete_record_per_stay_and_masks_pii(lake):
    assert store_silver(lake, *RECORDS) == SilverReport(bronze_rows=9, silver_rows=5)
    silver_df = lake.silver.read()
    columns = [
        "gender",
        "contact_number",
        "department",
        "diagnosis_code",
        "hospital_id",
        "readmission_flag",
    ]
    assert collect_sorted_rows(
        silver_df, "patient_id", *columns, "length_of_stay_days"
    ) == sort_rows(
        [
            (sha("P1"), "M", "+* (***) ****", "CARDIO", "I21", "H2", "Y", 5),
            (sha(" P1"), "F", "***-***-****", "CARDIO", "I21", "H1", "Y", 1),
            (sha("P2"), "F", None, "ER", "J18.1", "H1", "N", None),
            (sha("P4"), "F", "***-***-****", "ER", "J18.1", "H1", "N", -2),
            (sha("P5"), "F", "***-***-****", "", None, "H1", "N", 0),
        ]
    )
    constant_columns = [
        "first_name",
        "last_name",
        "email",
        "date_of_birth",
        "layer",
        "pii_masked",
        "transformed_timestamp",
    ]
    assert set(collect_sorted_rows(silver_df, *constant_columns)) == {
        (*[MASK_TEXT] * 3, None, "silver", True, RUN_TIME.isoformat())
    }
    assert all(path.startswith("department=") for path in data_files(lake.silver))


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    tied_records = [make_record(hospital_id=f"H{i}") for i in range(20)]
    assert (
        build_silver_stays(bronze(spark, *reversed(tied_records))).first().hospital_id
        == "H19"
    )
    selected_hospitals = {
        build_silver_stays(bronze(spark, *records).drop("record_id"))
        .first()
        .hospital_id
        for records in (tied_records, tied_records[::-1])
    }
    assert len(selected_hospitals) == 1


def test_silver_drops_columns_outside_its_schema(spark):
    bronze_df = bronze(spark, make_record()).selectExpr(
        "*", "'12 High Street' AS address"
    )
    assert not {"address", "source_file"} & set(build_silver_stays(bronze_df).columns)


def test_build_silver_rejects_source_with_missing_columns(spark, lake):
    lake.bronze.append(bronze(spark, make_record()).drop("email"))
    with pytest.raises(MissingColumnsError, match="email"):
        build_silver(spark, lake.bronze.name, lake.silver.path, lake.silver.name)


def test_gold_publishes_all_three_indicators(lake):
    store_silver(lake, *RECORDS)
    assert publish_indicators(lake) == {
        "admission_trends": 5,
        "readmission_rates": 4,
        "treatment_outcomes": 3,
    }
    assert read_published_rows(lake, gold.ADMISSION_TRENDS) == [
        ("H1", "", 2024, 2, 1, 0.0, 0, None, None),
        ("H1", "CARDIO", 2024, 1, 1, 1.0, 1, None, None),
        ("H1", "ER", 2024, 1, 1, None, 1, None, None),
        ("H1", "ER", 2024, 3, 1, -2.0, 1, 1, 0.0),
        ("H2", "CARDIO", 2024, 1, 1, 5.0, 1, None, None),
    ]
    assert read_published_rows(lake, gold.READMISSION_RATES) == [
        ("H1", "", 1, 0, 0.0, "LOW"),
        ("H1", "CARDIO", 1, 1, 100.0, "HIGH"),
        ("H1", "ER", 2, 0, 0.0, "LOW"),
        ("H2", "CARDIO", 1, 1, 100.0, "HIGH"),
    ]
    assert read_published_rows(lake, gold.TREATMENT_OUTCOMES) == [
        ("I21", "Infarction", "CARDIO", 2, 3.0, 2, 0.0, "NEEDS_IMPROVEMENT"),
        ("J18.1", "Pneumonia", "ER", 2, -2.0, 0, 100.0, "EXCELLENT"),
        (None, None, "", 1, 0.0, 0, 100.0, "EXCELLENT"),
    ]
    for indicator, path_prefix in zip(
        gold.INDICATORS, ("hospital_id=", "part-", "department="), strict=True
    ):
        table = indicator.table_in(lake)
        assert all(path.startswith(path_prefix) for path in data_files(table))
        assert set(
            collect_sorted_rows(lake.spark.table(table.name), "gold_timestamp")
        ) == {(RUN_TIME.isoformat(),)}


def test_gold_files_are_sorted_by_filter_column(lake):
    def make_varied_record(i: int) -> dict:
        return make_record(
            f"P{i}", department=f"D{i % 3}", diagnosis_code=sha(str(i))[:3]
        )

    store_silver(
        lake, *(make_varied_record(i) | {"hospital_id": f"H{i % 4}"} for i in range(40))
    )
    publish_indicators(lake)
    for indicator in gold.INDICATORS:
        table = indicator.table_in(lake)
        for path in data_files(table):
            values = (
                pq.ParquetFile(Path(table.path, path))
                .read()[indicator.sorted_by[0]]
                .to_pylist()
            )
            assert len(values) > 1 and values == sorted(values)


def test_merge_matches_full_rebuild_and_rewrites_only_affected_partitions(
    spark, lake, scratch
):
    lake = replace(lake, month_folders=True)
    existing_records = [
        make_record("P1"),
        make_record("P2"),
        make_record("P3", "2023-06-01"),
    ]
    batch = [
        make_record("P1", department="ICU", ingestion_timestamp=LATER_LOAD_DATE),
        make_record("P2", department="STALE", ingestion_timestamp="2024-02-01"),
        make_record("P4"),
        existing_records[2],
    ]
    store_silver(lake, *existing_records)
    unaffected_files = {path for path in data_files(lake.silver) if "2023-06" in path}

    merge_result = merge_batch(lake.silver, bronze(spark, *batch), scratch)
    assert (merge_result.inserted, merge_result.updated) == (1, 1)
    rebuilt_df = build_silver_stays(bronze(spark, *existing_records, *batch))
    assert collect_sorted_rows(
        lake.silver.read(), *SILVER_COLUMNS
    ) == collect_sorted_rows(rebuilt_df, *SILVER_COLUMNS)
    files_after_merge = data_files(lake.silver)
    assert unaffected_files and unaffected_files <= files_after_merge

    assert not merge_batch(lake.silver, bronze(spark, *batch), scratch)
    assert data_files(lake.silver) == files_after_merge


def test_refresh_updates_only_affected_departments(spark, lake):
    store_silver(
        lake,
        make_record("P1"),
        make_record("P2", "2024-02-01"),
        make_record("P3", hospital_id="H2"),
    )
    publish_indicators(lake, gold.ADMISSION_TRENDS)
    trends_table = gold.ADMISSION_TRENDS.table_in(lake)
    unaffected_files = {path for path in data_files(trends_table) if "H2" in path}
    batch_df = bronze(
        spark, make_record("P1", department="ICU", ingestion_timestamp=LATER_LOAD_DATE)
    )

    gold.merge_and_refresh(lake, batch_df, indicators=[gold.ADMISSION_TRENDS])
    assert [
        (*row[:5], row[7]) for row in read_published_rows(lake, gold.ADMISSION_TRENDS)
    ] == [
        ("H1", "ER", 2024, 2, 1, None),
        ("H1", "ICU", 2024, 1, 1, None),
        ("H2", "ER", 2024, 1, 1, None),
    ]
    files_after_refresh = data_files(trends_table)
    assert unaffected_files <= files_after_refresh
    gold.merge_and_refresh(lake, batch_df, indicators=[gold.ADMISSION_TRENDS])
    assert data_files(trends_table) == files_after_refresh


def test_backfill_with_no_matching_rows_clears_only_the_target_hospital(spark, lake):
    store_silver(lake, make_record("P1"), make_record("P2", hospital_id="h1"))
    publish_indicators(lake, gold.ADMISSION_TRENDS)
    trends_table = gold.ADMISSION_TRENDS.table_in(lake)
    unaffected_files = {path for path in data_files(trends_table) if "h1" in path}
    gold.backfill_hospital(
        build_silver_stays(bronze(spark, make_record("P1", hospital_id="H3"))),
        trends_table,
        "H1",
    )
    assert data_files(trends_table) == unaffected_files
    assert collect_sorted_rows(trends_table.read(), "hospital_id") == [("h1",)]


def test_daily_run_stops_on_failure_and_resumes_from_failed_stage(
    spark, lake, landing, monkeypatch
):
    def run_pipeline() -> dict[str, int]:
        return daily.run_daily(spark, str(landing), lake.root, RUN_TIME, lake.prefix)

    def raise_storage_error(*_, **__):
        raise OSError("storage is away")

    write_landing_file(landing, "a.csv", csv_text(*RECORDS))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "build_silver", raise_storage_error)
        run_pipeline()
    assert not gold.READMISSION_RATES.table_in(lake).exists()

    write_landing_file(
        landing, "too_late_for_this_run.csv", csv_text(make_record("P7"))
    )
    assert run_pipeline() == {
        "silver": 5,
        "admission_trends": 4,
        "readmission_rates": 3,
        "treatment_outcomes": 3,
    }
    assert lake.bronze.read().count() == len(RECORDS)
    assert run_pipeline() == {}
    assert ("bronze", len(RECORDS)) in collect_sorted_rows(
        daily.run_log(lake).read(), "table_name", "rows_written"
    )


def test_late_event_does_not_restore_cancelled_visit_or_overwrite_newer_event(
    spark, lake
):
    def apply_events(*messages: tuple[str, str, str]) -> list[tuple]:
        events_df = make_df(
            spark,
            "visit_number string, event_type string, sent_at timestamp_ntz",
            messages,
        )
        details_df = bronze(spark, make_record()).selectExpr(
            "*", "'C' control_id", "1 source_file_id", "1 source_position"
        )
        apply_visit_events(visits_table, events_df.join(details_df))
        return collect_sorted_rows(visits_table.read(), "visit_number", "event_type")

    visits_table = lake.table("silver", "visits")
    assert apply_events(("V1", "A01", "2024-01-05"), ("V2", "A03", "2024-01-07")) == [
        ("V1", "A01"),
        ("V2", "A03"),
    ]
    assert apply_events(("V1", "A11", "2024-01-07")) == [("V2", "A03")]
    assert apply_events(("V1", "A08", "2024-01-06"), ("V2", "A01", "2024-01-05")) == [
        ("V2", "A03")
    ]
