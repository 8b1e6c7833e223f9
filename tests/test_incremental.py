"""Tests for incremental jobs: results must match a full rebuild, even after a crash."""

from datetime import datetime

import pytest

from tests.builders import (
    SimulatedCrash,
    bronze,
    csv_text,
    data_files,
    write_landing_file,
    make_df,
    hl7_message,
    make_record,
    collect_sorted_rows,
    sha,
    stop,
)
from wardlake.audit import retention
from wardlake.operators.stays import build_silver_stays
from wardlake.plans import gold, star
from wardlake.plans.audited import rejected_records_table, run_audited, step_log_table
from wardlake.plans.queries import gold_star_schema, silver_upsert_increment
from wardlake.schema import SILVER_COLUMNS

FIRST_DAY = datetime(2024, 3, 3)
SECOND_DAY = datetime(2024, 3, 4)


def assert_gold_matches_full_rebuild(lake) -> None:
    for indicator in gold.INDICATORS:
        rebuilt_df = indicator.compute(lake.silver.read())
        assert collect_sorted_rows(
            indicator.table_in(lake).read(), *rebuilt_df.columns
        ) == collect_sorted_rows(rebuilt_df)


def test_audited_run_quarantines_invalid_rows_and_resumes_without_duplicates(
    spark, lake, tmp_path_factory, monkeypatch
):
    csv_dir = tmp_path_factory.mktemp("csv")
    hl7_dir = tmp_path_factory.mktemp("hl7")

    def run_pipeline(run_time: datetime) -> dict:
        return run_audited(
            spark, str(csv_dir), str(hl7_dir), lake.root, run_time, lake.prefix
        )

    write_landing_file(
        csv_dir,
        "same name",
        csv_text(
            make_record("P1"), make_record("P2"), make_record(None), make_record(None)
        ),
    )
    write_landing_file(csv_dir, "refused.csv", "a,b\n1,2\n")
    write_landing_file(
        hl7_dir,
        "same name",
        "\r".join(hl7_message(make_record("P3", hospital_id="H2", department="EYE"))),
    )
    assert run_pipeline(FIRST_DAY) == {
        "load_csv": (5, 4),
        "load_hl7": (1, 1),
        "check_rules": (5, 3),
        "merge_silver": (3, 3),
        "refresh_gold": (3, 6),
    }

    invalid_correction = make_record(
        "P2", department="ICU", discharge_date="2023-01-01"
    )
    write_landing_file(
        csv_dir,
        "later.csv",
        csv_text(
            make_record("P1", department="ICU", diagnosis_code="I21"),
            invalid_correction,
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(gold, "apply_changes", stop)
        run_pipeline(SECOND_DAY)
    assert list(run_pipeline(SECOND_DAY)) == ["merge_silver", "refresh_gold"]
    assert run_pipeline(SECOND_DAY) == {}

    assert collect_sorted_rows(lake.silver.read(), "department", "patient_id") == [
        ("ER", sha("P2")),
        ("EYE", sha("P3")),
        ("ICU", sha("P1")),
    ]
    assert_gold_matches_full_rebuild(lake)
    timestamps = collect_sorted_rows(
        gold.READMISSION_RATES.table_in(lake).read(), "department", "gold_timestamp"
    )
    assert timestamps == [
        ("ER", SECOND_DAY.isoformat()),
        ("EYE", FIRST_DAY.isoformat()),
        ("ICU", SECOND_DAY.isoformat()),
    ]
    assert collect_sorted_rows(rejected_records_table(lake).read(), "failed_rules") == [
        ("discharge_before_admission",),
        *[("missing_patient_id",)] * 2,
    ]
    failures_df = lake.table("quality", "rule_log").read().filter("rows_failed > 0")
    assert collect_sorted_rows(failures_df, "rule_name", "rows_failed") == [
        ("discharge_before_admission", 1),
        ("missing_patient_id", 2),
    ]
    assert (lake.bronze.read().count(), step_log_table(lake).read().count()) == (7, 10)


def test_star_load_preserves_surrogate_keys_and_is_idempotent(spark, lake):
    hospitals_df = make_df(
        spark,
        "hospital_id string, hospital_name string, region string",
        [("H1", "First", None)],
    )
    codes = [("J18.1", "2020-01-01", "Old"), ("J18.1", "2023-01-01", "New")]
    codes_df = make_df(
        spark, "diagnosis_code string, valid_from date, description string", codes
    )
    tables = [
        star.fact_table(lake),
        *(star.dimension_table(lake, name) for name in star.DIMENSIONS),
    ]

    def load_batch(*records: dict) -> list[set[str]]:
        star.load_star(
            lake, build_silver_stays(bronze(spark, *records)), hospitals_df, codes_df
        )
        return list(map(data_files, tables))

    load_batch(make_record("P2"))
    batch = [
        make_record("P2", department=" "),
        make_record("P1", hospital_id=None, diagnosis_code=None),
    ]
    assert load_batch(*batch) == load_batch(*batch)
    assert collect_sorted_rows(
        star.read_star(lake),
        *star.KEYS,
        "patient_id",
        "hospital_name",
        "department",
        "description",
    ) == [
        (1, 1, 2, 1, sha("P2"), "First", "", "New"),
        (2, 2, 1, 2, sha("P1"), None, "ER", None),
    ]


def test_star_schema_matches_merged_stays_with_one_key_per_dimension_member(
    spark, odd_data
):
    facts_df = gold_star_schema(spark, odd_data)
    columns = [*star.DIMENSIONS.values(), *star.MEASURES]
    assert collect_sorted_rows(facts_df, *columns) == collect_sorted_rows(
        silver_upsert_increment(spark, odd_data, month_folders=True), *columns
    )
    hospital_names = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{odd_data}/hospitals.parquet"),
            "hospital_id",
            "hospital_name",
        )
    )
    rows = facts_df.collect()
    assert all(row.hospital_name == hospital_names.get(row.hospital_id) for row in rows)
    for surrogate_col, natural_col in zip(
        star.KEYS, star.DIMENSIONS.values(), strict=True
    ):
        surrogate_keys, natural_keys = zip(
            *{(row[surrogate_col], row[natural_col]) for row in rows}
        )
        assert (
            len(set(surrogate_keys)) == len(set(natural_keys)) == len(surrogate_keys)
            and min(surrogate_keys) > 0
        )


def test_archiving_retains_latest_record_per_stay_as_of_cutoff_after_crash(
    spark, lake, monkeypatch
):
    superseded = make_record()
    incomplete = make_record(None, hospital_id=None)
    latest_at_cutoff = make_record(ingestion_timestamp=FIRST_DAY)
    records = [
        superseded,
        superseded,
        incomplete,
        latest_at_cutoff,
        make_record(ingestion_timestamp=SECOND_DAY),
    ]
    lake.bronze.append(bronze(spark, *records))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(retention, "delete_rows", stop)
        retention.archive_history(lake.bronze, FIRST_DAY)
    assert retention.archive_history(lake.bronze, FIRST_DAY) == 0

    archive = retention.get_archive_table(lake.bronze)
    assert collect_sorted_rows(archive.read(), "reason") == [
        ("incomplete",),
        ("superseded",),
        ("superseded",),
    ]
    assert collect_sorted_rows(lake.bronze.read(), "record_id") == [
        (record["record_id"],) for record in records[3:]
    ]
    before_df = build_silver_stays(bronze(spark, *records))
    after_df = build_silver_stays(lake.bronze.read())
    assert collect_sorted_rows(after_df, *SILVER_COLUMNS) == collect_sorted_rows(
        before_df, *SILVER_COLUMNS
    )
    assert collect_sorted_rows(archive.companion("log").read(), "rows_moved") == [
        (0,),
        (3,),
    ]
