"""End-to-end tests for the CLI, using a lake it builds from landing files. The salt is a dummy value."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import (
    csv_text,
    write_landing_file,
    hl7_message,
    make_record,
    collect_sorted_rows,
    sha,
)
from wardlake.cli import COMMANDS, main
from wardlake.functions.masking import MASK_TEXT
from wardlake.registry import get_all_queries
from wardlake.reports import REPORTS
from wardlake.schema import OPTIONAL_COLUMNS, SOURCE_COLUMNS
from wardlake.storage.lake import Lake


def run(lake: Lake, *args) -> None:
    main([*map(str, args), "--lake", lake.root, "--prefix", lake.prefix])


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory, odd_data) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")), prefix="cli_")
    csv_folder = tmp_path_factory.mktemp("csv")
    hl7_folder = tmp_path_factory.mktemp("hl7")
    records = [
        make_record("P1"),
        make_record("P1", discharge_date="2024-01-09"),
        make_record("P1", "2024-01-20"),
        make_record(None),
    ]
    write_landing_file(csv_folder, "a.csv", csv_text(*records))
    write_landing_file(
        csv_folder,
        "b.csv",
        csv_text(make_record("P3"), columns=(*SOURCE_COLUMNS, *OPTIONAL_COLUMNS)),
    )
    write_landing_file(
        hl7_folder,
        "a.hl7",
        "\r".join([*hl7_message(make_record("P2")), *hl7_message(make_record("P3"))]),
    )
    for name in ("hospitals", "diagnosis_codes"):
        spark.read.parquet(f"{odd_data}/{name}.parquet").write.parquet(
            lake.folder("lists", name)
        )

    run(lake, "check-hl7", hl7_folder)
    run(lake, "ingest", hl7_folder, "--feed", "hl7")
    run(lake, "ingest", csv_folder, "--feed", "csv_by_name")
    run(lake, "daily", csv_folder)
    return lake


def test_commands_run_pipeline_from_landing_to_gold(filled):
    assert collect_sorted_rows(
        filled.spark.table("cli_gold.readmission_rates"), "department", "total_patients"
    ) == [("ER", 4)]
    assert collect_sorted_rows(
        filled.spark.table("cli_quality.hl7_files"), "messages", "resent", "status"
    ) == [(2, 1, "ok")]


def test_every_report_runs_on_tables_loaded_from_files(filled):
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(
            pool.map(
                lambda name: run(filled, "report", name, "--as-of", "2024-06-01"),
                REPORTS,
            )
        )
    assert collect_sorted_rows(
        filled.table("reports", "reconciliation").read().filter("source_file = 'a.csv'")
    ) == [("a.csv", 4, 1, 0, 1, 2, 1)]
    assert collect_sorted_rows(
        filled.table("reports", "feed_agreement").read(),
        "csv_only",
        "hl7_only",
        "in_both",
    ) == [(2, 1, 1)]
    assert collect_sorted_rows(
        filled.table("reports", "return_rates").read(), "total_stays", "readmissions"
    ) == [(4, 1)]


def test_late_arriving_file_updates_gold_incrementally_after_salt_rotation(
    lake, landing, tmp_path
):
    cli_flags = ("--month-folders", "--redacted")
    salt_file = tmp_path / "salt"
    salt_file.write_text("pepper\n")
    write_landing_file(
        landing, "first.csv", csv_text(make_record("P1"), make_record("P2"))
    )
    os.utime(landing / "first.csv", (10**9, 10**9))
    run(lake, "daily", landing, "--run-time", "2024-03-01", *cli_flags)
    run(lake, "rotate", "--salt-file", salt_file, *cli_flags)

    write_landing_file(
        landing,
        "second.csv",
        csv_text(make_record("P1", department="ICU", diagnosis_desc="Jane fell")),
    )
    os.utime(landing / "second.csv", (10**9, 10**9 + 60))
    run(lake, "ingest", landing, *cli_flags)
    run(
        lake,
        "merge",
        "2024-03-02",
        "--refresh-gold",
        "--pseudonym-salt-file",
        salt_file,
        *cli_flags,
    )
    gold_db = lake.database("gold")
    trends_df = lake.spark.table(f"{gold_db}.admission_trends")
    outcomes_df = lake.spark.table(f"{gold_db}.treatment_outcomes")
    assert collect_sorted_rows(trends_df, "department", "total_admissions") == [
        ("ER", 1),
        ("ICU", 1),
    ]
    assert collect_sorted_rows(outcomes_df, "department", "diagnosis_desc") == [
        ("ER", "Pneumonia"),
        ("ICU", f"{MASK_TEXT} fell"),
    ]
    assert collect_sorted_rows(
        lake.spark.table(lake.silver.name), "department", "patient_id"
    ) == [
        ("ER", sha("pepperP2")),
        ("ICU", sha("pepperP1")),
    ]


def test_date_shifted_releases_have_distinct_pseudonyms_with_same_salt_file(
    filled, tmp_path
):
    def run_release(name: str, *options: str) -> dict[str, str]:
        run(filled, "release", name, "--salt-file", tmp_path / "salt", *options)
        stays_df = filled.table("release", name).read().filter("patient_id IS NOT NULL")
        return dict(collect_sorted_rows(stays_df, "patient_id", "admission_date"))

    (tmp_path / "salt").write_text("pepper\n")
    unshifted = run_release("true")
    first_shifted = run_release("study", "--shift-dates")
    second_shifted = run_release("next", "--shift-dates")
    assert unshifted[sha("pepperP2")] == "2024-01-05"
    assert min(first_shifted.values()) < "2024-01-05"
    assert len({*unshifted, *first_shifted, *second_shifted}) == 3 * len(unshifted)


def test_named_query_writes_result_to_output_path(spark, small_data, tmp_path):
    main(["query", "top_diagnoses", small_data, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 50


def test_every_command_and_query_has_help_text(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command.__name__.replace("_", "-"), "--help"])
    capsys.readouterr()
    main(["queries"])
    query_entries = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in query_entries if len(words) > 3] == list(
        get_all_queries()
    )
