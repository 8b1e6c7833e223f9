"""Tests for ingesting landing files into bronze. All malformed files are synthetic."""

import csv
import gzip
import io
import os
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    FILE_TYPES,
    HEADER,
    csv_line,
    csv_text,
    data_files,
    write_landing_file,
    make_df,
    hl7_message,
    make_record,
    collect_sorted_rows,
)
from wardlake.errors import EmptySourceError, MissingColumnsError, ReconciliationError
from wardlake.plans.bronze import BronzeLoader, LoadReport, ingest_csv, ingest_hl7
from wardlake.quality.files import check_csv_files, check_hl7_batches
from wardlake.schema import SOURCE_COLUMNS
from wardlake.sources.csv_feed import CsvFeed, split_fields
from wardlake.sources.hl7_feed import Hl7Feed, split_archived_files
from wardlake.sources.landing import LandingFolder
from wardlake.storage import changes


def load_csv(lake, landing, **options) -> LoadReport:
    return ingest_csv(
        lake.spark, str(landing), lake.bronze.path, lake.bronze.name, **options
    )


def parse_feed_rows(folder: LandingFolder, feed, scratch, *columns) -> list[tuple]:
    return collect_sorted_rows(
        feed.parse(folder.pieces(feed.text_format, scratch)), *columns
    )


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = Random(4)
    expected = [
        ["".join(rng.choices('a,"é \\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(200)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(expected)
    lines_df = make_df(
        spark, "line string", [(line,) for line in buffer.getvalue().splitlines()]
    )
    assert [
        row[0] for row in lines_df.select(split_fields(col("line"))).collect()
    ] == expected


def test_validates_each_file_header_independently(lake, landing):
    write_landing_file(
        landing,
        "good [1] 50%.csv",
        "﻿" + csv_text(make_record("P1"), make_record(" P2"), line_end="\r\n"),
    )
    write_landing_file(
        landing,
        "renamed.csv",
        csv_text(make_record("P3")).replace("department", "ward", 1),
    )
    write_landing_file(
        landing,
        "reordered.csv",
        csv_text(make_record("P4"), columns=SOURCE_COLUMNS[::-1]),
    )

    assert load_csv(lake, landing) == LoadReport(
        files_loaded=1, files_refused=2, rows_loaded=2, rows_refused=2
    )
    assert collect_sorted_rows(
        lake.bronze.read(),
        "patient_id",
        "admission_date",
        "source_file",
        "layer",
        "data_source",
    ) == [
        (" P2", "2024-01-05", "good [1] 50%.csv", "bronze", "EHR_SYSTEM"),
        ("P1", "2024-01-05", "good [1] 50%.csv", "bronze", "EHR_SYSTEM"),
    ]
    assert all(name.startswith("hospital_id=H1/") for name in data_files(lake.bronze))
    rejected_df = lake.bronze.companion("loads").read().filter("state = 'refused'")
    assert collect_sorted_rows(
        rejected_df, "file_name", "status", "missing_required"
    ) == [
        ("renamed.csv", "missing_required", "department"),
        ("reordered.csv", "drifted", ""),
    ]


@pytest.mark.parametrize(
    "texts", [[], [HEADER, "", "a,b\n1,2"]], ids=["no files", "no rows"]
)
def test_empty_load_raises_without_creating_table(lake, landing, texts):
    for i, text in enumerate(texts):
        write_landing_file(landing, f"{i}.csv", text)
    with pytest.raises(EmptySourceError):
        load_csv(lake, landing)
    assert not lake.bronze.exists()


def test_match_by_name_loads_drifted_files_and_evolves_schema(lake, landing):
    write_landing_file(landing, "standard.csv", csv_text(make_record("P1")))
    columns = [
        "payer",
        "hospital_id",
        "department",
        "admission_date",
        "patient_id",
        "ward",
    ]
    write_landing_file(
        landing,
        "drifted.csv",
        csv_text(make_record("P2", payer="Self", ward="4"), columns=columns),
    )
    load_csv(lake, landing)
    load_csv(lake, landing, match_by_name=True)
    assert collect_sorted_rows(lake.bronze.read(), "patient_id", "gender", "payer") == [
        ("P1", "F", None),
        ("P2", None, "Self"),
    ]


def test_quarantines_malformed_lines_with_source_position(lake, landing):
    valid_line = csv_line(make_record())
    bad_date_line = csv_line(make_record("P2", "2024-02-30"))
    write_landing_file(
        landing,
        "a.csv",
        "\n".join(
            [
                HEADER,
                valid_line,
                "",
                'P3,"never closed',
                f"{valid_line},x",
                bad_date_line,
                valid_line,
            ]
        ),
    )
    assert load_csv(lake, landing, quarantine=True) == LoadReport(
        1, 0, rows_loaded=2, rows_quarantined=3
    )
    assert collect_sorted_rows(
        lake.bronze.companion("quarantine").read(),
        "source_position",
        "reason",
        "raw_line",
    ) == [
        (4, "too_few_fields", 'P3,"never closed'),
        (5, "too_many_fields", f"{valid_line},x"),
        (6, "bad_date", bad_date_line),
    ]


def test_resumes_partial_load_without_duplicating_rows(spark, lake, landing, scratch):
    duplicate_record = make_record("P1")
    write_landing_file(
        landing,
        "a.csv",
        csv_text(
            duplicate_record, duplicate_record, make_record("P2", hospital_id="H2")
        ),
    )
    loader = BronzeLoader(LandingFolder(spark, str(landing)), CsvFeed(), lake.bronze)
    loader.write_rows(scratch)
    changes.delete_where(lake.bronze, col("source_position") > 2)
    redelivery_time = os.path.getmtime(landing / "a.csv") + 3600
    os.utime(landing / "a.csv", (redelivery_time, redelivery_time))

    assert loader.run().rows_loaded == 2
    assert collect_sorted_rows(lake.bronze.read(), "patient_id") == [
        ("P1",),
        ("P1",),
        ("P2",),
    ]
    assert len(set(collect_sorted_rows(lake.bronze.read(), "ingestion_timestamp"))) == 1

    files_before = data_files(lake.bronze), data_files(loader.load_log)
    assert loader.run() == LoadReport()
    assert (data_files(lake.bronze), data_files(loader.load_log)) == files_before
    assert [path.name for path in landing.iterdir()] == ["a.csv"]


def test_resumed_load_fails_reconciliation_if_source_file_shrank(
    spark, lake, landing, scratch
):
    write_landing_file(landing, "a.csv", csv_text(make_record("P1"), make_record("P2")))
    loader = BronzeLoader(LandingFolder(spark, str(landing)), CsvFeed(), lake.bronze)
    loader.write_rows(scratch)
    write_landing_file(landing, "a.csv", csv_text(make_record("P1")))
    with pytest.raises(ReconciliationError, match="1 rows were read, but 2 loaded"):
        loader.run()


def test_loads_nested_files_once_and_reports_hidden_files(lake, landing):
    for folder in ("north wing", "day=1"):
        (landing / folder).mkdir()
        write_landing_file(landing / folder, "a.csv", csv_text(make_record(folder)))
    for name in ("_b c.csv", "north wing/_d.csv", "_SUCCESS", ".in transit"):
        write_landing_file(landing, name, csv_text(make_record()))
    load_csv(lake, landing)
    assert load_csv(lake, landing, require_rows=False) == LoadReport()
    rejected_df = (
        lake.bronze.companion("loads")
        .read()
        .filter("state = 'refused' AND status = 'hidden_name'")
    )
    assert collect_sorted_rows(rejected_df, "file_name") == [
        ("_b c.csv",),
        ("north wing/_d.csv",),
    ]
    assert collect_sorted_rows(lake.bronze.read(), "patient_id", "source_file") == [
        ("day=1", "day=1/a.csv"),
        ("north wing", "north wing/a.csv"),
    ]


def test_bronze_reads_as_empty_before_the_first_file_lands(spark, lake, landing):
    loader = BronzeLoader(LandingFolder(spark, str(landing)), CsvFeed(), lake.bronze)
    assert loader.run() == LoadReport()
    assert collect_sorted_rows(loader.stored_rows(), *SOURCE_COLUMNS) == []


def test_incremental_load_does_not_reread_old_files(lake, landing):
    write_landing_file(landing, "new.csv", csv_text(make_record("P1")))
    (landing / "old.csv.gz").write_bytes(
        gzip.compress(csv_text(make_record("P2")).encode())
    )
    assert load_csv(lake, landing).rows_loaded == 2

    write_landing_file(landing, "old.csv.gz", "no longer readable")
    os.utime(landing / "old.csv.gz", (10**9, 10**9))
    write_landing_file(landing, "newer.csv", csv_text(make_record("P3")))
    assert load_csv(lake, landing) == LoadReport(files_loaded=1, rows_loaded=1)


@pytest.fixture(params=["one split", "many splits"])
def folder(request, spark, landing) -> LandingFolder:
    if request.param == "one split":
        return LandingFolder(spark, str(landing))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    return LandingFolder(small_split_session, str(landing), piece_lines=3)


def test_preserves_csv_line_numbers_and_endings_across_input_splits(
    folder, landing, scratch
):
    text = csv_text(
        *(make_record(f"P{i}") for i in range(40)), line_end="\r\n"
    ).replace("\nP7", "\n\r\nP7")
    files = {
        "whole": (text, "N"),
        "unended": (text[:-2], "N"),
        "cut": (text[:-1], "N\r"),
    }
    files |= {
        f"marked {name}": ("\ufeff" + content, flag)
        for name, (content, flag) in files.items()
    }
    for name, (content, _) in files.items():
        write_landing_file(landing, name, content)
    assert parse_feed_rows(
        folder,
        CsvFeed(),
        scratch,
        "source_file",
        "source_position",
        "patient_id",
        "readmission_flag",
    ) == [
        (name, i + 2 + (i >= 7), f"P{i}", last_flag if i == 39 else "N")
        for name, (_, last_flag) in sorted(files.items())
        for i in range(40)
    ]


def test_hl7_messages_remain_intact_in_split_and_archived_files(
    spark, folder, landing, scratch
):
    messages = [
        hl7_message(make_record(f"P{i}", diagnosis_code=f"D{i}")) for i in range(30)
    ]
    segments = [
        segment
        for *leading, last in messages
        for segment in (*leading, *["NTE|MSH|"] * 7, last)
    ]
    wrapped_segments = [*["FHS|x"] * 5, *segments, "BTS|30", ""]
    files = {
        "marked": "\ufeff" + "\r".join(segments),
        "wrapped": "\r\n".join(wrapped_segments),
    }
    for name, content in files.items():
        write_landing_file(landing, name, content)
    columns = ["source_file", "source_position", "patient_id", "diagnosis_code"]
    expected = [(name, i + 1, f"P{i}", f"D{i}") for name in files for i in range(30)]
    archive_df = make_df(
        spark,
        FILE_TYPES,
        [(len(name), name, "2024-01-01", content) for name, content in files.items()],
    )
    for chunks in (
        folder.pieces(Hl7Feed.text_format, scratch),
        split_archived_files(archive_df),
    ):
        assert collect_sorted_rows(Hl7Feed().parse(chunks), *columns) == expected
        batch_counts = collect_sorted_rows(
            check_hl7_batches(chunks), "file_name", "messages", "declared"
        )
        assert batch_counts == [("marked", 30, None), ("wrapped", 30, 30)]


def test_ingests_hl7_messages_as_typed_rows(spark, lake, landing):
    admission_message = hl7_message(
        make_record(
            "P1~OLD", diagnosis_desc=r"left \F\ right \E\T\ x", readmission_flag="Y"
        )
    )
    discharge_message = hl7_message(
        make_record("P2", discharge_date="2024-02-31"), event="A03", sent_at=""
    )
    write_landing_file(
        landing,
        "a.hl7",
        "\r".join(
            [
                "FHS|x",
                "BHS|x",
                *admission_message,
                *discharge_message[:3],
                "BTS|2",
                "FTS|1",
            ]
        ),
    )
    write_landing_file(landing, "envelope.hl7", "FHS|x\rFTS|0")

    assert ingest_hl7(
        spark, str(landing), lake.bronze.path, lake.bronze.name
    ) == LoadReport(1, 1, rows_loaded=2)
    columns = [
        "patient_id",
        "event_type",
        "sent_at",
        "discharge_date",
        "diagnosis_desc",
        "readmission_flag",
        "layer",
    ]
    assert collect_sorted_rows(lake.bronze.read(), *columns) == [
        (
            "P1",
            "A01",
            "2024-01-05T09:30:00",
            None,
            "left | right \\T\\ x",
            "Y",
            "bronze",
        ),
        ("P2", "A03", None, None, None, "N", "bronze"),
    ]


def test_strict_check_raises_with_file_name_and_missing_columns(spark, lake, landing):
    report_table = lake.table("quality", "files")
    folder = LandingFolder(spark, str(landing))
    check_csv_files(folder, report_table, strict=True)
    assert report_table.read().isEmpty()

    write_landing_file(landing, "good.csv", csv_text(make_record()))
    write_landing_file(landing, "short.csv", "patient_id,department\nP1,ER\n")
    with pytest.raises(
        MissingColumnsError,
        match="short.csv lacks required columns: admission_date,hospital_id",
    ):
        check_csv_files(folder, report_table, strict=True)
    assert collect_sorted_rows(report_table.read(), "file_name", "status") == [
        ("good.csv", "ok"),
        ("short.csv", "missing_required"),
    ]
