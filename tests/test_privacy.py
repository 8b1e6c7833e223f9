"""Tests for data releases, free-text de-identification and erasure. All people, contact details and salts are synthetic."""

from collections import Counter
from datetime import datetime

import pytest
import regex
from pyspark.sql.functions import col, collect_list, datediff, sort_array

from tests.builders import (
    SimulatedCrash,
    bronze,
    csv_text,
    data_files,
    write_landing_file,
    make_df,
    sort_rows,
    make_record,
    collect_sorted_rows,
    sha,
    get_latest_stay_records,
    stop,
    read_parquet_as_text,
)
from wardlake.audit.retention import archive_history
from wardlake.audit.rollback import roll_back, get_withdrawn_table
from wardlake.errors import ReconciliationError
from wardlake.functions.masking import MASK_TEXT
from wardlake.operators.stays import build_silver_stays, build_unmasked_stays
from wardlake.plans.bronze import ingest_csv
from wardlake.plans.gold import merge_and_refresh
from wardlake.plans.queries import publish_redacted_layers
from wardlake.plans.star import load_star
from wardlake.privacy import removal
from wardlake.privacy.anonymity import GENERALIZATION_LEVELS, k_anonymize
from wardlake.privacy.free_text import deidentify, mask_pii_patterns
from wardlake.privacy.leaks import (
    PATIENT_PII_COLUMNS,
    redact_patient_pii,
    scan_for_leaks,
)
from wardlake.privacy.queries import deidentify_free_text, redact_diagnosis_text
from wardlake.privacy.release import (
    DATE_SHIFTING_POLICY,
    RELEASE_POLICY,
    mask_with_salt,
)
from wardlake.privacy.rotation import rotate
from wardlake.storage import files


def redacted(stay: dict, text: str | None) -> str | None:
    for column in PATIENT_PII_COLUMNS:
        if text and (value := (stay[column] or "").strip(" ")):
            text = regex.sub(
                rf"(?i)(?<!\p{{L}}){regex.escape(value)}(?!\p{{L}})", MASK_TEXT, text
            )
    return text


def test_redaction_matches_reference_on_edge_case_records(spark, odd_data, odd_records):
    def build_expected_row(stay: dict) -> tuple:
        text = redacted(stay, stay["diagnosis_desc"])
        return (
            sha(stay["patient_id"]),
            stay["admission_date"].isoformat(),
            text,
            text != stay["diagnosis_desc"],
        )

    actual = collect_sorted_rows(redact_diagnosis_text(spark, odd_data))
    assert actual == sort_rows(
        map(build_expected_row, get_latest_stay_records(odd_records))
    )
    assert any(row[-1] for row in actual)


def test_redacts_only_whole_words_at_any_offset(spark):
    padding = "stable; " * 5000
    cases = {
        ("Ann", "Annual; ANN-Ann2 éann"): f"Annual; {MASK_TEXT}-{MASK_TEXT}2 éann",
        (" zoë ", f"{padding}ZOË"): padding + MASK_TEXT,
        (r"a\E.$1", r"a\E.$1 a\Ex$1"): rf"{MASK_TEXT} a\Ex$1",
        ("Οδυσσέας", "ΟΔΥΣΣΈΑΣ 𐐀Οδυσσέας"): f"{MASK_TEXT} 𐐀Οδυσσέας",
    }
    records = [
        make_record(name, first_name=name, diagnosis_desc=note) for name, note in cases
    ]
    actual = dict(
        collect_sorted_rows(
            redact_patient_pii(build_unmasked_stays(bronze(spark, *records))),
            "patient_id",
            "diagnosis_desc",
        )
    )
    assert actual == {
        sha(name): redacted_note for (name, _), redacted_note in cases.items()
    }


def test_exposed_stays_table_excludes_leaked_pii(spark, lake):
    exposed_table = lake.table("privacy", "exposed")
    records_df = bronze(
        spark, make_record("P1", diagnosis_desc="Jane has a fever"), make_record("P2")
    )
    assert collect_sorted_rows(
        scan_for_leaks(build_unmasked_stays(records_df), exposed_table)
    ) == [("H1", 2, 1, 0, 0, 0, 1)]
    assert collect_sorted_rows(exposed_table.read()) == [
        (sha("P1"), "2024-01-05", "H1", True, False, False, False)
    ]


def test_masks_pii_patterns_but_not_clinical_measurements(spark):
    clinical_note = "pressure 128/84; pain 3/10; 37.9 °C; count 4 x10^9; 500-1000 mg; may 2 tablets help; review in 14 days"
    expected = {
        "call +1 (555) 010-0101 or 555.010.0102 x12": "call [PHONE] or [PHONE]",
        "call ５５５-０１０-０１０１": "call [PHONE]",
        "mail o'neil+x@example.org; see https://example.org/a?b": "mail [EMAIL]; see [LINK]",
        "seen 2024-01-05, 5/1/24, 3rd of March 2023 and May 4, 2022": "seen [DATE], [DATE], [DATE] and [DATE]",
        "ask Dr. Ida van Dam or his wife, Uma; file P0000012345": "ask Dr. [NAME] or his wife, [NAME]; file [ID]",
        "write to jo.doe7 at example.org; O'Hara asks": "write to [EMAIL]; [NAME] asks",
        "37.9 at 6.30, given i.v. at 8 O'CLOCK": "37.9 at 6.30, given i.v. at 8 O'CLOCK",
        "seen with Bartholomew Okonkwo today": "seen with [NAME] today",
        "next of kin: Priya Raman; dr. okonkwo agreed": "next of kin: [NAME]; dr. [NAME] agreed",
        "lives at 12 Elm Street, Springfield 62704; call 06 12 34 56 78": "lives at [ADDRESS]; call [PHONE]",
        "admitted 5 may 2024; op on 20240105; last seen 03/2024": "admitted [DATE]; op on [DATE]; last seen [DATE]",
        "Acute Kidney Injury; Viral Pneumonia; COPD STAGE II": "Acute Kidney Injury; Viral Pneumonia; COPD STAGE II",
        clinical_note: clinical_note,
        "": "",
        None: None,
    }
    notes_df = make_df(spark, "note string", [(note,) for note in expected])
    assert (
        dict(notes_df.select("note", mask_pii_patterns(col("note"))).collect())
        == expected
    )


def test_masks_other_patients_names_unless_used_as_common_words(spark, scratch):
    other_patients = [
        make_record(first_name="Zoë", last_name="Quill"),
        make_record(last_name="Long"),
    ]
    expected = {
        "visited by ZOE quill": "visited by [NAME] [NAME]",
        "shares a room with Long": "shares a room with [NAME]",
        "Long visited today": "[NAME] visited today",
        **{
            f"Quill {suffix}": f"[NAME] {suffix}"
            for suffix in ("visited today", "asked for results", "will collect him")
        },
        "stable; " * 3000 + "jane called": "stable; " * 3000 + "[NAME] called",
        **{
            note: note
            for note in ("Long bone fracture", "long wait", "a long night", "too long")
        },
    }
    records = [make_record(note, diagnosis_desc=note) for note in expected]
    actual = dict(
        collect_sorted_rows(
            deidentify(bronze(spark, *other_patients, *records), scratch),
            "patient_id",
            "diagnosis_desc",
        )
    )
    assert actual == {**expected, "P1": "Pneumonia"}


def test_deidentify_preserves_rows_and_masks_own_pii_on_edge_case_records(
    spark, odd_data, odd_records
):
    rows = deidentify_free_text(spark, odd_data).collect()
    assert sorted(row.record_id for row in rows) == sorted(
        record["record_id"] for record in odd_records
    )
    records_by_id = {record["record_id"]: record for record in odd_records}
    for row in rows:
        original = records_by_id[row.record_id]
        assert redacted(original, row.diagnosis_desc) == row.diagnosis_desc
        assert row.masked == (row.diagnosis_desc != original["diagnosis_desc"])
        assert row.masked == (";" in (original["diagnosis_desc"] or ""))


def test_salt_does_not_appear_in_query_plan(spark, odd_data, capsys):
    records_df = spark.read.parquet(f"{odd_data}/patient_raw.parquet")
    masked_df = mask_with_salt(records_df, DATE_SHIFTING_POLICY, "made-up-salt")
    masked_df.collect()
    masked_df.explain(extended=True)
    assert "made-up-salt" not in capsys.readouterr().out
    with pytest.raises(ValueError, match="needs a salt"):
        mask_with_salt(records_df, RELEASE_POLICY, "")


def test_date_shifting_preserves_intervals_and_weekdays_per_patient(spark):
    days = ("2024-01-05", "2024-02-29")
    records_df = bronze(
        spark,
        *(
            make_record(f"P{number}", day, discharge_date=day)
            for number in range(30)
            for day in days
        ),
    )
    masked_df = mask_with_salt(
        records_df.withColumn("true_date", col("admission_date")),
        DATE_SHIFTING_POLICY,
        "s",
    )
    offsets = set(
        collect_sorted_rows(
            masked_df, "patient_id", datediff("true_date", "admission_date")
        )
    )
    assert offsets == set(
        collect_sorted_rows(
            masked_df, "patient_id", datediff("true_date", "discharge_date")
        )
    )
    assert len(offsets) == 30
    assert len({offset for _, offset in offsets}) > 10
    assert all(offset in range(7, 365, 7) for _, offset in offsets)


def test_k_anonymize_generalizes_until_each_class_has_k_patients(spark, scratch):
    def get_equivalence_classes(*records: dict) -> list[tuple]:
        hospitals_df = make_df(
            spark, "hospital_id string, region string", [("H1", "North")]
        )
        tagged_records = (
            record | {"diagnosis_code": record["patient_id"]} for record in records
        )
        stays_df = k_anonymize(
            build_silver_stays(bronze(spark, *tagged_records)),
            hospitals_df,
            scratch,
            k=2,
        )
        member_ids = collect_list("diagnosis_category").alias("ids")
        classes_df = stays_df.groupBy("generalization", *GENERALIZATION_LEVELS[0]).agg(
            member_ids
        )
        return collect_sorted_rows(
            classes_df,
            "generalization",
            "admission_month",
            "hospital_id",
            "department",
            sort_array("ids"),
        )

    common = [
        make_record("P1"),
        make_record("P2"),
        make_record("P3", "2024-02-01"),
        make_record("P4", "2024-03-01"),
    ]
    rare = [
        make_record("P5", day, department="ICU") for day in ("2024-01-01", "2024-01-09")
    ]
    assert get_equivalence_classes(
        *common, *rare, make_record("P6", department="EYE")
    ) == [
        (0, 1, "H1", "ER", ["P1", "P2"]),
        (1, None, "H1", "ER", ["P3", "P4"]),
        (4, None, None, None, ["P5", "P5", "P6"]),
    ]
    assert get_equivalence_classes(*common, *rare) == [
        (0, 1, "H1", "ER", ["P1", "P2"]),
        (4, None, None, None, ["P3", "P4", "P5", "P5"]),
    ]
    assert get_equivalence_classes(*rare) == []


def test_erasure_covers_all_id_variants_and_tables_after_crash(
    spark, lake, scratch, monkeypatch
):
    withdrawn_record = make_record("p1", "2023-01-01", ingestion_timestamp="2023-01-02")
    lake.bronze.append(
        bronze(
            spark,
            make_record("P1"),
            make_record(" p1 ", hospital_id="H2"),
            make_record(" "),
            withdrawn_record,
        )
    )
    lake.silver.overwrite(build_silver_stays(lake.bronze.read()))
    roll_back(
        lake.bronze, lake.silver, datetime(2023, 1, 1), datetime(2023, 2, 1), scratch
    )
    requests_df = make_df(
        spark,
        "request_id bigint, patient_id string",
        [(1, "p1"), (1, "p1"), (2, "P1"), (3, " ")],
    )

    def run_erasure(log_name: str) -> list[tuple]:
        log_table = lake.table("privacy", log_name)
        removal.erase_patients(requests_df, lake, log_table)
        return collect_sorted_rows(log_table.read().drop("run_time"))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(removal, "delete_rows", stop)
        run_erasure("stopped")
    assert run_erasure("first") == [(1, 2, 2), (2, 0, 0), (3, 0, 0)]
    assert collect_sorted_rows(lake.bronze.read(), "patient_id") == [(" ",)]
    assert collect_sorted_rows(lake.silver.read(), "patient_id") == [(sha(" "),)]
    assert spark.read.parquet(get_withdrawn_table(lake.bronze).path).isEmpty()

    files_before = data_files(lake.bronze), data_files(lake.silver)
    assert run_erasure("second") == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]
    assert (data_files(lake.bronze), data_files(lake.silver)) == files_before


def test_erasure_removes_patient_data_from_all_lake_files(
    spark, lake, landing, odd_data
):
    erased_record = make_record("P77", diagnosis_desc="Jane has a fever")
    retained_record = make_record("P2", first_name="Otto", last_name="Roe", email=None)
    write_landing_file(
        landing,
        "a.csv",
        csv_text(erased_record, erased_record, retained_record)
        + 'Jane,"p77 ",Doe\nP2,Otto\n',
    )
    ingest_csv(spark, str(landing), lake.bronze.path, lake.bronze.name, quarantine=True)
    merge_and_refresh(lake, lake.bronze.read())
    lookup_dfs = (
        spark.read.parquet(f"{odd_data}/{name}.parquet")
        for name in ("hospitals", "diagnosis_codes")
    )
    load_star(lake, lake.silver.read(), *lookup_dfs)
    assert archive_history(lake.bronze, datetime(2200, 1, 1)) == 1

    requests_df = make_df(spark, "request_id bigint, patient_id string", [(1, "P77")])
    removal.erase_patients(requests_df, lake, lake.table("privacy", "log"))
    lake_contents = read_parquet_as_text(lake.root)
    assert not any(
        value in lake_contents for value in ("P77", "p77", sha("P77"), "Jane", "Doe")
    )
    assert all(value in lake_contents for value in ("P2,Otto", sha("P2"), "Pneumonia"))


def test_salt_rotation_validates_before_writing_and_resumes_after_crash(
    spark, lake, monkeypatch
):
    stays = lake.table("area", "stays")
    links = lake.table("area", "links")
    stays.append(make_df(spark, "id string", [(sha("P1"),), (None,), (sha(""),)]))
    links.append(make_df(spark, "id string, other string", [(sha("P1"), sha("P2"))]))
    columns_by_table = {stays: ["id"], links: ["id", "other"]}
    files_before = (data_files(stays), data_files(links))
    raw_ids_df = make_df(
        spark, "id string", [("P1",), ("P1",), ("",), (None,), ("P2",)]
    )
    with pytest.raises(ReconciliationError, match="1 pseudonyms"):
        rotate(columns_by_table, raw_ids_df.filter("id != 'P2'"), "", "pepper")
    assert (data_files(stays), data_files(links)) == files_before

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move_data", stop)
        rotate(columns_by_table, raw_ids_df, "", "pepper")
    rotate(columns_by_table, raw_ids_df, "", "pepper")
    assert collect_sorted_rows(stays.read()) == sort_rows(
        [(sha("pepperP1"),), (None,), (sha("pepper"),)]
    )
    assert collect_sorted_rows(links.read(), "id", "other") == [
        (sha("pepperP1"), sha("pepperP2"))
    ]
    assert sha("P1") not in read_parquet_as_text(lake.root)

    files_before = data_files(stays), data_files(links)
    rotate(columns_by_table, raw_ids_df, "", "pepper")
    assert (data_files(stays), data_files(links)) == files_before


def test_redacted_layers_mask_pii_and_keep_totals_consistent(
    spark, odd_data, odd_records
):
    def build_expected_row(stay: dict) -> tuple:
        note = redacted(stay, stay["diagnosis_desc"])
        redacted_note = note and regex.sub(r"[^\s;,]*@[^\s;,]*", MASK_TEXT, note)
        return sha(stay["patient_id"]), stay["admission_date"], redacted_note

    rows = publish_redacted_layers(spark, odd_data).collect()
    actual = sort_rows(
        (row.patient_id, row.admission_date, row.diagnosis_desc) for row in rows
    )
    assert actual == sort_rows(
        map(build_expected_row, get_latest_stay_records(odd_records))
    )
    case_counts = Counter(
        (row.diagnosis_code, row.diagnosis_desc, row.department) for row in rows
    )
    for row in rows:
        assert row.attending_doctor == MASK_TEXT and not regex.search(
            r"\d", row.contact_number or ""
        )
        assert (
            row.total_cases
            == case_counts[row.diagnosis_code, row.diagnosis_desc, row.department]
        )
