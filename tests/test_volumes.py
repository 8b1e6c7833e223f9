"""Test job shuffle volumes when tables are too large to broadcast. All records are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path
from threading import Event, Thread

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.builders import (
    MERGE_TYPES,
    RECORD_TYPES,
    make_arrow_table,
    bronze,
    csv_text,
    write_landing_file,
    make_df,
    make_record,
    collect_sorted_rows,
    sha,
)
from wardlake.audit.queries import bronze_archive_history, rollback_bad_loads
from wardlake.functions.masking import pack_pseudonyms, unpack_pseudonyms
from wardlake.identity.linkage import find_likely_links
from wardlake.identity.match_model import MATCH_FIELDS, holders
from wardlake.identity.matching import near_matches
from wardlake.operators.joins import split_by_bloom_filter
from wardlake.plans.bronze import ingest_csv
from wardlake.plans.queries import gold_star_schema
from wardlake.privacy.queries import remove_patients, rotate_pseudonyms
from wardlake.session import defaults
from wardlake.streaming.queries import (
    stream_readmission_alerts,
    stream_readmission_rates,
    stream_silver_upsert,
)

STAYS, NOTE_BYTES = 10_000, 1024


@contextmanager
def shuffling_at_most(spark: SparkSession, limit: float) -> Iterator[None]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.toString()).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    stop_event = Event()

    def poll_file_sizes() -> None:
        """Record shuffle file sizes as they appear, since Spark may delete finished shuffles at any time."""
        while not stop_event.wait(0.02):
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size

    poller = Thread(target=poll_file_sizes)
    poller.start()
    try:
        with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield
    finally:
        stop_event.set()
        poller.join()
    assert 0 < sum(file_sizes.values()) <= limit


def write_dataset(folder: Path, name: str, types: dict[str, str], rows: list) -> None:
    pq.write_table(make_arrow_table(types, rows), folder / f"{name}.parquet")


@pytest.fixture(scope="module")
def bulky_data(tmp_path_factory) -> Path:
    """Write two stays per patient, with notes that resist shuffle compression. 1% of stays are loaded twice."""
    data_dir = tmp_path_factory.mktemp("bulky")

    def make_stay_record(stay: int, ingested_at: str) -> dict:
        day = f"2023-01-{stay % 2}5"
        note = "".join(sha(f"{stay}/{part}") for part in range(NOTE_BYTES // 64))
        return make_record(
            f"P{stay // 2}",
            day,
            discharge_date=day,
            diagnosis_desc=note,
            ingestion_timestamp=ingested_at,
        )

    initial_records = [make_stay_record(stay, "2023-02-01") for stay in range(STAYS)]
    resent_records = [
        make_stay_record(stay, "2024-03-02") for stay in range(0, STAYS, 100)
    ]
    write_dataset(
        data_dir, "patient_raw", RECORD_TYPES, initial_records + resent_records
    )
    return data_dir


def test_linkage_compares_all_pairs_in_large_block_without_shuffling_them(
    spark, scratch
):
    class PhoneMatchModel:
        def probability(self, left, right):
            return (left["phone"] == right["phone"]).cast("double")

    ids = [sha(f"P{number}") for number in range(1200)]
    rows = [
        (pid, pid, "doe", "1980-01-02", str(i // 2), pid, 1, 1200, 1200, 1, 1)
        for i, pid in enumerate(ids)
    ]
    profiles = scratch.save(
        spark.createDataFrame(
            rows, ["patient_id", *MATCH_FIELDS, *map(holders, MATCH_FIELDS)]
        )
    )
    with shuffling_at_most(spark, 2000 * len(ids)):
        links = find_likely_links(profiles, PhoneMatchModel(), scratch)
    assert collect_sorted_rows(links) == sorted(
        (max(pair), min(pair), 1.0) for pair in zip(ids[::2], ids[1::2])
    )


@pytest.mark.parametrize(("kind", "most"), [("int", 2500), ("bigint", 20_001)])
def test_bloom_filter_split_preserves_all_matches_and_rows(spark, kind, most):
    numbers = [*range(20_000), None]
    df = make_df(spark, "number int", zip(numbers))
    keys = make_df(spark, f"number {kind}", zip(numbers[::10] * 2))
    candidates, unmatched = (
        [row.number for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, keys)
    )
    assert set(numbers[::10]) <= set(candidates) and len(candidates) <= most
    assert (
        len(candidates + unmatched) == len(set(candidates + unmatched)) == len(numbers)
    )


def test_small_blocks_are_matched_without_shuffling_spelling_variants(spark, scratch):
    records, expected = [], []
    for number in range(1000):
        patient_ids = (f"A{number}", f"B{number}")
        edit_distance = number % 4
        for patient_id, suffix in zip(patient_ids, ("", "x" * edit_distance)):
            records.append(
                make_record(
                    patient_id,
                    first_name=f"N{number % 50}",
                    last_name=sha(patient_ids[0])[:20] + suffix,
                )
            )
        if edit_distance <= 2:
            expected.append((*sorted(map(sha, patient_ids)), edit_distance))
    with shuffling_at_most(spark, 400 * len(records)):
        pairs = near_matches(bronze(spark, *records), scratch)
    assert collect_sorted_rows(pairs) == sorted(expected)


def test_packing_halves_pseudonym_size_and_round_trips_all_ids(spark):
    ids = [
        sha("P1"),
        sha("P1").upper(),
        None,
        "",
        " ",
        "abc",
        "0abc",
        "P1",
        "d",
        "t",
        "Zoë",
    ]
    ids_df = make_df(spark, "patient_id string", zip(ids))
    assert len(pack_pseudonyms(ids_df).first().patient_id) == 33
    assert collect_sorted_rows(
        unpack_pseudonyms(pack_pseudonyms(ids_df).distinct())
    ) == collect_sorted_rows(ids_df)


def test_streaming_alerts_do_not_reshuffle_existing_stays(spark, bulky_data):
    with shuffling_at_most(spark, 450 * STAYS):
        alerts = stream_readmission_alerts(spark, bulky_data)
    assert collect_sorted_rows(alerts) == sorted(
        (sha(f"P{number}"), "2023-01-15", "H1", "H1", 10)
        for number in range(STAYS // 2)
    )


def test_streaming_silver_upsert_shuffles_each_record_once(spark, bulky_data):
    with shuffling_at_most(spark, 1.5 * NOTE_BYTES * STAYS):
        silver = stream_silver_upsert(spark, bulky_data)
    assert [
        count
        for _, count in collect_sorted_rows(
            silver.groupBy("ingestion_timestamp").count()
        )
    ] == [STAYS - 100, 100]


def test_stays_are_shuffled_once_on_write_and_once_on_pseudonym_rotation(
    spark, bulky_data
):
    write_dataset(
        bulky_data, "patient_merges", MERGE_TYPES, [(1, "P1", "P2", "H1", "2024-01-01")]
    )
    with shuffling_at_most(spark, 3 * NOTE_BYTES * STAYS):
        rotated = rotate_pseudonyms(spark, bulky_data)
    patient_numbers = [1, *(stay // 2 for stay in range(STAYS))]
    assert collect_sorted_rows(rotated, "patient_id") == sorted(
        (sha(f"key-2:P{number}"),) for number in patient_numbers
    )


def test_rollback_adds_little_shuffle_to_silver_build(spark, bulky_data):
    with shuffling_at_most(spark, 1.5 * NOTE_BYTES * STAYS):
        changed = rollback_bad_loads(spark, bulky_data)
    assert collect_sorted_rows(changed, "action") == [("reverted",)] * 100


def test_archiving_does_not_shuffle_retained_records(spark, bulky_data):
    with shuffling_at_most(spark, 0.3 * NOTE_BYTES * STAYS):
        record_locations = bronze_archive_history(
            spark, bulky_data, horizon=datetime(2025, 1, 1)
        )
    assert collect_sorted_rows(record_locations.groupBy("stored_in").count()) == [
        ("archive", 100),
        ("bronze", STAYS),
    ]


def test_streaming_rates_do_not_shuffle_unchanged_stays(spark, bulky_data):
    with shuffling_at_most(spark, 150 * STAYS):
        rates = stream_readmission_rates(spark, bulky_data)
    assert collect_sorted_rows(
        rates, "hospital_id", "department", "total_patients"
    ) == [("H1", "ER", STAYS)]


def test_streaming_rates_do_not_shuffle_diagnosis_codes(spark, tmp_path):
    records = [
        make_record(f"P{stay}", diagnosis_code=sha(f"{stay}/1") + sha(f"{stay}/2"))
        for stay in range(STAYS)
    ]
    write_dataset(tmp_path, "patient_raw", RECORD_TYPES, records)
    with shuffling_at_most(spark, 100 * STAYS):
        rates = stream_readmission_rates(spark, tmp_path)
    assert collect_sorted_rows(
        rates, "hospital_id", "department", "total_patients"
    ) == [("H1", "ER", STAYS)]


def test_two_star_schema_loads_shuffle_full_stay_rows_once(spark, bulky_data):
    hospital_schema = dict.fromkeys(
        ("hospital_id", "hospital_name", "region"), "string"
    )
    diagnosis_schema = {
        "diagnosis_code": "string",
        "valid_from": "date",
        "description": "string",
    }
    write_dataset(
        bulky_data, "hospitals", hospital_schema, [("H1", "General", "North")]
    )
    write_dataset(
        bulky_data,
        "diagnosis_codes",
        diagnosis_schema,
        [("J18.1", "2020-01-01", "Pneumonia")],
    )
    write_dataset(
        bulky_data,
        "patient_increment",
        RECORD_TYPES,
        [make_record("P1", "2023-01-05"), make_record("Q1")],
    )
    with shuffling_at_most(spark, 2 * NOTE_BYTES * STAYS):
        facts = gold_star_schema(spark, bulky_data)
    keys = [key for (key,) in collect_sorted_rows(facts, "patient_key")]
    assert keys == [stay // 2 + 1 for stay in range(STAYS + 1)]


def test_erasure_adds_little_shuffle_to_silver_build(spark, bulky_data):
    write_dataset(
        bulky_data,
        "removal_requests",
        {"request_id": "bigint", "patient_id": "string"},
        [(1, " p0")],
    )
    with shuffling_at_most(spark, 1.5 * NOTE_BYTES * STAYS):
        counts = remove_patients(spark, bulky_data)
    assert collect_sorted_rows(counts, "layer", "rows_removed") == [
        ("bronze", 3),
        ("silver", 2),
    ]


def test_ingest_combines_small_files_into_few_tasks(spark, lake, landing):
    sc = spark.sparkContext
    cores = max(spark.sparkContext.defaultParallelism, 8)
    for number in range(100 * cores):
        write_landing_file(
            landing, f"{number}.csv", csv_text(make_record(f"P{number}"))
        )
    tracker = sc.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    assert (
        ingest_csv(spark, str(landing), lake.bronze.path, lake.bronze.name).rows_loaded
        == 100 * cores
    )
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - existing_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) <= 2 * cores
