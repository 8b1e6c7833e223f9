"""Tests for the approximate reports, compared with exact results computed without Spark."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    RECORD_TYPES,
    make_arrow_table,
    make_record,
    get_latest_stay_records,
)
from wardlake.indicators.queries import approx_distinct_rollup, approx_stay_quantiles
from wardlake.quality.profile import IDENTIFYING_COLUMNS
from wardlake.quality.queries import approx_frequent_values


@pytest.fixture(scope="module")
def crowded(tmp_path_factory, odd_records) -> tuple[str, list[dict]]:
    """Write the edge-case records plus enough random records to exceed the capacity of the sketches."""
    rng = Random(5)

    def make_random_record() -> dict:
        admission_date = date(2024, 1, 1) + timedelta(rng.randrange(90))
        return make_record(
            f"Q{rng.randrange(20_000)}",
            admission_date,
            discharge_date=admission_date + timedelta(int(rng.expovariate(0.01))),
            hospital_id=rng.choice(["H1", "H1", "H2", None]),
            contact_number=str(int(rng.paretovariate(0.4))),
            email=f"{rng.random()}@example.org",
        )

    data_dir = tmp_path_factory.mktemp("crowded")
    table = make_arrow_table(
        RECORD_TYPES, [*odd_records, *(make_random_record() for _ in range(30_000))]
    )
    pq.write_table(table, data_dir / "patient_raw.parquet")
    return str(data_dir), table.to_pylist()


def test_distinct_patient_counts_are_within_five_percent_at_every_rollup_level(
    spark, crowded
):
    data_dir, records = crowded
    groups = defaultdict(list)
    for stay in get_latest_stay_records(records):
        hospital = stay["hospital_id"]
        month = stay["admission_date"].replace(day=1)
        levels = {
            "hospital_month": (hospital, month),
            "hospital": (hospital, None),
            "month": (None, month),
        }
        for level, key in {**levels, "all": (None, None)}.items():
            groups[(level, *key)].append(stay["patient_id"])

    rows = approx_distinct_rollup(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(list(groups))
    for row in rows:
        patient_ids = groups[row[:3]]
        assert row.stays == len(patient_ids)
        assert row.patients == pytest.approx(len(set(patient_ids)), rel=0.05, abs=3)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, crowded):
    data_dir, records = crowded
    groups = defaultdict(list)
    for stay in get_latest_stay_records(records):
        code = stay["diagnosis_code"]
        discharge_date = stay["discharge_date"]
        if discharge_date and discharge_date >= stay["admission_date"]:
            groups[code and code.strip(" ")[:3]].append(
                (discharge_date - stay["admission_date"]).days
            )

    rows = approx_stay_quantiles(spark, data_dir).collect()
    assert Counter(row.diagnosis_category for row in rows) == Counter(list(groups))
    for category, count, *estimates in rows:
        lengths = sorted(groups[category])
        assert count == len(lengths)
        for quantile, days in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert days in lengths
            assert (
                bisect_left(lengths, days) / count - 0.005
                <= quantile
                <= bisect_right(lengths, days) / count + 0.005
            )


def test_frequent_values_match_exact_counts(spark, crowded):
    data_dir, records = crowded
    cells = (
        (column, record[column]) for record in records for column in IDENTIFYING_COLUMNS
    )
    counts = Counter(
        (column, str(value)) for column, value in cells if value is not None
    )
    expected = sorted(
        (*cell, count)
        for cell, count in counts.items()
        if count >= 0.005 * len(records)
    )
    assert ("patient_id", "UNKNOWN") in {row[:2] for row in expected}
    assert (
        sorted(map(tuple, approx_frequent_values(spark, data_dir).collect()))
        == expected
    )
