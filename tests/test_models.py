"""Tests for the models, evaluated on held-out stays against baselines computed without Spark."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random
from statistics import fmean, median

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    RECORD_TYPES,
    make_arrow_table,
    bronze,
    make_record,
    collect_sorted_rows,
    sha,
    get_latest_stay_records,
)
from wardlake.errors import EmptySourceError
from wardlake.models import queries
from wardlake.models.features import ADMISSION_FEATURES, build_stay_features
from wardlake.models.forecast import compute_seasonal_factors
from wardlake.models.jobs import score_discharges, train_model
from wardlake.models.segments import segment_patients
from wardlake.models.store import ModelStore
from wardlake.operators.stays import build_silver_stays, build_unmasked_stays

CUTOFF = date(2024, 1, 1)

# Synthetic diagnoses: code, description, typical length of stay in days, and 30-day readmission probability.
DIAGNOSES = [
    ("AA1.0", "ankle sprain", 1, 0.05),
    ("BB2.0", "bowel colic", 5, 0.2),
    ("CC3.0", "cardiac arrest", 14, 0.6),
]


@dataclass(frozen=True)
class History:
    folder: str
    stays: dict[tuple[str, date], dict]


def generate_synthetic_records() -> list[dict]:
    rng = Random(8)
    records = []
    for i in range(2500):
        code, description, typical_days, risk = rng.choice(DIAGNOSES)
        admission_date = date(2022, 9, 1) + timedelta(rng.randrange(850))
        while admission_date:
            discharge_date = admission_date + timedelta(
                round(typical_days * rng.lognormvariate(0, 0.3))
            )
            note = f"{description}, bed {rng.randrange(5000)}"
            stay = {
                "discharge_date": discharge_date,
                "diagnosis_code": code,
                "diagnosis_desc": note,
            }
            records.append(
                make_record(
                    f"Q{i}",
                    admission_date,
                    hospital_id=rng.choice(["H1", "H2", None]),
                    **stay,
                )
            )
            admission_date = (
                discharge_date + timedelta(rng.randint(1, 30))
                if rng.random() < risk
                else None
            )
    return records


@pytest.fixture(scope="module", params=["made up", "medium"])
def history(request, tmp_path_factory, odd_records, medium_data) -> History:
    data_dir = Path(medium_data)
    if request.param == "made up":
        data_dir = tmp_path_factory.mktemp("history")
        pq.write_table(
            make_arrow_table(RECORD_TYPES, generate_synthetic_records() + odd_records),
            data_dir / "patient_raw.parquet",
        )
    stays = get_latest_stay_records(
        pq.read_table(data_dir / "patient_raw.parquet").to_pylist()
    )
    stays.sort(key=lambda stay: (stay["patient_id"], stay["admission_date"]))
    for stay, next_stay in pairwise([*stays, {"patient_id": None}]):
        code = stay["diagnosis_code"]
        discharge_date = stay["discharge_date"]
        has_next_stay = (
            discharge_date is not None and next_stay["patient_id"] == stay["patient_id"]
        )
        stay["readmitted"] = (
            has_next_stay
            and 0 <= (next_stay["admission_date"] - discharge_date).days <= 30
        )
        stay["days"] = discharge_date and (discharge_date - stay["admission_date"]).days
        stay["category"] = code and code.strip(" ")[:3]
    return History(
        str(data_dir),
        {(sha(stay["patient_id"]), stay["admission_date"]): stay for stay in stays},
    )


def baseline(
    train_stays: list[dict], group_key: str, target: str, agg_func: Callable
) -> Callable[[dict], object]:
    """Return a predictor that aggregates ``target`` by ``group_key``, falling back to the overall aggregate."""
    groups = defaultdict(list)
    for stay in train_stays:
        groups[stay[group_key]].append(stay[target])
    group_predictions = {
        key: agg_func(values) for key, values in groups.items() if key is not None
    }
    fallback = agg_func([stay[target] for stay in train_stays])
    return lambda stay: group_predictions.get(stay[group_key], fallback)


def area_under_curve(scores: Iterable[float], labels: list[bool]) -> float:
    num_positives = sum(labels)
    rank_sum = pd.Series(list(scores)).rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def assert_and_get_matching_stays(
    rows: list, history: History, predicate: Callable[[dict], bool]
) -> list[dict]:
    """Assert that there is exactly one row per stay matching ``predicate`` and return the stays in row order."""
    assert sorted(row[:2] for row in rows) == sorted(
        key for key, stay in history.stays.items() if predicate(stay)
    )
    return [history.stays[row[:2]] for row in rows]


def test_readmission_risk_auc_is_comparable_to_category_rate_baseline(spark, history):
    def is_discharged_between(stay: dict, start: date, end: date) -> bool:
        return (
            stay["days"] is not None
            and stay["days"] >= 0
            and start <= stay["discharge_date"] <= end
        )

    rows = queries.readmission_risk_model(spark, history.folder).collect()
    test_stays = assert_and_get_matching_stays(
        rows,
        history,
        lambda stay: is_discharged_between(stay, CUTOFF, date(2024, 11, 30)),
    )
    labels = [stay["readmitted"] for stay in test_stays]
    assert [row.readmitted for row in rows] == labels
    assert all(0 <= row.risk <= 1 for row in rows)

    train_stays = [
        stay
        for stay in history.stays.values()
        if is_discharged_between(stay, date.min, date(2023, 11, 30))
    ]
    baseline_auc = area_under_curve(
        map(baseline(train_stays, "category", "readmitted", fmean), test_stays), labels
    )
    assert area_under_curve((row.risk for row in rows), labels) >= max(
        baseline_auc - 0.02, 0.55
    )


def test_length_of_stay_mae_is_comparable_to_category_median_baseline(spark, history):
    rows = queries.length_of_stay_model(spark, history.folder).collect()
    test_stays = assert_and_get_matching_stays(
        rows, history, lambda stay: stay["admission_date"] >= CUTOFF
    )
    assert [row.actual_days for row in rows] == [stay["days"] for stay in test_stays]
    assert all(0 <= row.predicted_days <= 365 for row in rows)

    valid_stays = (
        stay for stay in history.stays.values() if stay["days"] in range(366)
    )
    predict_baseline = baseline(
        [stay for stay in valid_stays if stay["discharge_date"] < CUTOFF],
        "category",
        "days",
        median,
    )
    eval_pairs = [
        (row, stay)
        for row, stay in zip(rows, test_stays, strict=True)
        if stay["days"] in range(366)
    ]
    mae = fmean(abs(row.predicted_days - stay["days"]) for row, stay in eval_pairs)
    assert mae <= 1.15 * fmean(
        abs(predict_baseline(stay) - stay["days"]) for _, stay in eval_pairs
    )


def test_category_suggestion_accuracy_is_comparable_to_description_lookup_baseline(
    spark, history
):
    def get_label(stay: dict) -> str | None:
        return stay["category"].upper() if len(stay["category"] or "") == 3 else None

    def get_most_common(categories: list[str]) -> str:
        return Counter(sorted(categories)).most_common(1)[0][0]

    def is_in_split(stay: dict, is_test: bool) -> bool:
        return (
            stay["diagnosis_desc"] is not None
            and (stay["admission_date"] >= CUTOFF) == is_test
        )

    rows = queries.diagnosis_code_suggestion(spark, history.folder).collect()
    test_stays = assert_and_get_matching_stays(
        rows, history, lambda stay: is_in_split(stay, is_test=True)
    )
    assert [row.actual_category for row in rows] == list(map(get_label, test_stays))

    pre_cutoff_stays = (
        stay for stay in history.stays.values() if is_in_split(stay, is_test=False)
    )
    train_stays = [
        {**stay, "coded": get_label(stay)}
        for stay in pre_cutoff_stays
        if get_label(stay)
    ]
    assert {row.suggested_category for row in rows} <= {
        stay["coded"] for stay in train_stays
    }
    predict_baseline = baseline(train_stays, "diagnosis_desc", "coded", get_most_common)
    accuracy = fmean(
        row.suggested_category == row.actual_category
        for row in rows
        if row.actual_category
    )
    assert accuracy >= max(
        fmean(
            predict_baseline(stay) == get_label(stay)
            for stay in test_stays
            if get_label(stay)
        )
        - 0.02,
        0.85,
    )


def test_forecast_error_is_comparable_to_prior_year_weekly_mean_baseline(
    spark, history
):
    origin = date(2024, 9, 30)
    stays = history.stays.values()
    weekly_counts = Counter(
        (stay["hospital_id"], (stay["admission_date"] - origin).days // 7)
        for stay in stays
    )
    hospitals = {hospital for hospital, week in weekly_counts if week < 0}
    rows = queries.admission_forecast(spark, history.folder).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (hospital, origin + timedelta(7 * week), weekly_counts[hospital, week])
        for hospital in hospitals
        for week in range(12)
    )
    assert all(0 <= row.forecast < math.inf for row in rows)

    baseline_forecasts = {
        hospital: fmean(weekly_counts[hospital, week] for week in range(-52, 0))
        for hospital in hospitals
    }
    total_abs_error = sum(abs(row.forecast - row.actual_admissions) for row in rows)
    assert total_abs_error <= 1.1 * sum(
        abs(baseline_forecasts[row.hospital_id] - row.actual_admissions) for row in rows
    )


def test_seasonal_factors_use_only_complete_years():
    seasonal_counts = {week: 3000 if week % 52 < 6 else 1000 for week in range(-104, 0)}
    factors = compute_seasonal_factors(seasonal_counts, 12)
    assert factors[2] > 2 and factors[11] < 1
    assert compute_seasonal_factors(dict.fromkeys(range(-20, 0), 1000), 12) == [1] * 12


def test_most_patients_are_assigned_to_nearest_centroid(spark, history):
    utilization = defaultdict(Counter)
    for (patient_id, _), stay in history.stays.items():
        is_flagged = (stay["readmission_flag"] or "").strip(" ").upper() in (
            "YES",
            "Y",
            "1",
        )
        utilization[patient_id].update(
            stays=1, flagged=int(is_flagged), days=max(stay["days"] or 0, 0)
        )
    rows = queries.patient_segments(spark, history.folder).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (patient_id, *totals.values()) for patient_id, totals in utilization.items()
    )

    points_by_segment = defaultdict(list)
    for row in rows:
        points_by_segment[row.segment].append(tuple(map(math.log1p, row[1:4])))
    assert sorted(points_by_segment) == [0, 1, 2, 3, 4]
    centroids = {
        segment: [fmean(axis) for axis in zip(*points, strict=True)]
        for segment, points in points_by_segment.items()
    }
    is_nearest = (
        segment
        == min(centroids, key=lambda candidate: math.dist(point, centroids[candidate]))
        for segment, points in points_by_segment.items()
        for point in points
    )
    assert fmean(is_nearest) >= 0.95


def test_segmentation_handles_fewer_distinct_points_than_segments(spark, lake, scratch):
    stays_df = build_silver_stays(
        bronze(
            spark,
            make_record("P1"),
            make_record("P2"),
            make_record("P3", discharge_date="2024-02-05"),
        )
    )
    segments = dict(
        collect_sorted_rows(
            segment_patients(stays_df, ModelStore(lake), scratch),
            "patient_id",
            "segment",
        )
    )
    assert segments == {sha("P1"): 0, sha("P2"): 0, sha("P3"): 1}
    assert collect_sorted_rows(
        ModelStore(lake).table("patient_segments").read(), "segment", "patients"
    ) == [(0, 2), (1, 1)]


def test_admission_features_do_not_leak_discharge_or_future_stays(spark):
    def collect_features(*records: dict) -> list[tuple]:
        features_df = build_stay_features(
            build_unmasked_stays(bronze(spark, prior_stay, *records))
        )
        return collect_sorted_rows(
            features_df.where("admission_date = '2024-01-05'"), *ADMISSION_FEATURES
        )

    prior_stay = make_record("P1", "2023-12-20", discharge_date="2023-12-24")
    assert collect_features(make_record()) == collect_features(
        make_record(discharge_date="2024-01-09"), make_record("P1", "2024-01-12")
    )


def test_saved_model_scores_later_discharges(spark, lake):
    lake.bronze.append(bronze(spark, *generate_synthetic_records()))
    with pytest.raises(FileNotFoundError):
        score_discharges(lake, since=CUTOFF)

    train_model(lake, "readmission_risk", CUTOFF, today=date(2025, 1, 1))
    Path(lake.folder("models", "readmission_risk", "99990101T-half-written")).mkdir()
    assert score_discharges(lake, since=date(2024, 12, 1)) > 0
    (score,) = ModelStore(lake).table("scores").read().collect()
    assert score.value == pytest.approx(score.baseline, abs=0.03)


@pytest.mark.parametrize("model", ["length_of_stay", "diagnosis_clues"])
def test_train_model_rejects_empty_training_set(spark, lake, model):
    lake.bronze.append(bronze(spark, make_record()))
    lake.silver.overwrite(build_silver_stays(lake.bronze.read()))
    with pytest.raises(EmptySourceError):
        train_model(lake, model, CUTOFF, today=CUTOFF)
