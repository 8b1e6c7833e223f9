"""Jobs that train models on a lake and score its latest stays with the saved models."""

from datetime import date, timedelta

from pyspark.sql.functions import col

from wardlake.indicators.returns import READMISSION_WINDOW_DAYS
from wardlake.models import (
    code_suggestion,
    forecast,
    readmission_risk,
    segments,
    stay_length,
)
from wardlake.models.features import build_stay_features
from wardlake.models.store import ModelStore
from wardlake.operators.stays import build_unmasked_stays
from wardlake.schema import STAY_KEY
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch

MODEL_NAMES = tuple(
    model.MODEL_NAME
    for model in (readmission_risk, stay_length, forecast, code_suggestion, segments)
)


def train_model(lake: Lake, name: str, cutoff: date, today: date) -> None:
    """Train a model on data before ``cutoff``, evaluate it on later data, and save the model and its score."""
    store = ModelStore(lake)
    follow_up = timedelta(days=READMISSION_WINDOW_DAYS + 1)
    with Scratch(lake.spark) as scratch:
        match name:
            case readmission_risk.MODEL_NAME:
                features = scratch.save(
                    build_stay_features(build_unmasked_stays(lake.bronze.read()))
                )
                readmission_risk.train_and_test(
                    features, store, cutoff - follow_up, cutoff, today - follow_up
                )
            case stay_length.MODEL_NAME:
                features = scratch.save(
                    build_stay_features(build_unmasked_stays(lake.bronze.read()))
                )
                stay_length.train_and_test(features, store, cutoff)
            case forecast.MODEL_NAME:
                forecast.backtest_forecast(lake.silver.read(), store, cutoff)
            case code_suggestion.MODEL_NAME:
                code_suggestion.train_and_test(
                    lake.silver.read(), store, cutoff, scratch
                )
            case segments.MODEL_NAME:
                store.save_table(
                    "segment_members",
                    segments.segment_patients(lake.silver.read(), store, scratch),
                )
            case _:
                raise ValueError(
                    f"the model must be one of {', '.join(MODEL_NAMES)}, not {name!r}"
                )


def score_discharges(lake: Lake, since: date) -> int:
    """Overwrite ``models.discharge_risks`` with the readmission risk of each stay discharged on or after ``since``."""
    store = ModelStore(lake)
    discharged_stays = readmission_risk.select_discharged_stays(
        build_stay_features(build_unmasked_stays(lake.bronze.read()))
    )
    model = store.load_fitted(readmission_risk.MODEL_NAME)
    predictions = readmission_risk.predict_risk(
        model, discharged_stays.filter(col("discharge_date") >= since)
    )
    return store.table("discharge_risks").overwrite(
        predictions.select(*STAY_KEY, "discharge_date", "risk")
    )
