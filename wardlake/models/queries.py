"""Queries that train and evaluate each model on a dataset directory, using a time-based train/test split."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.models import (
    code_suggestion,
    forecast,
    readmission_risk,
    segments,
    stay_length,
)
from wardlake.models.features import build_stay_features
from wardlake.models.store import ModelStore
from wardlake.sources.datasets import read_stays, read_unmasked_stays
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch

TEST_FROM = date(2024, 1, 1)


def readmission_risk_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2023, 12, 1),
    test_from: date = TEST_FROM,
    test_to: date = date(2024, 11, 30),
) -> DataFrame:
    """Return each discharged patient's 30-day readmission probability, with the actual outcome."""
    return readmission_risk.train_and_test(
        _materialize_features(spark, data_dir),
        _create_temp_model_store(spark),
        train_before,
        test_from,
        test_to,
    )


def length_of_stay_model(
    spark: SparkSession, data_dir: str, cutoff: date = TEST_FROM
) -> DataFrame:
    """Return each stay's length in days as predicted at admission, with its actual length."""
    return stay_length.train_and_test(
        _materialize_features(spark, data_dir), _create_temp_model_store(spark), cutoff
    )


def admission_forecast(
    spark: SparkSession, data_dir: str, origin: date = date(2024, 9, 30)
) -> DataFrame:
    """Return a 12-week forecast of each hospital's weekly admissions, with the actual counts."""
    return forecast.backtest_forecast(
        read_stays(spark, data_dir), _create_temp_model_store(spark), origin
    )


def diagnosis_code_suggestion(
    spark: SparkSession, data_dir: str, cutoff: date = TEST_FROM
) -> DataFrame:
    """Return the diagnosis category suggested from each stay's description, with the coded category if any."""
    return code_suggestion.train_and_test(
        read_stays(spark, data_dir),
        _create_temp_model_store(spark),
        cutoff,
        Scratch(spark),
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's hospital utilization segment, from 0 (lowest) to 4 (highest)."""
    return segments.segment_patients(
        read_stays(spark, data_dir), _create_temp_model_store(spark), Scratch(spark)
    )


def _create_temp_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(Lake.temporary(spark))


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the stay features once, because training, the baseline, evaluation and prediction all read them."""
    return Scratch(spark).save(
        build_stay_features(read_unmasked_stays(spark, data_dir))
    )
