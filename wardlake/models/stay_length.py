"""Predict length of stay in days at admission time.

The regression uses a log-transformed target, so it predicts a typical stay and is not skewed
upward by a few very long stays.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    median,
)

from wardlake.models.features import (
    ADMISSION_FEATURES,
    fit_linear_model,
    with_category_baseline,
)
from wardlake.models.store import ModelStore, ModelScore
from wardlake.schema import STAY_KEY
from wardlake.storage.scratch import Scratch

MODEL_NAME = "length_of_stay"

# Longer stays are treated as date entry errors and excluded from training and evaluation.
MAX_STAY_DAYS = 365


def predict_days(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``predicted_days`` to the output of ``build_stay_features``."""
    predicted_days = least(greatest(expm1("prediction"), lit(0.0)), lit(MAX_STAY_DAYS))
    return model.transform(features).select(
        *features.columns, predicted_days.alias("predicted_days")
    )


def train_and_test(features: DataFrame, store: ModelStore, cutoff: date) -> DataFrame:
    """Train on stays discharged before ``cutoff`` and return predictions for all stays admitted on or after it."""
    actual_days = col("length_of_stay_days")
    is_valid_length = actual_days.between(0, MAX_STAY_DAYS)
    train_df = features.filter(
        is_valid_length & (col("discharge_date") < cutoff)
    ).withColumn("label", log1p(actual_days))
    fitted_model = fit_linear_model(
        train_df, ADMISSION_FEATURES, LinearRegression(solver="l-bfgs"), shrinkage=1
    )
    model = store.save_fitted(MODEL_NAME, fitted_model)

    predictions_df = predict_days(
        model, features.filter(col("admission_date") >= cutoff)
    )
    mae_exprs = (
        avg(F.abs(col(name) - actual_days)) for name in ("predicted_days", "baseline")
    )
    with Scratch(store.spark) as scratch:
        # An exact median is cheap here: it keeps one counter per distinct length, and there are at most 366.
        eval_df = with_category_baseline(
            predictions_df.filter(is_valid_length),
            train_df,
            median(actual_days),
            scratch,
        )
        store.report(
            ModelScore(
                MODEL_NAME,
                "mean_absolute_error",
                *eval_df.agg(*mae_exprs, count("*")).first()
            )
        )
    return predictions_df.select(
        *STAY_KEY, actual_days.alias("actual_days"), "predicted_days"
    )
