"""Logistic regression that predicts the probability of 30-day readmission at discharge."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log1p,
)

from wardlake.indicators.returns import READMISSION_WINDOW_DAYS
from wardlake.models.features import (
    ADMISSION_FEATURES,
    fit_linear_model,
    with_category_baseline,
)
from wardlake.models.store import ModelStore, ModelScore
from wardlake.schema import STAY_KEY
from wardlake.storage.scratch import Scratch

MODEL_NAME = "readmission_risk"


def select_discharged_stays(features: DataFrame) -> DataFrame:
    """Filter ``build_stay_features`` output to valid discharges, adding ``log_days`` and the readmission label."""
    length_of_stay = col("length_of_stay_days")
    readmitted = coalesce(
        datediff("next_admission", "discharge_date").between(
            0, READMISSION_WINDOW_DAYS
        ),
        lit(False),
    )
    return features.filter(length_of_stay >= 0).withColumns(
        {
            "log_days": log1p(least(length_of_stay, lit(365))),
            "readmitted": readmitted,
            "label": readmitted.cast("double"),
        }
    )


def predict_risk(model: PipelineModel, discharged_stays: DataFrame) -> DataFrame:
    """Add the predicted ``risk`` to the output of ``select_discharged_stays``."""
    return model.transform(discharged_stays).select(
        *discharged_stays.columns, vector_to_array("probability")[1].alias("risk")
    )


def train_and_test(
    features: DataFrame,
    store: ModelStore,
    train_before: date,
    test_from: date,
    test_to: date,
) -> DataFrame:
    """Train on discharges before ``train_before``, and return the predicted risk for those in the test period.

    The test period should begin 30 days later, so that it does not leak into the training labels.
    """
    stays = select_discharged_stays(features)
    discharge_date = col("discharge_date")
    train_df = stays.filter(discharge_date < train_before)
    estimator = LogisticRegression(family="binomial")
    fitted_model = fit_linear_model(
        train_df, [*ADMISSION_FEATURES, "log_days"], estimator, shrinkage=4
    )
    model = store.save_fitted(MODEL_NAME, fitted_model)

    predictions = predict_risk(
        model, stays.filter(discharge_date.between(test_from, test_to))
    )
    with Scratch(store.spark) as scratch:
        eval_df = with_category_baseline(predictions, train_df, avg("label"), scratch)
        store.report(
            _compute_auc(
                scratch.save(eval_df.select("readmitted", "label", "risk", "baseline"))
            )
        )
    return predictions.select(*STAY_KEY, "readmitted", "risk")


def _compute_auc(predictions: DataFrame) -> ModelScore:
    row_count, readmitted_count = predictions.agg(
        count("*"), count_if("readmitted")
    ).first()
    auc_scores = (
        (
            BinaryClassificationEvaluator(rawPredictionCol=name).evaluate(predictions)
            if 0 < readmitted_count < row_count
            else None
        )
        for name in ("risk", "baseline")
    )
    return ModelScore(MODEL_NAME, "area_under_roc", *auc_scores, row_count)
