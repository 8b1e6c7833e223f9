"""Feature engineering, linear model fitting and the evaluation baseline shared by the stay models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    grouping,
    lead,
    log2,
    row_number,
    upper,
    zeroifnull,
)

from wardlake.errors import EmptySourceError
from wardlake.functions.dates import age_in_years, nullify_placeholder_birth_date
from wardlake.functions.masking import pseudonym
from wardlake.functions.text import diagnosis_category
from wardlake.indicators.returns import mark_readmissions
from wardlake.operators.stays import is_flagged_readmission, patient_timeline_window
from wardlake.storage.scratch import Scratch

# Features available at admission, derived from the stay itself and the patient's earlier stays.
ADMISSION_FEATURES = (
    "category",
    "department",
    "decades_from_50",
    "age_known",
    "earlier_stays",
    "is_return",
    "flagged",
)

_NUM_HASH_FEATURES = 2**14


def build_stay_features(unmasked_stays: DataFrame) -> DataFrame:
    """Build each stay's features and the outcome columns used as labels, with a pseudonymized patient ID.

    The input must be unmasked in order to compute age; the birth date is not included in the output.
    """
    patient_window = patient_timeline_window()
    age = age_in_years(nullify_placeholder_birth_date(), col("admission_date"))
    return mark_readmissions(unmasked_stays).select(
        pseudonym().alias("patient_id"),
        "admission_date",
        diagnosis_category("diagnosis_code").alias("category_as_written"),
        upper(diagnosis_category("diagnosis_code")).alias("category"),
        "department",
        zeroifnull((age - 50) / 10).alias("decades_from_50"),
        age.isNotNull().alias("age_known"),
        floor(log2(row_number().over(patient_window)))
        .cast("string")
        .alias("earlier_stays"),
        "is_return",
        is_flagged_readmission().alias("flagged"),
        "discharge_date",
        "length_of_stay_days",
        lead("admission_date").over(patient_window).alias("next_admission"),
    )


def fit_linear_model(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    shrinkage: float,
) -> PipelineModel:
    """Fit a linear MLlib ``estimator`` to the ``label`` column.

    Feature hashing avoids collecting a vocabulary and tolerates unseen values. The regularization penalty
    is a fixed total, not per row: it shrinks rare categories towards the mean and weakens as the data grows.
    """
    row_count = train_df.count()
    if not row_count:
        raise EmptySourceError("there are no stays to train on")
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    estimator.setParams(
        regParam=shrinkage / row_count, standardization=False, maxIter=50, tol=1e-5
    )
    return Pipeline(stages=[hasher, estimator]).fit(train_df)


def with_category_baseline(
    df: DataFrame, train_df: DataFrame, agg_expr: Column, scratch: Scratch
) -> DataFrame:
    """Add ``baseline``: ``agg_expr`` over the training stays in the row's category, falling back to the overall value.

    The aggregates are materialized so that Spark knows their size and can avoid shuffling ``df`` by category.
    """
    category = col("category_as_written")
    is_overall = (grouping(category) == 1).alias("is_overall")
    baselines = scratch.save(
        train_df.rollup(category).agg(agg_expr.alias("baseline"), is_overall)
    )
    overall_baseline = baselines.filter("is_overall").select("baseline").scalar()
    joined_df = df.join(baselines.drop("is_overall"), "category_as_written", "left")
    return joined_df.withColumn("baseline", coalesce("baseline", overall_baseline))
