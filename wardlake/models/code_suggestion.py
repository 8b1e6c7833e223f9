"""Suggest a diagnosis category from the description, so that uncoded stays can be reported.

The model is a decision list (Yarowsky, 1994). A stay's features (the ``clue`` column) are its full
description, each word in it, its department, and a constant fallback. Each feature predicts its most
frequent category, and the most reliable feature is used. The model is a rule table applied by a join,
so its vocabulary need not fit on one machine, and a clinical coder can see why a category was suggested.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    upper,
    when,
)

from wardlake.errors import EmptySourceError
from wardlake.functions.text import CATEGORY_LENGTH, diagnosis_category
from wardlake.models.store import ModelStore, ModelScore
from wardlake.operators.joins import salted_left_join
from wardlake.schema import STAY_KEY
from wardlake.storage.scratch import Scratch

MODEL_NAME = "diagnosis_clues"
_INPUT_COLUMNS = ["diagnosis_desc", "department"]


def coded_category() -> Column:
    code = upper("diagnosis_code")
    return when(length(code) >= CATEGORY_LENGTH, diagnosis_category(code))


def _extract_features() -> Column:
    words = array_distinct(
        regexp_extract_all(lower("diagnosis_desc"), lit(r"[\p{L}\p{N}]+"), 0)
    )
    base_features = array(
        concat(lit("wording:"), sha2("diagnosis_desc", 256)),
        concat(lit("department:"), "department"),
        lit("any"),
    )
    return explode(
        concat(base_features, transform(words, lambda word: concat(lit("word:"), word)))
    ).alias("clue")


def _most_frequent_category(case_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's most frequent ``category`` (the smallest on ties) and its ``reliability``.

    Reliability is smoothed with a pseudocount of two, so a feature seen once does not outrank a well-supported one.
    """
    top_category = F.min(struct((-col("cases")).alias("fewer"), "category"))
    return (
        case_counts.groupBy(*group_cols, "category")
        .agg(F.sum("cases").alias("cases"))
        .groupBy(*group_cols)
        .agg(
            top_category["category"].alias("category"),
            (-top_category["fewer"] / (F.sum("cases") + 2)).alias("reliability"),
        )
    )


def fit_category_model(case_counts: DataFrame) -> DataFrame:
    """Fit the decision list from the number of ``cases`` per description, department and ``category``."""
    return _most_frequent_category(
        case_counts.select(_extract_features(), "category", "cases"), "clue"
    )


def suggest_categories(
    stays: DataFrame, rules: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add ``suggested_category``, computed once per distinct description and department."""
    join_key = sha2(concat(sha2("diagnosis_desc", 256), "department"), 256).alias(
        "evidence_id"
    )
    features = scratch.save(
        stays.select(_INPUT_COLUMNS).distinct().select(join_key, _extract_features())
    )
    suggestions = scratch.save(
        salted_left_join(features, rules, "clue", spread_by=["evidence_id"])
        .groupBy("evidence_id")
        .agg(
            max_by("category", struct("reliability", "clue")).alias(
                "suggested_category"
            )
        )
    )
    return salted_left_join(
        stays.select("*", join_key), suggestions, "evidence_id", STAY_KEY
    ).drop("evidence_id")


def train_and_test(
    stays: DataFrame, store: ModelStore, cutoff: date, scratch: Scratch
) -> DataFrame:
    """Train on the coded stays admitted before ``cutoff``, and suggest a category for all later stays."""
    labeled_stays = stays.select(
        *STAY_KEY, *_INPUT_COLUMNS, coded_category().alias("actual_category")
    )
    stays_with_desc = scratch.save(
        labeled_stays.filter(col("diagnosis_desc").isNotNull())
    )
    actual = col("actual_category")
    is_before_cutoff = col("admission_date") < cutoff
    case_counts = scratch.save(
        stays_with_desc.filter(is_before_cutoff & actual.isNotNull())
        .groupBy(*_INPUT_COLUMNS, actual.alias("category"))
        .agg(count("*").alias("cases"))
    )
    majority_category = _most_frequent_category(case_counts).first()["category"]
    if majority_category is None:
        raise EmptySourceError("there are no coded stays to train on")
    rules = store.save_table(MODEL_NAME, fit_category_model(case_counts))
    predictions = scratch.save(
        suggest_categories(stays_with_desc.filter(~is_before_cutoff), rules, scratch)
    )

    category_by_desc = scratch.save(
        _most_frequent_category(case_counts, "diagnosis_desc")
    )
    baseline = coalesce("category", lit(majority_category))
    eval_df = salted_left_join(
        predictions.filter(actual.isNotNull()),
        category_by_desc,
        "diagnosis_desc",
        STAY_KEY,
    )
    accuracies = (
        avg(actual.eqNullSafe(predicted).cast("int"))
        for predicted in (col("suggested_category"), baseline)
    )
    store.report(
        ModelScore(
            MODEL_NAME, "accuracy", *eval_df.agg(*accuracies, count("*")).first()
        )
    )
    return predictions.select(*STAY_KEY, "actual_category", "suggested_category")
