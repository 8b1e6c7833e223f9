"""Measure the re-identification risk of masked stays and enforce k-anonymity."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, month, when, year

from wardlake.functions.dates import month_start
from wardlake.functions.text import diagnosis_category
from wardlake.operators.joins import join_null_safe
from wardlake.storage.scratch import Scratch

log = logging.getLogger(__name__)

# Quasi-identifiers released at each level, from most to least specific.
GENERALIZATION_LEVELS = (
    (
        "admission_year",
        "admission_month",
        "region",
        "hospital_id",
        "department",
        "gender",
    ),
    ("admission_year", "region", "hospital_id", "department", "gender"),
    ("admission_year", "region", "department", "gender"),
    ("admission_year", "department"),
)
ANALYSIS_COLUMNS = ("diagnosis_category", "readmission_flag")


def disclosure_risk(stays: DataFrame, k: int = 5) -> DataFrame:
    """Count the stays that violate k-anonymity for each hospital.

    An equivalence class groups stays with the same quasi-identifiers: hospital, department, gender
    and admission month. Its size is the number of distinct patients.
    """
    class_size = col("patients")

    def count_stays_if(condition: Column) -> Column:
        return F.sum(when(condition, col("stays")).otherwise(0))

    return (
        stays.groupBy(
            "hospital_id", "department", "gender", month_start("admission_date")
        )
        .agg(count("*").alias("stays"), count_distinct("patient_id").alias("patients"))
        .groupBy("hospital_id")
        .agg(
            F.sum("stays").alias("stays"),
            count("*").alias("classes"),
            F.min(class_size).alias("smallest_class"),
            count_stays_if(class_size == 1).alias("unique_stays"),
            count_stays_if(class_size < k).alias("stays_below_k"),
        )
    )


def k_anonymize(
    stays: DataFrame, hospitals: DataFrame, scratch: Scratch, k: int = 5
) -> DataFrame:
    """Drop patient ids and generalize stays until each equivalence class has at least ``k`` patients.

    Each stay uses the most specific of the ``GENERALIZATION_LEVELS`` that qualifies, with its
    zero-based index in ``generalization``. Stays that fit no level are kept with all quasi-identifiers
    suppressed. If this remainder has fewer than ``k`` patients, the smallest class of the coarsest
    non-empty level is merged into it in full, leaving other classes intact. Only undersized classes
    are joined back, and only their stays continue to the next pass.
    """
    finest_level = GENERALIZATION_LEVELS[0]
    derived = {
        "admission_year": year("admission_date"),
        "admission_month": month("admission_date"),
        "diagnosis_category": diagnosis_category("diagnosis_code"),
    }
    with_region = stays.join(
        hospitals.select("hospital_id", "region"), "hospital_id", "left"
    )
    remaining = scratch.save(
        with_region.withColumns(derived).select(
            "patient_id", *finest_level, *ANALYSIS_COLUMNS
        )
    )

    stays_by_level = []
    for columns in GENERALIZATION_LEVELS:
        class_sizes = remaining.groupBy(*columns).agg(
            count_distinct("patient_id").alias("patients")
        )
        undersized = scratch.save(
            class_sizes.filter(col("patients") < k).select(*columns)
        )
        stays_by_level.append(
            join_null_safe(remaining, undersized, columns, "anti").select(
                *columns, *ANALYSIS_COLUMNS
            )
        )
        remaining = scratch.save(join_null_safe(remaining, undersized, columns, "semi"))
    suppressed = remaining.select(*ANALYSIS_COLUMNS)
    if 0 < remaining.select("patient_id").distinct().count() < k:
        suppressed = _merge_smallest_class_into_remainder(
            suppressed, stays_by_level, scratch
        )
    stays_by_level.append(suppressed)

    with_level = (
        df.withColumn("generalization", lit(level))
        for level, df in enumerate(stays_by_level)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), with_level
    )


def _merge_smallest_class_into_remainder(
    remainder: DataFrame, stays_by_level: list[DataFrame], scratch: Scratch
) -> DataFrame:
    """Move the class with the fewest stays from the last non-empty level to the remainder, mutating ``stays_by_level``."""
    for level, columns in reversed(list(enumerate(GENERALIZATION_LEVELS))):
        stays = stays_by_level[level]
        smallest_class = scratch.save(
            stays.groupBy(*columns).count().orderBy("count", *columns).limit(1)
        )
        if not smallest_class.isEmpty():
            stays_by_level[level] = join_null_safe(
                stays, smallest_class, columns, "anti"
            )
            return remainder.union(
                join_null_safe(stays, smallest_class, columns, "semi").select(
                    *ANALYSIS_COLUMNS
                )
            )
    log.warning(
        "nothing is released, as the whole table has too few patients to hide any"
    )
    return remainder.limit(0)
