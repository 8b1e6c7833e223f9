"""Validate stays against the hospital reference table and the diagnosis codes in effect at admission.

Neither table has a broadcast hint; Spark broadcasts them automatically when their stored size allows it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lead,
    lit,
    replace,
)

from wardlake.functions.text import is_missing, null_if_empty, upper_trim
from wardlake.operators.ranking import top_n_per_key
from wardlake.schema import STAY_KEY
from wardlake.storage.scratch import Scratch


def loose_spelling(code: Column) -> Column:
    """Normalize a code by uppercasing, trimming and removing dots. Return null if the result is empty."""
    return null_if_empty(replace(upper_trim(code), lit("."), lit("")))


def _build_validity_intervals(code_list: DataFrame) -> DataFrame:
    """Build disjoint intervals covering all dates per ``spelling``, each with the entry in effect, if any.

    Where a code's validity periods overlap, the latest ``valid_from`` takes precedence. Resolving this on
    the small code list makes each stay match exactly one interval, so no deduplication is needed after the join.
    """
    boundaries = array(lit(None).cast("date"), "valid_from", date_add("valid_to", 1))
    code_window = Window.partitionBy("spelling").orderBy("span_start")
    intervals = (
        code_list.select("spelling", explode(boundaries).alias("span_start"))
        .distinct()
        .withColumn("next_start", lead("span_start").over(code_window))
    )
    start = col("span_start")
    join_condition = (col("spelling") == col("listed")) & start.between(
        col("valid_from"), coalesce("valid_to", start)
    )
    candidates = intervals.join(
        code_list.withColumnRenamed("spelling", "listed"), join_condition, "left"
    )
    effective_codes = top_n_per_key(
        candidates,
        ["spelling", "span_start"],
        [desc("valid_from"), "diagnosis_code"],
        1,
        "rank",
    )
    return effective_codes.select(
        "spelling",
        "span_start",
        "next_start",
        col("diagnosis_code").alias("standard_code"),
        col("description").alias("standard_desc"),
    )


def look_up_codes(
    stays: DataFrame,
    code_list: DataFrame,
    normalize_code: Callable[[Column], Column],
    scratch: Scratch,
) -> DataFrame:
    """Add ``code_listed`` and, if the code was valid at admission, ``standard_code`` and ``standard_desc``.

    The validity intervals are materialized so that Spark knows their size. Otherwise it would shuffle
    all stays by code, causing skew as the most common diagnosis goes to a single task.
    """
    code = col("diagnosis_code")
    admission_date = col("admission_date")
    intervals = scratch.save(
        _build_validity_intervals(
            code_list.withColumn("spelling", normalize_code(code))
        )
    )
    join_condition = (
        (normalize_code(code) == col("spelling"))
        & (col("span_start").isNull() | (admission_date >= col("span_start")))
        & (col("next_start").isNull() | (admission_date < col("next_start")))
    )
    return stays.join(intervals, join_condition, "left").select(
        *stays.columns,
        col("spelling").isNotNull().alias("code_listed"),
        "standard_code",
        "standard_desc"
    )


def standard_diagnoses(
    stays: DataFrame, code_list: DataFrame, scratch: Scratch
) -> DataFrame:
    """Look up each stay's standard code and description, ignoring case, padding and dots."""
    enriched = look_up_codes(stays, code_list, loose_spelling, scratch)
    return enriched.select(
        *STAY_KEY, "diagnosis_code", "standard_code", "standard_desc"
    )


def check_reference_data(
    stays: DataFrame, hospitals: DataFrame, code_list: DataFrame, scratch: Scratch
) -> DataFrame:
    """Flag whether each hospital is in the reference table and count its stays by code validity (exact match)."""
    missing = is_missing("diagnosis_code")
    listed = col("code_listed")
    valid = col("standard_code").isNotNull()
    counts = (
        look_up_codes(stays, code_list, null_if_empty, scratch)
        .groupBy("hospital_id")
        .agg(
            count("*").alias("stays"),
            count_if(missing).alias("missing_code"),
            count_if(~missing & ~listed).alias("unknown_code"),
            count_if(valid).alias("valid_code"),
            count_if(listed & ~valid).alias("out_of_period_code"),
        )
    )
    known_hospitals = hospitals.select("hospital_id", lit(True).alias("hospital_known"))
    return counts.join(known_hospitals, "hospital_id", "left").select(
        "hospital_id",
        col("hospital_known").isNotNull().alias("hospital_known"),
        *counts.columns[1:]
    )
