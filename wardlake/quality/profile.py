"""Data profiling: column statistics and detection of unusually frequent values."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    length,
    lit,
    trim,
    try_divide,
    when,
)

from wardlake.operators.literals import create_single_row_df
from wardlake.schema import SOURCE_COLUMNS

# Columns whose min and max values could expose patient information.
PII_COLUMNS = (
    "patient_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "contact_number",
    "email",
    "diagnosis_desc",
)

# High-cardinality columns in which no real value should be frequent.
IDENTIFYING_COLUMNS = ("patient_id", "date_of_birth", "contact_number", "email")


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(col(name).cast("string") for name in columns))


def _unpivot_columns(df: DataFrame) -> DataFrame:
    return df.unpivot([], df.columns, "column_name", "value")


def profile(
    df: DataFrame,
    columns: Sequence[str] = SOURCE_COLUMNS,
    pii_columns: Collection[str] = PII_COLUMNS,
) -> DataFrame:
    """Compute each column's null, blank and exact distinct counts, max length and, except for PII, min and max.

    All statistics are derived from value counts computed in a single scan.
    """
    value = col("value")
    occurrences = col("count")
    non_pii_value = when(~col("column_name").isin(list(pii_columns)), value)
    # Add a zero-count row per column so that every column is profiled even if the table is empty.
    zero_counts_df = create_single_row_df(
        df.sparkSession, column_name=explode(lit(list(columns))), value=None, count=0
    )
    return (
        _unpivot_columns(_cast_to_string(df, columns))
        .groupBy("column_name", "value")
        .count()
        .union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(when(value.isNull(), occurrences).otherwise(0)).alias("null_count"),
            F.sum(when(trim(value) == "", occurrences).otherwise(0)).alias(
                "blank_count"
            ),
            count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            F.min(non_pii_value).alias("min_value"),
            F.max(non_pii_value).alias("max_value"),
        )
    )


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str] = IDENTIFYING_COLUMNS,
    min_support: float = 0.005,
) -> DataFrame:
    """Find likely placeholders: values whose relative frequency in a column is at least ``min_support``.

    Most values are rare, so counting them all would shuffle the whole table. Instead, a fixed-memory
    ``freqItems`` pass finds candidates with no false negatives, and a second pass counts only those.
    There are at most ``2 / min_support`` candidates per column, which bounds the broadcast size.
    """
    strings_df = _cast_to_string(df, columns)
    freq_items_df = strings_df.freqItems(list(columns), support=min_support / 2).toDF(
        *columns
    )
    candidates_df = _unpivot_columns(freq_items_df).withColumn(
        "value", explode("value")
    )
    return (
        _unpivot_columns(strings_df)
        .join(broadcast(candidates_df), ["column_name", "value"], "semi")
        .groupBy("column_name", col("value").alias("frequent_value"))
        .agg(count("*").alias("estimated_rows"))
        .filter(
            try_divide("estimated_rows", df.agg(count("*")).scalar()) >= min_support
        )
    )
