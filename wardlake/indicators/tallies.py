"""Counts and sums of stays that can be added up again at any coarser grain.

Indicators built on ``tally`` accept either silver stays or earlier tallies of them, so several can
share one scan of silver.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wardlake.functions.dates import month_start
from wardlake.functions.metrics import rounded_ratio
from wardlake.operators.stays import is_flagged_readmission
from wardlake.schema import HOSPITAL_DEPARTMENT

STAY_TOTAL_COLUMNS = ("stays", "flagged", "days_total", "days_known")


def stay_total_aggregates(rows: DataFrame) -> list[Column]:
    """Stays, flagged stays, and the sum and number of known lengths of stay."""
    if set(STAY_TOTAL_COLUMNS) <= set(rows.columns):
        return [F.sum(name).alias(name) for name in STAY_TOTAL_COLUMNS]
    return [
        count("*").alias("stays"),
        count_if(is_flagged_readmission()).alias("flagged"),
        F.sum("length_of_stay_days").alias("days_total"),
        count("length_of_stay_days").alias("days_known"),
    ]


def aggregate_stay_totals(
    rows: DataFrame, *by: Column | str, also: tuple[Column, ...] = ()
) -> DataFrame:
    """The tallies of each group, and ``also`` any other aggregates. Unused ones cost nothing."""
    return rows.groupBy(*by).agg(*stay_total_aggregates(rows), *also)


def mean_length_of_stay() -> Column:
    """From a tally, to 2 decimals. Open stays are skipped; null if all are open."""
    return rounded_ratio(col("days_total"), col("days_known"))


def preaggregate_by_month(stays: DataFrame) -> DataFrame:
    """The coarsest tallies from which all three gold tables can still be computed."""
    month = month_start("admission_date").alias("admission_date")
    return aggregate_stay_totals(
        stays, *HOSPITAL_DEPARTMENT, month, "diagnosis_code", "diagnosis_desc"
    )
