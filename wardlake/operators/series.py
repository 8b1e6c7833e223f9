"""Operators for pre-aggregated time series, whose length is bounded by the number of calendar periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    row_number,
    sequence,
    when,
)


def fill_gaps(
    counts_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for each missing integer period in every series.

    ``counts_df`` has one row per key and ``period_col``, and all its other columns are counts. A
    series runs from ``first`` to ``last``, which must enclose its periods and default to its minimum
    and maximum. Each row is exploded to fill the gap after it, which avoids joining a calendar table.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    period = col(period_col)
    start = (
        period
        if first is None
        else when(row_number().over(window) == 1, first).otherwise(period)
    )
    stop = coalesce(lead(period).over(window) - 1, period if last is None else last)
    measure_cols = [
        name for name in counts_df.columns if name not in (*keys, period_col)
    ]
    return (
        counts_df.withColumn("_span", sequence(start, stop))
        .withColumn("_step", explode("_span"))
        .select(
            *keys,
            *(
                when(col("_step") == period, col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ),
            col("_step").alias(period_col),
        )
    )


def previous_value(
    value: Column | str, keys: Sequence[str], order_by: Column | str
) -> Column:
    """Return the value from the previous row of the series, regardless of any time gap."""
    return lag(value).over(Window.partitionBy(*keys).orderBy(order_by))
