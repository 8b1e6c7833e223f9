"""Forecast each hospital's weekly admissions as its past-year average times a network-wide seasonal factor.

A single hospital's weekly counts are too noisy to estimate seasonality, so all hospitals are pooled.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    when,
)

from wardlake.models.store import ModelStore, ModelScore
from wardlake.operators.series import fill_gaps
from wardlake.storage.scratch import Scratch

MODEL_NAME = "admission_forecast"

WEEKS_PER_YEAR = 52
SEASON_YEARS = 2
_SMOOTHING_WEEKS = 2
# Pseudocount added to every week's estimate, which shrinks seasonal factors towards 1 when data is sparse.
_PRIOR_ADMISSIONS = 200


def compute_seasonal_factors(
    network: dict[int, int], horizon_weeks: int
) -> list[float]:
    """For each forecast week, return the ratio of admissions around that week in past years to those years' average.

    ``network`` maps week offsets (-1 is the latest) to total admissions. Only years with admissions in
    every week are used, because a feed that began mid-year would be mistaken for seasonality.
    """
    years = [
        [
            network.get(week - years_ago * WEEKS_PER_YEAR, 0)
            for week in range(WEEKS_PER_YEAR)
        ]
        for years_ago in range(1, SEASON_YEARS + 1)
    ]
    years = [year for year in years if all(year)]
    offsets = range(-_SMOOTHING_WEEKS, _SMOOTHING_WEEKS + 1)
    expected = sum(map(sum, years)) * len(offsets) / WEEKS_PER_YEAR
    observed = (
        sum(
            year[(week + offset) % WEEKS_PER_YEAR]
            for year in years
            for offset in offsets
        )
        for week in range(horizon_weeks)
    )
    return [
        (count + _PRIOR_ADMISSIONS) / (expected + _PRIOR_ADMISSIONS)
        for count in observed
    ]


def backtest_forecast(
    stays: DataFrame, store: ModelStore, origin: date, horizon_weeks: int = 12
) -> DataFrame:
    """Forecast ``horizon_weeks`` weeks from ``origin`` using only earlier stays, and return forecasts with actuals."""
    week = col("week")
    admissions = col("admissions")
    # Weeks before the lookback period share one bucket, which still shows that the hospital has history.
    min_week = lit(-SEASON_YEARS * WEEKS_PER_YEAR - 1)
    week_offset = greatest(floor(datediff("admission_date", lit(origin)) / 7), min_week)
    hospital_window = Window.partitionBy("hospital_id")
    past_year_total = F.sum(when(week.between(-WEEKS_PER_YEAR, -1), admissions)).over(
        hospital_window
    )

    with Scratch(store.spark) as scratch:
        weekly_counts = scratch.save(
            stays.groupBy("hospital_id", week_offset.cast("int").alias("week"))
            .agg(F.count("*").alias("admissions"))
            .filter(week < horizon_weeks)
        )
        network_totals = dict(
            weekly_counts.filter(week < 0)
            .groupBy(week)
            .agg(F.sum(admissions))
            .collect()
        )
        forecast = (
            fill_gaps(
                weekly_counts, ["hospital_id"], "week", last=lit(horizon_weeks - 1)
            )
            .withColumns(
                {
                    "baseline": past_year_total / WEEKS_PER_YEAR,
                    "has_history": F.min(week).over(hospital_window) < 0,
                }
            )
            .filter((week >= 0) & col("has_history"))
            .select(
                "hospital_id",
                date_add(lit(origin), week * 7).alias("week_start"),
                admissions.alias("actual_admissions"),
                (
                    col("baseline")
                    * lit(compute_seasonal_factors(network_totals, horizon_weeks))[week]
                ).alias("forecast"),
                "baseline",
            )
        )
        saved_forecast = store.save_table(MODEL_NAME, forecast)

    mae_exprs = (
        avg(F.abs(col(name) - col("actual_admissions")))
        for name in ("forecast", "baseline")
    )
    store.report(
        ModelScore(
            MODEL_NAME,
            "mean_absolute_error",
            *saved_forecast.agg(*mae_exprs, F.count("*")).first()
        )
    )
    return saved_forecast.drop("baseline")
