"""Indicator report queries over the datasets in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlake.functions.masking import pseudonym
from wardlake.indicators import (
    admissions,
    beds,
    outcomes,
    patients,
    readmissions,
    returns,
    rollups,
)
from wardlake.operators.stays import build_unmasked_stays
from wardlake.sources.datasets import (
    read_bronze,
    read_dataset,
    read_stays,
    read_unmasked_stays,
)
from wardlake.storage.lake import Lake

PERIOD_START = date(2022, 1, 1)
PERIOD_END = date(2024, 12, 31)


def admission_trends_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily admissions per hospital department, with mean length of stay and growth."""
    trends = admissions.admission_trends(read_stays(spark, data_dir), "day")
    return trends.withColumnRenamed("period_start", "admission_date")


def admission_trends_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly admissions per hospital department, with mean length of stay and growth."""
    trends = admissions.admission_trends(read_stays(spark, data_dir), "week")
    return trends.withColumnRenamed("period_start", "week_start")


def admission_trends_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly admissions, with month-over-month and year-over-year growth."""
    return admissions.calendar_trends(read_stays(spark, data_dir))


def admission_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a hospital's admissions spiked above its trailing four-week baseline."""
    return admissions.spikes(read_stays(spark, data_dir))


def top_readmission_departments(
    spark: SparkSession, data_dir: str, count: int = 20, min_stays: int = 10
) -> DataFrame:
    """Return the hospital departments with the highest flagged readmission rates."""
    rates = readmissions.readmission_rates(read_stays(spark, data_dir))
    return readmissions.highest_rates(rates, count, min_stays)


def readmission_rolling_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 12-month readmission rates, showing when a department's risk tier changes."""
    return readmissions.rolling_year(read_stays(spark, data_dir))


def readmission_case_mix_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's observed readmissions with those expected for its case mix."""
    return readmissions.compute_case_mix_adjustment(read_stays(spark, data_dir))


def readmission_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each hospital department's readmission rate differs significantly from its peers'."""
    return readmissions.compute_control_limits(read_stays(spark, data_dir))


def doctor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each attending doctor's readmission rate with that of their department peers."""
    return readmissions.compare_doctors_to_peers(read_stays(spark, data_dir))


def readmission_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-day readmission rates per hospital department, derived from dates rather than the source flag."""
    return returns.return_rates(read_unmasked_stays(spark, data_dir))


def unplanned_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-day readmissions per hospital and payer, counting elective stays and transfers separately."""
    increment = read_dataset(spark, data_dir, "patient_increment")
    bronze = read_bronze(spark, data_dir).withColumn("is_stored", lit(True))
    return returns.compute_unplanned_readmission_rates(
        build_unmasked_stays(bronze.unionByName(increment, allowMissingColumns=True))
    )


def readmission_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each hospital's readmission flags and its date-derived readmissions."""
    return returns.flag_agreement(read_unmasked_stays(spark, data_dir))


def readmission_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-day readmissions by discharging and readmitting hospital."""
    return returns.return_flows(read_unmasked_stays(spark, data_dir))


def time_to_readmission_curve(
    spark: SparkSession, data_dir: str, study_end: date = PERIOD_END
) -> DataFrame:
    """Return each department's daily share of patients not yet readmitted, up to 90 days after discharge."""
    return returns.compute_survival_curve(
        read_unmasked_stays(spark, data_dir), study_end
    )


def recovery_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recovery rates and outcome tiers per diagnosis category."""
    return outcomes.compute_category_recovery(read_stays(spark, data_dir))


def top_diagnoses(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the top diagnosis and department groups by case count."""
    return outcomes.commonest_diagnoses(read_stays(spark, data_dir), count)


def outcomes_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmission rates by department, age band and gender, with small groups suppressed."""
    return outcomes.compute_demographic_outcomes(read_unmasked_stays(spark, data_dir))


def daily_census(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Return daily admissions, discharges and occupied beds per hospital for a date range."""
    return beds.census(read_stays(spark, data_dir), first_day, last_day)


def length_of_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact length-of-stay percentiles per hospital department."""
    return beds.compute_exact_stay_percentiles(read_stays(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail length-of-stay quantiles per diagnosis category."""
    return beds.estimate_stay_quantiles(read_stays(spark, data_dir))


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one masked row per patient with their hospital utilization across the network."""
    return patients.summarize_patients(read_unmasked_stays(spark, data_dir)).withColumn(
        "patient_id", pseudonym()
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into episodes of care."""
    return patients.build_care_episodes(
        read_unmasked_stays(spark, data_dir)
    ).withColumn("patient_id", pseudonym())


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the main KPIs at every level from hospital department to the whole network."""
    return rollups.compute_network_rollup(
        read_unmasked_stays(spark, data_dir), read_dataset(spark, data_dir, "hospitals")
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per hospital and month, and at coarser levels, from stored HyperLogLog sketches."""
    sketch_table = Lake.temporary(spark).table("gold", "patient_sketches")
    sketch_table.overwrite(rollups.patient_sketches(read_stays(spark, data_dir)))
    return rollups.roll_up_sketches(sketch_table.read())
