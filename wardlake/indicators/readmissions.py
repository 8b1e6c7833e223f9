"""Readmission rates based on hospital-reported flags. See ``returns`` for readmissions derived from dates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lag,
    least,
    sqrt,
    try_divide,
    when,
)

from wardlake.functions.dates import month_number, month_start
from wardlake.functions.metrics import rate_pct, risk_tier, unrounded_pct
from wardlake.functions.text import diagnosis_category
from wardlake.indicators.tallies import aggregate_stay_totals
from wardlake.operators.joins import join_null_safe
from wardlake.operators.ranking import top_n_rows
from wardlake.schema import HOSPITAL_DEPARTMENT

# The normal approximation is unreliable when the expected count of either outcome is below this.
_MIN_EXPECTED_COUNT = 5


def with_rate_and_risk(
    counts: DataFrame, readmitted_col: str, stays_col: str
) -> DataFrame:
    """Add ``readmission_rate_pct`` and ``risk_category``. The tier is based on the published (rounded) rate."""
    rates = counts.withColumn(
        "readmission_rate_pct", rate_pct(col(readmitted_col), col(stays_col))
    )
    return rates.withColumn("risk_category", risk_tier(col("readmission_rate_pct")))


def readmission_rates(stays: DataFrame) -> DataFrame:
    """Compute the flagged readmission rate and risk tier per hospital department. Patients count once per stay."""
    counts = aggregate_stay_totals(stays, *HOSPITAL_DEPARTMENT).select(
        *HOSPITAL_DEPARTMENT,
        col("stays").alias("total_patients"),
        col("flagged").alias("readmitted_patients"),
    )
    return with_rate_and_risk(counts, "readmitted_patients", "total_patients")


def highest_rates(rates: DataFrame, count: int = 20, min_stays: int = 10) -> DataFrame:
    """Return the top ``readmission_rates`` rows by rate, among departments with at least ``min_stays`` stays."""
    order_by = [
        desc("readmission_rate_pct"),
        desc("total_patients"),
        *map(asc_nulls_last, HOSPITAL_DEPARTMENT),
    ]
    eligible_rates = rates.filter(col("total_patients") >= min_stays)
    return top_n_rows(
        eligible_rates.select(
            *HOSPITAL_DEPARTMENT, "total_patients", "readmission_rate_pct"
        ),
        order_by,
        count,
    )


def rolling_year(stays: DataFrame) -> DataFrame:
    """Compute the rolling 12-month readmission rate per hospital department, with current and previous risk tiers."""
    monthly_window = Window.partitionBy(*HOSPITAL_DEPARTMENT).orderBy("month")
    rolling_12m_window = monthly_window.rangeBetween(-11, 0)
    rolling_totals = (
        aggregate_stay_totals(
            stays,
            *HOSPITAL_DEPARTMENT,
            month_start("admission_date").alias("month_start"),
        )
        .withColumn("month", month_number("month_start"))
        .select(
            *HOSPITAL_DEPARTMENT,
            "month",
            "month_start",
            F.sum("stays").over(rolling_12m_window).alias("stays_12m"),
            F.sum("flagged").over(rolling_12m_window).alias("readmitted_12m"),
        )
    )
    return (
        with_rate_and_risk(rolling_totals, "readmitted_12m", "stays_12m")
        .withColumn("previous_category", lag("risk_category").over(monthly_window))
        .drop("month")
    )


def compute_case_mix_adjustment(stays: DataFrame) -> DataFrame:
    """Compare each hospital's observed readmissions with those expected for its case mix at network-wide rates.

    Uses indirect standardisation, stratified by diagnosis category and department. Each window
    partition holds only one row per hospital.
    """
    stratum_window = Window.partitionBy("category", "department")
    network_rate = F.sum("flagged").over(stratum_window) / F.sum("stays").over(
        stratum_window
    )
    return (
        aggregate_stay_totals(
            stays,
            *HOSPITAL_DEPARTMENT,
            diagnosis_category("diagnosis_code").alias("category"),
        )
        .withColumn("expected", col("stays") * network_rate)
        .groupBy("hospital_id")
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("flagged").alias("observed"),
            F.sum("expected").alias("expected"),
        )
        .withColumn("observed_to_expected", try_divide("observed", "expected"))
    )


def compute_control_limits(stays: DataFrame, z_threshold: float = 3) -> DataFrame:
    """Classify each hospital department's rate against control limits around that department's network-wide rate.

    Risk tiers ignore sample size, treating a ward with two stays like one with thousands. These
    limits narrow as the stay count grows, as in a funnel plot. Each window partition holds only one
    row per hospital.
    """
    department_window = Window.partitionBy("department")
    stay_count = col("stays")
    network_rate = col("share")
    z_score = col("z_score")
    control_status = (
        when(
            stay_count * least(network_rate, 1 - network_rate) < _MIN_EXPECTED_COUNT,
            "too_few",
        )
        .when(z_score > z_threshold, "above")
        .when(z_score < -z_threshold, "below")
        .otherwise("within")
    )
    return (
        aggregate_stay_totals(stays, *HOSPITAL_DEPARTMENT)
        .withColumn(
            "share",
            F.sum("flagged").over(department_window)
            / F.sum(stay_count).over(department_window),
        )
        .withColumn(
            "z_score",
            try_divide(
                col("flagged") - stay_count * network_rate,
                sqrt(stay_count * network_rate * (1 - network_rate)),
            ),
        )
        .select(
            *HOSPITAL_DEPARTMENT,
            stay_count,
            unrounded_pct(col("flagged"), stay_count).alias("readmission_rate_pct"),
            (network_rate * 100).alias("network_rate_pct"),
            z_score,
            control_status.alias("standing"),
        )
    )


def compare_doctors_to_peers(stays: DataFrame) -> DataFrame:
    """Compute each doctor's readmission rate and rank, with the pooled rate of the department's other doctors.

    Within a department, doctors with the same counts share a rank and peer rate. These are computed
    once per distinct (stays, flagged) pair and joined back, so no window partition has to hold
    every doctor in a large department.
    """
    doctor_totals = aggregate_stay_totals(
        stays.filter(col("attending_doctor").isNotNull()),
        *HOSPITAL_DEPARTMENT,
        "attending_doctor",
    )
    join_keys = [*HOSPITAL_DEPARTMENT, "stays", "flagged"]
    rank_window = Window.partitionBy(*HOSPITAL_DEPARTMENT).orderBy(
        desc("readmission_rate_pct")
    )
    department_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    higher_rate_count = F.sum("doctors").over(rank_window) - F.sum("doctors").over(
        rank_window.rangeBetween(0, 0)
    )

    def sum_over_peers(count_col: str) -> Column:
        return F.sum(col(count_col) * col("doctors")).over(department_window) - col(
            count_col
        )

    peer_stats = (
        doctor_totals.groupBy(*join_keys)
        .agg(F.count("*").alias("doctors"))
        .withColumn("readmission_rate_pct", unrounded_pct(col("flagged"), col("stays")))
        .withColumns(
            {
                "peer_rate_pct": unrounded_pct(
                    sum_over_peers("flagged"), sum_over_peers("stays")
                ),
                "rate_rank": (higher_rate_count + 1).cast("int"),
            }
        )
    )
    return join_null_safe(doctor_totals, peer_stats, join_keys).select(
        *HOSPITAL_DEPARTMENT,
        "attending_doctor",
        "stays",
        "readmission_rate_pct",
        "peer_rate_pct",
        "rate_rank",
    )
