"""Multi-level rollups. Distinct patient counts are not additive, so they are computed separately per level."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    struct,
    when,
)

from wardlake.functions.dates import month_start
from wardlake.functions.metrics import rate_pct
from wardlake.indicators.tallies import (
    mean_length_of_stay,
    aggregate_stay_totals,
    stay_total_aggregates,
)

RollupLevels = Mapping[str, Sequence[str]]

NETWORK_DIMENSIONS = ("region", "hospital_id", "department")
NETWORK_LEVELS: RollupLevels = {
    "all": (),
    "department": ("department",),
    "region": ("region",),
    "hospital": ("region", "hospital_id"),
    "hospital_department": NETWORK_DIMENSIONS,
}

SKETCH_DIMENSIONS = ("hospital_id", "month_start")
SKETCH_LEVELS: RollupLevels = {
    "all": (),
    "month": ("month_start",),
    "hospital": ("hospital_id",),
    "hospital_month": SKETCH_DIMENSIONS,
}

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
SKETCH_PRECISION = 14


def _roll_up(
    df: DataFrame,
    dimensions: Sequence[str],
    levels: RollupLevels,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate at every level in one pass. ``rollup_level`` distinguishes totals from groups with null keys."""

    def compute_grouping_id(group_cols: Sequence[str]) -> int:
        return sum(
            2**bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in group_cols
        )

    level_names = (
        when(grouping_id() == compute_grouping_id(group_cols), level)
        for level, group_cols in levels.items()
    )
    grouped = df.groupingSets(
        [list(group_cols) for group_cols in levels.values()], *dimensions
    )
    return grouped.agg(coalesce(*level_names).alias("rollup_level"), *aggregates)


def _is_representative_stay(group_cols: Sequence[str]) -> Column:
    """Return a flag that is true for exactly one stay per patient in each ``group_cols`` group."""
    order_by = [
        *group_cols,
        *(name for name in NETWORK_DIMENSIONS if name not in group_cols),
    ]
    group_key = struct("patient_id", *group_cols)
    return ~group_key.eqNullSafe(
        lag(group_key).over(Window.partitionBy("patient_id").orderBy(*order_by))
    )


def compute_network_rollup(stays: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute stays, exact distinct patients, flagged readmission rate and mean length of stay at each network level.

    A single shuffle on ``patient_id`` flags one representative stay per patient and group at each
    level. The flag counts are additive, so all levels roll up from one row per hospital department.
    """
    patient_flags = {
        f"patients_{level}": _is_representative_stay(group_cols)
        for level, group_cols in NETWORK_LEVELS.items()
    }
    enriched_stays = stays.join(
        hospitals.select("hospital_id", "region"), "hospital_id", "left"
    ).withColumns(patient_flags)
    department_totals = aggregate_stay_totals(
        enriched_stays,
        *NETWORK_DIMENSIONS,
        also=tuple(count_if(flag).alias(flag) for flag in patient_flags),
    )
    aggregates = [
        *stay_total_aggregates(department_totals),
        *(F.sum(flag).alias(flag) for flag in patient_flags),
    ]
    level_patient_counts = (
        when(col("rollup_level") == level, col(f"patients_{level}"))
        for level in NETWORK_LEVELS
    )
    return _roll_up(
        department_totals, NETWORK_DIMENSIONS, NETWORK_LEVELS, aggregates
    ).select(
        "rollup_level",
        *NETWORK_DIMENSIONS,
        "stays",
        coalesce(*level_patient_counts).alias("patients"),
        rate_pct(col("flagged"), col("stays")).alias("readmission_rate_pct"),
        mean_length_of_stay().alias("avg_length_of_stay"),
    )


def patient_sketches(stays: DataFrame) -> DataFrame:
    """Compute the stay count and a HyperLogLog sketch of patient IDs per hospital and month."""
    return stays.groupBy(
        "hospital_id", month_start("admission_date").alias("month_start")
    ).agg(
        count("*").alias("stays"),
        hll_sketch_agg("patient_id", SKETCH_PRECISION).alias("sketch"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients at every level using only the output of ``patient_sketches``."""
    aggregates = [
        F.sum("stays").alias("stays"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
    ]
    rollup = _roll_up(sketches, SKETCH_DIMENSIONS, SKETCH_LEVELS, aggregates)
    return rollup.select("rollup_level", *SKETCH_DIMENSIONS, "stays", "patients")
