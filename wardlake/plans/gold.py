"""Publish the three gold indicator tables for dashboards, by full rebuild or incremental refresh."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlake.functions.dates import run_timestamp
from wardlake.indicators.admissions import monthly_admission_trends
from wardlake.indicators.outcomes import DIAGNOSIS_GROUP, treatment_outcomes
from wardlake.indicators.readmissions import readmission_rates
from wardlake.indicators.tallies import preaggregate_by_month
from wardlake.operators.joins import join_null_safe
from wardlake.operators.literals import create_single_row_df
from wardlake.operators.stays import build_silver_stays
from wardlake.plans.silver import apply_changes, find_changes
from wardlake.privacy.leaks import get_silver_policy
from wardlake.schema import HOSPITAL_DEPARTMENT
from wardlake.storage.changes import replace_rows, synchronize
from wardlake.storage.lake import BY_DEPARTMENT, BY_HOSPITAL, UNPARTITIONED, Lake
from wardlake.storage.layout import sorted_on
from wardlake.storage.partitioning import Partitioning
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table, read_table

log = logging.getLogger(__name__)

TREND_KEY = (*HOSPITAL_DEPARTMENT, "admission_year", "admission_month")


@dataclass(frozen=True)
class Indicator:
    """Definition of a gold table: its aggregation over stays and its storage layout for dashboard filters.

    Tables are partitioned by one filter column and sorted by the others, so that Parquet statistics
    enable data skipping. Each row depends only on the stays with the same ``scope`` column values.
    """

    name: str
    compute: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    scope: tuple[str, ...]
    partitioning: Partitioning
    sorted_by: tuple[str, ...]
    stays_column: str
    readmissions_column: str | None = None

    def table(self, spark: SparkSession, gold_folder: str, database: str) -> Table:
        path = f"{gold_folder.rstrip('/')}/{self.name}"
        return Table(spark, f"{database}.{self.name}", path, self.partitioning)

    def table_in(self, lake: Lake) -> Table:
        return self.table(lake.spark, lake.folder("gold"), lake.database("gold"))


ADMISSION_TRENDS = Indicator(
    name="admission_trends",
    compute=monthly_admission_trends,
    key=TREND_KEY,
    scope=HOSPITAL_DEPARTMENT,
    partitioning=BY_HOSPITAL,
    sorted_by=("department",),
    stays_column="total_admissions",
)
READMISSION_RATES = Indicator(
    name="readmission_rates",
    compute=readmission_rates,
    key=HOSPITAL_DEPARTMENT,
    scope=HOSPITAL_DEPARTMENT,
    partitioning=UNPARTITIONED,
    sorted_by=HOSPITAL_DEPARTMENT,
    stays_column="total_patients",
    readmissions_column="readmitted_patients",
)
TREATMENT_OUTCOMES = Indicator(
    name="treatment_outcomes",
    compute=treatment_outcomes,
    key=DIAGNOSIS_GROUP,
    scope=DIAGNOSIS_GROUP,
    partitioning=BY_DEPARTMENT,
    sorted_by=("diagnosis_code", "diagnosis_desc"),
    stays_column="total_cases",
    readmissions_column="readmissions",
)
INDICATORS = (ADMISSION_TRENDS, READMISSION_RATES, TREATMENT_OUTCOMES)


def gold_timestamp_columns(run_time: datetime | None = None) -> dict[str, Column]:
    return {"gold_timestamp": run_timestamp(run_time)}


def publish_gold(
    spark: SparkSession,
    silver_table: str,
    gold_folder: str,
    run_time: datetime | None = None,
    database: str = "gold",
    indicators: Sequence[Indicator] = INDICATORS,
) -> dict[str, int]:
    """Overwrite and register the indicator tables. Returns the row count of each table.

    When publishing several tables, silver is scanned once into materialised monthly aggregates. All tables
    are derived from these, so they stay consistent even if silver changes while the job runs.
    """
    stays = read_table(spark, silver_table)
    audit_columns = gold_timestamp_columns(run_time)
    row_counts = {}
    with Scratch(spark) as scratch:
        if len(indicators) > 1:
            stays = scratch.save(preaggregate_by_month(stays))
        for indicator in indicators:
            table = indicator.table(spark, gold_folder, database)
            rows = indicator.compute(stays).withColumns(audit_columns)
            row_counts[indicator.name] = table.overwrite(
                rows, sorted_on(*indicator.sorted_by)
            )
            log.info("%s: %d rows", table.name, row_counts[indicator.name])
    return row_counts


def refresh_gold(
    lake: Lake,
    stays: DataFrame,
    changed_stays: DataFrame,
    run_time: datetime | None = None,
    indicators: Sequence[Indicator] = INDICATORS,
) -> int:
    """Recompute the gold rows affected by ``changed_stays`` from ``stays``. Returns the recomputed row count.

    Unchanged rows keep their timestamp, and rows with no remaining stays are deleted. A table that
    does not exist yet is built in full. All tables are derived from one scan of the affected departments.
    """
    audit_columns = gold_timestamp_columns(run_time)
    rows_recomputed = 0
    published = [
        indicator for indicator in indicators if indicator.table_in(lake).exists()
    ]
    with Scratch(lake.spark) as scratch:
        groups = scratch.save(
            changed_stays.select(
                *HOSPITAL_DEPARTMENT, "diagnosis_code", "diagnosis_desc"
            ).distinct()
        )
        if len(published) == len(indicators):
            stays = stays.join(
                groups.select("department").distinct(), "department", "semi"
            )
        monthly_agg = scratch.save(preaggregate_by_month(stays))
        for indicator in indicators:
            table = indicator.table_in(lake)
            if indicator in published:
                scope = groups.select(*indicator.scope).distinct()
                refreshed = indicator.compute(
                    join_null_safe(monthly_agg, scope, indicator.scope, "semi")
                )
                refreshed, (count,) = scratch.save_with_totals(refreshed, F.count("*"))
                synchronize(
                    table,
                    scope,
                    refreshed,
                    indicator.key,
                    audit_columns,
                    sorted_on(*indicator.sorted_by),
                )
            else:
                count = table.overwrite(
                    indicator.compute(monthly_agg).withColumns(audit_columns),
                    sorted_on(*indicator.sorted_by),
                )
            rows_recomputed += count
    return rows_recomputed


@dataclass(frozen=True)
class MergeReport:
    stays_changed: int
    gold_rows: int


def merge_and_refresh(
    lake: Lake,
    batch: DataFrame,
    run_time: datetime | None = None,
    indicators: Sequence[Indicator] = INDICATORS,
) -> MergeReport:
    """Merge a bronze batch into silver and refresh gold. The result matches a full rebuild of both.

    A corrected stay affects both its old and new groups. Gold is written first, so that if the
    job fails between the two writes, a rerun detects the same pending changes in silver.
    """
    silver = lake.silver
    with Scratch(lake.spark) as scratch:
        changes = find_changes(
            silver,
            build_silver_stays(batch, get_silver_policy(lake), run_time),
            scratch,
        )
        if (
            not changes
            and silver.exists()
            and all(indicator.table_in(lake).exists() for indicator in indicators)
        ):
            return MergeReport(0, 0)
        stays = changes.applied_to(silver.read()) if silver.exists() else changes.stays
        changed_stays = changes.stays.unionByName(
            changes.replaced, allowMissingColumns=True
        )
        gold_rows = refresh_gold(lake, stays, changed_stays, run_time, indicators)
        apply_changes(silver, changes)
    return MergeReport(changes.inserted + changes.updated, gold_rows)


def backfill_hospital(
    stays: DataFrame,
    trends: Table,
    hospital_id: str | None,
    run_time: datetime | None = None,
) -> None:
    """Recompute one hospital's admission trends without rewriting other partitions."""
    hospital = lit(hospital_id).cast("string")
    rows = monthly_admission_trends(
        stays.filter(col("hospital_id").eqNullSafe(hospital))
    )
    with Scratch(trends.spark) as scratch:
        scope = create_single_row_df(trends.spark, hospital_id=hospital)
        replace_rows(
            trends,
            scope,
            scratch.save(rows.withColumns(gold_timestamp_columns(run_time))),
        )
