"""The daily workflow: landed CSV files to bronze, bronze to silver, silver to gold.

Each stage reads the previous stage's table, and a failure stops all downstream stages. Completed
stages are recorded with their row counts in ``ops.run_log``. Rerunning with the same
run time resumes at the first incomplete stage, and is a no-op if all stages are complete.
"""

import logging
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from wardlake.functions.dates import timestamp_literal
from wardlake.operators.literals import create_single_row_df
from wardlake.plans.bronze import BronzeLoader
from wardlake.plans.gold import publish_gold
from wardlake.plans.silver import build_silver
from wardlake.privacy.leaks import get_silver_policy
from wardlake.sources.csv_feed import CsvFeed
from wardlake.sources.landing import LandingFolder
from wardlake.storage.lake import Lake
from wardlake.storage.table import Table

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold")


def run_log(lake: Lake) -> Table:
    return lake.table("ops", "run_log")


def run_daily(
    spark: SparkSession,
    landing_folder: str,
    storage_root: str,
    run_time: datetime,
    prefix: str = "",
    stop_after: str = STAGES[-1],
    **settings,
) -> dict[str, int]:
    """Run the incomplete stages through ``stop_after``. Returns the number of rows written per table.

    A day without new files is not an error, unless bronze has never been loaded. Additional
    ``settings`` are passed to ``Lake``.
    """
    lake = Lake(spark, storage_root, prefix, **settings)
    bronze, silver = lake.bronze, lake.silver

    def load_bronze() -> dict[str, int]:
        loader = BronzeLoader(
            LandingFolder(spark, landing_folder), CsvFeed(), bronze, run_time=run_time
        )
        return {"bronze": loader.run(require_rows=not bronze.exists()).rows_loaded}

    def rebuild_silver() -> dict[str, int]:
        bronze.register()
        policy = get_silver_policy(lake)
        report = build_silver(
            spark,
            bronze.name,
            silver.path,
            silver.name,
            run_time,
            policy,
            silver.partitioning,
        )
        return {"silver": report.silver_rows}

    def rebuild_gold() -> dict[str, int]:
        silver.register()
        return publish_gold(
            spark, silver.name, lake.folder("gold"), run_time, lake.database("gold")
        )

    jobs = {"bronze": load_bronze, "silver": rebuild_silver, "gold": rebuild_gold}
    completed_stages = _get_completed_stages(lake, run_time)
    rows_written = {}
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        if stage not in completed_stages:
            row_counts = jobs[stage]()
            _log_stage(lake, run_time, stage, row_counts)
            rows_written.update(row_counts)
    return rows_written


def _get_completed_stages(lake: Lake, run_time: datetime) -> set[str]:
    if not run_log(lake).exists():
        return set()
    entries = (
        run_log(lake).read().filter(col("run_time") == timestamp_literal(run_time))
    )
    return {row.stage for row in entries.select("stage").distinct().collect()}


def _log_stage(
    lake: Lake, run_time: datetime, stage: str, row_counts: dict[str, int]
) -> None:
    log.info("run %s finished %s: %s", run_time, stage, row_counts)
    counts_map = map_from_arrays(
        lit(list(row_counts)), lit(list(row_counts.values())).cast("array<bigint>")
    )
    entry = create_single_row_df(
        lake.spark, run_time=timestamp_literal(run_time), stage=stage
    )
    run_log(lake).append(
        entry.select("*", explode(counts_map).alias("table_name", "rows_written"))
    )
