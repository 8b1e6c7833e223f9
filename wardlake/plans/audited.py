"""Audited daily workflow for a large lake: load both feeds, apply quality rules and merge incrementally.

A run processes files that have been loaded but not yet merged, including those from earlier runs.
Each step is idempotent and is recorded in ``audit.daily_steps`` on completion. A failure stops the
remaining steps; rerunning with the same run time resumes at the first incomplete step.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, stack, when

from wardlake.errors import EmptySourceError
from wardlake.functions.dates import timestamp_literal
from wardlake.operators.literals import create_single_row_df
from wardlake.plans.bronze import (
    FILE_KEY,
    BronzeLoader,
    read_loaded_file_log,
    read_rows_for_files,
)
from wardlake.plans.gold import merge_and_refresh
from wardlake.quality.rules import encounter_rules, build_rule_report, with_failed_rules
from wardlake.sources.csv_feed import CsvFeed
from wardlake.sources.feed import Feed
from wardlake.sources.hl7_feed import Hl7Feed
from wardlake.sources.landing import LandingFolder
from wardlake.storage.changes import upsert
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table, as_computed

log = logging.getLogger(__name__)

# Maps each step name to its (input, output) row counts.
StepCounts = dict[str, tuple[int, int]]

_FILE_NAME_COLUMNS = ["file_format", "file_name"]


def step_log_table(lake: Lake) -> Table:
    return lake.table("audit", "daily_steps")


def rejected_records_table(lake: Lake) -> Table:
    """Return the table of bronze rows that failed a quality rule. It is unmasked, so it is stored alongside bronze."""
    return lake.bronze.companion("rejected")


def run_audited(
    spark: SparkSession,
    csv_folder: str,
    hl7_folder: str,
    storage_root: str,
    run_time: datetime,
    prefix: str = "",
    **settings,
) -> StepCounts:
    """Run the incomplete steps and return their row counts.

    Empty input is an error only if the lake has no rows at all. Extra ``settings`` are passed to ``Lake``.
    """
    lake = Lake(spark, storage_root, prefix, **settings)
    completed_steps = _get_completed_steps(lake, run_time)
    step_counts = {}
    with Scratch(spark) as scratch:
        run = _AuditedRun(lake, run_time, scratch)
        steps = {
            "load_csv": partial(run.load, csv_folder, CsvFeed(match_by_name=True)),
            "load_hl7": partial(run.load, hl7_folder, Hl7Feed()),
            "check_rules": run.check_rules,
            "merge_silver": run.merge,
        }
        for name, step in steps.items():
            if name not in completed_steps:
                step_counts |= _log_step_counts(lake, run_time, step())
    return step_counts


@dataclass
class _AuditedRun:
    lake: Lake
    run_time: datetime
    scratch: Scratch

    def load(self, folder: str, feed: Feed) -> StepCounts:
        loader = BronzeLoader(
            LandingFolder(self.lake.spark, folder),
            feed,
            self.lake.bronze,
            run_time=self.run_time,
        )
        report = loader.run()
        return {
            f"load_{feed.file_format}": (
                report.rows_loaded + report.rows_refused,
                report.rows_loaded,
            )
        }

    def check_rules(self) -> StepCounts:
        rejected_table = rejected_records_table(self.lake)
        join_keys = [*FILE_KEY, "source_position"]
        records_df, (total_count, passed_count) = self._records
        failed_df = records_df.filter(col("failed_rules") != "")
        rejected_table.recover()
        rejected_table.append(
            failed_df.join(rejected_table.read(), join_keys, "anti")
            if rejected_table.exists()
            else failed_df
        )
        report_df = build_rule_report(records_df, encounter_rules()).withColumn(
            "run_time", timestamp_literal(self.run_time)
        )
        upsert(
            self.lake.table("quality", "rule_log"),
            self.scratch.save(report_df),
            ["run_time"],
        )
        return {"check_rules": (total_count, passed_count)}

    def merge(self) -> StepCounts:
        records_df, (_, passed_count) = self._records
        report = merge_and_refresh(
            self.lake, records_df.filter(col("failed_rules") == ""), self.run_time
        )
        self._merged_files.append(self._files.select(_FILE_NAME_COLUMNS), as_computed)
        changed_count = report.stays_changed
        return {
            "merge_silver": (passed_count, changed_count),
            "refresh_gold": (changed_count, report.gold_rows),
        }

    @property
    def _merged_files(self) -> Table:
        return self.lake.table("ops", "merged_files")

    @cached_property
    def _files(self) -> DataFrame:
        """Files pending merge. Files from later runs are excluded, as this run's quality checks may be complete."""
        if not self.lake.bronze.exists():
            raise EmptySourceError(
                f"no rows have ever been loaded into {self.lake.bronze.name}"
            )
        files_df = read_loaded_file_log(self.lake.bronze).filter(
            col("run_time") <= timestamp_literal(self.run_time)
        )
        if self._merged_files.exists():
            files_df = files_df.join(
                self._merged_files.read(), _FILE_NAME_COLUMNS, "anti"
            )
        return self.scratch.save(files_df)

    @cached_property
    def _records(self) -> tuple[DataFrame, tuple[int, int]]:
        """Records from the pending files with their ``failed_rules``, plus the total and passing row counts."""
        files_df = self._files
        checked_df = with_failed_rules(
            read_rows_for_files(self.lake.bronze, files_df), encounter_rules()
        )
        return self.scratch.save_with_totals(
            checked_df, count("*"), count(when(col("failed_rules") == "", 1))
        )


def _get_completed_steps(lake: Lake, run_time: datetime) -> set[str]:
    if not step_log_table(lake).exists():
        return set()
    return {
        row.step
        for row in step_log_table(lake)
        .read()
        .filter(col("run_time") == timestamp_literal(run_time))
        .collect()
    }


def _log_step_counts(
    lake: Lake, run_time: datetime, step_counts: StepCounts
) -> StepCounts:
    log.info("run %s finished %s", run_time, step_counts)
    stack_args = (
        arg
        for step, counts in step_counts.items()
        for arg in (lit(step), *(lit(n).cast("bigint") for n in counts))
    )
    stacked_steps = stack(lit(len(step_counts)), *stack_args).alias(
        "step", "rows_in", "rows_out"
    )
    step_log_table(lake).append(
        create_single_row_df(lake.spark, run_time=timestamp_literal(run_time)).select(
            "*", stacked_steps
        ),
        as_computed,
    )
    return step_counts
