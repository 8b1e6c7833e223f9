"""Named row-level data-quality rules, with failure reporting and quarantining."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from wardlake.functions.dates import run_timestamp
from wardlake.functions.metrics import unrounded_pct
from wardlake.functions.text import (
    NO_FLAGS,
    YES_FLAGS,
    is_missing,
    concat_true_condition_names,
    upper_trim,
)
from wardlake.operators.guards import reconcile_row_counts
from wardlake.storage.table import Table, as_computed, balanced

# Maps each rule name to its failure condition. A condition that evaluates to null counts as a pass.
Rules = Mapping[str, Column]


def encounter_rules() -> dict[str, Column]:
    """Return the standard rules for bronze records."""
    admission_date = col("admission_date")
    return {
        "missing_patient_id": is_missing("patient_id"),
        "missing_department": is_missing("department"),
        "missing_hospital_id": is_missing("hospital_id"),
        "missing_admission_date": admission_date.isNull(),
        "discharge_before_admission": col("discharge_date") < admission_date,
        "born_after_admission": col("date_of_birth") > admission_date,
        "admitted_after_ingestion": admission_date
        > col("ingestion_timestamp").cast("date"),
        "unknown_flag": ~upper_trim("readmission_flag").isin(*YES_FLAGS, *NO_FLAGS),
    }


def with_failed_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``failed_rules``: the failed rule names in alphabetical order, or an empty string if all pass."""
    return df.withColumn(
        "failed_rules",
        concat_true_condition_names({name: rules[name] for name in sorted(rules)}),
    )


def build_rule_report(
    df: DataFrame, rules: Rules, group_by: str = "hospital_id"
) -> DataFrame:
    """Count checked and failed rows per group and rule, evaluating all rules in a single pass."""
    failure_counts = (
        count_if(condition).alias(name) for name, condition in rules.items()
    )
    return (
        df.groupBy(group_by)
        .agg(count("*").alias("rows_checked"), *failure_counts)
        .unpivot([group_by, "rows_checked"], list(rules), "rule_name", "rows_failed")
        .select(group_by, "rule_name", "rows_checked", "rows_failed")
        .withColumn(
            "failed_pct", unrounded_pct(col("rows_failed"), col("rows_checked"))
        )
    )


def log_rule_report(
    df: DataFrame, rules: Rules, quality_log: Table, run_time: datetime | None = None
) -> None:
    """Append this run's ``build_rule_report`` output to a log table to track data quality over time."""
    quality_log.append(
        build_rule_report(df, rules).withColumn("run_time", run_timestamp(run_time))
    )


@dataclass(frozen=True)
class SplitReport:
    accepted: int
    quarantined: int


def split_by_rules(
    df: DataFrame, rules: Rules, accepted_table: Table, quarantine_table: Table
) -> SplitReport:
    """Overwrite ``accepted_table`` with the rows that pass every rule and ``quarantine_table`` with the rest.

    Quarantined rows keep all their columns, plus ``failed_rules``. The job fails if the output row
    counts do not reconcile with the input.
    """
    checked_df = with_failed_rules(df, rules)
    is_valid = col("failed_rules") == ""
    write_layout = balanced if accepted_table.partitioning.folders else as_computed
    report = SplitReport(
        accepted=accepted_table.overwrite(
            checked_df.filter(is_valid).drop("failed_rules"), write_layout
        ),
        quarantined=quarantine_table.overwrite(checked_df.filter(~is_valid)),
    )
    reconcile_row_counts(df.count(), **vars(report))
    return report
