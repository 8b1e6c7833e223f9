"""Build silver with a per-step audit log. The log contains row counts only."""

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack

from wardlake.functions.dates import timestamp_literal, utc_now
from wardlake.functions.masking import MaskingPolicy
from wardlake.operators.stays import (
    SILVER_POLICY,
    build_silver_stays,
    is_complete,
    normalized_values,
)
from wardlake.storage.table import Table


def compute_step_counts(bronze: DataFrame, silver_row_count: int) -> DataFrame:
    """Compute input, output and changed row counts for each cleaning step, given the silver row count.

    All steps are counted in one shuffle-free scan of a few columns. Observed metrics on the silver
    write would avoid that scan, but would double-count any stage retried after executor loss.
    """
    change_conditions = (
        ~col(name).eqNullSafe(value) for name, value in normalized_values().items()
    )
    totals = bronze.agg(
        F.count("*").alias("read"),
        count_if(is_complete()).alias("complete"),
        count_if(
            is_complete()
            & reduce(lambda acc, condition: acc | condition, change_conditions)
        ).alias("respelled"),
        count_if(is_complete() & col("discharge_date").isNotNull()).alias("discharged"),
    )
    read_count, complete_count, normalized_count, discharged_count = map(
        col, totals.columns
    )
    zero, written_count = (lit(count).cast("bigint") for count in (0, silver_row_count))
    steps = {
        "read": (read_count, read_count, zero),
        "drop_incomplete": (read_count, complete_count, zero),
        "normalize": (complete_count, complete_count, normalized_count),
        "length_of_stay": (complete_count, complete_count, discharged_count),
        "mask": (complete_count, complete_count, complete_count),
        "deduplicate": (complete_count, written_count, zero),
    }
    stack_exprs = (
        expr
        for step_no, name in enumerate(steps, 1)
        for expr in (lit(step_no), lit(name), *steps[name])
    )
    return totals.select(
        stack(lit(len(steps)), *stack_exprs).alias(
            "step_no", "step_name", "rows_in", "rows_out", "rows_changed"
        )
    )


def build_audited_silver(
    bronze: DataFrame,
    silver: Table,
    audit_log: Table,
    run_id: str | None = None,
    run_time: datetime | None = None,
    policy: MaskingPolicy = SILVER_POLICY,
) -> str:
    """Overwrite silver, append the run's step counts to ``audit_log``, and return the run ID."""
    run_id = run_id or uuid.uuid4().hex
    run_time = run_time or utc_now()
    written_count = silver.overwrite(build_silver_stays(bronze, policy, run_time))
    audit_log.append(
        compute_step_counts(bronze, written_count).withColumns(
            {"run_id": lit(run_id), "run_time": timestamp_literal(run_time)}
        )
    )
    return run_id
