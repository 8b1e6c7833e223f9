"""Process merge notices, in which registration desks report that two patient ids are the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if

from wardlake.functions.masking import pseudonym
from wardlake.indicators.returns import READMISSION_WINDOW_DAYS, mark_readmissions
from wardlake.operators.graph import resolve_pointer_chains
from wardlake.operators.joins import join_null_safe
from wardlake.operators.ranking import latest_per_key
from wardlake.operators.stays import deduplicate_stays
from wardlake.schema import PLACEHOLDER_ID
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table


def filter_valid_notices(notices: DataFrame) -> DataFrame:
    """Keep notices with two distinct, non-placeholder ids."""
    prior = col("prior_patient_id")
    surviving = col("surviving_patient_id")
    return notices.filter(
        (prior != surviving) & (prior != PLACEHOLDER_ID) & (surviving != PLACEHOLDER_ID)
    )


def write_survivors(notices: DataFrame, survivors: Table) -> None:
    """Overwrite ``survivors`` with a pseudonymized mapping from each retired id to its final surviving id.

    Uses the latest notice per id and resolves merge chains transitively. If the merges form a
    cycle, the smallest id in the cycle survives and the rows are flagged with ``in_cycle``.
    """
    latest_notices = latest_per_key(
        filter_valid_notices(notices), ["prior_patient_id"], ["merged_at", "merge_id"]
    )
    pointers = latest_notices.select(
        pseudonym("prior_patient_id").alias("node"),
        pseudonym("surviving_patient_id").alias("target"),
    )
    with Scratch(survivors.spark) as scratch:
        resolved = resolve_pointer_chains(pointers, scratch).withColumn(
            "hops", col("hops").cast("int")
        )
        survivors.overwrite(
            resolved.withColumnsRenamed({"node": "patient_id", "target": "survivor_id"})
        )


def link_stays(stays: DataFrame, survivors: DataFrame) -> DataFrame:
    """Remap stays to their surviving patient ids and deduplicate the result."""
    linked = stays.join(
        survivors.select("patient_id", "survivor_id"), "patient_id", "left"
    )
    return deduplicate_stays(
        linked.withColumn("patient_id", coalesce("survivor_id", "patient_id")).drop(
            "survivor_id"
        )
    )


def compare_readmissions_after_merge(
    stays: DataFrame, survivors: DataFrame, within_days: int = READMISSION_WINDOW_DAYS
) -> DataFrame:
    """Count stays and readmissions per hospital, before and after merging duplicate registrations."""

    def count_by_hospital(df: DataFrame, prefix: str) -> DataFrame:
        return (
            mark_readmissions(df, within_days)
            .groupBy("hospital_id")
            .agg(
                count("*").alias(f"{prefix}stays"),
                count_if("is_return").alias(f"{prefix}readmissions"),
            )
        )

    linked_counts = count_by_hospital(link_stays(stays, survivors), "linked_")
    return join_null_safe(
        count_by_hospital(stays, ""), linked_counts, ["hospital_id"], "left"
    ).fillna(0)
