"""Roll back bad bronze loads and repair silver without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wardlake.functions.dates import timestamp_literal
from wardlake.functions.masking import MaskingPolicy
from wardlake.operators.joins import bloom_semi_join
from wardlake.operators.stays import SILVER_POLICY, build_silver_stays
from wardlake.schema import STAY_KEY
from wardlake.storage.changes import delete_where, replace_rows
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table, per_task


def get_withdrawn_table(bronze: Table) -> Table:
    return bronze.companion("withdrawn")


def roll_back(
    bronze: Table,
    silver: Table,
    start: datetime,
    end: datetime,
    scratch: Scratch,
    policy: MaskingPolicy = SILVER_POLICY,
) -> DataFrame:
    """Roll back the records ingested from ``start`` (inclusive) to ``end`` (exclusive).

    The records move from bronze to ``<bronze>_withdrawn``. Each silver stay sourced from one of them
    reverts to its latest remaining complete record, or is deleted if it has none. Bronze is updated
    last, so an interrupted rollback is safe to retry. Returns the action taken for each affected stay.
    """
    for table in (bronze, silver, get_withdrawn_table(bronze)):
        table.recover()
    ingested_at = col("ingestion_timestamp")
    in_rollback_range = (ingested_at >= timestamp_literal(start)) & (
        ingested_at < timestamp_literal(end)
    )
    _append_withdrawn_records(
        bronze.read().filter(in_rollback_range), get_withdrawn_table(bronze)
    )

    affected_keys = scratch.save(
        silver.read().filter(in_rollback_range).select(*STAY_KEY)
    )
    retained_records = (
        bronze.read()
        .filter(~in_rollback_range)
        .withColumn("_pseudonym", policy["patient_id"](col("patient_id")))
    )
    fallback_records = bloom_semi_join(
        retained_records, affected_keys.withColumnRenamed("patient_id", "_pseudonym")
    ).drop("_pseudonym")
    reverted_stays = scratch.save(build_silver_stays(fallback_records, policy))
    replace_rows(silver, affected_keys, reverted_stays, arrange=per_task)
    delete_where(bronze, in_rollback_range)

    action = when(ingested_at.isNull(), "deleted").otherwise("reverted")
    return affected_keys.join(reverted_stays, list(STAY_KEY), "left").select(
        *STAY_KEY,
        action.alias("action"),
        "hospital_id",
        "department",
        "discharge_date",
        ingested_at
    )


def _append_withdrawn_records(records: DataFrame, withdrawn_table: Table) -> None:
    """Append records not already written by a previous attempt, preserving duplicates."""
    if withdrawn_table.exists():
        existing_records = withdrawn_table.read().unionByName(
            records.limit(0), allowMissingColumns=True
        )
        records = records.exceptAll(existing_records.select(*records.columns))
        if records.isEmpty():
            return
    withdrawn_table.append(records)
