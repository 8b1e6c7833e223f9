"""Build the silver table from bronze, and merge incremental batches into it."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, when

from wardlake.functions.masking import MaskingPolicy, pack_pseudonyms, unpack_pseudonyms
from wardlake.operators.guards import require_columns
from wardlake.operators.joins import apply_bloom_filter, bloom_anti_join
from wardlake.operators.stays import (
    SILVER_POLICY,
    build_silver_stays,
    deduplicate_stays,
    recency,
)
from wardlake.schema import HOSPITAL_DEPARTMENT, SOURCE_COLUMNS, STAY_KEY
from wardlake.storage.changes import replace_rows
from wardlake.storage.lake import BY_DEPARTMENT
from wardlake.storage.partitioning import Partitioning
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import FILE, Table, per_task, read_table

log = logging.getLogger(__name__)

INSERTED, UPDATED = "inserted", "updated"

_GOLD_INPUT_COLUMNS = (
    *HOSPITAL_DEPARTMENT,
    "diagnosis_code",
    "diagnosis_desc",
    "readmission_flag",
)


@dataclass(frozen=True)
class SilverReport:
    bronze_rows: int
    silver_rows: int


def build_silver(
    spark: SparkSession,
    bronze_table: str,
    silver_path: str,
    silver_table: str,
    run_time: datetime | None = None,
    policy: MaskingPolicy = SILVER_POLICY,
    partitioning: Partitioning = BY_DEPARTMENT,
) -> SilverReport:
    """Overwrite silver, including its schema, with the stays from a registered bronze table."""
    bronze = read_table(spark, bronze_table)
    require_columns(
        bronze, (*SOURCE_COLUMNS, "ingestion_timestamp", "data_source"), bronze_table
    )
    silver = Table(spark, silver_table, silver_path, partitioning)
    rows_written = silver.overwrite(
        build_silver_stays(bronze, policy, run_time), per_task
    )
    report = SilverReport(bronze.count(), rows_written)
    log.info("%s: %s, masked columns: %s", silver_table, report, ", ".join(policy))
    return report


@dataclass(frozen=True)
class StayChanges:
    """The inserts and updates that a batch applies to a table of stays.

    ``rows`` holds the stays to upsert with their ``action``. For updates, the ``replaced`` struct holds
    the previous version's hospital, department, diagnosis, readmission flag and data file.
    """

    rows: DataFrame
    inserted: int
    updated: int

    def __bool__(self) -> bool:
        return self.inserted + self.updated > 0

    @property
    def stays(self) -> DataFrame:
        return self.rows.drop("action", "replaced")

    @property
    def replaced(self) -> DataFrame:
        return self.rows.filter(col("action") == UPDATED).select(
            *STAY_KEY, "replaced.*"
        )

    def applied_to(self, existing: DataFrame) -> DataFrame:
        """Return the post-merge state of ``existing``, so that downstream tables can be updated first."""
        unchanged = bloom_anti_join(existing, self.replaced.select(*STAY_KEY))
        return unchanged.unionByName(self.stays, allowMissingColumns=True)


def find_changes(
    table: Table, incoming: DataFrame, scratch: Scratch, is_saved: bool = False
) -> StayChanges:
    """Compare each stay's latest masked record with the existing one, ignoring stale and replayed records.

    Incoming records are shuffled once, and a Bloom filter limits the table's shuffle to likely matches. This reads
    ``incoming`` again, so it is materialised first, unless ``is_saved`` indicates it is read directly from files.
    """
    table.recover()
    if table.exists():
        incoming = incoming if is_saved else scratch.save(incoming)
        keys = incoming.select(*STAY_KEY)
        existing = apply_bloom_filter(table.read_near(keys, located=True), keys)
    else:
        existing = incoming.limit(0).withColumn(FILE, lit(None).cast("string"))

    # Align the schemas, since either side may have tie-breaker columns that the other lacks.
    latest_incoming, latest_existing = (
        deduplicate_stays(
            pack_pseudonyms(df.unionByName(other_df.limit(0), allowMissingColumns=True))
        )
        for df, other_df in ((incoming, existing), (existing, incoming))
    )
    rank = struct(*recency(latest_incoming))
    replaced = col("replaced")
    previous_values = struct(
        *(name for name in _GOLD_INPUT_COLUMNS if name in incoming.columns), FILE
    )
    existing_versions = latest_existing.select(
        *STAY_KEY, rank.alias("stored_rank"), previous_values.alias("replaced")
    )
    upserts = scratch.save(
        unpack_pseudonyms(
            latest_incoming.join(existing_versions, list(STAY_KEY), "left")
        )
        .filter(replaced.isNull() | (rank > col("stored_rank")))
        .select(
            *incoming.columns,
            replaced,
            when(replaced.isNull(), INSERTED).otherwise(UPDATED).alias("action")
        )
    )
    action_counts = upserts.agg(
        *(count_if(col("action") == action) for action in (INSERTED, UPDATED))
    )
    return StayChanges(upserts, *action_counts.first())


def apply_changes(table: Table, changes: StayChanges) -> None:
    """Upsert the changed stays. A stay whose department changed is removed from its old partition."""
    if changes or not table.exists():
        replace_rows(
            table,
            changes.replaced.select(*STAY_KEY),
            changes.stays,
            changes.replaced,
            per_task,
        )
    log.info(
        "%s: %d stays inserted, %d updated",
        table.name,
        changes.inserted,
        changes.updated,
    )


def merge_batch(
    silver: Table,
    batch: DataFrame,
    scratch: Scratch,
    run_time: datetime | None = None,
    policy: MaskingPolicy = SILVER_POLICY,
) -> StayChanges:
    """Merge a bronze batch into silver without reading earlier batches. The result matches a full rebuild.

    The batch is masked before anything is written. The returned changes are readable for the lifetime of ``scratch``.
    """
    changes = find_changes(silver, build_silver_stays(batch, policy, run_time), scratch)
    apply_changes(silver, changes)
    return changes
