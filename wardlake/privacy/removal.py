"""Apply patient erasure requests to the bronze, silver and gold layers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, split, zeroifnull

from wardlake.audit.retention import get_archive_table
from wardlake.audit.rollback import get_withdrawn_table
from wardlake.functions.dates import run_timestamp
from wardlake.functions.text import null_if_empty, upper_trim
from wardlake.operators.joins import apply_bloom_filter
from wardlake.plans.audited import rejected_records_table
from wardlake.plans.bronze import quarantine_table
from wardlake.plans.gold import INDICATORS, refresh_gold
from wardlake.plans.star import dimension_table, fact_table
from wardlake.privacy.leaks import get_silver_policy
from wardlake.sources.feed import ORIGIN_COLUMNS
from wardlake.storage.changes import delete_rows
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table


def erase_patients(
    requests: DataFrame,
    lake: Lake,
    removal_log: Table,
    run_time: datetime | None = None,
) -> None:
    """Delete every record of the requested patients, ignoring case and padding in their ids.

    This covers bronze, withdrawn, archived and rejected records, quarantined lines, silver, the star
    schema, and gold rows that aggregate the patients or quote their notes. Rows in each layer are
    identified from the layer upstream, and only bronze has the raw variants of an id. Layers are
    therefore updated from gold back to bronze, so an interrupted run is safe to retry.

    The log records matched row counts per ``request_id``, without patient ids. If several requests
    name one patient, the rows are attributed to the lowest ``request_id`` to avoid double counting.
    """
    bronze = lake.bronze
    silver = lake.silver
    policy = get_silver_policy(lake)
    for table in (bronze, silver):
        table.recover()
    normalized_id = null_if_empty(upper_trim("patient_id")).alias("patient")
    with Scratch(bronze.spark) as scratch:
        to_erase = scratch.save(
            requests.groupBy(normalized_id).agg(F.min("request_id").alias("request_id"))
        )
        requested_ids = requests.select(
            explode(array("patient_id", normalized_id)).alias("patient_id")
        )
        all_ids = (
            bronze.read()
            .select("patient_id", lit(1).alias("rows"))
            .union(requested_ids.withColumn("rows", lit(0)))
        )
        id_variants = scratch.save(
            apply_bloom_filter(
                all_ids.select("*", normalized_id), to_erase.select("patient")
            )
            .join(to_erase, "patient")
            .groupBy("request_id", "patient_id")
            .agg(F.sum("rows").alias("bronze_rows"))
        )
        pseudonyms = id_variants.select(
            "request_id", policy["patient_id"](col("patient_id")).alias("patient_id")
        )
        stays = apply_bloom_filter(silver.read(), pseudonyms.select("patient_id"))
        silver_matches = stays.join(pseudonyms, "patient_id").select(
            "request_id", lit(1).alias("silver_rows")
        )

        removal_log.append(
            requests.select("request_id")
            .unionByName(id_variants.drop("patient_id"), allowMissingColumns=True)
            .unionByName(silver_matches, allowMissingColumns=True)
            .groupBy("request_id")
            .agg(
                *(
                    zeroifnull(F.sum(name)).alias(name)
                    for name in ("bronze_rows", "silver_rows")
                )
            )
            .withColumn("run_time", run_timestamp(run_time))
        )
        _erase_from_gold(lake, pseudonyms.select("patient_id"), run_time, scratch)
        delete_rows(silver, pseudonyms.select("patient_id"))
        delete_rows(bronze, id_variants.select("patient_id"))

        for table in _recover_existing_tables(
            get_withdrawn_table(bronze),
            get_archive_table(bronze),
            rejected_records_table(lake),
        ):
            matches = (
                table.read()
                .select("patient_id", normalized_id)
                .distinct()
                .join(to_erase, "patient", "semi")
            )
            delete_rows(table, scratch.save(matches.select("patient_id")))
        for table in _recover_existing_tables(quarantine_table(bronze)):
            # In a malformed line, the id may appear in any field.
            fields = table.read().select(
                *ORIGIN_COLUMNS, explode(split("raw_line", '[,"]')).alias("patient_id")
            )
            matches = fields.select(*ORIGIN_COLUMNS, normalized_id).join(
                to_erase, "patient", "semi"
            )
            delete_rows(table, scratch.save(matches.select(*ORIGIN_COLUMNS)))


def _erase_from_gold(
    lake: Lake, pseudonyms: DataFrame, run_time: datetime | None, scratch: Scratch
) -> None:
    if published := [
        indicator for indicator in INDICATORS if indicator.table_in(lake).exists()
    ]:
        retained_stays, erased_stays = (
            lake.silver.read().join(pseudonyms, "patient_id", how)
            for how in ("anti", "semi")
        )
        refresh_gold(lake, retained_stays, erased_stays, run_time, published)
    for patient_dim in _recover_existing_tables(dimension_table(lake, "patient")):
        keys = scratch.save(
            patient_dim.read()
            .join(pseudonyms, "patient_id", "semi")
            .select("patient_key")
        )
        for table in _recover_existing_tables(fact_table(lake), patient_dim):
            delete_rows(table, keys)


def _recover_existing_tables(*tables: Table) -> list[Table]:
    """Complete any interrupted writes and return the tables that exist."""
    for table in tables:
        table.recover()
    return [table for table in tables if table.exists()]
