"""Privacy jobs that run on a directory of datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    regexp_count,
    zeroifnull,
)

from wardlake.identity.merges import write_survivors
from wardlake.operators.joins import join_null_safe
from wardlake.operators.stays import build_silver_stays
from wardlake.privacy import anonymity, free_text, leaks, release, removal, rotation
from wardlake.schema import SOURCE_COLUMNS, STAY_COLUMNS
from wardlake.sources.datasets import (
    read_bronze,
    read_dataset,
    read_stays,
    read_unmasked_stays,
)
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import per_task


def mask_by_policy(
    spark: SparkSession, data_dir: str, salt: str = "study-a:"
) -> DataFrame:
    """Mask bronze for release to a study, with salted pseudonyms. Pass a secret salt in production."""
    release_table = Lake.temporary(spark).table("release", "encounters")
    records = read_bronze(spark, data_dir).select("record_id", *SOURCE_COLUMNS)
    release.publish_release(records, release_table, release.RELEASE_POLICY, salt)
    return release_table.read()


def date_shifted_release(
    spark: SparkSession, data_dir: str, salt: str = "study-a:"
) -> DataFrame:
    """Mask bronze for release, shifting each patient's dates by a secret number of weeks.

    Record ids are omitted because they are assigned in load order and would leak the original dates.
    """
    release_table = Lake.temporary(spark).table("release", "shifted_encounters")
    records = read_bronze(spark, data_dir).select(*SOURCE_COLUMNS)
    release.publish_release(records, release_table, release.DATE_SHIFTING_POLICY, salt)
    return release_table.read()


def reidentification_risk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Count the masked stays that could be re-identified by hospital, department, gender and month."""
    return anonymity.disclosure_risk(read_unmasked_stays(spark, data_dir), k)


def k_anonymous_release(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Generalize each stay only as far as needed to satisfy k-anonymity."""
    hospitals = read_dataset(spark, data_dir, "hospitals")
    return anonymity.k_anonymize(
        read_stays(spark, data_dir), hospitals, Scratch(spark), k
    )


def pii_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the stays whose silver row still leaks patient PII, and count them per hospital."""
    leaks_table = Lake.temporary(spark).table("privacy", "exposed_stays")
    return leaks.scan_for_leaks(read_unmasked_stays(spark, data_dir), leaks_table)


def redact_diagnosis_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact the patient's own name, phone and email from each stay's diagnosis notes."""
    return leaks.redact_patient_pii(read_unmasked_stays(spark, data_dir))


def deidentify_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask names, contact details, ids and dates in each bronze row's notes, and count redactions by type."""

    def count_tags(*tags: str) -> Column:
        return zeroifnull(
            regexp_count("diagnosis_desc", lit("|".join(rf"\Q{tag}\E" for tag in tags)))
        )

    return free_text.deidentify(read_bronze(spark, data_dir), Scratch(spark)).select(
        "record_id",
        "diagnosis_desc",
        "masked",
        count_tags(free_text.NAME).alias("names"),
        count_tags(
            free_text.PHONE, free_text.EMAIL, free_text.LINK, free_text.ADDRESS
        ).alias("contacts"),
        count_tags(free_text.NUMBER).alias("identifiers"),
        count_tags(free_text.DATE).alias("dates"),
    )


def remove_patients(
    spark: SparkSession, data_dir: str, month_folders: bool = False
) -> DataFrame:
    """Apply patient erasure requests to the bronze and silver tables and return before and after row counts."""
    lake = Lake.temporary(spark, month_folders)
    lake.bronze.append(read_bronze(spark, data_dir), per_task)
    lake.silver.overwrite(build_silver_stays(lake.bronze.read()), per_task)

    def count_rows(count_column: str) -> DataFrame:
        bronze, silver = (
            table.read().select("hospital_id") for table in (lake.bronze, lake.silver)
        )
        combined = bronze.withColumn("layer", lit("bronze")).union(
            silver.withColumn("layer", lit("silver"))
        )
        return combined.groupBy("layer", "hospital_id").agg(
            count("*").alias(count_column)
        )

    counts_before = Scratch(spark).save(count_rows("rows_before"))
    requests = read_dataset(spark, data_dir, "removal_requests")
    removal.erase_patients(requests, lake, lake.table("privacy", "removal_log"))
    rows_after = zeroifnull("rows_after")
    return join_null_safe(
        counts_before, count_rows("rows_after"), ["layer", "hospital_id"], "left"
    ).select(
        *counts_before.columns,
        (col("rows_before") - rows_after).alias("rows_removed"),
        rows_after.alias("rows_after"),
    )


def rotate_pseudonyms(
    spark: SparkSession, data_dir: str, new_salt: str = "key-2:"
) -> DataFrame:
    """Rotate the pseudonyms in the silver and id cross-reference tables to a new salt and return their union."""
    lake = Lake.temporary(spark)
    merges = read_dataset(spark, data_dir, "patient_merges")
    survivors = lake.table("identity", "survivors")
    lake.silver.overwrite(read_stays(spark, data_dir), per_task)
    write_survivors(merges, survivors)

    merged_ids = merges.select(
        explode(array("prior_patient_id", "surviving_patient_id"))
    )
    raw_ids = read_bronze(spark, data_dir).select("patient_id").union(merged_ids)
    rotation.rotate(
        {lake.silver: ["patient_id"], survivors: ["patient_id", "survivor_id"]},
        raw_ids,
        "",
        new_salt,
    )

    stays = lake.silver.read().select(lit("silver").alias("table_name"), *STAY_COLUMNS)
    cross_reference = survivors.read().withColumn("table_name", lit("cross_reference"))
    combined = stays.unionByName(cross_reference, allowMissingColumns=True)
    return combined.drop("length_of_stay_days", "ingestion_timestamp")
