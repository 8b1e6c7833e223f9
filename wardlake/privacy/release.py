"""Mask records for release outside the organisation."""

import hmac
from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from wardlake.functions.masking import (
    Hash,
    MaskDigits,
    Nullify,
    MaskingPolicy,
    Redact,
    ShiftDates,
    mask,
)
from wardlake.storage.table import Table, as_computed

# Stricter than the silver policy: also masks the doctor, free text and digits in any Unicode script.
RELEASE_POLICY: MaskingPolicy = {
    "patient_id": Hash(),
    "first_name": Redact(),
    "last_name": Redact(),
    "date_of_birth": Nullify(),
    "contact_number": MaskDigits(any_script=True),
    "email": Redact(),
    "diagnosis_desc": Redact(),
    "attending_doctor": Hash(),
}

# Adds date shifting for recipients who must not see the original dates.
DATE_SHIFTING_POLICY: MaskingPolicy = {
    **RELEASE_POLICY,
    "admission_date": ShiftDates(),
    "discharge_date": ShiftDates(),
}


def secret(spark: SparkSession, value: str) -> Column:
    """Wrap ``value`` in a scalar subquery. A literal would appear in query plans and the Spark event log."""
    return spark.createDataFrame(pa.table({"value": [value]})).scalar()


def mask_with_salt(
    rows: DataFrame, policy: MaskingPolicy, salt: str, release_name: str = ""
) -> DataFrame:
    """Apply ``policy`` with ``salt`` in every pseudonym and date shift, so that two releases cannot be joined.

    Joining a date-shifted release to another release would leak the original dates. It therefore gets
    its own salt, derived from ``salt`` and its name, even when several releases share one salt.
    """
    if not salt:
        raise ValueError("a release needs a salt")
    if _shifts_dates(policy):
        salt = hmac.new(
            salt.encode(), f"shifted:{release_name}".encode(), "sha256"
        ).hexdigest()
    secret_salt = secret(rows.sparkSession, salt)
    salted_rules = {
        name: replace(rule, salt=secret_salt)
        for name, rule in policy.items()
        if hasattr(rule, "salt")
    }
    return mask(rows, {**policy, **salted_rules})


def publish_release(
    rows: DataFrame, release_table: Table, policy: MaskingPolicy, salt: str
) -> int:
    """Overwrite ``release_table``, including its schema, with the masked rows and return the row count.

    If the policy shifts dates, the rows are also shuffled, because bronze row order follows the original dates.
    """
    masked = mask_with_salt(rows, policy, salt, release_table.name.rpartition(".")[2])
    return release_table.overwrite(
        masked, _shuffle_rows if _shifts_dates(policy) else as_computed
    )


def _shifts_dates(policy: MaskingPolicy) -> bool:
    return any(isinstance(rule, ShiftDates) for rule in policy.values())


def _shuffle_rows(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    row_hash = xxhash64(*rows.columns)
    return rows.repartition(row_hash).sortWithinPartitions(*folders, row_hash)
