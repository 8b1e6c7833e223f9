"""Normalize identity fields for matching across hospitals. Placeholder values become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_extract, regexp_replace, when

from wardlake.functions.text import is_missing, lower_trim, null_if_empty
from wardlake.schema import PLACEHOLDER_EMAIL, PLACEHOLDER_ID

PHONE_DIGITS = 10


def filter_identified_records(records: DataFrame) -> DataFrame:
    """Drop records with a missing or placeholder patient id."""
    return records.filter(
        ~is_missing("patient_id") & (col("patient_id") != PLACEHOLDER_ID)
    )


def normalize_email() -> Column:
    email = lower_trim("email")
    return when(email.contains("@") & (email != PLACEHOLDER_EMAIL), email)


def normalize_phone() -> Column:
    """Return the last ten digits of the phone number, dropping punctuation and any country code."""
    digits = regexp_replace("contact_number", "[^0-9]+", "")
    return null_if_empty(
        regexp_extract(digits, rf"(?!0{{{PHONE_DIGITS}}})[0-9]{{{PHONE_DIGITS}}}$", 0)
    )
