"""Transform bronze records into silver stays.

Bronze holds every record of a stay: the open record, the final record, corrections, reloads and
records from a second hospital. Silver holds the latest complete record per stay, normalized and masked.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trim, when, xxhash64

from wardlake.errors import MissingColumnsError
from wardlake.functions.dates import length_of_stay, run_timestamp
from wardlake.functions.masking import (
    Hash,
    MaskDigits,
    Nullify,
    MaskingPolicy,
    Redact,
    mask,
)
from wardlake.functions.text import canonical_flag, upper_trim
from wardlake.operators.ranking import latest_per_key
from wardlake.schema import CRITICAL_COLUMNS, OPTIONAL_COLUMNS, SILVER_COLUMNS, STAY_KEY

# Masking rules for PII columns in silver.
SILVER_POLICY: MaskingPolicy = {
    "patient_id": Hash(),
    "first_name": Redact(),
    "last_name": Redact(),
    "date_of_birth": Nullify(),
    "contact_number": MaskDigits(),
    "email": Redact(),
}

# Columns that order records within a load. Silver retains them so that later batches can be merged in.
TIE_BREAKERS = ("record_id", "feed", "source_file_id", "source_position")


def is_complete() -> Column:
    """Check that all critical columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return reduce(
        lambda acc, name: acc & col(name).isNotNull(), CRITICAL_COLUMNS, lit(True)
    )


def is_flagged_readmission() -> Column:
    """Check whether the source system flagged a normalized record as a readmission."""
    return col("readmission_flag") == "Y"


def patient_timeline_window() -> WindowSpec:
    """Return a window over each patient's stays, ordered by admission date.

    Use it on deduplicated stays, not bronze records. Stays are unique per patient and day, so even
    if many records share a placeholder ID, its window partition has at most one row per calendar day.
    """
    return Window.partitionBy("patient_id").orderBy("admission_date")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop records with a null patient ID, admission date or department. Blank values are kept."""
    return df.filter(is_complete())


def normalized_values() -> dict[str, Column]:
    """Return normalization expressions for the columns that hospitals format inconsistently."""
    return {
        "gender": upper_trim("gender"),
        "department": upper_trim("department"),
        "diagnosis_code": trim("diagnosis_code"),
        "readmission_flag": canonical_flag("readmission_flag"),
    }


def normalize(df: DataFrame) -> DataFrame:
    return df.withColumns(normalized_values())


def record_identity_columns(df: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a source record: its ID or its position in a file."""
    identity_cols = _existing_columns(df, TIE_BREAKERS)
    if not identity_cols:
        raise MissingColumnsError(
            f"records cannot be told apart without one of: {', '.join(TIE_BREAKERS)}"
        )
    return identity_cols


def recency(df: DataFrame) -> list[Column]:
    """Return the sort keys for the records of a stay, where the highest value is the latest.

    Later loads take precedence. Ties within a load go to the higher record ID or, for file-based
    records, CSV over HL7, then the later file, then the later line. If none of these columns exist,
    a hash of the content retained in silver breaks ties, so the result never depends on row order.
    Finally, a record marked ``is_stored`` takes precedence over its own replay.
    """
    tie_breakers = [
        col(name) == "csv" if name == "feed" else col(name)
        for name in _existing_columns(df, TIE_BREAKERS)
    ]
    return [
        col("ingestion_timestamp"),
        *(tie_breakers or [_content_hash()]),
        *map(col, _existing_columns(df, ("is_stored",))),
    ]


def latest_state(df: DataFrame, state: Column, among: Column | None = None) -> Column:
    """Return an aggregate that takes ``state`` from the group's latest record, optionally filtered by ``among``.

    Combining several of these in one aggregation gives multiple views of each stay with a single shuffle.
    """
    candidate = struct(struct(*recency(df)).alias("recency"), state.alias("state"))
    return F.max(candidate if among is None else when(among, candidate))["state"]


def deduplicate_stays(df: DataFrame) -> DataFrame:
    """Return the latest record for each stay."""
    return latest_per_key(df, STAY_KEY, recency(df))


def build_unmasked_stays(bronze: DataFrame) -> DataFrame:
    """Build normalized stays without masking, for jobs that need access to PII."""
    return _normalize_with_length_of_stay(deduplicate_stays(drop_incomplete(bronze)))


def build_silver_stays(
    bronze: DataFrame,
    policy: MaskingPolicy = SILVER_POLICY,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build silver rows for the stays in ``bronze``.

    Deduplication runs before masking, so the shuffle carries short, unhashed IDs and none of the
    redacted columns. Only known columns are selected, so a field added by a source system cannot
    reach silver unmasked.
    """
    return _to_silver_schema(build_unmasked_stays(bronze), policy, run_time)


def masked_records(
    bronze: DataFrame, policy: MaskingPolicy = SILVER_POLICY
) -> DataFrame:
    """Convert every complete record to the masked silver schema. This is stateless, so it also works on streams."""
    return _to_silver_schema(
        _normalize_with_length_of_stay(drop_incomplete(bronze)), policy, None
    )


def _normalize_with_length_of_stay(df: DataFrame) -> DataFrame:
    return normalize(df).withColumn("length_of_stay_days", length_of_stay())


def _to_silver_schema(
    df: DataFrame, policy: MaskingPolicy, run_time: datetime | None
) -> DataFrame:
    metadata_cols = {
        "layer": lit("silver"),
        "pii_masked": lit(True),
        "transformed_timestamp": run_timestamp(run_time),
    }
    passthrough_cols = _existing_columns(df, (*OPTIONAL_COLUMNS, *TIE_BREAKERS))
    return (
        mask(df, policy)
        .withColumns(metadata_cols)
        .select(*SILVER_COLUMNS, "transformed_timestamp", *passthrough_cols)
    )


def _existing_columns(df: DataFrame, names: tuple[str, ...]) -> list[str]:
    return [name for name in names if name in df.columns]


def _content_hash() -> Column:
    """Return a content hash that is identical for a bronze record and the silver row derived from it."""
    unchanged_cols = map(
        col, ("discharge_date", "diagnosis_desc", "attending_doctor", "hospital_id")
    )
    values = [
        *unchanged_cols,
        *normalized_values().values(),
        MaskDigits()(col("contact_number")),
    ]
    return xxhash64(*values, *(value.isNull() for value in values))
