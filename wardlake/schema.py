"""Column definitions and schemas for encounter records and the layers built from them."""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields of an encounter record, in the order in which hospitals send them.
SOURCE_COLUMNS = (
    "patient_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "contact_number",
    "email",
    "admission_date",
    "discharge_date",
    "department",
    "diagnosis_code",
    "diagnosis_desc",
    "attending_doctor",
    "hospital_id",
    "readmission_flag",
)
DATE_COLUMNS = ("date_of_birth", "admission_date", "discharge_date")

# Fields that only newer source systems supply.
OPTIONAL_COLUMNS = ("admission_type", "payer")

# Columns required in a file header, and columns that must be populated for a record to count as a stay.
REQUIRED_COLUMNS = ("patient_id", "admission_date", "department", "hospital_id")
CRITICAL_COLUMNS = ("patient_id", "admission_date", "department")

# A stay is keyed by patient and admission date, regardless of which hospitals report it.
STAY_KEY = ("patient_id", "admission_date")
HOSPITAL_DEPARTMENT = ("hospital_id", "department")

# A change in any of these columns creates a new version of a stay.
TRACKED_COLUMNS = (
    "department",
    "diagnosis_code",
    "discharge_date",
    "hospital_id",
    "readmission_flag",
)

# Placeholders entered at registration when the real value is unknown.
PLACEHOLDER_ID = "UNKNOWN"
PLACEHOLDER_BIRTH_DATE = "1900-01-01"
PLACEHOLDER_EMAIL = "none@none.invalid"

DATA_SOURCE = "EHR_SYSTEM"
LINEAGE_COLUMNS = ("ingestion_timestamp", "source_file", "layer", "data_source")
BRONZE_COLUMNS = (*SOURCE_COLUMNS, *LINEAGE_COLUMNS)

SILVER_COLUMNS = (
    *SOURCE_COLUMNS[1:],
    "ingestion_timestamp",
    "layer",
    "data_source",
    "length_of_stay_days",
    "patient_id",
    "pii_masked",
)

# The subset of silver columns that reports usually show.
STAY_COLUMNS = (
    *STAY_KEY,
    "discharge_date",
    "hospital_id",
    "department",
    "diagnosis_code",
    "readmission_flag",
    "length_of_stay_days",
    "ingestion_timestamp",
)

ENCOUNTER_SCHEMA = StructType(
    [
        StructField(name, DateType() if name in DATE_COLUMNS else StringType())
        for name in SOURCE_COLUMNS
    ]
)

EXTENDED_ENCOUNTER_SCHEMA = StructType(
    [*ENCOUNTER_SCHEMA, *(StructField(name, StringType()) for name in OPTIONAL_COLUMNS)]
)

# Schema of bronze records exchanged between systems, including the ID assigned at ingestion.
RECORD_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        *ENCOUNTER_SCHEMA,
        StructField("ingestion_timestamp", TimestampNTZType()),
        StructField("source_file", StringType()),
        StructField("layer", StringType()),
        StructField("data_source", StringType()),
    ]
)

# Schema of the archive, with one row per delivered file.
ARCHIVED_FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)
