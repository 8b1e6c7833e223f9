"""Test data builders. All names, contact details and diagnoses are synthetic."""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardlake.schema import CRITICAL_COLUMNS, DATE_COLUMNS, SOURCE_COLUMNS
from wardlake.storage.table import Table

RECORD_TYPES = {
    "record_id": "bigint",
    **{name: "date" if name in DATE_COLUMNS else "string" for name in SOURCE_COLUMNS},
    "ingestion_timestamp": "timestamp_ntz",
    "source_file": "string",
    "layer": "string",
    "data_source": "string",
}
FILE_TYPES = {
    "file_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "content": "string",
}
MERGE_TYPES = {
    "merge_id": "bigint",
    "prior_patient_id": "string",
    "surviving_patient_id": "string",
    "hospital_id": "string",
    "merged_at": "timestamp_ntz",
}
HEADER = ",".join(SOURCE_COLUMNS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}
_record_ids = count(1)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_, **__):
    raise SimulatedCrash


def make_record(
    patient_id: str | None = "P1",
    admission_date: str | date | None = "2024-01-05",
    **values,
) -> dict:
    """Build a valid bronze record with ``values`` as overrides. Record ids increase monotonically."""
    return {
        "record_id": next(_record_ids),
        "patient_id": patient_id,
        "first_name": "Jane",
        "last_name": "Doe",
        "date_of_birth": "1980-01-02",
        "gender": "F",
        "contact_number": "555-010-0101",
        "email": "jane@example.org",
        "admission_date": admission_date,
        "discharge_date": None,
        "department": "ER",
        "diagnosis_code": "J18.1",
        "diagnosis_desc": "Pneumonia",
        "attending_doctor": "Dr Able",
        "hospital_id": "H1",
        "readmission_flag": "N",
        "ingestion_timestamp": "2024-03-01",
        "source_file": "a.csv",
        "layer": "bronze",
        "data_source": "EHR_SYSTEM",
        **values,
    }


def make_arrow_table(
    types: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from mappings or tuples. Dates and timestamps may be ISO strings."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row, strict=True))
        for row in rows
    ]

    def build_column(name: str, dtype: str) -> pa.Array:
        values = (row.get(name) for row in records)
        parsed = [
            _PARSERS[dtype](raw) if dtype in _PARSERS and isinstance(raw, str) else raw
            for raw in values
        ]
        return pa.array(parsed, _ARROW_TYPES[dtype])

    return pa.table({name: build_column(name, dtype) for name, dtype in types.items()})


def make_df(
    spark: SparkSession,
    schema: str | Mapping[str, str],
    rows: Iterable[Mapping | Sequence],
) -> DataFrame:
    types = (
        dict(column.split() for column in schema.split(","))
        if isinstance(schema, str)
        else schema
    )
    return spark.createDataFrame(
        make_arrow_table(types, rows), ", ".join(map(" ".join, types.items()))
    )


def bronze(spark: SparkSession, *records: Mapping) -> DataFrame:
    return make_df(spark, RECORD_TYPES, records)


def get_latest_stay_records(records: Iterable[Mapping]) -> list[Mapping]:
    """Return the latest complete raw record for each stay, computed without Spark."""
    complete = (
        record
        for record in records
        if all(record[name] is not None for name in CRITICAL_COLUMNS)
    )
    oldest_first = sorted(
        complete,
        key=lambda record: (record["ingestion_timestamp"], record["record_id"]),
    )
    return list(
        {
            (record["patient_id"], record["admission_date"]): record
            for record in oldest_first
        }.values()
    )


def csv_line(values: Mapping, columns: Sequence[str] = SOURCE_COLUMNS) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(format_field(values.get(name)) for name in columns)


def csv_text(
    *records: Mapping, columns: Sequence[str] = SOURCE_COLUMNS, line_end: str = "\n"
) -> str:
    return line_end.join(
        [",".join(columns), *(csv_line(record, columns) for record in records), ""]
    )


def hl7_message(
    values: Mapping,
    event: str = "A01",
    sent_at: str = "20240105093000",
    visit: str = "V1",
    control_id: str = "C1",
) -> list[str]:
    """Build the HL7 message segments for a record. Values must not contain HL7 delimiters."""
    text = {name: str(value or "") for name, value in values.items()}
    birth_date, admission_date, discharge_date = (
        text[name].replace("-", "") for name in DATE_COLUMNS
    )

    def build_segment(name: str, fields: Mapping[int, str]) -> str:
        return "|".join(
            [
                name,
                *(fields.get(position, "") for position in range(1, max(fields) + 1)),
            ]
        )

    pid = {
        3: text["patient_id"],
        5: f"{text['last_name']}^{text['first_name']}",
        7: birth_date,
        8: text["gender"],
    }
    pv1 = {
        3: text["department"],
        7: f"^{text['attending_doctor']}",
        19: visit,
        44: admission_date,
        45: discharge_date,
    }
    return [
        f"MSH|^~\\&|EHR|{text['hospital_id']}|||{sent_at}||ADT^{event}|{control_id}|P|2.5",
        build_segment(
            "PID", {**pid, 13: f"{text['contact_number']}^^^{text['email']}"}
        ),
        build_segment(
            "PV1", {**pv1, 13: "R" if text["readmission_flag"] == "Y" else ""}
        ),
        build_segment("DG1", {3: f"{text['diagnosis_code']}^{text['diagnosis_desc']}"}),
    ]


def write_landing_file(landing_dir: Path, name: str, text: str) -> None:
    """Write a file to a landing directory, preserving its line endings."""
    (landing_dir / name).write_bytes(text.encode())


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, with dates and timestamps as ISO strings."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(
        tuple(value.isoformat() if isinstance(value, date) else value for value in row)
        for row in rows
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_parquet_as_text(directory: str) -> str:
    """Read all Parquet files under a directory into one string, including files that belong to no table."""
    return " ".join(
        str(pq.ParquetFile(path).read().to_pylist())
        for path in Path(directory).rglob("*.parquet")
    )


def data_files(table: Table) -> set[str]:
    """Return the table's Parquet file paths, relative to its directory."""
    return {
        str(path.relative_to(table.path))
        for path in Path(table.path).rglob("*.parquet")
    }
