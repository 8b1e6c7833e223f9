"""Generate a small, deliberately corrupted version of every dataset. All data is synthetic.

Values are sampled from short lists to produce duplicate keys, tied timestamps and nulls within groups.
A third of the records belong to one placeholder patient, and load timestamps fall on report cutoffs.
"""

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import (
    FILE_TYPES,
    HEADER,
    MERGE_TYPES,
    RECORD_TYPES,
    make_arrow_table,
    csv_line,
    csv_text,
    hl7_message,
    make_record,
)
from wardlake.schema import SOURCE_COLUMNS

PATIENTS = [
    *(f"P{i}" for i in range(24)),
    " P1",
    "p2",
    "",
    "  ",
    None,
    *["UNKNOWN"] * 14,
]
LOAD_TIMESTAMPS = [
    *(
        "2023-11-30T23:00",
        "2024-01-01T00:00",
        "2024-01-06T00:00",
        "2024-01-09T12:00",
        "2024-03-01T00:00",
    ),
    *(
        "2024-03-31T23:59:59.999999",
        "2024-04-01T00:00",
        "2024-07-01T00:00",
        "2024-12-31T02:00",
    ),
]
LANDING_TIMESTAMPS = [
    "2024-08-01T02:00",
    "2024-09-30T23:59:59",
    "2024-10-01T00:00",
    "2024-10-01T00:00",
    "2024-12-01T02:00",
]
VALUES = {
    "first_name": ["Ann", " ANN ", "Zoë", "", None],
    "last_name": ["Lee", "Lea", "LEE ", "Leeds", "O'Née", "(x)+", None],
    "date_of_birth": [
        "1980-02-29",
        "1980-02-29",
        "2006-01-05",
        "1934-01-01",
        "1900-01-01",
        "2080-01-01",
        None,
    ],
    "gender": ["F", " m", "Female", "", None],
    "contact_number": [
        "+1 (555) 010-0101",
        "5550100101",
        "555-010-0202",
        "000-000-0000",
        "５５５-01",
        "n/a",
        None,
    ],
    "email": [
        "ann@example.org",
        " ANN@EXAMPLE.ORG",
        "zoe.example.org",
        "none@none.invalid",
        None,
        None,
    ],
    "department": [
        "Cardiology",
        "Cardiology",
        " cardiology",
        "Ear, Nose/Throat",
        "Pédiatrie\t",
        " ",
        None,
    ],
    "diagnosis_code": [
        "KA3.1",
        "KA3.1",
        " KA3.1 ",
        "ka31",
        "KB1.0",
        "ZZ9",
        "?",
        "",
        None,
    ],
    "diagnosis_desc": [
        *("Fever", "Fever", 'Fever, "high"', "", None),
        *(
            "ann LEE asks; call 5550100101",
            "Annual check; O'NÉE family; ann@example.org; (x)+",
        ),
    ],
    "attending_doctor": ["Dr Able", "Dr Baker", "dr able", None],
    "hospital_id": ["H007", "H007", "H007", "H001", "007", "h007 ", "", None],
    "readmission_flag": ["Y", " yes", "1", "N", "no", "true", "", None],
    "source_file": ["a.csv", "b.csv", "c d%.csv"],
}


def make_edge_case_record(rng: Random, load_timestamps=LOAD_TIMESTAMPS) -> dict:
    base_date = rng.choice(
        [date(2023, 12, 20), date(2023, 12, 20), date(2024, 2, 25), date(2024, 12, 20)]
    )
    admission_date = rng.choice(
        [*[base_date + timedelta(rng.randrange(20))] * 30, date(2021, 12, 31), None]
    )
    stay_days = rng.choice([0, 0, 1, 1, 2, 3, 9, 30, -2, 4000, None])
    return make_record(
        rng.choice(PATIENTS),
        admission_date,
        discharge_date=(
            None
            if stay_days is None
            else (admission_date or base_date) + timedelta(stay_days)
        ),
        ingestion_timestamp=rng.choice(load_timestamps),
        **{name: rng.choice(values) for name, values in VALUES.items()},
    )


def _csv_contents(rng: Random) -> list[str | None]:
    def make_records(count: int = 12) -> list[dict]:
        return [
            {**make_edge_case_record(rng), "payer": "Self", "ward": "4"}
            for _ in range(count)
        ]

    line = csv_line(make_record())
    bad_lines = [
        "",
        "   ",
        "P9,Short",
        f"{line},surplus",
        '"",' * 14 + '""',
        line,
        line,
    ]
    bad_date_lines = [
        csv_line(make_record("P8", day))
        for day in ("2024-02-30", "2024-1-5", "05/01/2024", " 2024-01-05")
    ]
    duplicate_content = csv_text(*make_records())
    return [
        *(
            duplicate_content,
            duplicate_content,
            csv_text(*make_records(60)),
            csv_text(*make_records(), line_end="\r\n"),
        ),
        "﻿"
        + csv_text(*make_records()).replace(HEADER, HEADER.upper().replace(",", " , ")),
        "\n".join([HEADER, *bad_lines, *bad_date_lines]),
        csv_text(*make_records(), columns=[*reversed(SOURCE_COLUMNS), "ward", "payer"]),
        csv_text(
            *make_records(),
            columns=[name for name in SOURCE_COLUMNS if name != "email"],
        ),
        csv_text(*make_records(), columns=SOURCE_COLUMNS[1:-2]),
        *(f"{line}\n{line}\n", HEADER, f"{HEADER}\r\n\r\n", "\n", "", None),
    ]


def _hl7_contents(rng: Random) -> list[str | None]:
    def make_message() -> list[str]:
        segments = hl7_message(
            {
                **make_edge_case_record(rng),
                "diagnosis_desc": rng.choice(["Fever", r"a\F\b\S\c\E\T\d\R\ \X"]),
            },
            event=rng.choice(["A01", "A01", "A02", "A03", "A03", "A08", "A11", ""]),
            sent_at=rng.choice(
                [
                    *(f"2024010{day}0{hour}0000" for day in "567" for hour in "19"),
                    "20241301",
                    "",
                ]
            ),
            visit=rng.choice(["V1", "V2", "V3", "V4~V5", "V6", ""]),
            control_id=rng.choice(["C1", "C2", "C10", "c3", ""]),
        )
        sampled_segments = [
            segments[0],
            *(segment for segment in segments[1:] if rng.random() > 0.1),
        ]
        return (
            [*sampled_segments, "DG1|2||XX1^Second"]
            if rng.random() < 0.2
            else sampled_segments
        )

    def make_batch(message_count: int, line_end: str, trailer: str | None) -> str:
        body = [segment for _ in range(message_count) for segment in make_message()]
        return line_end.join(
            [
                "FHS|^~\\&",
                "BHS|^~\\&",
                *body,
                *([] if trailer is None else [f"BTS|{trailer}"]),
            ]
        )

    unwrapped_messages = "\r".join([*make_message(), *make_message()]) + "\r"
    return [
        *(
            make_batch(60, "\r", "60"),
            make_batch(30, "\n", "29"),
            make_batch(30, "\r\n", "x"),
            make_batch(20, "\r", None),
        ),
        *(
            unwrapped_messages,
            unwrapped_messages,
            make_batch(0, "\r", "0"),
            "MSH|",
            "",
            None,
        ),
    ]


def _files(rng: Random, contents: list[str | None], suffix: str) -> list[dict]:
    return [
        {
            "file_id": 100 - i,
            "file_name": f"in/{i} [x].{suffix}",
            "landed_at": LANDING_TIMESTAMPS[i % len(LANDING_TIMESTAMPS)],
            "declared_rows": rng.choice([12, 0, None]),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


def write_edge_case_datasets(output_dir: Path) -> None:
    rng = Random(7)
    raw_records = [make_edge_case_record(rng) for _ in range(700)]
    raw_records += [raw_records[0]] * 40 + rng.sample(raw_records, 30)
    incremental_records = [
        {
            **make_edge_case_record(rng, [*LOAD_TIMESTAMPS[-2:], "2025-01-02"]),
            "payer": "Self",
        }
        for _ in range(150)
    ]
    for i, record in enumerate(incremental_records):
        record["admission_type"] = ["emergency", " Elective", "TRANSFER", " ", None][
            i % 5
        ]
    patient_ids = [*PATIENTS[:30], "P404"]
    merge_events = [
        (
            i,
            rng.choice(patient_ids),
            rng.choice(patient_ids),
            "H001",
            rng.choice(LOAD_TIMESTAMPS),
        )
        for i in range(40)
    ]
    removal_requests = [
        (1, "P3"),
        (1, "P3"),
        (2, " p3 "),
        (3, "p1"),
        (4, None),
        (5, " "),
        (6, "P404"),
    ]
    validity_periods = [
        ("KA3.1", "2020-01-01", "2023-12-31", "Old fever"),
        ("KA3.1", "2023-12-25", None, "Fever"),
        ("KA31", "2023-12-25", "2024-01-03", "Dotless fever"),
        ("KB1.0", "2024-01-01", "2024-02-29", "Cough"),
        ("KB1.0", "2024-12-25", "2024-01-01", "Reversed period"),
    ]
    tables = {
        "patient_raw": make_arrow_table(
            RECORD_TYPES, rng.sample(raw_records, len(raw_records))
        ),
        "patient_increment": make_arrow_table(
            {**RECORD_TYPES, "admission_type": "string", "payer": "string"},
            incremental_records + incremental_records[:5] + raw_records[:20],
        ),
        "csv_files": make_arrow_table(
            {**FILE_TYPES, "declared_rows": "int"},
            _files(rng, _csv_contents(rng), "csv"),
        ),
        "hl7_files": make_arrow_table(
            FILE_TYPES, _files(rng, _hl7_contents(rng), "hl7")
        ),
        "patient_merges": make_arrow_table(
            MERGE_TYPES, merge_events + merge_events[:3]
        ),
        "removal_requests": make_arrow_table(
            {
                "request_id": "bigint",
                "patient_id": "string",
                "requested_at": "timestamp_ntz",
            },
            [(*request, "2024-12-01") for request in removal_requests],
        ),
        "hospitals": make_arrow_table(
            {"hospital_id": "string", "hospital_name": "string", "region": "string"},
            [
                ("H007", "Seventh", "North"),
                ("H001", "First", None),
                ("H002", "Silent", "North"),
            ],
        ),
        "diagnosis_codes": make_arrow_table(
            {
                "diagnosis_code": "string",
                "valid_from": "date",
                "valid_to": "date",
                "description": "string",
            },
            validity_periods,
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
