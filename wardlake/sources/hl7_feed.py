"""Batch files of HL7 v2 admission, discharge and transfer messages, parsed with built-ins only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from wardlake.functions.dates import parse_compact_date, parse_compact_time
from wardlake.schema import DATE_COLUMNS, SOURCE_COLUMNS
from wardlake.sources.feed import lineage_columns
from wardlake.sources.landing import FILE_COLUMNS, HIDDEN_FILE_STATUS, TextFormat

# Where each column stands in a message: segment, field and component, numbered as in the standard.
FIELD_MAP = {
    "hospital_id": ("MSH", 4, 1),
    "sent_at": ("MSH", 7, 1),
    "event_type": ("MSH", 9, 2),
    "control_id": ("MSH", 10, 1),
    "patient_id": ("PID", 3, 1),
    "last_name": ("PID", 5, 1),
    "first_name": ("PID", 5, 2),
    "date_of_birth": ("PID", 7, 1),
    "gender": ("PID", 8, 1),
    "contact_number": ("PID", 13, 1),
    "email": ("PID", 13, 4),
    "department": ("PV1", 3, 1),
    "attending_doctor": ("PV1", 7, 2),
    "readmission_flag": ("PV1", 13, 1),
    "visit_number": ("PV1", 19, 1),
    "admission_date": ("PV1", 44, 1),
    "discharge_date": ("PV1", 45, 1),
    "diagnosis_code": ("DG1", 3, 1),
    "diagnosis_desc": ("DG1", 3, 2),
}
MESSAGE_COLUMNS = ("control_id", "event_type", "sent_at", "visit_number")

# The letter of each escape sequence, and the delimiter that it stands for.
ESCAPES = {"F": "|", "S": "^", "T": "&", "R": "~", "E": "\\"}

ADMIT, DISCHARGE, CANCEL = "A01", "A03", "A11"

_MESSAGE_START = r"\nMSH\|"


def split_archived_files(files: DataFrame) -> DataFrame:
    """Pieces from a table or stream that holds each file's text in ``content``.

    Files are dealt out message by message, so that no single task has to parse a large one. A
    file's envelope becomes a piece without messages. A byte-order mark is no part of the text.
    """
    unmarked = when(
        col("content").startswith("\ufeff"), substr("content", lit(2))
    ).otherwise(col("content"))
    parts = posexplode_outer(
        split(normalize_segment_separators(), r"\n(?=MSH\|)")
    ).alias("index", "content")
    spread = (
        files.withColumn("content", unmarked)
        .select(*FILE_COLUMNS, parts)
        .repartition("file_id", "index")
    )
    return spread.select(
        *FILE_COLUMNS,
        "content",
        (col("index") - 1).cast("bigint").alias("records_before"),
    )


def normalize_segment_separators() -> Column:
    """A piece's content with a line feed before every segment, whichever line end the sender uses."""
    return concat(lit("\n"), replace("content", lit("\r"), lit("\n")))


def has_segment(text: Column, name: str) -> Column:
    return text.contains(f"\n{name}|")


def extract_message_texts(text: Column) -> Column:
    """The messages in ``segment_text``, each without its leading ``MSH|``. What precedes them is dropped."""
    return F.filter(split(text, _MESSAGE_START), lambda _, index: index > 0)


def split_messages(pieces: DataFrame) -> DataFrame:
    """One row per message: its ``message_no`` within the file, and its text as ``message``."""
    messages = posexplode(extract_message_texts(normalize_segment_separators())).alias(
        "index", "message"
    )
    number = col("records_before") + col("index") + 1
    return pieces.select("*", messages).select(
        *FILE_COLUMNS, number.alias("message_no"), "message"
    )


def segment_fields(name: str) -> Column:
    """The raw fields of the message's first segment of that name, for use with ``raw_field``."""
    if name == "MSH":
        return split(substring_index("message", "\n", 1), r"\|")
    return split(regexp_extract("message", rf"\n{name}\|([^\n]*)", 1), r"\|")


def get_raw_field(segment: str, number: int) -> Column:
    """A field from the column named after its segment. The bar after MSH itself counts as MSH-1."""
    return get(segment, number - (2 if segment == "MSH" else 1))


def _get_component(segment: str, number: int, component: int) -> Column:
    first_repetition = substring_index(get_raw_field(segment, number), "~", 1)
    if component == 1:
        return substring_index(first_repetition, "^", 1)
    return get(split(first_repetition, r"\^"), component - 1)


def _unescape(value: Column) -> Column:
    """The value without its escapes, or null if it is empty.

    One left-to-right pass marks each sequence with a line feed, which no value can contain, so a
    decoded backslash starts no new sequence.
    """
    decoded = regexp_replace(value, rf"\\([{''.join(ESCAPES)}])\\", "\n$1")
    for letter, delimiter in ESCAPES.items():
        decoded = replace(decoded, lit(f"\n{letter}"), lit(delimiter))
    return when(value.contains("\\"), decoded).when(value != "", value)


@dataclass(frozen=True)
class Hl7Feed:
    """Accepts every file that holds a message. File and batch envelopes are skipped."""

    name = file_format = "hl7"
    text_format = TextFormat(line_end=None, record_start="MSH|")

    def inspect(self, pieces: DataFrame) -> DataFrame:
        """Count each file's messages."""
        messages = zeroifnull(
            regexp_count(normalize_segment_separators(), lit(_MESSAGE_START))
        )
        status = (
            when(col("hidden"), HIDDEN_FILE_STATUS)
            .when(col("records") > 0, "ok")
            .otherwise("empty")
        )
        return (
            pieces.groupBy(*FILE_COLUMNS, "file_bytes", "hidden")
            .agg(F.sum(messages).alias("records"))
            .withColumns(
                {
                    "accepted": col("records") > 0,
                    "status": status,
                    "missing_required": lit(""),
                }
            )
        )

    def parse(self, pieces: DataFrame) -> DataFrame:
        """One bronze row per message. Empty and absent values and impossible dates become null.

        A query that uses only some of the columns splits only the segments that hold them.
        """
        segments = {name: segment_fields(name) for name, _, _ in FIELD_MAP.values()}
        typed = {
            **{
                name: parse_compact_date(substring(name, 1, 8)) for name in DATE_COLUMNS
            },
            "sent_at": parse_compact_time(col("sent_at")),
            "readmission_flag": when(col("readmission_flag") == "R", "Y").otherwise(
                "N"
            ),
        }
        return (
            split_messages(pieces)
            .withColumns(segments)
            .withColumns(
                {name: _get_component(*place) for name, place in FIELD_MAP.items()}
            )
            .withColumns({name: _unescape(col(name)) for name in FIELD_MAP})
            .withColumns(typed)
            .select(
                *SOURCE_COLUMNS,
                *lineage_columns(self.file_format, "message_no"),
                *MESSAGE_COLUMNS,
            )
        )
