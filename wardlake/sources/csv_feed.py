"""Parser for encounter CSV files.

Spark's CSV source applies one schema to a whole folder and either ignores a mismatched header or
fails the entire read. This parser validates each file's header and keeps each record's line
number, so invalid files are rejected individually and malformed lines can be traced.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, StructType

from wardlake.functions.dates import parse_iso_date
from wardlake.functions.text import (
    lower_trim,
    concat_true_condition_names,
    null_if_empty,
)
from wardlake.schema import (
    ENCOUNTER_SCHEMA,
    EXTENDED_ENCOUNTER_SCHEMA,
    REQUIRED_COLUMNS,
    SOURCE_COLUMNS,
)
from wardlake.sources.feed import lineage_columns
from wardlake.sources.landing import FILE_COLUMNS, HIDDEN_FILE_STATUS, TextFormat

# An unterminated quoted field stops at the end of its line, so it cannot consume later records.
_QUOTED_FIELD = r'"((?:[^"]++|"")*+)"?+'
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED_FIELD})?+[^,]*+)"
_LEADING_QUOTED_FIELD = rf"\A{_QUOTED_FIELD}"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines contain no quotes and use a plain comma split."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_extract(field, _LEADING_QUOTED_FIELD, 1), lit('""'), lit('"')
        )
        suffix = regexp_replace(field, _LEADING_QUOTED_FIELD, "")
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    quoted_fields = regexp_extract_all(
        concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1
    )
    return when(line.contains('"'), transform(quoted_fields, unquote)).otherwise(
        split(line, ",")
    )


def _parse_header() -> Column:
    return transform(
        split_fields(coalesce("first_line", lit(""))), lambda name: lower_trim(name)
    )


def _split_lines() -> Column:
    return split(replace("content", lit("\r\n"), lit("\n")), "\n")


def _is_data_line(line: Column, index: Column) -> Column:
    return (col("records_before") + index > 0) & (trim(line) != "")


def _missing_required_columns() -> Column:
    return concat_true_condition_names(
        {name: ~array_contains("names", name) for name in REQUIRED_COLUMNS}
    )


def _has_standard_header() -> Column:
    return col("names") == lit(list(SOURCE_COLUMNS))


@dataclass(frozen=True)
class CsvFeed:
    """CSV feed that accepts files whose header matches the source columns exactly and in order.

    With ``match_by_name``, any file with the required columns is accepted. Known columns, including
    optional ones, are then resolved by name regardless of position; unknown columns are ignored.
    """

    match_by_name: bool = False
    file_format = "csv"
    text_format = TextFormat(line_end="\n", record_start="")

    @property
    def name(self) -> str:
        return "csv_by_name" if self.match_by_name else "csv"

    @property
    def schema(self) -> StructType:
        return EXTENDED_ENCOUNTER_SCHEMA if self.match_by_name else ENCOUNTER_SCHEMA

    def inspect(self, chunks_df: DataFrame) -> DataFrame:
        """Validate each file's header and count its data lines."""
        status = (
            when(col("hidden"), HIDDEN_FILE_STATUS)
            .when(col("file_bytes") == 0, "empty")
            .when(_missing_required_columns() != "", "missing_required")
            .when(~_has_standard_header(), "drifted")
            .when(col("records") == 0, "no_rows")
            .otherwise("ok")
        )
        metadata_columns = (*FILE_COLUMNS, "file_bytes", "declared_rows")
        return (
            chunks_df.select(
                *metadata_columns,
                "first_line",
                "hidden",
                zeroifnull(array_size(F.filter(_split_lines(), _is_data_line))).alias(
                    "records"
                ),
            )
            .groupBy(*metadata_columns, "first_line", "hidden")
            .agg(F.sum("records").alias("records"))
            .withColumn("names", _parse_header())
            .select(
                *metadata_columns,
                "records",
                self._accepts().alias("accepted"),
                status.alias("status"),
                _missing_required_columns().alias("missing_required"),
            )
        )

    def parse(self, chunks_df: DataFrame) -> DataFrame:
        """Parse each data line into a bronze row. Empty or missing fields and invalid dates become null."""
        names = self.schema.fieldNames()
        date_columns = [
            field.name for field in self.schema if field.dataType == DateType()
        ]
        header_indexes = transform(
            lit(names), lambda name: array_position("names", name).cast("int") - 1
        )
        lines_df = (
            chunks_df.withColumn("names", _parse_header())
            .filter(self._accepts())
            .withColumns({"places": header_indexes, "width": size("names")})
            .select("*", posexplode(_split_lines()).alias("index", "raw_line"))
            .filter(_is_data_line(col("raw_line"), col("index")))
            .withColumn("line_no", col("records_before") + col("index") + 1)
            .withColumn("fields", split_fields(col("raw_line")))
        )
        raw_values = {
            name: null_if_empty(get("fields", col("places")[i]))
            for i, name in enumerate(names)
        }
        typed_values = {
            name: col(f"{name}_parsed" if name in date_columns else name)
            for name in names
        }
        invalid_date_flags = (
            col(name).isNotNull() & typed_values[name].isNull() for name in date_columns
        )
        reason = (
            when(size("fields") < col("width"), "too_few_fields")
            .when(size("fields") > col("width"), "too_many_fields")
            .when(reduce(lambda acc, flag: acc | flag, invalid_date_flags), "bad_date")
        )
        return (
            lines_df.withColumns(raw_values)
            .withColumns(
                {f"{name}_parsed": parse_iso_date(col(name)) for name in date_columns}
            )
            .select(
                *(value.alias(name) for name, value in typed_values.items()),
                *lineage_columns(self.file_format, "line_no"),
                reason.alias("reason"),
                "raw_line",
            )
        )

    def _accepts(self) -> Column:
        return (
            _missing_required_columns() == ""
            if self.match_by_name
            else _has_standard_header()
        )
