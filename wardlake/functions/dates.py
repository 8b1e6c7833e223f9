"""Strict date parsing and calendar arithmetic. Timestamps are timezone-naive and share one time reference."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    date_from_unix_date,
    datediff,
    lit,
    month,
    nullif,
    timestamp_add,
    trunc,
    when,
    year,
)

from wardlake.schema import PLACEHOLDER_BIRTH_DATE

_EPOCH = datetime(1970, 1, 1)
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
_COMPACT_DATE = rf"\A{_YEAR}\d{{4}}\z"
_COMPACT_TIME = rf"\A{_YEAR}\d{{4}}(?:[01]\d|2[0-3])[0-5]\d[0-5]\d\z"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return a timestamp literal that is independent of the session and system time zones."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def run_timestamp(run_time: datetime | None = None) -> Column:
    """Return the timestamp for a job's output: ``run_time`` if given, otherwise the current UTC time."""
    return timestamp_literal(run_time or utc_now())


def micros_between(start: Column, end: Column) -> Column:
    """Return elapsed microseconds. Unlike ``timestamp_diff``, this ignores DST gaps in the session time zone."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: Column | str) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp_literal(_EPOCH))


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date; null if invalid. A plain cast would also accept ``2024`` or ``2024-1-5``."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def _compact_to_iso_date(compact: Column) -> Column:
    return concat_ws(
        "-", compact.substr(1, 4), compact.substr(5, 2), compact.substr(7, 2)
    )


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd date; null if invalid."""
    return when(text.rlike(_COMPACT_DATE), _compact_to_iso_date(text).try_cast("date"))


def parse_compact_time(text: Column) -> Column:
    """Parse a yyyyMMddHHmmss timestamp; null if invalid."""
    time_part = concat_ws(
        ":", text.substr(9, 2), text.substr(11, 2), text.substr(13, 2)
    )
    return when(
        text.rlike(_COMPACT_TIME),
        concat_ws(" ", _compact_to_iso_date(text), time_part).try_cast("timestamp_ntz"),
    )


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_number(day: Column | str) -> Column:
    """Return the number of months since January 1970, for use in window range frames."""
    return (year(day) - 1970) * 12 + month(day) - 1


def month_from_number(number: Column) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return add_months(date_from_unix_date(lit(0)), number)


def length_of_stay(
    admitted: Column | str = "admission_date",
    discharged: Column | str = "discharge_date",
) -> Column:
    """Return the length of stay in nights: null for an open stay, negative if its dates are reversed."""
    return datediff(discharged, admitted)


def nullify_placeholder_birth_date(
    birth_date: Column | str = "date_of_birth",
) -> Column:
    """Replace the placeholder birth date with null."""
    return nullif(birth_date, lit(PLACEHOLDER_BIRTH_DATE).cast("date"))


def age_in_years(birth_date: Column, day: Column) -> Column:
    """Return the age in completed years on ``day``; null if the birth date is missing or after ``day``."""
    is_before_birthday = month(day) * 100 + F.day(day) < month(
        birth_date
    ) * 100 + F.day(birth_date)
    return when(
        birth_date <= day, year(day) - year(birth_date) - is_before_birthday.cast("int")
    )
