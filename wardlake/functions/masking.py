"""PII masking functions, and policies that map columns to them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    date_sub,
    lit,
    lower,
    regexp_replace,
    sha2,
    substr,
    substring,
    unhex,
    when,
)

from wardlake.errors import MissingColumnsError

# Replacement text for redacted values.
MASK_TEXT = "***MASKED***"

# The first byte of a packed id is a type tag for its payload.
_DIGEST, _TEXT = b"d", b"t"

MaskingFunction = Callable[[Column], Column]
MaskingPolicy = Mapping[str, MaskingFunction]


@dataclass(frozen=True)
class Hash:
    """Pseudonymize values with SHA-256. Equal values stay joinable and nulls are preserved.

    Short ids can be brute-forced from unsalted hashes, so use a secret ``salt`` for data that
    leaves the organisation.
    """

    salt: str | Column | None = field(default=None, repr=False)

    def __call__(self, value: Column) -> Column:
        text = value.cast("string")
        return sha2(text if self.salt is None else concat(lit(self.salt), text), 256)


@dataclass(frozen=True)
class ShiftDates:
    """Shift dates back by 1 to ``max_weeks`` weeks, using one offset for each value of the ``per`` column.

    Lengths of stay, gaps between stays and weekdays are preserved, but the original dates cannot be
    recovered without the ``salt``. The result is null where ``per`` is null.
    """

    per: str = "patient_id"
    max_weeks: int = 52
    salt: str | Column | None = field(default=None, repr=False)

    def __call__(self, value: Column) -> Column:
        if self.salt is None:
            raise ValueError("dates can only be shifted with a salt")
        # Domain separation: the prefix makes this digest differ from the pseudonym released with the data.
        digest = sha2(concat(lit("shift:"), lit(self.salt), col(self.per)), 256)
        weeks = conv(digest.substr(1, 7), 16, 10).cast("int") % self.max_weeks + 1
        return date_sub(value, weeks * 7)


@dataclass(frozen=True)
class Redact:
    """Replace every value, including null, with fixed text to hide whether a value was present."""

    text: str = MASK_TEXT

    def __call__(self, value: Column) -> Column:
        return lit(self.text)


@dataclass(frozen=True)
class Nullify:
    """Replace every value with null, preserving the column's data type."""

    def __call__(self, value: Column) -> Column:
        return when(lit(False), value)


@dataclass(frozen=True)
class MaskDigits:
    """Replace each ASCII digit with ``*``, or each Unicode decimal digit if ``any_script`` is set."""

    any_script: bool = False

    def __call__(self, value: Column) -> Column:
        return regexp_replace(value, r"\p{Nd}" if self.any_script else "[0-9]", "*")


def pseudonym(patient_id: Column | str = "patient_id") -> Column:
    """Return the hashed patient id used in the silver layer and downstream."""
    return sha2(patient_id, 256)


def pack_pseudonyms(df: DataFrame, column: str = "patient_id") -> DataFrame:
    """Encode hex pseudonyms as binary to halve their shuffle size. Other strings are also encoded losslessly."""
    text, digest = col(column), unhex(column)
    packed_digest = when(lower(F.hex(digest)) == text, concat(lit(_DIGEST), digest))
    return df.withColumn(
        column, packed_digest.otherwise(concat(lit(_TEXT), text.cast("binary")))
    )


def unpack_pseudonyms(df: DataFrame, column: str = "patient_id") -> DataFrame:
    """Decode a column encoded by ``pack_pseudonyms``."""
    type_tag = substring(column, 1, 1)
    payload = substr(column, lit(2))
    text = when(type_tag == lit(_DIGEST), lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )
    return df.withColumn(column, text)


def mask(df: DataFrame, policy: MaskingPolicy) -> DataFrame:
    """Apply a masking policy in one projection, leaving other columns unchanged.

    Raises ``MissingColumnsError`` if the policy names an unknown column, since a typo would leave
    the intended column unmasked.
    """
    missing_columns = sorted(set(policy) - set(df.columns))
    if missing_columns:
        raise MissingColumnsError(
            f"the masking policy names unknown columns: {', '.join(missing_columns)}"
        )
    return df.withColumns(
        {name: mask_fn(col(name)) for name, mask_fn in policy.items()}
    )
