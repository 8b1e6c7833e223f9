"""String normalization helpers. Trimming removes spaces only, not tabs or other whitespace."""

import re
import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    substring,
    translate,
    trim,
    upper,
    when,
)

# Accepted values of the readmission flag, after trimming and upper-casing.
YES_FLAGS = ("YES", "Y", "1")
NO_FLAGS = ("NO", "N", "0")

# A diagnosis code starts with its category: KA3.1 belongs to KA3.
CATEGORY_LENGTH = 3

# Maps each accented lowercase Latin letter to its base letter, derived from its Unicode name.
_UNACCENTED_LETTERS = {
    letter: match[1].lower()
    for letter in map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
    if (match := re.match("LATIN SMALL LETTER ([A-Z]) WITH ", unicodedata.name(letter)))
}


def upper_trim(text: Column | str) -> Column:
    return upper(trim(text))


def lower_trim(text: Column | str) -> Column:
    return lower(trim(text))


def plain_letters(text: Column | str) -> Column:
    """Lowercase a name and strip accents and non-letters: ``O'Née`` becomes ``onee``."""
    letters = regexp_replace(lower(text), r"\P{L}+", "")
    unaccented = translate(
        letters, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return when(octet_length(text) == length(text), letters).otherwise(unaccented)


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def is_missing(text: Column | str) -> Column:
    """Return true for null, empty and all-space values. The result is never null."""
    return coalesce(trim(text) == "", lit(True))


def canonical_flag(flag: Column | str, truthy: Sequence[str] = YES_FLAGS) -> Column:
    """Normalize a flag to ``Y`` for ``truthy`` values and ``N`` for anything else, including null."""
    return when(upper_trim(flag).isin(*truthy), "Y").otherwise("N")


def diagnosis_category(code: Column | str) -> Column:
    """Return the category prefix of a diagnosis code. Shorter codes are returned unchanged."""
    return substring(code, 1, CATEGORY_LENGTH)


def concat_true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in mapping order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
