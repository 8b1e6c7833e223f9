"""Detect and redact a patient's own name, phone and email in free text that silver leaves unmasked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    trim,
    upper,
    when,
)

from wardlake.functions.masking import (
    MASK_TEXT,
    Hash,
    MaskDigits,
    MaskingPolicy,
    Redact,
    pseudonym,
)
from wardlake.operators.joins import join_null_safe
from wardlake.operators.stays import SILVER_POLICY
from wardlake.privacy.release import secret
from wardlake.storage.lake import Lake
from wardlake.storage.table import Table

# Longer values first: an email address may contain the name and would no longer match once that is redacted.
PATIENT_PII_COLUMNS = ("email", "contact_number", "last_name", "first_name")
LEAK_TYPES = ("name_leaks", "phone_leaks", "email_leaks", "unmasked_digits")

# Java's lookbehind uses whole code points only if the pattern itself contains a character above U+FFFF.
_NO_LETTER_BEFORE = "(?<![\\p{L}\U00010400])"
_NO_LETTER_AFTER = r"(?!\p{L})"
_WORD_WITH_AT_SIGN = r"(?<![^\s;,])[^\s;,@]*+@[^\s;,]*+"


def _whole_word_pattern(value: Column) -> Column:
    """Build a case-insensitive regex that matches the trimmed value literally, with no adjacent letters."""
    escaped = replace(trim(value), lit(r"\E"), lit(r"\E\\E\Q"))
    return concat(
        lit(rf"(?iu){_NO_LETTER_BEFORE}\Q"), escaped, lit(rf"\E{_NO_LETTER_AFTER}")
    )


def _may_contain(text: Column, value: Column) -> Column:
    """Prefilter with a cheap substring check so that most rows skip per-row regex compilation."""

    def fold_case(column: Column) -> Column:
        return replace(upper(lower(column)), lit("\N{COMBINING DOT ABOVE}"), lit(""))

    return (trim(value) != "") & fold_case(text).contains(fold_case(trim(value)))


def contains_whole_word(text: Column, value: Column) -> Column:
    """Return whether ``text`` contains ``value`` as a whole word. Null and blank values never match."""
    return when(
        _may_contain(text, value), regexp_like(text, _whole_word_pattern(value))
    ).otherwise(False)


def replace_whole_word(text: Column, value: Column, replacement: str) -> Column:
    """Replace each whole-word occurrence of ``value`` in ``text`` with ``replacement``."""
    replaced = regexp_replace(text, _whole_word_pattern(value), lit(replacement))
    return when(_may_contain(text, value), replaced).otherwise(text)


def redacted_note(note: Column) -> Column:
    """Mask the row's own PII and any email address in a note. Usable as a masking policy rule."""
    redacted = aggregate(
        array(*PATIENT_PII_COLUMNS),
        note,
        lambda acc, value: replace_whole_word(acc, value, MASK_TEXT),
    )
    return regexp_replace(redacted, _WORD_WITH_AT_SIGN, MASK_TEXT)


# Masks both patient and doctor identifiers downstream of bronze.
REDACTING_POLICY: MaskingPolicy = {
    **SILVER_POLICY,
    "contact_number": MaskDigits(any_script=True),
    "diagnosis_desc": redacted_note,
    "attending_doctor": Redact(),
}


def get_silver_policy(lake: Lake) -> MaskingPolicy:
    """Return the silver masking policy for the lake's redaction and salt settings."""
    policy = REDACTING_POLICY if lake.redacted else SILVER_POLICY
    return (
        {**policy, "patient_id": Hash(secret(lake.spark, lake.salt))}
        if lake.salt
        else policy
    )


def find_leaks(unmasked_stays: DataFrame) -> DataFrame:
    """Flag each stay by leak type. Patient ids are pseudonymized and the leaked values are omitted."""
    leaks = {
        name: contains_whole_word(col("diagnosis_desc"), col(name))
        for name in PATIENT_PII_COLUMNS
    }
    has_non_ascii_digit = col("contact_number").rlike(r"[\p{Nd}&&[^0-9]]")
    return unmasked_stays.select(
        pseudonym().alias("patient_id"),
        "admission_date",
        "hospital_id",
        (leaks["first_name"] | leaks["last_name"]).alias("name_leaks"),
        leaks["contact_number"].alias("phone_leaks"),
        leaks["email"].alias("email_leaks"),
        coalesce(has_non_ascii_digit, lit(False)).alias("unmasked_digits"),
    )


def scan_for_leaks(unmasked_stays: DataFrame, leaks_table: Table) -> DataFrame:
    """Overwrite ``leaks_table`` with the stays that leak PII and return leak counts per hospital."""
    leaks_table.overwrite(find_leaks(unmasked_stays).filter(greatest(*LEAK_TYPES)))
    leak_counts = (
        leaks_table.read()
        .groupBy("hospital_id")
        .agg(
            *(count_if(name).alias(name) for name in LEAK_TYPES),
            count("*").alias("exposed_stays"),
        )
    )
    totals = unmasked_stays.groupBy("hospital_id").agg(count("*").alias("stays"))
    return join_null_safe(totals, leak_counts, ["hospital_id"], "left").fillna(0)


def redact_patient_pii(unmasked_stays: DataFrame) -> DataFrame:
    """Redact the patient's own PII from each stay's diagnosis description, leaving other text unchanged."""
    stays = unmasked_stays.withColumn("text", col("diagnosis_desc"))
    for pii_column in PATIENT_PII_COLUMNS:
        stays = stays.withColumn(
            "text", replace_whole_word(col("text"), col(pii_column), MASK_TEXT)
        )
    return stays.select(
        pseudonym().alias("patient_id"),
        "admission_date",
        col("text").alias("diagnosis_desc"),
        (~col("text").eqNullSafe(col("diagnosis_desc"))).alias("redacted"),
    )
