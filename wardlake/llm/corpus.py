"""Shared helpers for corpus operators: word splitting, document keys, sampling and salted joins."""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    regexp_extract_all,
    replace,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wardlake.operators.joins import NUM_SALT_BUCKETS

# Words are separated by ASCII whitespace only.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8("text"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def remove_characters(text: Column, characters: str) -> Column:
    """Remove the given ASCII characters from ``text``. Byte replacement is cheaper than decoding for a regex."""
    for character in characters:
        text = replace(text, lit(character))
    return text


def document_key() -> Column:
    """Return a non-null key that identifies a document and sorts by ``doc_id``, nulls last."""
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name to avoid collisions with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct only once."""
    temp_col = temp_column_name()
    docs_with_struct = docs.withColumn(temp_col, struct_expr)
    fields = docs_with_struct.schema[temp_col].dataType.names
    return docs_with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each document key in the single-column DataFrame ``keys``.

    Rows with the same key are deduplicated using the other columns as tiebreakers, so the result is
    deterministic across reruns.
    """
    key_col = temp_column_name()
    row_number_col = temp_column_name()
    aliases = [
        name if name.lower() in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    tiebreakers = [
        col(name).cast("string").asc_nulls_last()
        for name in aliases
        if name.lower() != "text"
    ]
    return (
        docs.toDF(*aliases)
        .withColumn(key_col, document_key())
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(*tiebreakers)),
        )
        .filter(col(row_number_col) == 1)
        .join(keys.toDF(key_col), key_col, "semi")
        .select(*aliases)
        .toDF(*docs.columns)
    )


def with_group_decisions(
    df: DataFrame,
    key_col: str,
    aggregates: Sequence[Column],
    salt_by: str,
    transform_groups: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Aggregate ``df`` by a non-null key, add columns with ``transform_groups``, and join the result back.

    The join is salted to mitigate skew. Each aggregated row is replicated once per salt value present
    in its group, so a hot key is spread across many tasks.
    """
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(NUM_SALT_BUCKETS)))
    groups = transform_groups(
        salted.groupBy(key_col).agg(*aggregates, collect_set("_salt").alias("_salt"))
    )
    return salted.join(
        groups.withColumn("_salt", explode("_salt")).hint("merge"), [key_col, "_salt"]
    ).drop("_salt")


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1), so task retries produce the same result."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def bounded_sample(df: DataFrame, sample_size: int, random_value: Column) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest uniform ``random_value``, plus any ties at the cutoff.

    Only the random values are sorted, after filtering out those too high to plausibly be selected.
    """
    row_count = df.count()
    if row_count <= sample_size:
        return df
    prefilter_threshold = (sample_size + 6 * math.sqrt(sample_size) + 20) / row_count
    lowest_values = (
        df.filter(random_value < prefilter_threshold)
        .select(random_value.alias("draw"))
        .orderBy("draw")
        .limit(sample_size)
    )
    return df.filter(random_value <= lit(lowest_values.agg(F.max("draw")).first()[0]))
