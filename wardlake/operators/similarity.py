"""Find strings within a small edit distance of each other without an all-pairs comparison.

Candidate pairs come from an equi-join on blocking keys that any two similar strings must share, and
are then verified by edit distance. Short strings use deletion variants as keys. A long string has
too many variants, so it is split into ``max_distance + 1`` segments: any similar string contains
one of those segments unchanged, at nearly the same position (Li et al., Pass-Join, 2011).
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    flatten,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    when,
    xxhash64,
)

from wardlake.storage.scratch import Scratch

_MAX_SHORT_TEXT_LENGTH = 24


def deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return an array of all strings formed by deleting up to ``max_deletions`` characters."""

    def delete_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, 1))

    variants = array(text)
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants


def _segment_keys(text: Column, max_distance: int, reach: int) -> Column:
    """Return keys for the segments that ``text`` could share with a string up to ``reach`` characters longer.

    With ``reach=0``, these are the keys of the string's own segments.
    """

    def flat_map_range(
        first: int, last: int, key_fn: Callable[[Column], Column]
    ) -> Column:
        return flatten(transform(sequence(lit(first), lit(last)), key_fn))

    def hash_segment(length: Column, segment: Column) -> Column:
        start, end = (
            floor(length * i / (max_distance + 1)).cast("int")
            for i in (segment, segment + 1)
        )
        shifts = sequence(lit(-reach), lit(reach))
        return transform(
            shifts,
            lambda shift: xxhash64(
                length, segment, text.substr(start + shift + 1, end - start)
            ),
        )

    return flat_map_range(
        0,
        reach,
        lambda extra_chars: flat_map_range(
            0,
            max_distance,
            lambda segment: hash_segment(F.length(text) + extra_chars, segment),
        ),
    )


def _explode_blocking_keys(
    spellings_df: DataFrame, text: Column, max_distance: int
) -> DataFrame:
    """Return one row per spelling and blocking ``key``, flagged for indexing (``offered``) or probing (``sought``)."""
    length = F.length(text)

    def explode_keys(
        condition: Column, keys: Column, is_index: bool, is_probe: bool
    ) -> DataFrame:
        role_flags = lit(is_index).alias("offered"), lit(is_probe).alias("sought")
        return spellings_df.select(
            "*", explode(when(condition, keys)).alias("key"), *role_flags
        )

    variant_keys = transform(
        deletion_variants(text, max_distance), lambda variant: xxhash64(variant)
    )
    index_keys = _segment_keys(text, max_distance, reach=0)
    probe_keys = _segment_keys(text, max_distance, reach=max_distance)
    return (
        explode_keys(
            length <= _MAX_SHORT_TEXT_LENGTH, variant_keys, is_index=True, is_probe=True
        )
        .union(
            explode_keys(
                length > _MAX_SHORT_TEXT_LENGTH,
                index_keys,
                is_index=True,
                is_probe=False,
            )
        )
        .union(
            explode_keys(
                length + max_distance > _MAX_SHORT_TEXT_LENGTH,
                probe_keys,
                is_index=False,
                is_probe=True,
            )
        )
    )


def find_similar_spellings(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    max_distance: int,
    scratch: Scratch,
) -> DataFrame:
    """Find all pairs of distinct spellings within each block that are at most ``max_distance`` edits apart.

    Returns ``block_cols``, ``text_col``, the lexicographically greater spelling as ``other``, and
    their ``distance``. Large blocks are partitioned by blocking key, so no task receives a whole
    block. The keys are materialized because Spark would otherwise estimate their size from the
    unexploded spellings and might broadcast them.
    """
    text = col(text_col)
    other_text = col("other")
    length = F.length(text_col)
    keyed_df = scratch.save(
        _explode_blocking_keys(
            df.select(*block_cols, text_col).distinct(), text, max_distance
        )
    )
    probe_df = keyed_df.filter("sought")
    index_df = keyed_df.filter("offered").withColumnRenamed(text_col, "other")
    # Keep each pair with its shorter string first, since that is the one that probes a long string's segments.
    is_canonical_order = (length < F.length(other_text)) | (
        (length == F.length(other_text)) & (text < other_text)
    )
    return (
        probe_df.join(index_df, ["key", *block_cols])
        .filter(is_canonical_order)
        .select(
            *block_cols,
            least(text, other_text).alias(text_col),
            greatest(text, other_text).alias("other"),
            levenshtein(text, other_text, max_distance).alias("distance"),
        )
        .filter(col("distance") >= 0)
        .distinct()
    )
