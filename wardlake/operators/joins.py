"""Join helpers for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Maximum number of tasks that the rows of one hot key can be spread across.
NUM_SALT_BUCKETS = 1024

# Bloom filter sizing: one 64-bit word for every few keys, capped at 16 MB.
_KEYS_PER_WORD = 8
_FEWEST_WORDS, _MOST_WORDS = 2**10, 2**21


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into candidate matches for ``keys_df`` and definite non-matches.

    Only the candidates need to be joined. The Bloom filter's size is capped, so very large key sets
    cause more false positives, but never false negatives. Rows with equal keys land in the same
    output, even across calls. ``keys_df`` is read several times and may contain duplicates and nulls.
    """
    num_keys = keys_df.count()
    num_words = min(
        max(2 ** (num_keys // _KEYS_PER_WORD).bit_length(), _FEWEST_WORDS), _MOST_WORDS
    )
    bits_per_key = min(max(48 * num_words // (num_keys + 1), 1), 3)
    # Equal values of different types hash differently, so columns with mismatched types cannot rule a row out.
    key_hash = xxhash64(
        lit(0), *(name for name, dtype in keys_df.dtypes if (name, dtype) in df.dtypes)
    )
    word_index = shiftright("_digest", 32).bitwiseAND(num_words - 1)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_digest, {6 * i}) & 63))"
            for i in range(bits_per_key)
        )
    )

    bloom_df = (
        keys_df.select(key_hash.alias("_digest"))
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    probed_df = df.withColumn("_digest", key_hash).join(
        broadcast(bloom_df), word_index == col("_word"), "left"
    )
    might_match = zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    candidates_df, unmatched_df = (
        probed_df.filter(cond).drop("_digest", "_word", "_bits")
        for cond in (might_match, ~might_match)
    )
    return candidates_df, unmatched_df


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows that match ``keys_df``, plus any false positives. See ``split_by_bloom_filter``."""
    return split_by_bloom_filter(df, keys_df)[0]


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, spread_by: str
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    This is a skew-safe equivalent of a window over ``keys``. Rows are salted by ``spread_by``,
    which should vary within a group. Each group's aggregates are replicated only for the salts that
    occur in it, so small groups avoid needless replication and hot groups are joined across many tasks.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))
    salted_aggs_df = (
        salted_df.groupBy(*keys)
        .agg(*agg_exprs, collect_set("_salt").alias("_salt"))
        .withColumn("_salt", explode("_salt"))
    )
    return join_null_safe(salted_df, salted_aggs_df, [*keys, "_salt"]).drop("_salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join to a lookup table with one row per ``key``, salting to spread hot keys across tasks."""
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(NUM_SALT_BUCKETS)))
    salted_lookup_df = lookup_df.join(salted_df.select(key, "_salt").distinct(), key)
    return join_null_safe(salted_df, salted_lookup_df, [key, "_salt"], "left").drop(
        "_salt"
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join on all columns of ``keys_df``, prefiltering with a Bloom filter to reduce the shuffle."""
    return join_null_safe(
        apply_bloom_filter(df, keys_df), keys_df, keys_df.columns, "semi"
    )


def bloom_anti_join(
    df: DataFrame, keys_df: DataFrame, regroup_by: Sequence[str] = ()
) -> DataFrame:
    """Anti join on ``keys_df``. Only Bloom filter candidates are shuffled, and ``regroup_by`` can rebalance them."""
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df)
    false_positives_df = join_null_safe(candidates_df, keys_df, keys_df.columns, "anti")
    return unmatched_df.union(
        false_positives_df.hint("rebalance", *regroup_by)
        if regroup_by
        else false_positives_df
    )
