"""Count the words or n-grams in a corpus and sum their values per document.

The vocabulary grows with the corpus, so it stays distributed. Only the most frequent items, which
cover most of any text, are broadcast. The rest are looked up with a join, so the sums do not depend
on how many items are broadcast. The join is salted because an item unseen in training can still be
a hot key.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wardlake.llm.corpus import document_key, sanitized_text
from wardlake.llm.workers import make_arrow_udf, iter_chunks, distribute_package
from wardlake.storage.scratch import Scratch

# Maps an array of texts to a flat array of items and the index of each item's source text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MAX_BROADCAST_ITEMS = 500_000
_MAX_BROADCAST_ITEM_BYTES = 100

# A task flushes its partial counts once its buffer exceeds this many rows.
_MAX_BUFFERED_COUNTS = 1_000_000

ROWS_PER_SALT = 1_000

# Limit on hot keys to salt; their hashes are broadcast. Any item beyond the limit accounts for at
# most about 1 / _MAX_SALTED_ITEMS of the rows.
_MAX_SALTED_ITEMS = 50_000


def flatten_string_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened non-empty strings and the parent list index of each."""
    items = lists.flatten()
    is_non_empty = pc.not_equal(items, "")
    return (
        items.filter(is_non_empty),
        pc.list_parent_indices(lists).filter(is_non_empty).to_numpy(),
    )


def count_items(
    df: DataFrame,
    splitter: Splitter,
    item_type: str,
    group_cols: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Return the ``count`` of each ``item`` by ``group_cols``, pre-aggregating in each task before the shuffle."""
    distribute_package(df.sparkSession)
    keys = [*group_cols, "item"]
    is_weighted = weight is not None

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.select([*keys, "count_sum"]).rename_columns([*keys, "count"])

    def count_chunk(chunk: pa.RecordBatch) -> pa.Table:
        items, text_indices = splitter(chunk["text"])
        if not group_cols and not is_weighted:
            return pa.table(pc.value_counts(items).flatten(), ["item", "count"])
        columns = {
            name: chunk[name].take(text_indices) for name in (*group_cols, "count")
        }
        return merge_counts([pa.table({**columns, "item": items})])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches):
            buffer.append(count_chunk(chunk))
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    count = weight if is_weighted else lit(1)
    texts_df = df.select(
        *group_cols, sanitized_text().alias("text"), count.cast("bigint").alias("count")
    )
    schema = texts_df.select(
        *group_cols, lit(None).cast(item_type).alias("item"), "count"
    ).schema
    return (
        texts_df.mapInArrow(count_partition, schema)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )


def is_short_item() -> Column:
    """Check that an item is short enough to broadcast, so that a row limit also bounds the size in bytes."""
    return octet_length(col("item").cast("string")) <= _MAX_BROADCAST_ITEM_BYTES


def get_most_frequent(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram threshold to avoid a sort."""
    count_bin = floor(8 * log2("count"))
    threshold, remaining = float("inf"), limit
    for bin_index, bin_size in sorted(
        counts_df.groupBy(count_bin).agg(F.count("*")).collect(), reverse=True
    ):
        if bin_size > remaining:
            break
        threshold = bin_index
        remaining = remaining - bin_size
    return counts_df.filter(count_bin >= threshold)


def with_item_values(
    df: DataFrame, values_df: DataFrame, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Left join ``df`` (columns ``row`` and ``item``) to ``values_df`` (one row per item), salting hot keys.

    Rows are counted first, and each item gets one ``salt`` per ``rows_per_salt`` rows. Only the
    values of hot keys are replicated, and their rows are spread across multiple tasks.
    """
    item_hash = xxhash64("item")
    count = col("count")
    num_salts = coalesce("salts", lit(1))
    skewed_counts_df = Scratch(df.sparkSession).save(
        df.groupBy(item_hash.alias("code")).count().filter(count > rows_per_salt)
    )
    hot_keys_df = get_most_frequent(skewed_counts_df, _MAX_SALTED_ITEMS).select(
        "code", ceil(count / rows_per_salt).alias("salts")
    )

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return input_df.join(
            broadcast(hot_keys_df), item_hash == col("code"), "left"
        ).select(*input_df.columns, salt.alias("salt"))

    replicated_df = with_salt(values_df, explode(sequence(lit(0), num_salts - 1)))
    return with_salt(df, pmod(xxhash64("row"), num_salts)).join(
        replicated_df.hint("merge"), ["item", "salt"], "left"
    )


def sum_per_document(
    docs: DataFrame,
    splitter: Splitter,
    vocab_df: DataFrame,
    lookup_fn: Callable[[DataFrame], DataFrame],
    broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Return each row's ``document`` key, its number of ``items`` and the sums of their values.

    ``vocab_df`` has ``item``, ``count`` and the value columns. ``lookup_fn`` adds the same value columns
    for any ``item``, including out-of-vocabulary ones. ``splitter`` must return items ordered by text index.
    """
    spark = docs.sparkSession
    value_cols = [name for name in vocab_df.columns if name not in ("item", "count")]
    frequent_df = get_most_frequent(vocab_df.filter(is_short_item()), broadcast_items)
    broadcast_vocab = spark.sparkContext.broadcast(frequent_df.drop("count").toArrow())

    def sum_frequent(texts: pa.Array) -> pa.StructArray:
        items, text_indices = splitter(texts)
        vocab_indices = (
            pc.index_in(items, broadcast_vocab.value["item"]).fill_null(-1).to_numpy()
        )
        rare_indices = np.flatnonzero(vocab_indices < 0)
        bounds = np.arange(len(texts) + 1, dtype=text_indices.dtype)
        values = (
            np.append(broadcast_vocab.value[name].to_numpy(), 0.0)[vocab_indices]
            for name in value_cols
        )
        sums = [
            np.bincount(text_indices, value, len(texts)).astype(np.float64)
            for value in values
        ]
        rare_items = pa.ListArray.from_arrays(
            np.searchsorted(text_indices[rare_indices], bounds),
            items.take(rare_indices),
        )
        item_counts = np.diff(np.searchsorted(text_indices, bounds))
        return pa.StructArray.from_arrays(
            [item_counts, *sums, rare_items], ["items", *value_cols, "rare"]
        )

    fields = [
        "items bigint",
        *(f"{name} double" for name in value_cols),
        f"rare array<{dict(vocab_df.dtypes)['item']}>",
    ]
    sum_frequent_udf = make_arrow_udf(spark, sum_frequent, ", ".join(fields))
    partial_sums_df = Scratch(spark).save(
        docs.select(
            document_key().alias("document"),
            sum_frequent_udf(sanitized_text()).alias("sums"),
        ).select(monotonically_increasing_id().alias("row"), "document", "sums.*")
    )
    rare_sums_df = (
        lookup_fn(partial_sums_df.select("row", explode("rare").alias("item")))
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in value_cols)).alias("rest"))
    )
    totals = [
        (col(name) + coalesce(col("rest")[name], lit(0.0))).alias(name)
        for name in value_cols
    ]
    return partial_sums_df.join(rare_sums_df, "row", "left").select(
        "document", "items", *totals
    )
