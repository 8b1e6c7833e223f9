"""Row numbering and top-N selection, per group or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
)

from wardlake.storage.scratch import Scratch


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle, so a hot
    key sends only ``n`` rows per input partition to its reducer. This applies for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``recency_cols`` descending with nulls last."""
    return top_n_per_key(
        df, keys, [desc(column) for column in recency_cols], 1, "_rank"
    ).drop("_rank")


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading ``rank_no`` column. Only those rows move to a single partition."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def with_sequential_ids(
    df: DataFrame, id_col: str, start_id: int, scratch: Scratch
) -> DataFrame:
    """Add consecutive IDs from ``start_id``, following any sort order. Only partition sizes go to a single task."""
    indexed_df = scratch.save(
        df.withColumns(
            {"_task": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats_df = indexed_df.groupBy("_task").agg(
        count("*").alias("size"), F.min("_id").alias("start")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_task")) - col("size")
    offsets_df = partition_stats_df.select(
        "_task", (start_id + preceding_count - col("start")).alias("_shift")
    )
    return indexed_df.join(broadcast(offsets_df), "_task").select(
        (col("_id") + col("_shift")).alias(id_col), *df.columns
    )
