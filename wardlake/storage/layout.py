"""Sort, cluster and compact a table's files so that readers open fewer of them. Row values are unchanged."""

import logging
import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from wardlake.operators.guards import require_columns
from wardlake.operators.zorder import compute_rank_boundaries, with_z_value
from wardlake.storage.files import LISTING_SCHEMA, has_data_files
from wardlake.storage.partitioning import Partition, partition_key, partition_key_column
from wardlake.storage.table import FILE, LayoutStrategy, Table, balanced

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# Files that reach this fraction of the target size are not worth compacting.
_FULL_FILE_RATIO = 0.75


def sorted_on(*columns: str) -> LayoutStrategy:
    """Return a layout of evenly sized files sorted by ``columns``, so filters can skip Parquet pages."""

    def apply_layout(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        return balanced(df, partition_columns).sortWithinPartitions(
            *partition_columns, *columns
        )

    return apply_layout


def clustered_by(
    reference_df: DataFrame, columns: Sequence[str], num_files: int
) -> LayoutStrategy:
    """Return a Z-order layout on ``columns``, based on the value distribution of ``reference_df``."""
    boundaries = compute_rank_boundaries(reference_df, columns)

    def apply_layout(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        # Salt with a row hash so a skewed combination of values can span several files.
        keyed_df = with_z_value(
            df.withColumn("_spread", xxhash64(*df.columns)), boundaries, "_z"
        )
        repartitioned_df = keyed_df.repartitionByRange(
            num_files, *partition_columns, "_z", "_spread"
        )
        return repartitioned_df.sortWithinPartitions(*partition_columns, "_z").drop(
            "_z", "_spread"
        )

    return apply_layout


def get_file_statistics(table: Table) -> DataFrame:
    """Return ``files`` and ``bytes`` totals grouped by partition values, using only the file listing."""
    aggregations = count("*").alias("files"), zeroifnull(F.sum("length")).alias("bytes")
    return (
        _list_table_files(table).groupBy(*table.partitioning.folders).agg(*aggregations)
    )


def cluster(
    table: Table,
    columns: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
) -> None:
    """Rewrite a table in Z-order so that a filter on any one of ``columns`` can skip most of its files."""
    if table.partitioning.column in columns:
        raise ValueError(
            f"{table.partitioning.column} is a partition column; its folders already separate it"
        )
    table.recover()
    df = table.read()
    require_columns(df, columns, table.name)
    total_bytes = sum(
        partition.bytes for partition in get_file_statistics(table).collect()
    )
    num_files = max(min_files, math.ceil(total_bytes / target_file_bytes))
    table.replace_partitions(
        df, table.partitions(), clustered_by(df, columns, num_files)
    )
    log.info(
        "%s: clustered on %s in %d ranges", table.name, ", ".join(columns), num_files
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each partition's small files if that at least halves their count. Full-size files are not rewritten.

    A partition smaller than the target size is compacted into a single file.
    """
    table.recover()
    table.register()
    partition_columns = table.partitioning.folders
    size = col("length")
    partition_window = Window.partitionBy(partition_key_column(partition_columns))
    total_bytes = F.sum(size).over(partition_window)
    small_files = (
        _list_table_files(table)
        .withColumn(
            "is_small",
            (size < _FULL_FILE_RATIO * target_file_bytes)
            | (total_bytes < target_file_bytes),
        )
        .filter("is_small")
        .withColumn("needed", greatest(ceil(total_bytes / target_file_bytes), lit(1)))
        .withColumn(
            "is_crowded", count("*").over(partition_window) >= 2 * col("needed")
        )
        .filter("is_crowded")
        .select(FILE, "needed", *partition_columns)
        .collect()
    )
    if input_files := {
        name: tuple(partition_values) for name, _, *partition_values in small_files
    }:
        file_counts = {
            tuple(partition_values): num_files
            for _, num_files, *partition_values in small_files
        }
        table.replace_files(
            table.read_files(input_files),
            input_files,
            _repartition_by_file_count(file_counts),
        )
    log.info("%s: %d small files merged", table.name, len(input_files))


def _list_table_files(table: Table) -> DataFrame:
    """List each data file with its ``FILE`` column, ``length`` and partition values, without opening it."""
    schema = ", ".join(
        [LISTING_SCHEMA, *(f"`{name}` string" for name in table.partitioning.folders)]
    )
    if not has_data_files(table.spark, table.path):
        return table.spark.createDataFrame([], f"{schema}, {FILE} string")
    files_df = table.spark.read.format("binaryFile").schema(schema).load(table.path)
    return files_df.withColumn(FILE, expr(table.file_in_scan))


def _repartition_by_file_count(file_counts: dict[Partition, int]) -> LayoutStrategy:
    """Return a layout with the given file count per partition, hashing rows across one task per file."""

    def apply_layout(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
        plan = pa.table(
            {
                "_key": [*map(partition_key, file_counts)],
                "_first": task_offsets,
                "_files": [*file_counts.values()],
            }
        )
        plan_df = broadcast(df.sparkSession.createDataFrame(plan))
        file_index = pmod(xxhash64(monotonically_increasing_id()), col("_files"))
        return (
            df.join(plan_df, partition_key_column(partition_columns) == col("_key"))
            .repartitionById(num_tasks, (col("_first") + file_index).cast("int"))
            .drop(*plan.column_names)
        )

    return apply_layout
