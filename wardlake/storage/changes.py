"""Copy-on-write row-level changes. Only files containing deleted or updated rows are rewritten.

Input rows and keys are read several times, so callers should pass materialized DataFrames. Keys may
be null. Every function in this module is idempotent.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit

from wardlake.operators.joins import bloom_semi_join, bloom_anti_join
from wardlake.storage.partitioning import from_stored
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import (
    FILE,
    LayoutStrategy,
    StoredFiles,
    Table,
    as_computed,
    balanced,
    per_task,
)


def read_matching_rows(
    table: Table, keys_df: DataFrame, located: bool = False
) -> DataFrame:
    """Return the table rows that match ``keys_df``, using all of its columns as the join key."""
    return bloom_semi_join(table.read_near(keys_df, located), keys_df)


def delete_where(table: Table, condition: Column) -> None:
    """Delete the rows where ``condition`` is true. The remaining rows are not repartitioned."""
    table.recover()
    if stale_files := table.files_of(
        from_stored(table.read_stored(located=True)).filter(condition)
    ):
        table.replace_files(
            table.read_files(stale_files).filter(~condition.eqNullSafe(True)),
            stale_files,
            as_computed,
        )


def delete_rows(table: Table, keys_df: DataFrame) -> None:
    """Delete the rows that match ``keys_df``."""
    table.recover()
    if stale_files := table.files_of(read_matching_rows(table, keys_df, located=True)):
        table.replace_files(
            _read_unmatched_rows(table, stale_files, keys_df), stale_files, per_task
        )


def replace_rows(
    table: Table,
    keys_df: DataFrame,
    replacements_df: DataFrame,
    matched_df: DataFrame | None = None,
    arrange: LayoutStrategy = balanced,
) -> None:
    """Delete the rows that match ``keys_df`` and insert ``replacements_df`` in a single commit.

    Files with no matching rows are not rewritten. To skip the lookup, pass freshly read matches as
    ``matched_df``, including their file and partition columns.
    """
    table.recover()
    if not table.exists():
        table.append(replacements_df, arrange)
    elif stale_files := table.files_of(
        read_matching_rows(table, keys_df, located=True)
        if matched_df is None
        else matched_df
    ):
        unmatched_df = _read_unmatched_rows(table, stale_files, keys_df)
        table.replace_files(
            unmatched_df.unionByName(replacements_df, allowMissingColumns=True),
            stale_files,
            arrange,
        )
    elif not replacements_df.isEmpty():
        table.replace_partitions(replacements_df, (), arrange)


def upsert(
    table: Table,
    source_df: DataFrame,
    key_columns: Sequence[str],
    arrange: LayoutStrategy = balanced,
) -> None:
    """Upsert ``source_df`` by ``key_columns``, replacing matching rows in any partition."""
    replace_rows(table, source_df.select(*key_columns), source_df, arrange=arrange)


def synchronize(
    table: Table,
    scope_df: DataFrame,
    source_df: DataFrame,
    key_columns: Sequence[str],
    audit_columns: Mapping[str, Column],
    arrange: LayoutStrategy = balanced,
) -> None:
    """Synchronize the table rows that match ``scope_df`` with ``source_df``.

    New and changed rows are written with ``audit_columns``, rows missing from the source are
    deleted, and unchanged rows keep their existing audit values.
    """
    table.recover()
    if not table.exists():
        table.append(source_df.withColumns(dict(audit_columns)), arrange)
        return
    target_df = read_matching_rows(table, scope_df, located=True).select(
        *source_df.columns, FILE
    )
    net_count = col("_surplus")
    combined_df = target_df.withColumn("_surplus", lit(1)).union(
        source_df.select("*", lit(None), lit(-1))
    )
    with Scratch(table.spark) as scratch:
        counts_df = combined_df.groupBy(*source_df.columns).agg(
            F.sum(net_count).alias("_surplus"), collect_set(FILE).alias(FILE)
        )
        diff_df = scratch.save(counts_df.filter(net_count != 0))
        stale_df = diff_df.filter(net_count > 0).withColumn(FILE, explode(FILE))
        new_df = diff_df.filter(net_count < 0).select(*source_df.columns)
        replace_rows(
            table,
            stale_df.select(*key_columns),
            new_df.withColumns(dict(audit_columns)),
            stale_df,
            arrange,
        )


def _read_unmatched_rows(
    table: Table, data_files: StoredFiles, keys_df: DataFrame
) -> DataFrame:
    column = table.partitioning.column
    return bloom_anti_join(
        table.read_files(data_files), keys_df, regroup_by=[column] if column else []
    )
