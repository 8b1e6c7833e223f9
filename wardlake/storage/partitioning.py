"""Lossless mapping of rows to partition directories.

Not every string is a safe partition value: Spark reads the empty string back as null, and a long value,
such as free text entered in the hospital column, fails the whole write. Rows with such a value are
written to the ``__IRREGULAR__`` partition, with the original value in a ``<name>__exact`` column. All
other values are ordinary Hive-style partitions that any SQL client can filter on.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lpad,
    month,
    octet_length,
    when,
    year,
)

IRREGULAR_LABEL = "__IRREGULAR__"
NULL_LABEL = "__HIVE_DEFAULT_PARTITION__"
EXACT_SUFFIX = "__exact"
MONTH_SUFFIX = "__month"

# Escaping can triple a value's length, and file systems limit names to 255 bytes.
_MAX_LABEL_BYTES = 72
_FORBIDDEN_LABEL_CHAR = "\0"

# One label per partition column; None represents the null partition.
Partition = tuple[str | None, ...]


def _is_valid_folder_label(value: Column) -> Column:
    return value.isNull() | (
        octet_length(value).between(1, _MAX_LABEL_BYTES)
        & ~value.isin(IRREGULAR_LABEL, NULL_LABEL)
        & ~value.contains(_FORBIDDEN_LABEL_CHAR)
    )


def folder_label(value: Column) -> Column:
    """Return the partition label for ``value``, or ``IRREGULAR_LABEL`` if it is unsafe in a directory name."""
    return when(_is_valid_folder_label(value), value).otherwise(IRREGULAR_LABEL)


def _month_label(date_col: str) -> Column:
    """Return the month partition label for a date or timestamp column, such as ``2024-03``."""
    return concat(
        year(date_col).cast("string"),
        lit("-"),
        lpad(month(date_col).cast("string"), 2, "0"),
    )


def partition_key(partition: Partition) -> str:
    """Return a string key that uniquely identifies a partition."""
    return _FORBIDDEN_LABEL_CHAR.join(
        NULL_LABEL if label is None else label for label in partition
    )


def partition_key_column(partition_cols: Sequence[str]) -> Column:
    """Build a stored row's ``partition_key`` from partition columns only, so filters on it prune partitions."""
    return concat_ws(
        _FORBIDDEN_LABEL_CHAR,
        *(coalesce(name, lit(NULL_LABEL)) for name in partition_cols)
    )


@dataclass(frozen=True)
class Partitioning:
    """Partitions by the string column ``column``, then by the month of ``month_of``; both are optional.

    Month partitions suit tables that are updated in place: a batch rewrites only the affected
    months rather than the table's whole history.
    """

    column: str | None = None
    month_of: str | None = None

    @property
    def month_folder(self) -> str | None:
        return self.month_of and self.month_of + MONTH_SUFFIX

    @property
    def folders(self) -> tuple[str, ...]:
        """The table's partition columns, outermost first."""
        return tuple(name for name in (self.column, self.month_folder) if name)

    def to_stored(self, df: DataFrame) -> DataFrame:
        """Convert ``df`` to its storage schema by deriving the partition labels."""
        derived_cols = {}
        if self.column:
            value = col(self.column)
            derived_cols[self.column + EXACT_SUFFIX] = when(
                ~_is_valid_folder_label(value), value
            )
            derived_cols[self.column] = folder_label(value)
        if self.month_of:
            derived_cols[self.month_folder] = _month_label(self.month_of)
        return df.withColumns(derived_cols) if derived_cols else df

    def decided_by(self, columns: Collection[str]) -> "Partitioning":
        """Return a partitioning with only the levels that can be derived from ``columns``."""
        return Partitioning(
            *(
                name if name in columns else None
                for name in (self.column, self.month_of)
            )
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions that ``df`` maps to: one entry per partition, not per row."""
        if not self.folders:
            return set() if df.isEmpty() else {()}
        return {
            tuple(row)
            for row in self.to_stored(df).select(*self.folders).distinct().collect()
        }

    def within(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches stored rows in any of ``partitions``."""
        return partition_key_column(self.folders).isin(
            [partition_key(partition) for partition in partitions]
        )


def from_stored(stored_df: DataFrame) -> DataFrame:
    """Reverse ``Partitioning.to_stored``, restoring the original columns and values.

    The irregular partition is read in a separate branch of a union, so that a filter on the
    partition column still prunes the other partitions.
    """
    df = stored_df.drop(
        *(name for name in stored_df.columns if name.endswith(MONTH_SUFFIX))
    )
    for exact_col in (
        name for name in stored_df.columns if name.endswith(EXACT_SUFFIX)
    ):
        partition_col = exact_col.removesuffix(EXACT_SUFFIX)
        is_irregular = col(partition_col).eqNullSafe(IRREGULAR_LABEL)
        restored_df = df.filter(is_irregular).withColumn(partition_col, col(exact_col))
        df = df.filter(~is_irregular).unionByName(restored_df).drop(exact_col)
    return df
