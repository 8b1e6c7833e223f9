"""Compute a Z-order sort key that clusters rows on multiple columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

RANK_BITS = 8
_SAMPLED_ROWS_PER_RANK = 40


def compute_rank_boundaries(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return the quantile boundaries that split each column into ``2**RANK_BITS`` equal-frequency ranges.

    As in Spark's range partitioning, they come from a sample whose expected size is independent of
    the table size. Sampling affects only clustering quality, not which rows are kept.
    """
    num_ranks = 2**RANK_BITS
    fraction = min(1.0, num_ranks * _SAMPLED_ROWS_PER_RANK / max(df.count(), 1))
    sample_rows = df.select(*columns).sample(fraction, seed=0).collect()
    boundaries = {}
    for name in columns:
        values = sorted(row[name] for row in sample_rows if row[name] is not None)
        boundaries[name] = (
            [values[rank * len(values) // num_ranks] for rank in range(num_ranks)]
            if values
            else []
        )
    return boundaries


def with_z_value(
    df: DataFrame, boundaries: dict[str, list], output_col: str
) -> DataFrame:
    """Add the Z-value as ``output_col`` by interleaving the bits of each column's rank. Nulls rank lowest.

    A binary search over the boundaries yields a rank's most significant bit first, which matches
    the interleaving order, so each search step appends one bit per column.
    """
    boundary_arrays = {
        column: lit(values) for column, values in boundaries.items() if values
    }
    if len(boundary_arrays) * RANK_BITS > 63:
        raise ValueError(f"at most {63 // RANK_BITS} columns can be clustered together")
    rank_cols = {
        column: f"_rank_{index}" for index, column in enumerate(boundary_arrays)
    }
    df = df.withColumns(
        {output_col: lit(0).cast("bigint"), **dict.fromkeys(rank_cols.values(), lit(0))}
    )
    for bit in reversed(range(RANK_BITS)):
        updates = {output_col: col(output_col)}
        for column, rank_col in rank_cols.items():
            in_upper_half = when(
                col(column) >= boundary_arrays[column][col(rank_col) + 2**bit], 1
            ).otherwise(0)
            updates[rank_col] = col(rank_col) + in_upper_half * 2**bit
            updates[output_col] = updates[output_col] * 2 + in_upper_half
        df = df.withColumns(updates)
    return df.drop(*rank_cols.values())
