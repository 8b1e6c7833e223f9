"""Validation checks that fail a job before it publishes bad data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wardlake.errors import MissingColumnsError, ReconciliationError


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    """Raise an error naming ``source`` and every missing column if any required column is absent."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing_cols)}"
        )


def reconcile_row_counts(read: int, **written_counts: int) -> None:
    """Raise an error unless the row counts of the named destinations sum to the number of rows read."""
    if sum(written_counts.values()) != read:
        breakdown = " and ".join(
            f"{count} {name}" for name, count in written_counts.items()
        )
        raise ReconciliationError(f"{read} rows were read, but {breakdown}")
