"""Helpers for comparing query results with their reference SQL, run in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa

from wardlake.definitions import load_sql_definition

# Unrounded floating-point division may differ between engines in the least significant bits.
SIGNIFICANT_DIGITS = 11


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with one view per dataset in ``data_dir``."""
    conn = duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return conn


def run_reference_sql(name: str, data_dir: Path | str) -> pa.Table:
    with connect(data_dir) as conn:
        return conn.sql(load_sql_definition(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, including duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    select_list = ", ".join(_comparison_expr(field) for field in actual.schema)
    with duckdb.connect() as conn:
        conn.register("actual", actual)
        conn.register("expected", expected)
        unexpected, missing = (
            conn.sql(
                f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right}"
            ).fetchall()
            for left, right in (("actual", "expected"), ("expected", "actual"))
        )
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"


def _normalize_type(data_type: pa.DataType) -> str:
    return str(data_type).removeprefix("large_")


def _comparison_expr(field: pa.Field) -> str:
    column = f'"{field.name}"'
    return (
        f"printf('%.{SIGNIFICANT_DIGITS}g', {column} + 0.0)"
        if pa.types.is_floating(field.type)
        else column
    )
