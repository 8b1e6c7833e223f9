"""SQL statements that keep an external Parquet table's catalog entry in sync with its folder.

A partitioned table has two catalog entries: the physical table ``<name>__stored`` and a view
``<name>`` that exposes the rows as they were written. SQL clients therefore see the original values
without helper columns, and their filters still benefit from partition pruning.
"""

import json
import posixpath
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from wardlake.errors import TableConflictError
from wardlake.storage import files
from wardlake.storage.partitioning import (
    EXACT_SUFFIX,
    IRREGULAR_LABEL,
    MONTH_SUFFIX,
    NULL_LABEL,
    Partition,
)

STORED_SUFFIX = "__stored"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_qualified_name(name: str) -> str:
    return ".".join(_quote_identifier(part) for part in name.split("."))


def sql_text(text: str | None) -> str:
    """Return a SQL string literal. Dollar signs are escaped so Spark does not expand ``${...}`` in data."""
    if text is None:
        return "NULL"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _build_column_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in fields
    )


def get_table_metadata(spark: SparkSession, name: str) -> dict:
    """Return catalog metadata, such as ``location``, for the physical table behind ``name``."""
    table_name = (
        name + STORED_SUFFIX
        if spark.catalog.tableExists(name + STORED_SUFFIX)
        else name
    )
    return json.loads(
        spark.sql(
            f"DESCRIBE EXTENDED {_quote_qualified_name(table_name)} AS JSON"
        ).first()[0]
    ) | {"holder": table_name}


@dataclass(frozen=True)
class CatalogEntry:
    """The registration of the folder ``path``, partitioned by ``folders``, as the table ``name``."""

    spark: SparkSession
    name: str
    path: str
    folders: Sequence[str]

    @property
    def stored_name(self) -> str:
        return self.name + STORED_SUFFIX if self.folders else self.name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def verify(self) -> None:
        """Raise ``TableConflictError`` if the table type, location or partitioning differs, or the view is missing."""
        metadata = get_table_metadata(self.spark, self.name)
        if metadata["type"] != "EXTERNAL":
            raise TableConflictError(f"{self.name} is not an external table")
        if files.qualify_path(self.spark, metadata["location"]) != files.qualify_path(
            self.spark, self.path
        ):
            raise TableConflictError(
                f"{self.name} is registered at {metadata['location']}, not {self.path}"
            )
        partition_columns = metadata.get("partition_columns", [])
        if partition_columns != list(self.folders):
            raise TableConflictError(
                f"{self.name} is partitioned by {partition_columns}, not {list(self.folders)}"
            )
        if metadata["holder"] != self.stored_name:
            raise TableConflictError(
                f"{self.name} was registered without its view; drop it, which keeps its files"
            )

    def create(
        self, fields: Iterable[StructField], database_folder: str | None = None
    ) -> None:
        """Register the table without adding partitions. A new database's location defaults to the parent folder."""
        location = files.qualify_path(self.spark, self.path)
        database = self.name.rpartition(".")[0]
        if database and not self.spark.catalog.databaseExists(database):
            db_location = sql_text(database_folder or posixpath.dirname(location))
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(database)} LOCATION {db_location}"
            )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, self.folders))})"
            if self.folders
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({_build_column_ddl(fields)}) "
            f"USING parquet {partition_clause} LOCATION {sql_text(location)}"
        )
        self._declare_view()

    def declare(self, schema: StructType, drop_other_columns: bool) -> None:
        """Evolve the table to include the columns of ``schema``, creating it if it does not exist."""
        if not self.exists():
            self.create(schema)
            return
        current_types = self.column_types()
        new_fields = [field for field in schema if field.name not in current_types]
        if drop_other_columns and current_types != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            # The table is external, so dropping it does not delete its files.
            self.spark.sql(f"DROP TABLE {self._table}")
            self.create(schema)
            self.discover_partitions()
        elif new_fields:
            self.spark.sql(
                f"ALTER TABLE {self._table} ADD COLUMNS ({_build_column_ddl(new_fields)})"
            )
            self._declare_view()

    def column_types(self) -> dict[str, str]:
        return dict(self.spark.table(self.stored_name).dtypes)

    def partitions(self) -> set[Partition]:
        """Return the registered partitions. An unpartitioned table has a single partition, the empty tuple."""

        def parse_partition_value(segment: str) -> str | None:
            value = unquote(segment.partition("=")[2])
            return None if value == NULL_LABEL else value

        if not self.folders:
            return {()}
        rows = self.spark.sql(f"SHOW PARTITIONS {self._table}").collect()
        return {
            tuple(
                parse_partition_value(segment) for segment in row.partition.split("/")
            )
            for row in rows
        }

    def add_partitions(self, partitions: Collection[Partition]) -> None:
        if partitions and self.folders:
            self.spark.sql(
                f"ALTER TABLE {self._table} ADD IF NOT EXISTS {' '.join(map(self._spec, partitions))}"
            )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        if partitions and self.folders:
            self.spark.sql(
                f"ALTER TABLE {self._table} DROP IF EXISTS {', '.join(map(self._spec, partitions))}"
            )

    def discover_partitions(self) -> None:
        """Register every partition folder. A partitioned table reads as empty until they are registered."""
        if self.folders and files.exists(self.spark, self.path):
            self.spark.catalog.recoverPartitions(self.stored_name)
        self.refresh()

    def empty_partitions(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions, which dynamic partition overwrite cannot do."""
        if self._are_all(set(partitions)):
            # Writing an empty DataFrame leaves a data file behind unless the write is partitioned.
            empty_writer = self.spark.sql(
                "SELECT 0 AS value, 0 AS folder WHERE false"
            ).write.partitionBy("folder")
            empty_writer.option("partitionOverwriteMode", "static").parquet(
                self.path, mode="overwrite"
            )
            return
        data_types = (
            dtype
            for name, dtype in self.column_types().items()
            if name not in self.folders
        )
        empty_query = f"SELECT {', '.join(f'CAST(NULL AS {dtype})' for dtype in data_types)} WHERE false"
        for partition in partitions:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self._table} {self._spec(partition)} {empty_query}"
            )

    def refresh(self) -> None:
        self.spark.catalog.refreshTable(self.stored_name)

    @property
    def _table(self) -> str:
        return _quote_qualified_name(self.stored_name)

    def _are_all(self, partitions: set[Partition]) -> bool:
        """Return whether ``partitions`` covers the whole table, including partitions added by other sessions."""
        if not partitions >= self.partitions():
            return False
        self.discover_partitions()
        return partitions >= self.partitions()

    def _declare_view(self) -> None:
        """Create or replace a partitioned table's view, the SQL equivalent of ``from_stored``."""
        if not self.folders:
            return
        stored_types = self.column_types()
        outer_key = self.folders[0]
        columns = [
            name
            for name in stored_types
            if not name.endswith((EXACT_SUFFIX, MONTH_SUFFIX))
        ]
        query = (
            f"SELECT {', '.join(map(_quote_identifier, columns))} FROM {self._table}"
        )
        if outer_key + EXACT_SUFFIX in stored_types:
            restored = ", ".join(
                _quote_identifier(name + EXACT_SUFFIX if name == outer_key else name)
                for name in columns
            )
            is_irregular = (
                f"({_quote_identifier(outer_key)} <=> {sql_text(IRREGULAR_LABEL)})"
            )
            query += f" WHERE NOT {is_irregular} UNION ALL SELECT {restored} FROM {self._table} WHERE {is_irregular}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_qualified_name(self.name)} AS {query}"
        )

    def _spec(self, partition: Partition) -> str:
        assignments = (
            f"{_quote_identifier(name)} = {sql_text(value)}"
            for name, value in zip(self.folders, partition)
        )
        return f"PARTITION ({', '.join(assignments)})"
