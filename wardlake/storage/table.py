"""A Parquet table registered in the catalog. Its files are only ever deleted by Spark's own overwrite.

Plain Parquet has no transactions, so a table supports one writer at a time. Given a single writer:

* a change is written once, to a staging directory, so a failed write leaves existing rows readable;
* unchanged files are carried over by renaming, without being read or rewritten;
* all staged files are then moved into place. After a crash, the next writer completes the commit;
* readers never modify files, and raise a clear error while a commit is incomplete.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, collect_set, count, expr
from pyspark.sql.types import StringType, StructField, StructType

from wardlake.errors import TableConflictError
from wardlake.session import SCAN_SETTINGS, WRITE_SETTINGS, defaults
from wardlake.storage import files
from wardlake.storage.catalog import CatalogEntry, get_table_metadata, sql_text
from wardlake.storage.partitioning import (
    MONTH_SUFFIX,
    Partition,
    Partitioning,
    from_stored,
)
from wardlake.storage.staging import APPLIED, CLEARED, STAGED, Staging

log = logging.getLogger(__name__)

# Controls how rows are distributed across files. Takes the DataFrame and the partition column names.
LayoutStrategy = Callable[[DataFrame, Sequence[str]], DataFrame]

# Maps each data file's path, relative to the table directory, to its partition.
StoredFiles = Mapping[str, Partition]

# Column that holds each row's data file path when reading with ``located=True``.
FILE = "_file"

# Opening a file has a fixed cost regardless of row count, so small partitions are written in
# parallel. AQE would otherwise coalesce them into a single task based on size alone.
_FOLDER_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB"
}


def balanced(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Rebalance into evenly sized files: one per small partition, with skewed partitions split across tasks."""
    return rows.hint("rebalance", *folders)


def as_computed(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Keep one file per task with no shuffle. Suits unpartitioned tables with evenly distributed rows."""
    return rows


def per_task(rows: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Keep one file per task and partition to avoid shuffling wide rows.

    Month-partitioned tables are rebalanced instead, as they would get too many files.
    """
    return (
        balanced(rows, folders)
        if any(name.endswith(MONTH_SUFFIX) for name in folders)
        else rows
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table by name, raising an error if it has an incomplete commit."""
    if location := get_table_metadata(spark, name).get("location"):
        Staging(spark, location).require_finished()
    return spark.table(name)


@dataclass(frozen=True)
class Table:
    """A table handle for writers. Read-only jobs use ``read_table``."""

    spark: SparkSession
    name: str
    path: str
    partitioning: Partitioning = Partitioning()

    def companion(
        self, suffix: str, partitioning: Partitioning = Partitioning()
    ) -> "Table":
        """Return an auxiliary table stored alongside this one, such as its load log."""
        return Table(
            self.spark,
            f"{self.name}_{suffix}",
            f"{self.path.rstrip('/')}_{suffix}",
            partitioning,
        )

    def exists(self) -> bool:
        return (
            self._entry.exists()
            or files.has_data_files(self.spark, self.path)
            or bool(self.staging.unfinished_state())
        )

    def recover(self) -> None:
        """Complete a previous writer's interrupted commit. Call this before reading a table to update it."""
        if state := self.staging.unfinished_state():
            self._finish_change(state)
            log.warning("finished an interrupted change of %s", self.name)

    def register(self, schema: StructType | None = None) -> None:
        """Register the existing directory and all its partitions in the catalog. This is idempotent.

        Without ``schema``, a newly registered table gets the merged schema of all its files.
        """
        if schema is not None:
            self._entry.create(schema)
        is_registered = self._entry.exists()
        if not self._open():
            raise FileNotFoundError(
                f"{self.path} holds no data to register as {self.name}"
            )
        if is_registered:
            self._entry.discover_partitions()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        stored_df = self.read_stored()
        return from_stored(
            stored_df
            if partitions is None
            else stored_df.filter(self.partitioning.within(partitions))
        )

    def read_near(self, keys_df: DataFrame, located: bool = False) -> DataFrame:
        """Read the rows that could match ``keys_df``, pruning partitions where its columns allow."""
        spec = self.partitioning.decided_by(keys_df.columns)
        df = self.read_stored(located)
        return from_stored(
            df.filter(spec.within(spec.partitions_of(keys_df))) if spec.folders else df
        )

    def read_files(self, data_files: StoredFiles) -> DataFrame:
        """Read the given data files without opening any others."""
        pruned_df = self.read_stored().filter(
            self.partitioning.within(set(data_files.values()))
        )
        paths_sql = ", ".join(map(sql_text, data_files or [None]))
        return from_stored(pruned_df.filter(f"{self.file_in_scan} IN ({paths_sql})"))

    def read_stored(self, located: bool = False) -> DataFrame:
        """Read rows in their storage schema, with partition labels. ``located`` adds the ``FILE`` column."""
        self._open()
        stored_df = self.spark.table(self._entry.stored_name)
        return (
            stored_df.withColumn(FILE, expr(self.file_in_scan))
            if located
            else stored_df
        )

    def files_of(self, located: DataFrame) -> StoredFiles:
        """Collect the distinct data files in the ``FILE`` column of ``located``: one entry per file, not per row."""
        files_df = (
            self.partitioning.to_stored(located)
            .select(FILE, *self.partitioning.folders)
            .distinct()
        )
        return {path: tuple(labels) for path, *labels in files_df.collect()}

    def partitions(self) -> set[Partition]:
        """Return the registered partitions. An unpartitioned table has one partition with no labels."""
        return self._entry.partitions() if self._open() else set()

    def append(self, rows: DataFrame, layout: LayoutStrategy = balanced) -> int:
        """Append rows without modifying existing files and return the row count. New columns extend the schema."""
        self._prepare_for(rows)
        row_count, schema, written_partitions = self._write_files(
            rows, layout, self.path, "append"
        )
        self._announce(schema, written_partitions)
        return row_count

    def overwrite(self, rows: DataFrame, layout: LayoutStrategy = balanced) -> int:
        """Overwrite the data and schema with ``rows``, which may be derived from the table itself."""
        self.recover()
        if not self._open():
            return self.append(rows, layout)
        self._entry.discover_partitions()
        return self._change(rows, layout, self._entry.partitions(), {}, new_schema=True)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[Partition],
        layout: LayoutStrategy = balanced,
    ) -> int:
        """Atomically truncate ``partitions`` and insert ``rows``, leaving files in other partitions untouched.

        The rows may belong to any partition and may be derived from the table itself.
        """
        self._prepare_for(rows)
        return self._change(rows, layout, partitions, {}, new_schema=False)

    def replace_files(
        self,
        rows: DataFrame,
        stale_files: StoredFiles,
        layout: LayoutStrategy = balanced,
    ) -> int:
        """Atomically replace the rows in ``stale_files`` with ``rows``.

        The affected partitions are overwritten, and their other files are carried over unchanged.
        """
        self._prepare_for(rows)
        partition_by_dir = {
            dirname(path): partition for path, partition in stale_files.items()
        }
        existing_files = files.list_data_files(self.spark, self.path, partition_by_dir)
        if missing := stale_files.keys() - existing_files:
            raise TableConflictError(
                f"{self.name} was changed meanwhile: it no longer holds {min(missing)}"
            )
        retained_files = {
            path: partition_by_dir[dirname(path)]
            for path in existing_files.difference(stale_files)
        }
        return self._change(
            rows,
            layout,
            set(partition_by_dir.values()),
            retained_files,
            new_schema=False,
        )

    @property
    def file_in_scan(self) -> str:
        """SQL expression for the path of the file being scanned, relative to the table directory."""
        relative_path_sql = f"substring_index(_metadata.file_path, '/', -{len(self.partitioning.folders) + 1})"
        return f"url_decode(replace({relative_path_sql}, '+', '%2B'))"

    @property
    def staging(self) -> Staging:
        return Staging(self.spark, self.path)

    @property
    def _entry(self) -> CatalogEntry:
        return CatalogEntry(self.spark, self.name, self.path, self.partitioning.folders)

    def _open(self) -> bool:
        self.staging.require_finished()
        return self._ensure_registered()

    def _ensure_registered(self) -> bool:
        """Register the table if needed. Return False if it has neither a catalog entry nor data files."""
        entry = self._entry
        if entry.exists():
            entry.verify()
            return True
        path_parts = files.find_first_data_file(self.spark, self.path)
        if not path_parts:
            return False
        actual = [part.partition("=")[0] for part in path_parts[:-1]]
        expected = list(self.partitioning.folders)
        if actual != expected:
            raise TableConflictError(
                f"{self.path} is partitioned by {actual}, not {expected}"
            )
        entry.create(self._fields_in_folder())
        entry.discover_partitions()
        return True

    def _fields_in_folder(self) -> list[StructField]:
        """Merge the fields of all data files. Partition columns stay strings, or ``007`` would become 7."""
        partition_cols = self.partitioning.folders
        merged_schema = (
            self.spark.read.option("mergeSchema", True).parquet(self.path).schema
        )
        return [
            *(field for field in merged_schema if field.name not in partition_cols),
            *(StructField(name, StringType()) for name in partition_cols),
        ]

    def _prepare_for(self, rows: DataFrame) -> None:
        self.recover()
        existing_types = self._entry.column_types() if self._ensure_registered() else {}
        for name, dtype in rows.dtypes:
            if existing_types.get(name, dtype) != dtype:
                raise TableConflictError(
                    f"{self.name}.{name} is {existing_types[name]}, not {dtype}"
                )

    def _change(
        self,
        rows: DataFrame,
        layout: LayoutStrategy,
        replaced: Collection[Partition],
        retained: StoredFiles,
        new_schema: bool,
    ) -> int:
        row_count, schema, written = self._write_files(
            rows, layout, self.staging.rows, "overwrite"
        )
        change_set = {
            "filled": [*written.union(retained.values())],
            "replaced": [*replaced],
            "carried": [*retained],
        }
        self.staging.describe(
            {"schema": schema.jsonValue(), "new_schema": new_schema, **change_set}
        )
        self._finish_change(STAGED)
        return row_count

    def _finish_change(self, state: str) -> None:
        """Commit a staged change, resuming from ``state``. Each step is idempotent."""
        staging = self.staging
        manifest = self.staging.description(state)
        populated, replaced = (
            set(map(tuple, manifest[key])) for key in ("filled", "replaced")
        )
        table_exists = self._ensure_registered()
        if state == STAGED:
            if table_exists and replaced:
                staging.note_rewrite()
                files.move_files(
                    self.spark, self.path, staging.rows, manifest.get("carried", ())
                )
                self._entry.empty_partitions(replaced)
            staging.advance(STAGED, CLEARED)
        files.move_data(self.spark, staging.rows, self.path)
        self._announce(
            StructType.fromJson(manifest["schema"]),
            populated,
            replaced - populated,
            manifest["new_schema"],
        )
        staging.advance(CLEARED, APPLIED)

    def _write_files(
        self, rows: DataFrame, layout: LayoutStrategy, path: str, mode: str
    ) -> tuple[int, StructType, set[Partition]]:
        """Write rows in their storage schema. Return the row count, the schema and the partitions written."""
        folders = self.partitioning.folders
        stored_df = self.partitioning.to_stored(rows)
        output_df = layout(stored_df, folders)
        observation = Observation()
        settings = WRITE_SETTINGS | SCAN_SETTINGS
        if folders and output_df is not stored_df:
            settings |= _FOLDER_WRITE_SETTINGS
        with defaults(stored_df.sparkSession, settings):
            (
                output_df.observe(
                    observation,
                    count("*").alias("rows"),
                    collect_set(array(*folders)).alias("partitions"),
                )
                .write.option("partitionOverwriteMode", "static")
                .parquet(path, mode=mode, partitionBy=list(folders))
            )
        metrics = observation.get
        return metrics["rows"], stored_df.schema, set(map(tuple, metrics["partitions"]))

    def _announce(
        self,
        schema: StructType,
        to_add: set[Partition],
        to_drop: Collection[Partition] = (),
        new_schema: bool = False,
    ) -> None:
        entry = self._entry
        entry.declare(schema, drop_other_columns=new_schema)
        entry.add_partitions(to_add)
        entry.drop_partitions(to_drop)
        entry.refresh()
