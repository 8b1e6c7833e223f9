"""Ingest landed files into bronze with exactly-once semantics.

Bronze is append-only, and loaded files stay in the landing folder. A companion log table,
``<table>_loads``, records which files were started, loaded or refused, and why. A file that was
started but never confirmed may be partially loaded. The next run appends only its missing rows,
using the arrival time of the first attempt, even if the file has since been redelivered.
"""

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    struct,
    when,
)

from wardlake.errors import EmptySourceError
from wardlake.functions.dates import timestamp_literal, run_timestamp
from wardlake.operators.guards import reconcile_row_counts
from wardlake.session import defaults
from wardlake.sources.csv_feed import CsvFeed
from wardlake.sources.feed import ORIGIN_COLUMNS, Feed
from wardlake.sources.hl7_feed import Hl7Feed
from wardlake.sources.landing import SMALL_FILE_SETTINGS, LandingFolder
from wardlake.storage.lake import BY_HOSPITAL
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table, as_computed

log = logging.getLogger(__name__)

STARTED = "started"
LOADED = "loaded"
REFUSED = "refused"

# Columns that identify the source file of a loaded row.
FILE_KEY = ("feed", "source_file")

_DELIVERY_KEY = ("file_name", "file_bytes", "landed_at", "feed")
_QUARANTINE_COLUMNS = (
    "feed",
    *ORIGIN_COLUMNS,
    "reason",
    "raw_line",
    "ingestion_timestamp",
)


@dataclass(frozen=True)
class LoadReport:
    """File and row counts for a run. The load log lists refused files and their missing required fields."""

    files_loaded: int = 0
    files_refused: int = 0
    rows_loaded: int = 0
    rows_quarantined: int = 0
    rows_refused: int = 0


@dataclass(frozen=True)
class WrittenBatch:
    """A batch written to bronze, with the pending log entries that will confirm it."""

    log_entries: DataFrame | None
    report: LoadReport


@dataclass(frozen=True)
class BronzeLoader:
    """Loads one feed's landing folder into a bronze table.

    If ``quarantine`` is set, malformed CSV lines are written there with their source position and reason.
    Otherwise they are loaded with nulls for the fields that could not be parsed.
    """

    landing: LandingFolder
    feed: Feed
    bronze: Table
    quarantine: Table | None = None
    run_time: datetime | None = None

    @property
    def load_log(self) -> Table:
        return load_log(self.bronze)

    def run(
        self, require_rows: bool = False, listing: DataFrame | None = None
    ) -> LoadReport:
        """Load the files in the landing folder, or in ``listing``, that are not yet in bronze.

        Writes nothing if there are no new files.
        """
        with Scratch(self.bronze.spark) as scratch:
            report = self.confirm(self.write_rows(scratch, listing))
        log.info("%s: %s", self.bronze.name, report)
        if report.files_refused:
            log.warning(
                "%d files were refused; see %s",
                report.files_refused,
                self.load_log.name,
            )
        if require_rows and not report.rows_loaded:
            raise EmptySourceError(
                f"no rows to load from {self.landing.path}: {report}"
            )
        return report

    def stored_rows(self) -> DataFrame:
        """Return all bronze rows, or an empty DataFrame with the feed's schema if the table does not exist."""
        if self.bronze.exists():
            return self.bronze.read()
        empty_chunks = self.landing.pieces(
            self.feed.text_format, Scratch(self.bronze.spark), minutes=()
        )
        return self.feed.parse(empty_chunks).drop("reason", "raw_line")

    def write_rows(
        self, scratch: Scratch, listing: DataFrame | None = None
    ) -> WrittenBatch:
        """Read the pending files, log the accepted ones as started, and append their rows."""
        with defaults(self.landing.spark, SMALL_FILE_SETTINGS):
            pending, (file_count, has_interrupted, minutes) = scratch.save_with_totals(
                self._pending(listing),
                count("*"),
                bool_or("interrupted"),
                collect_set("modified_minute"),
            )
        if not file_count:
            return WrittenBatch(None, LoadReport())
        chunks = self.landing.pieces(
            self.feed.text_format, scratch, pending.drop("feed", "interrupted"), minutes
        )
        accepted = col("state") == LOADED
        totals = (
            count(when(accepted, 1)),
            F.sum(when(accepted, col("records")).otherwise(0)),
            F.sum("records"),
        )
        entries, (files_loaded, rows_accepted, rows_read) = scratch.save_with_totals(
            self._log_entries(chunks), *totals
        )
        report = LoadReport(
            files_loaded,
            files_refused=file_count - files_loaded,
            rows_refused=rows_read - rows_accepted,
        )
        if not rows_accepted:
            return WrittenBatch(entries, report)

        self.load_log.append(
            entries.filter(accepted).withColumn("state", lit(STARTED)), as_computed
        )
        resumed_files = entries.filter(accepted) if has_interrupted else None
        rows, (prior_quarantined, quarantined) = self.feed.parse(chunks), (0, 0)
        if self.quarantine is not None and "reason" in rows.columns:
            rows = scratch.save(rows)
            malformed = rows.filter(col("reason").isNotNull()).select(
                *_QUARANTINE_COLUMNS
            )
            prior_quarantined, quarantined = _append_missing(
                self.quarantine, malformed, resumed_files
            )
            rows = rows.filter(col("reason").isNull())
        prior_loaded, loaded = _append_missing(
            self.bronze, rows.drop("reason", "raw_line"), resumed_files
        )
        reconcile_row_counts(
            rows_accepted,
            loaded=prior_loaded + loaded,
            quarantined=prior_quarantined + quarantined,
        )
        return WrittenBatch(
            entries, replace(report, rows_loaded=loaded, rows_quarantined=quarantined)
        )

    def confirm(self, batch: WrittenBatch) -> LoadReport:
        """Log the batch's files as loaded or refused, so that later runs skip them."""
        if batch.log_entries is not None:
            self.load_log.append(batch.log_entries, as_computed)
        return batch.report

    def _pending(self, listing: DataFrame | None) -> DataFrame:
        """Return the pending files, flagging those started by an earlier run as ``interrupted``.

        A refused file is retried only if it was redelivered or is read by a different feed.
        """
        files = (self.landing.listing() if listing is None else listing).withColumn(
            "feed", lit(self.feed.name)
        )
        if not self.load_log.exists():
            return files.withColumn("interrupted", lit(False))
        entries = self.load_log.read().filter(
            col("file_format") == self.feed.file_format
        )
        state = col("state")
        attempts = (
            entries.filter(state == STARTED)
            .groupBy("file_name")
            .agg(F.min(struct("landed_at", "file_id")))
        )
        first_attempt_columns = {
            name: coalesce(col("attempt")[name], name)
            for name in ("landed_at", "file_id")
        }
        return (
            files.join(entries.filter(state == LOADED), "file_name", "anti")
            .join(entries.filter(state == REFUSED), list(_DELIVERY_KEY), "anti")
            .join(attempts.toDF("file_name", "attempt"), "file_name", "left")
            .withColumns(
                {**first_attempt_columns, "interrupted": col("attempt").isNotNull()}
            )
            .drop("attempt")
        )

    def _log_entries(self, chunks: DataFrame) -> DataFrame:
        validation_results = self.feed.inspect(chunks).withColumn(
            "feed", lit(self.feed.name)
        )
        return validation_results.select(
            *_DELIVERY_KEY,
            "file_id",
            lit(self.feed.file_format).alias("file_format"),
            when(col("accepted"), LOADED).otherwise(REFUSED).alias("state"),
            "status",
            "missing_required",
            "records",
            run_timestamp(self.run_time).alias("run_time"),
        )


def load_log(bronze: Table) -> Table:
    return bronze.companion("loads")


def quarantine_table(bronze: Table) -> Table:
    return bronze.companion("quarantine")


def read_loaded_file_log(bronze: Table) -> DataFrame:
    """Return the log entries of files loaded into bronze, each with the ``run_time`` of its load."""
    return load_log(bronze).read().filter(col("state") == LOADED)


def read_rows_for_files(table: Table, log_entries: DataFrame) -> DataFrame:
    """Return the rows loaded from the files in ``log_entries``. A timestamp filter prunes older data files."""
    min_landed_at = log_entries.agg(F.min("landed_at")).first()[0] or datetime.max
    recent_rows = table.read().filter(
        col("ingestion_timestamp") >= timestamp_literal(min_landed_at)
    )
    file_keys = log_entries.select("file_format", "file_name").toDF(*FILE_KEY)
    return recent_rows.join(file_keys, list(FILE_KEY), "semi").select(
        *recent_rows.columns
    )


def _append_missing(
    table: Table, rows: DataFrame, resumed_files: DataFrame | None
) -> tuple[int, int]:
    """Append ``rows``, skipping any already written by an interrupted load of ``resumed_files``.

    Returns the number of existing rows from those files and the number of rows appended.
    """
    table.recover()
    if resumed_files is None or not table.exists():
        return 0, table.append(rows)
    table.register()
    existing = read_rows_for_files(table, resumed_files)
    return existing.count(), table.append(
        rows.join(existing, list(ORIGIN_COLUMNS), "anti").select(*rows.columns)
    )


def ingest_csv(
    spark: SparkSession,
    landing_folder: str,
    table_path: str,
    table_name: str,
    match_by_name: bool = False,
    quarantine: bool = False,
    require_rows: bool = True,
) -> LoadReport:
    """Append new CSV files from a landing folder to bronze, registering the table if needed.

    ``match_by_name`` also accepts files with schema drift. ``quarantine`` sends malformed lines
    to ``<table>_quarantine``. If no rows are loaded, bronze is left unchanged and the job fails, unless
    ``require_rows`` is False.
    """
    bronze = Table(spark, table_name, table_path, BY_HOSPITAL)
    quarantine_target = quarantine_table(bronze) if quarantine else None
    loader = BronzeLoader(
        LandingFolder(spark, landing_folder),
        CsvFeed(match_by_name),
        bronze,
        quarantine_target,
    )
    return loader.run(require_rows)


def ingest_hl7(
    spark: SparkSession,
    landing_folder: str,
    table_path: str,
    table_name: str,
    require_rows: bool = True,
) -> LoadReport:
    """Append new HL7 files from a landing folder to bronze. Otherwise behaves like ``ingest_csv``."""
    bronze = Table(spark, table_name, table_path, BY_HOSPITAL)
    return BronzeLoader(LandingFolder(spark, landing_folder), Hl7Feed(), bronze).run(
        require_rows
    )
