"""List and read the files that hospitals deliver to the landing folder and its subfolders.

A file's ``stored_name`` is its path relative to the folder. The transfer service may write receipts
to ``_delivery/receipts``: Parquet rows with each file's id, original name, arrival time and the
sender's row count. Files without a receipt fall back to their stored name and modification time.
Spark does not list zero-byte files, so they appear only if they have a receipt. Dot-prefixed files
are deliveries in progress. Underscore-prefixed files, which Spark cannot read, are listed as
``hidden``.
"""

from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    lead,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullifzero,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    unix_micros,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.functions.dates import from_epoch_micros
from wardlake.operators.ranking import latest_per_key
from wardlake.session import defaults
from wardlake.storage import files
from wardlake.storage.scratch import Scratch

RECEIPTS_FOLDER = "_delivery/receipts"
RECEIPT_TYPES = {
    "stored_name": "string",
    "file_id": "bigint",
    "file_name": "string",
    "landed_at": "timestamp_ntz",
    "declared_rows": "int",
}
FILE_COLUMNS = ("file_id", "file_name", "landed_at")
HIDDEN_FILE_STATUS = "hidden_name"

# Spark's default 4 MB file open cost creates one task, with its own shuffle files, per 32 small files.
SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128KB",
    "spark.sql.files.maxPartitionBytes": "64MB",
}

_RESERVED_NAMES = ("_delivery", "_SUCCESS", "_temporary")
_BYTE_ORDER_MARK_BYTES = 3


@dataclass(frozen=True)
class TextFormat:
    """Record boundaries of a text format. Files can be split before any line starting with ``record_start``.

    ``line_end`` is the line separator; None accepts CR, LF and CRLF.
    """

    line_end: str | None
    record_start: str


@dataclass(frozen=True)
class LandingFolder:
    """Reader for a landing folder. Files are never moved or modified.

    All files are read line by line, with the number of tasks scaling with their size.
    """

    spark: SparkSession
    path: str
    piece_lines: int = 10_000
    files_per_trigger: int = 20_000

    def listing(self) -> DataFrame:
        """List each file with its size, ``modified_minute`` and receipt, without opening it."""
        reader = self.spark.read.format("binaryFile").schema(files.LISTING_SCHEMA)
        return self._described(
            self._stored_files(reader.load(self.path, recursiveFileLookup=True)), "full"
        )

    def arrivals(self) -> DataFrame:
        """Stream files as they land, regardless of age. Use ``listing_of`` to enrich each micro-batch."""
        reader = self.spark.readStream.format("binaryFile").schema(files.LISTING_SCHEMA)
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_trigger,
            "maxFileAge": "36500d",
        }
        return self._stored_files(reader.load(self.path, **options))

    def listing_of(self, batch_df: DataFrame) -> DataFrame:
        """Return the ``listing`` rows for one micro-batch of ``arrivals``."""
        return self._described(batch_df, "left")

    def pieces(
        self,
        text_format: TextFormat,
        scratch: Scratch,
        listing_df: DataFrame | None = None,
        minutes: Collection[int] | None = None,
    ) -> DataFrame:
        """Read all files, or those in ``listing_df``, once and materialize them as record-aligned chunks.

        Each chunk has its file's listing columns, its text in ``content``, the file's ``first_line``
        and the number of preceding records in the file. Any byte-order mark (BOM) is stripped.
        A file with no text yields one chunk with null content.

        Pass the listed files' modification ``minutes`` to skip files modified in any other minute.
        This avoids scanning the folder's history without putting file names in the query plan.
        """
        scan_df = self.spark.read.text(
            self.path, lineSep=text_format.line_end, recursiveFileLookup=True
        )
        if minutes is not None:
            minute_expr = "unix_seconds(_metadata.file_modification_time) div 60"
            scan_df = scan_df.filter(
                f"{minute_expr} IN ({', '.join(map(str, minutes))})"
                if minutes
                else "false"
            )
        lines_df = scan_df.select(
            self._stored_name(),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("sequence"),
            col("value").alias("line"),
        )
        with defaults(self.spark, SMALL_FILE_SETTINGS):
            chunks_df = scratch.save(
                _group_lines_into_chunks(
                    lines_df, text_format.record_start, self.piece_lines
                )
            )
        files_df = self.listing() if listing_df is None else listing_df
        offsets_df = scratch.save(
            files_df.join(_compute_chunk_offsets(chunks_df), "stored_name", "left")
        )
        with_text_df = chunks_df.select("stored_name", "chunk", "body").join(
            offsets_df, ["stored_name", "chunk"]
        )
        without_text_df = offsets_df.filter(col("chunk").isNull())
        return with_text_df.unionByName(
            without_text_df, allowMissingColumns=True
        ).select(
            *files_df.columns,
            *_build_text_columns(text_format),
            zeroifnull("records_before").alias("records_before"),
        )

    def _stored_name(self) -> Column:
        """Return the scanned file's percent-encoded path relative to the landing folder."""
        depth = sum(map(bool, files.to_uri(self.spark, self.path).split("/")))
        return regexp_replace(
            "_metadata.file_path", rf"\A(?:[^/]+/+){{{depth}}}", ""
        ).alias("stored_name")

    def _stored_files(self, files_df: DataFrame) -> DataFrame:
        modified_micros = unix_micros("modificationTime").alias("modified_micros")
        return files_df.select(
            self._stored_name(), col("length").alias("file_bytes"), modified_micros
        )

    def _described(self, files_df: DataFrame, join_type: str) -> DataFrame:
        """Add hidden files and join receipts, falling back to file system metadata for missing values."""
        files_df = files_df.withColumn("hidden", lit(False))
        hidden_files = [
            dict(zip(files_df.columns, (quote(name), size, 1000 * modified_ms, True)))
            for name, size, modified_ms in files.list_underscore_files(
                self.spark, self.path
            )
            if name.rpartition("/")[2] not in _RESERVED_NAMES
            and "=" not in name.rpartition("/")[2]
        ]
        if hidden_files:
            files_df = files_df.union(
                self.spark.createDataFrame(pa.Table.from_pylist(hidden_files))
            )

        receipts_path = f"{self.path}/{RECEIPTS_FOLDER}"
        receipts = self.spark.read.schema(
            ", ".join(map(" ".join, RECEIPT_TYPES.items()))
        )
        receipts = receipts.parquet(
            *([receipts_path] if files.exists(self.spark, receipts_path) else [])
        )
        decoded_name = url_decode(replace("stored_name", lit("+"), lit("%2B")))
        metadata_columns = {
            "file_id": coalesce("file_id", xxhash64("stored_name")),
            "file_name": coalesce("file_name", decoded_name),
            "landed_at": coalesce("landed_at", from_epoch_micros("modified_micros")),
            "file_bytes": coalesce("file_bytes", lit(0)),
            "hidden": coalesce("hidden", lit(False)),
            "modified_minute": expr("modified_micros div 60000000"),
        }
        latest_df = latest_per_key(receipts, ["stored_name"], ["landed_at", "file_id"])
        return (
            files_df.join(latest_df, "stored_name", join_type)
            .withColumns(metadata_columns)
            .drop("modified_micros")
        )


def _group_lines_into_chunks(
    lines_df: DataFrame, record_start: str, lines_per_chunk: int
) -> DataFrame:
    """Group consecutive lines into chunks, each split into ``head`` and ``body`` at its first record start."""
    chunk_key = struct("split_start", expr(f"sequence div {lines_per_chunk}")).alias(
        "chunk"
    )
    terminated_lines = col("ended")
    start_flags = col("opens")
    head_size = coalesce(
        nullifzero(array_position(start_flags, True)) - 1, F.size(terminated_lines)
    ).cast("int")
    return (
        lines_df.groupBy("stored_name", chunk_key)
        .agg(
            sort_array(collect_list(struct("sequence", "line")))["line"].alias("lines")
        )
        .withColumn("ended", transform("lines", lambda line: concat(line, lit("\n"))))
        .withColumn(
            "opens", transform("lines", lambda line: line.startswith(record_start))
        )
        .select(
            "stored_name",
            "chunk",
            F.size(array_remove(start_flags, False)).alias("records"),
            col("lines")[0].alias("first_line"),
            array_join(F.slice(terminated_lines, 1, head_size), "").alias("head"),
            array_join(
                F.slice(terminated_lines, head_size + 1, F.size(terminated_lines)), ""
            ).alias("body"),
        )
        .withColumn("bytes", octet_length("head") + octet_length("body"))
    )


def _compute_chunk_offsets(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's record offset and boundary text from counts and heads, without shuffling bodies.

    The heads between two consecutive bodies complete the last record of the earlier body.
    """
    file_window = Window.partitionBy("stored_name").orderBy("chunk")
    boundary_window = Window.partitionBy("stored_name", "records_before").orderBy(
        "chunk"
    )
    full_frame = Window.unboundedPreceding, Window.unboundedFollowing
    return (
        chunks_df.withColumn(
            "records_before", F.sum("records").over(file_window) - col("records")
        )
        .withColumn(
            "heads",
            array_join(
                collect_list("head").over(boundary_window.rowsBetween(*full_frame)), ""
            ),
        )
        .select(
            "stored_name",
            "chunk",
            "records_before",
            first("first_line").over(file_window).alias("first_line"),
            when(row_number().over(file_window) == 1, col("heads"))
            .otherwise("")
            .alias("before"),
            when(col("records") > 0, lead("heads", default="").over(file_window))
            .otherwise("")
            .alias("after"),
            lead("chunk").over(file_window).isNull().alias("is_last"),
            F.sum("bytes")
            .over(file_window.rowsBetween(*full_frame))
            .alias("text_bytes"),
        )
    )


def _build_text_columns(text_format: TextFormat) -> tuple[Column, Column]:
    """Build the columns for a chunk's ``content`` and its file's ``first_line``.

    The reader does not report whether the last line was terminated, which determines whether a
    trailing CR is data. This is inferred from the file size: excluding any BOM, an unterminated
    file is one byte shorter than its lines with a terminator appended to each.
    """
    text = concat("before", "body", "after")
    first_line = col("first_line")
    size_diff = col("file_bytes") - col("text_bytes")
    is_unterminated = size_diff.isin(-1, _BYTE_ORDER_MARK_BYTES - 1) & lit(
        text_format.line_end is not None
    )
    is_only_line = octet_length(first_line) + 1 == col("text_bytes")
    return (
        when(col("is_last") & is_unterminated, left(text, length(text) - 1))
        .otherwise(text)
        .alias("content"),
        when(is_only_line & is_unterminated, first_line)
        .otherwise(regexp_replace(first_line, r"\r\z", ""))
        .alias("first_line"),
    )
