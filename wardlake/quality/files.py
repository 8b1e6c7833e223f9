"""Pre-ingestion validation of files in the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    regexp_extract_all,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from wardlake.errors import MissingColumnsError
from wardlake.sources.csv_feed import CsvFeed
from wardlake.sources.hl7_feed import (
    Hl7Feed,
    has_segment,
    extract_message_texts,
    get_raw_field,
    segment_fields,
    normalize_segment_separators,
    split_messages,
)
from wardlake.sources.landing import LandingFolder
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import Table


def check_csv_files(
    landing: LandingFolder, report_table: Table, strict: bool = False
) -> None:
    """Write each CSV file's validation status and the difference between its actual and declared row counts.

    With ``strict``, raise ``MissingColumnsError`` after writing the report if any file lacks a required column.
    """
    feed = CsvFeed()
    with Scratch(landing.spark) as scratch:
        results_df = feed.inspect(landing.pieces(feed.text_format, scratch)).select(
            "file_id",
            "file_name",
            "status",
            "missing_required",
            col("records").alias("data_lines"),
            (col("records") - col("declared_rows")).alias("row_difference"),
        )
        report_table.overwrite(results_df)
    invalid_df = report_table.read().filter(col("missing_required") != "")
    if strict and (first_invalid := invalid_df.orderBy("file_id").first()):
        raise MissingColumnsError(
            f"{first_invalid.file_name} lacks required columns: {first_invalid.missing_required}"
            f" ({invalid_df.count()} such files in all; see {report_table.name})"
        )


def check_hl7_files(landing: LandingFolder, report_table: Table) -> None:
    """Write one validation result per HL7 file; see ``check_hl7_batches``."""
    with Scratch(landing.spark) as scratch:
        report_table.overwrite(
            check_hl7_batches(landing.pieces(Hl7Feed.text_format, scratch))
        )


def check_hl7_batches(chunks_df: DataFrame) -> DataFrame:
    """Count total, incomplete and resent messages per HL7 file, and validate the batch trailer count."""
    text = col("text")
    incomplete_messages = F.filter(
        "texts", lambda msg: ~has_segment(msg, "PID") | ~has_segment(msg, "PV1")
    )
    trailer = try_element_at(
        regexp_extract_all(text, lit(r"\nBTS\|([^|\n]*)")), lit(-1)
    )
    file_stats_df = (
        chunks_df.withColumn("text", coalesce(normalize_segment_separators(), lit("")))
        .withColumns({"texts": extract_message_texts(text), "trailer": trailer})
        .groupBy("file_id", "file_name")
        .agg(
            F.sum(size("texts")).alias("messages"),
            F.sum(size(incomplete_messages)).alias("incomplete"),
            bool_or(has_segment(text, "BHS")).alias("opens_batch"),
            max_by(
                "trailer", when(col("trailer").isNotNull(), col("records_before"))
            ).alias("trailer"),
        )
        .withColumn(
            "declared",
            when(
                col("trailer").rlike(r"\A\d{1,9}\z"), col("trailer").try_cast("bigint")
            ),
        )
    )
    status = (
        when(col("messages") == 0, "empty")
        .when(col("opens_batch") & col("declared").isNull(), "truncated")
        .when(col("declared") != col("messages"), "count_mismatch")
        .otherwise("ok")
    )
    return file_stats_df.join(
        _count_resent_per_file(chunks_df), "file_id", "left"
    ).select(
        "file_id",
        "file_name",
        "messages",
        "incomplete",
        zeroifnull("resent").alias("resent"),
        "declared",
        status.alias("status"),
    )


def _count_resent_per_file(chunks_df: DataFrame) -> DataFrame:
    """Count duplicates per file: messages with a (sender, control ID) key, minus keys first seen in that file.

    This avoids ranking duplicates, however often a message was resent. Grouping sets produce both
    counts in a single scan by aggregating each message once by key and once by file.
    """
    sender = get_raw_field("MSH", 4)
    control_id = get_raw_field("MSH", 10)
    is_first_occurrence = col("identity").isNotNull()
    return (
        split_messages(chunks_df)
        .withColumn("MSH", segment_fields("MSH"))
        .filter((sender != "") & (control_id != ""))
        .select("landed_at", "file_id", struct(sender, control_id).alias("identity"))
        .groupingSets([["identity"], ["file_id"]], "identity", "file_id")
        .agg(
            count("*").alias("messages"),
            F.min(struct("landed_at", "file_id")).alias("first"),
        )
        .groupBy("first.file_id")
        .agg(
            F.sum(when(is_first_occurrence, -1).otherwise(col("messages"))).alias(
                "resent"
            )
        )
    )
