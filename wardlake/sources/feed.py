"""The interface that file parsers implement for the bronze loader."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlake.schema import DATA_SOURCE
from wardlake.sources.landing import LandingFolder, TextFormat
from wardlake.storage.scratch import Scratch

# Together, these columns identify the source file and exact position of a bronze row.
ORIGIN_COLUMNS = ("source_file", "source_file_id", "source_position")


class Feed(Protocol):
    """Parser for the file chunks returned by ``LandingFolder.pieces``. Feeds may share a ``file_format``."""

    name: str
    file_format: str
    text_format: TextFormat

    def inspect(self, chunks_df: DataFrame) -> DataFrame:
        """Return each file's metadata with ``accepted``, ``status``, ``missing_required`` and ``records``."""

    def parse(self, chunks_df: DataFrame) -> DataFrame:
        """Parse accepted files into bronze rows. Feeds that detect malformed rows add ``reason`` and ``raw_line``."""


def read_feed(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Parse a landing folder into bronze rows without writing them to the bronze table."""
    return feed.parse(
        LandingFolder(spark, landing_dir).pieces(feed.text_format, Scratch(spark))
    )


def lineage_columns(feed_name: str, position_column: str) -> list[Column]:
    """Return the lineage columns added to each parsed record in bronze."""
    return [
        col("landed_at").alias("ingestion_timestamp"),
        col("file_name").alias("source_file"),
        lit("bronze").alias("layer"),
        lit(DATA_SOURCE).alias("data_source"),
        lit(feed_name).alias("feed"),
        col("file_id").alias("source_file_id"),
        col(position_column).alias("source_position"),
    ]
