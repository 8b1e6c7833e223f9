"""Table maintenance jobs that read from a dataset directory and write to a temporary lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from wardlake.operators.joins import join_null_safe
from wardlake.schema import BRONZE_COLUMNS, OPTIONAL_COLUMNS, STAY_COLUMNS
from wardlake.sources.datasets import (
    split_by_arrival_time,
    read_bronze,
    read_dataset,
    read_stays,
)
from wardlake.storage import layout
from wardlake.storage.lake import Lake
from wardlake.storage.partitioning import folder_label
from wardlake.storage.scratch import Scratch
from wardlake.storage.table import balanced, read_table


def bronze_append_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch with new columns to bronze and return all rows under the evolved schema."""
    bronze = Lake.temporary(spark).bronze
    bronze.append(read_bronze(spark, data_dir))
    bronze.append(read_dataset(spark, data_dir, "patient_increment"))
    return bronze.read().select("record_id", *BRONZE_COLUMNS, *OPTIONAL_COLUMNS)


def register_bronze_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a partitioned directory in the catalog, then query it by name for per-hospital statistics."""
    bronze = Lake.temporary(spark).bronze
    partition_cols = bronze.partitioning.folders
    stored_df = bronze.partitioning.to_stored(read_bronze(spark, data_dir))
    balanced(stored_df, partition_cols).write.partitionBy(*partition_cols).parquet(
        bronze.path
    )
    bronze.register(stored_df.schema)
    return (
        read_table(spark, bronze.name)
        .groupBy("hospital_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("source_file").alias("source_files"),
            F.min("ingestion_timestamp").alias("first_ingestion"),
            F.max("ingestion_timestamp").alias("last_ingestion"),
        )
    )


def layout_clustered(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("hospital_id", "diagnosis_code"),
    min_files: int = 64,
) -> DataFrame:
    """Rewrite silver clustered on two columns, so that a filter on either skips most files."""
    silver = Lake.temporary(spark).silver
    silver.overwrite(read_stays(spark, data_dir))
    layout.cluster(silver, columns, min_files=min_files)
    return silver.read().select(*STAY_COLUMNS)


def layout_compact(
    spark: SparkSession,
    data_dir: str,
    target_file_bytes: int = layout.TARGET_FILE_BYTES,
    num_appends: int = 3,
) -> DataFrame:
    """Compact bronze after several appends and return row and file counts per hospital."""
    bronze = Lake.temporary(spark).bronze
    for batch_df in split_by_arrival_time(
        read_bronze(spark, data_dir), "ingestion_timestamp", num_appends
    ):
        bronze.append(batch_df)

    def count_files(name: str) -> DataFrame:
        return layout.get_file_statistics(bronze).select(
            col("hospital_id").alias("folder"), col("files").alias(name)
        )

    files_before_df = Scratch(spark).save(count_files("files_before"))
    layout.compact(bronze, target_file_bytes)
    row_stats_df = (
        bronze.read()
        .groupBy("hospital_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("record_id").alias("distinct_records"),
            F.max("ingestion_timestamp").alias("last_ingestion"),
        )
        .withColumn("folder", folder_label(col("hospital_id")))
    )
    file_counts_df = join_null_safe(
        files_before_df, count_files("files_after"), ["folder"]
    )
    return join_null_safe(row_stats_df, file_counts_df, ["folder"]).drop("folder")
