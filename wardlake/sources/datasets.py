"""Readers for the named queries' input datasets, stored in one folder as ``<name>.parquet``."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from wardlake.functions.dates import timestamp_literal
from wardlake.operators.stays import build_silver_stays, build_unmasked_stays
from wardlake.storage.catalog import CatalogEntry
from wardlake.storage.lake import Lake


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw encounter records, without deduplication."""
    return read_dataset(spark, data_dir, "patient_raw")


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver stays on the fly. Unused columns are pruned, so they are neither read nor masked."""
    return build_silver_stays(read_bronze(spark, data_dir))


def read_unmasked_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unmasked stays for reports that need PII or group by patient.

    A raw ID is much smaller than its pseudonym, so those reports hash it last, if at all.
    """
    return build_unmasked_stays(read_bronze(spark, data_dir))


def register_dataset(lake: Lake, data_dir: str, name: str) -> str:
    """Register a dataset as an external table in the lake's catalog and return the table name."""
    path = dataset_path(data_dir, name)
    entry = CatalogEntry(
        lake.spark, f"{lake.database('external')}.{name}", path, folders=()
    )
    entry.create(
        lake.spark.read.parquet(path).schema, database_folder=lake.folder("external")
    )
    return entry.name


def split_by_arrival_time(
    df: DataFrame, timestamp_column: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive batches of roughly equal size by ``timestamp_column``, which must be non-null."""
    arrival_time = col(timestamp_column)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(arrival_time, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    batches = []
    for start, end in pairwise([None, *(boundaries or []), None]):
        batch_df = (
            df if start is None else df.filter(arrival_time >= timestamp_literal(start))
        )
        batches.append(
            batch_df
            if end is None
            else batch_df.filter(arrival_time < timestamp_literal(end))
        )
    return batches
