"""Restore a landing folder from an archive table with one row per delivered file."""

import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from wardlake.sources.datasets import read_dataset
from wardlake.sources.landing import RECEIPT_TYPES, RECEIPTS_FOLDER, LandingFolder
from wardlake.storage import files
from wardlake.storage.lake import Lake


def land_files(archive_df: DataFrame, landing_dir: str) -> LandingFolder:
    """Write the file receipts, then write each row's ``content`` to ``landing_dir`` byte for byte.

    Files are named by ID because the source file name may not be a valid path. Tasks write to a
    hidden temporary file and then rename it, so streaming readers and retried tasks never see a
    partially written file.
    """
    spark = archive_df.sparkSession
    files_df = archive_df.withColumn(
        "stored_name", concat(col("file_id").cast("string"), lit(".txt"))
    )
    receipt_columns = [
        (col(name) if name in files_df.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in RECEIPT_TYPES.items()
    ]
    files_df.select(receipt_columns).write.parquet(
        f"{landing_dir}/{RECEIPTS_FOLDER}", mode="append"
    )
    # PyArrow supports the s3 URI scheme but not s3a or s3n.
    uri = re.sub("^s3[an]:", "s3:", files.to_uri(spark, landing_dir))

    def write_files(batches):
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["stored_name"], batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
        yield from ()

    contents_df = files_df.filter(col("content").isNotNull()).select(
        "stored_name", "content"
    )
    contents_df.mapInArrow(write_files, "stored_name string").write.format("noop").mode(
        "append"
    ).save()
    return LandingFolder(spark, landing_dir)


def restore_landing(lake: Lake, data_dir: str, archive_name: str) -> LandingFolder:
    """Restore the whole ``archive_name`` dataset to a landing folder of the same name in the lake."""
    return land_files(
        read_dataset(lake.spark, data_dir, archive_name),
        lake.folder("landing", archive_name),
    )
