"""Helpers for running NumPy and Arrow code on executors, in chunks of a few megabytes of text."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from wardlake.storage import files
from wardlake.storage.scratch import Scratch

# Intermediate arrays use up to 30 times the memory of the input text, so batches are split to this size.
CHUNK_BYTES = 2 * 2**20

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-workers.zip"
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it even if it is installed only on the driver."""
    with _distribution_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{Scratch(spark).path}/{_ARCHIVE_NAME}"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def iter_chunks(batches: Iterable, chunk_bytes: int = CHUNK_BYTES) -> Iterator:
    """Split Arrow arrays or record batches on row boundaries into chunks of about ``chunk_bytes``."""
    for batch in batches:
        rows_per_chunk = max(
            1, math.floor(len(batch) * chunk_bytes / max(batch.nbytes, 1))
        )
        for start in range(0, len(batch), rows_per_chunk):
            yield batch.slice(start, rows_per_chunk)
        # Python workers are reused across tasks, and Arrow would retain the peak memory of every operator they ran.
        pa.default_memory_pool().release_unused()


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of one column; pass a struct for multiple columns.

    The UDF is marked nondeterministic only to stop a filter on its result from evaluating it again.
    """
    distribute_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_chunks(batches))

    return arrow_udf(process_batches, return_type).asNondeterministic()
