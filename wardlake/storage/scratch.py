"""Scratch directories on shared storage, where intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardlake.session import WRITE_SETTINGS, defaults
from wardlake.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups let multiple tasks read a file that a single task wrote.
_ROW_GROUP_BYTES = 8 * 2**20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlake-"))
    return sc.getCheckpointDir()


class Scratch:
    """A unique scratch directory under the checkpoint directory. The library deletes no other directories.

    It is kept until the application exits, so DataFrames read from it can be returned to the
    caller. When used as a context manager, it is deleted at the end of the block instead.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._file_system, self._location = files.get_filesystem_and_path(
            spark, f"{get_checkpoint_dir(spark)}/wardlake-{uuid.uuid4().hex}"
        )
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        self.path: str = self._location.toString()

    def save(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back.

        This truncates the lineage like a checkpoint and also gives Spark accurate size
        statistics, so the result is broadcast only if it really is small.
        """
        path = f"{self.path}/{name or uuid.uuid4().hex}"
        with defaults(df.sparkSession, WRITE_SETTINGS):
            df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_with_totals(
        self, df: DataFrame, *agg_exprs: Column
    ) -> tuple[DataFrame, tuple]:
        """Materialize ``df`` with ``save`` and also return the aggregates observed during the write."""
        observation = Observation()
        saved_df = self.save(
            df.observe(
                observation, *(expr.alias(str(i)) for i, expr in enumerate(agg_exprs))
            )
        )
        metrics = observation.get
        return saved_df, tuple(metrics[str(i)] for i in range(len(agg_exprs)))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
