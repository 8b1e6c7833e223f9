"""Spark session creation and the configuration the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Force skew join optimization even if it adds a shuffle. Applied on every write.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Hex pseudonyms make up most of a masked row. Snappy cannot compress them, but Zstandard halves their size.
WRITE_SETTINGS = {**SKEW_SETTINGS, "spark.sql.parquet.compression.codec": "zstd"}

# Records take 15x their on-disk size in memory, so sorting a larger input partition spills to disk.
SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32MB"}

SETTINGS = {
    **SKEW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "wardlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session or create one. ``master`` defaults to the value passed to spark-submit."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def file_lookup_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap listing parallelism for many paths, avoiding one task per file to get its size."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime settings without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
