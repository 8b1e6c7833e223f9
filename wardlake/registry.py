"""Registry of named queries: end-to-end jobs that take a Spark session and a dataset directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "storage",
    "quality",
    "audit",
    "privacy",
    "identity",
    "indicators",
    "streaming",
    "models",
)


def discover_queries(package: str) -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions defined in a package's ``queries`` module, in order."""
    module = import_module(f"wardlake.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
