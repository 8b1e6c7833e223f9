"""Build DataFrames from literal values, such as log entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def create_single_row_df(spark: SparkSession, **values) -> DataFrame:
    """Create a single row of literals or expressions. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
