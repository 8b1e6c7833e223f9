"""Rotate the pseudonyms in stored tables to a new salt."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    stack,
)

from wardlake.errors import ReconciliationError
from wardlake.functions.masking import Hash, pack_pseudonyms, unpack_pseudonyms
from wardlake.operators.joins import apply_bloom_filter
from wardlake.privacy.release import secret
from wardlake.storage.table import Table, per_task


def rotate(
    tables: Mapping[Table, Sequence[str]],
    raw_ids: DataFrame,
    old_salt: str,
    new_salt: str,
) -> None:
    """Replace the pseudonyms in the given columns of each table. ``raw_ids`` has one column of plaintext ids.

    All tables are validated before any is modified. Each is then overwritten atomically, and tables
    already rotated are skipped, so an interrupted rotation can be resumed by rerunning it. The
    old-to-new mapping is computed on demand and never persisted.
    """
    spark = raw_ids.sparkSession
    old_hash, new_hash = (
        Hash(secret(spark, salt))(col("id")) for salt in (old_salt, new_salt)
    )
    ids = raw_ids.toDF("id").dropna()
    hash_columns = {"_old": old_hash, "_new": new_hash}

    def build_mapping(stored: DataFrame) -> DataFrame:
        """Return packed ``_old`` and ``_new`` pseudonyms for each raw id that may match a stored ``pseudonym``."""
        hashed_ids = ids.withColumns(hash_columns).select(
            "id", explode(array(*hash_columns)).alias("pseudonym")
        )
        mapping = (
            apply_bloom_filter(hashed_ids, stored)
            .select("id")
            .distinct()
            .withColumns(hash_columns)
            .drop("id")
        )
        return pack_pseudonyms(pack_pseudonyms(mapping, "_old"), "_new")

    for table in tables:
        table.recover()

    for table in [
        table
        for table, columns in tables.items()
        if _has_old_pseudonyms(table, columns, build_mapping)
    ]:
        df = table.read()
        for column in tables[table]:
            # Spark's skew join handling is enabled for every write, so a single shuffle is enough.
            mapping = build_mapping(_read_pseudonyms(table, [column])).hint("merge")
            joined = pack_pseudonyms(df, column).join(
                mapping, col(column) == col("_old"), "left"
            )
            df = unpack_pseudonyms(
                joined.withColumn(column, coalesce("_new", column)), column
            ).drop(*hash_columns)
        table.overwrite(df, per_task)


def _read_pseudonyms(table: Table, columns: Sequence[str]) -> DataFrame:
    return table.read().select(explode(array(*columns)).alias("pseudonym")).dropna()


def _has_old_pseudonyms(
    table: Table,
    columns: Sequence[str],
    build_mapping: Callable[[DataFrame], DataFrame],
) -> bool:
    stored = _read_pseudonyms(table, columns)
    unpivoted = stack(lit(2), "_old", lit(False), "_new", lit(True)).alias(
        "pseudonym", "is_new"
    )
    classified = (
        pack_pseudonyms(stored, "pseudonym")
        .unionByName(build_mapping(stored).select(unpivoted), allowMissingColumns=True)
        .groupBy("pseudonym")
        .agg(
            F.max("is_new").alias("is_new"),
            bool_or(col("is_new").isNull()).alias("is_stored"),
        )
        .filter("is_stored")
    )
    unknown_count, old_count = classified.agg(
        count_if(col("is_new").isNull()), count_if(~col("is_new"))
    ).first()
    if unknown_count:
        raise ReconciliationError(
            f"{unknown_count} pseudonyms of {table.name} belong to no raw id under either salt"
        )
    return old_count > 0
