"""Exact deduplication against a persistent digest index, using only DataFrame operations.

Texts are duplicates if they are identical after removing ASCII whitespace. The index is a Parquet
table bucketed and sorted by digest, so a new batch is checked with a sort-merge anti-join that
shuffles only the batch. New digests are then appended. Previously indexed texts are never reread.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, unhex

from wardlake.llm.corpus import (
    WHITESPACE,
    with_group_decisions,
    document_key,
    select_documents_by_key,
    sanitized_text,
    remove_characters,
)
from wardlake.storage import files
from wardlake.storage.scratch import Scratch


class DigestIndex:
    """An index from the SHA-256 digest of each distinct text to its canonical document.

    The index is stored at ``path`` and can be reopened by any later session. The bucket count is
    fixed at creation to ``buckets``, which defaults to the session's shuffle partition count. Only
    one job should write to the index at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.name = (
            f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        )
        metadata_path = f"{self.path}/_buckets"
        if not files.exists(spark, metadata_path):
            files.write_text_atomic(
                spark,
                metadata_path,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.buckets = int(files.read_text(spark, metadata_path))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index at {path} has {self.buckets} buckets, not {buckets}"
            )
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} "
            "(digest binary, keeper struct<lacks_id: boolean, doc_id: bigint, text_hash: bigint>) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        spark.catalog.refreshTable(self.name)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "DigestIndex":
        """Create an empty index in the shared checkpoint directory for the lifetime of the application."""
        return cls(spark, f"{Scratch(spark).path}/digests")

    def entries(self) -> DataFrame:
        return self.spark.table(self.name)

    def unseen(self, candidates_df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return self._merge(candidates_df, "anti")

    def admit(self, candidates_df: DataFrame) -> None:
        """Append new digests from distinct (``digest``, ``keeper``) pairs, writing one file per bucket."""
        self.unseen(candidates_df.select("digest", "keeper")).write.insertInto(
            self.name
        )

    def with_keepers(self, candidates_df: DataFrame) -> DataFrame:
        return self._merge(candidates_df, "inner")

    def _merge(self, candidates_df: DataFrame, how: str) -> DataFrame:
        return candidates_df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", how
        )


def mark_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and label each row with the canonical document for its text.

    A text from an earlier batch keeps its canonical document. Otherwise the document with the most
    code points is chosen, with ties broken by lowest id. Null, empty and blank texts are treated as
    equal. The operation is idempotent: retrying a batch adds nothing and returns the same result.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same text), ``kept``,
    the binary ``digest`` and the ``document`` key.
    """
    scratch = Scratch(docs.sparkSession)
    digests_df = scratch.save(
        docs.select(
            document_key().alias("document"),
            unhex(sha2(remove_characters(sanitized_text(), WHITESPACE), 256)).alias(
                "digest"
            ),
            length(sanitized_text()).alias("code_points"),
        )
    )

    def index_and_resolve_groups(groups_df: DataFrame) -> DataFrame:
        groups_df = scratch.save(groups_df)
        index.admit(groups_df.withColumn("keeper", col("best.document")))
        return index.with_keepers(groups_df.drop("best"))

    best_candidate = F.min(
        struct((-col("code_points")).alias("shortness"), "document")
    ).alias("best")
    return with_group_decisions(
        digests_df,
        "digest",
        [best_candidate, count("*").alias("group_size")],
        "document",
        index_and_resolve_groups,
    ).select(
        "document.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("document") == col("keeper")).alias("kept"),
        "digest",
        "document",
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to the index and return one full row for each text it contributes."""
    return select_documents_by_key(
        docs, mark_exact_duplicates(docs, index).filter("kept").select("document")
    )
