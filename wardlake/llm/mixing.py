"""Resample the sources of a corpus to target weights, using only DataFrame operations.

A word budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times its
size, and any excess is redistributed to the others by weight (capped water-filling). Each document
is then repeated once per full epoch of its source, and a seeded sample covers the fractional epoch.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardlake.llm.corpus import (
    document_key,
    temp_column_name,
    deterministic_uniform,
    sanitized_text,
    word_count,
)
from wardlake.operators.ranking import with_sequential_ids
from wardlake.storage.scratch import Scratch

# The plan is broadcast for up to MAX_BROADCAST_SOURCES sources. Larger plans use a salted join.
MAX_BROADCAST_SOURCES = 100_000
_NUM_SALTS = 256


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` maps each source, including None, to its weight. Unlisted sources and those without a
    positive weight are excluded. It can also be an expression evaluated on one row per source, with
    columns ``source``, ``source_size`` and ``place`` (zero-based rank by name, nulls last). ``budget``
    is the output size as a multiple of the corpus size. If the sources cannot meet it, each is
    repeated ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Column
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )

    def weight(self) -> Column:
        weights = self.weights
        if not isinstance(weights, Column):
            cases = (
                when(col("source").eqNullSafe(name), weight)
                for name, weight in weights.items()
            )
            weights = coalesce(*cases, lit(0.0))
        return greatest(weights.cast("double"), lit(0.0))

    def draw(self) -> Column:
        """Return the seeded uniform draw that orders documents when sampling a fractional epoch."""
        return deterministic_uniform(self.seed, document_key())


def water_fill(sources_df: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate ``budget`` words across sources with ``source_size`` and ``weight``, adding a ``target`` column.

    Each iteration caps the sources that reach capacity at the current water level, then raises the
    level to allocate the remaining budget to the others. An iteration costs one aggregation and few
    are needed: the loop stops once no additional source is capped.
    """
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= capacity
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", least(weight * level, capacity))
        level = next_level


class MixPlan:
    """A sampling plan that sets how many copies of each document a mixture includes.

    Sizes are word counts. A null text has zero words, and a null source is treated like any other.
    Each source is within half a document of its target. Duplicate rows of a document are counted
    individually and get the same number of copies. The plan depends on the seed and the data, not
    on row order or partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        mixture: Mixture,
        broadcast_sources: int = MAX_BROADCAST_SOURCES,
    ):
        self._docs, self._mixture = docs, mixture
        scratch = Scratch(docs.sparkSession)
        self._sized = scratch.save(
            docs.select(
                "doc_id",
                "source",
                word_count(sanitized_text()).alias("size"),
                mixture.draw().alias("draw"),
            )
        )
        source_stats_df = (
            self._sized.groupBy("source")
            .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
            .orderBy(col("source").asc_nulls_last())
        )
        weighted_df = with_sequential_ids(
            source_stats_df, "place", 0, scratch
        ).withColumn("weight", mixture.weight())
        sources_df, (num_sources, total_words) = scratch.save_with_totals(
            weighted_df, count("*"), F.sum("source_size")
        )
        self._few_sources = num_sources <= broadcast_sources
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets_df = water_fill(
            sources_df, mixture.budget * (total_words or 0), mixture.max_epochs
        ).withColumns(
            {"epochs": epochs, "remainder": col("target") - epochs * col("source_size")}
        )
        thresholds_df = self._last_draws(targets_df, scratch)
        self.sources = scratch.save(
            self._beside(targets_df, thresholds_df, "cut", lit(0.0)).select(
                *targets_df.columns, "cut.last_draw"
            )
        )

    def decisions(self) -> DataFrame:
        """Return each row's ``size``, source size and ``target``, number of ``copies`` and total words ``taken``."""
        copies = _num_copies(col("plan"), col("draw"))
        return self._beside(self._sized, self.sources, "plan", col("draw")).select(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )

    def mixed(self) -> DataFrame:
        """Return the resampled corpus, with each row unchanged and repeated according to the plan."""
        plan_col = temp_column_name()
        copy_col = temp_column_name()
        draw = self._mixture.draw()
        return (
            self._beside(self._docs, self.sources, plan_col, draw)
            .withColumn(
                copy_col,
                explode(
                    array_repeat(lit(0), _num_copies(col(plan_col), draw).cast("int"))
                ),
            )
            .drop(plan_col, copy_col)
        )

    def _last_draws(self, targets_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the sampling threshold (highest selected draw) for each source with a fractional epoch.

        A cumulative sum over a whole source would run in a single task, so the draws of its n
        documents are split into about sqrt(n) buckets. A cumulative sum over the buckets finds the
        one where the remainder is reached, and only that bucket is scanned document by document.
        """
        draw, size = col("draw"), col("size")
        bucketed_df = self._beside(self._sized, targets_df, "plan", draw).select(
            "source",
            "size",
            "draw",
            "plan.remainder",
            floor(draw * sqrt("plan.documents")).alias("slice"),
        )

        def sum_preceding_words(order_col: str) -> Column:
            return (
                F.sum(size).over(Window.partitionBy("source").orderBy(order_col)) - size
            )

        boundary_buckets_df = scratch.save(
            bucketed_df.groupBy("source", "slice", "remainder")
            .agg(F.sum(size).alias("size"), F.max(draw).alias("highest"))
            .withColumn("lacking", col("remainder") - sum_preceding_words("slice"))
            .withColumn(
                "reached",
                lag("highest").over(Window.partitionBy("source").orderBy("slice")),
            )
            .filter((col("lacking") > 0) & (col("lacking") <= size))
        )
        return (
            self._beside(bucketed_df, boundary_buckets_df, "last", draw)
            .filter(col("slice") == col("last.slice"))
            .groupBy("source", "draw", "last.lacking", "last.reached")
            .agg(F.sum(size).alias("size"))
            .withColumn(
                "comes_nearer", sum_preceding_words("draw") + size / 2 <= col("lacking")
            )
            .groupBy("source")
            .agg(
                F.max(when(col("comes_nearer"), draw).otherwise(col("reached"))).alias(
                    "last_draw"
                )
            )
        )

    def _beside(
        self, df: DataFrame, per_source_df: DataFrame, struct_col: str, draw: Column
    ) -> DataFrame:
        """Left join ``per_source_df`` on source as ``struct_col``, broadcasting or salting to avoid skew."""
        salt_col = temp_column_name()
        lookup_df = per_source_df.select(struct("*").alias(struct_col))
        same_source = col("source").eqNullSafe(col(struct_col)["source"])
        if self._few_sources:
            return df.join(broadcast(lookup_df), same_source, "left")
        salted_df = lookup_df.withColumn(
            salt_col, explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
        ).hint("merge")
        return df.join(
            salted_df,
            same_source & (pmod(F.hash(draw), lit(_NUM_SALTS)) == col(salt_col)),
            "left",
        ).drop(salt_col)


def _num_copies(plan: Column, draw: Column) -> Column:
    return plan["epochs"] + when(draw <= plan["last_draw"], 1).otherwise(0)
