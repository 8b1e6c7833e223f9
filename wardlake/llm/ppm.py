"""Score texts using prediction by partial matching, or PPM (Cleary and Witten, 1984; Moffat, 1990).

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model *escapes* to the next shorter one, with an escape count equal to the number of
distinct successors (method C). The longer context's successors are then *excluded*, since the
escape has ruled them out. Below the empty context, the remaining bytes are uniformly distributed.

The context trie is a table with one row per node, and is never pruned or collected.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log2,
    map_from_entries,
    sequence,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
)

from wardlake.llm.counting import (
    MAX_BROADCAST_ITEMS,
    Splitter,
    count_items,
    sum_per_document,
    with_item_values,
)
from wardlake.storage.scratch import Scratch

# This byte never occurs in UTF-8. It pads the initial context and serves as the end-of-text marker.
BOUNDARY = b"\xff"

# An n-gram (context plus next byte) is packed into a positive 64-bit integer, last byte least significant.
MAX_ORDER = 6

# The top two trie levels have at most 257 nodes of 256 successors each, so they are safe to broadcast.
_BROADCAST_DEPTH = 1


class PpmModel:
    """A trained PPM model. To reuse it, save ``trie`` as a table and pass it back to the constructor.

    Each node has a ``depth``, a packed ``context``, ``followers`` (counts by successor byte), their
    ``total``, and ``excludes`` (the count of the same successors in the next shorter context, which
    is excluded on an escape). ``fold_case`` lowercases ASCII letters.
    """

    def __init__(self, trie: DataFrame, order: int, fold_case: bool = True):
        self.trie, self.order = trie, order
        self._split = _make_ngram_splitter(order, fold_case)

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 4, fold_case: bool = True) -> "PpmModel":
        """Build the trie by counting every byte of every row in its contexts of up to ``order`` bytes.

        With no training data, every byte costs eight bits.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
        scratch = Scratch(docs.sparkSession)
        depth = col("depth")
        edges_df = scratch.save(
            count_items(docs, _make_ngram_splitter(order, fold_case), "bigint")
            .withColumn("depth", explode(sequence(lit(0), lit(order))))
            .groupBy("depth", _last_bytes(col("item"), depth + 1).alias("gram"))
            .agg(F.sum("count").alias("count"))
        )
        lower_order_df = edges_df.select(
            (depth + 1).alias("depth"),
            col("gram").alias("shorter"),
            col("count").alias("above"),
        )
        nodes_df = (
            edges_df.withColumn("shorter", _last_bytes(col("gram"), depth))
            .join(lower_order_df, ["depth", "shorter"], "left")
            .groupBy("depth", shiftright("gram", 8).alias("context"))
            .agg(
                map_from_entries(
                    collect_list(struct(col("gram") % 256, "count"))
                ).alias("followers"),
                F.sum("count").alias("total"),
                F.sum("above").alias("excludes"),
            )
        )
        return cls(scratch.save(nodes_df), order, fold_case)

    def score(
        self, docs: DataFrame, broadcast_items: int = MAX_BROADCAST_ITEMS
    ) -> DataFrame:
        """Compute each row's code length, including the end-of-text marker. An empty text costs only the marker.

        Returns ``doc_id``, ``bits``, ``bits_per_byte``, ``log10_probability`` and the ``document`` key.
        """
        seen_df = (
            self.trie.filter(col("depth") == self.order)
            .select("*", explode("followers").alias("follower", "count"))
            .select(
                (col("context") * 256 + col("follower")).alias("item"),
                "count",
                log2((col("total") + size("followers")) / col("count")).alias("bits"),
            )
        )

        def with_code_lengths(df: DataFrame) -> DataFrame:
            unseen_df = df.select("item").distinct().join(seen_df, "item", "anti")
            return with_item_values(
                df, seen_df.drop("count").unionByName(self.code_lengths(unseen_df))
            )

        return sum_per_document(
            docs, self._split, seen_df, with_code_lengths, broadcast_items
        ).select(
            "document.doc_id",
            "bits",
            (col("bits") / col("items")).alias("bits_per_byte"),
            (col("bits") * -math.log10(2)).alias("log10_probability"),
            "document",
        )

    def code_lengths(self, ngrams_df: DataFrame) -> DataFrame:
        """Return the code length in ``bits`` of each n-gram ``item``'s last byte, using one join per trie level."""
        should_encode = ~col("found") & col("followers").isNotNull()
        symbol_count = try_element_at("followers", col("item") % 256)
        escape_count = size("followers")
        cost = log2(
            (col("total") - col("excluded") + escape_count)
            / coalesce(symbol_count, escape_count)
        )
        state_updates = {
            "bits": col("bits") + when(should_encode, cost).otherwise(0.0),
            "found": col("found") | symbol_count.isNotNull(),
            "excluded": coalesce("excludes", "excluded"),
            "offered": when(should_encode, escape_count).otherwise(col("offered")),
        }
        initial_state = {"bits": 0.0, "found": False, "excluded": 0, "offered": 0}
        state_df = ngrams_df.withColumns(
            {name: lit(value) for name, value in initial_state.items()}
        )
        for depth in range(self.order, -1, -1):
            level_df = self.trie.filter(col("depth") == depth)
            state_df = (
                state_df.withColumn(
                    "context", _last_bytes(shiftright("item", 8), lit(depth))
                )
                .join(
                    broadcast(level_df) if depth <= _BROADCAST_DEPTH else level_df,
                    "context",
                    "left",
                )
                .select(
                    "item",
                    *(value.alias(name) for name, value in state_updates.items()),
                )
            )
        fallback_bits = when(col("found"), 0.0).otherwise(log2(256 - col("offered")))
        return state_df.select("item", (col("bits") + fallback_bits).alias("bits"))


def _last_bytes(packed: Column, num_bytes: Column) -> Column:
    return packed.bitwiseAND(
        call_function("shiftleft", lit(1).cast("bigint"), 8 * num_bytes) - 1
    )


def _make_ngram_splitter(order: int, fold_case: bool) -> Splitter:
    def split_ngrams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        encoded = (
            (pc.ascii_lower(texts) if fold_case else texts)
            .cast(pa.binary())
            .to_pylist()
        )
        # An int64 view with a one-byte stride gives a sliding eight-byte window ending at each byte.
        views = [
            np.ndarray(len(text) + 1, ">i8", BOUNDARY * 7 + text + BOUNDARY, strides=1)
            for text in encoded
        ]
        packed = np.concatenate(views, dtype=np.int64)
        packed &= 256 ** (order + 1) - 1
        return pa.array(packed), np.repeat(
            np.arange(len(views)), [len(view) for view in views]
        )

    return split_ngrams
