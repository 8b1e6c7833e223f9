"""Near-duplicate detection using SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within a Hamming radius if and only if some bit-flipped *variant* is within half the
radius of both. Each distinct fingerprint is therefore exploded into its variants, and partitioning by variant
co-locates neighbours. Each flip mask produces a given variant at most once, so group size is bounded
regardless of corpus size or the number of duplicates.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, explode, expr, when
from xxhash import xxh64_intdigest

from wardlake.llm.corpus import (
    with_group_decisions,
    document_key,
    select_documents_by_key,
    sanitized_text,
)
from wardlake.llm.workers import make_arrow_udf
from wardlake.operators.graph import connected_components_from_edges
from wardlake.storage.scratch import Scratch

BITS = 64
HASH_SEED = 42

# Variants compress too well for Spark to size partitions by bytes. Sorting this many takes about 100 MB.
_VARIANTS_PER_TASK = 2_000_000


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column with each text's 64-bit SimHash.

    ASCII letters are lowercased. A bit is set if it is set in the XXH64 of more than half the text's shingles,
    including duplicates. Text shorter than ``shingle_words`` is one shingle; text with no words hashes to zero.
    """
    fingerprint_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return docs.withColumn(
        "fingerprint",
        make_arrow_udf(docs.sparkSession, fingerprint_batch, "bigint")(
            sanitized_text()
        ),
    )


def flip_masks(radius: int) -> tuple[list[int], list[int]]:
    """Return the XOR masks for the Hamming ball of ``radius // 2`` and the extra masks needed for an odd radius.

    Fingerprints at an odd distance differ in parity, so only the even-parity one needs the extra bit flip.
    Most of their differing bits fall in one 32-bit half, so each extra mask only flips bits within one half.
    At radius 3 this cuts the average variants per fingerprint from 2,081 to 561 without missing any pair.
    """
    half_radius = radius // 2
    ball = [
        bits
        for n_flips in range(half_radius + 1)
        for bits in combinations(range(BITS), n_flips)
    ]
    halves = (range(BITS // 2), range(BITS // 2, BITS)) if radius % 2 else ()
    shell = [bits for half in halves for bits in combinations(half, half_radius + 1)]
    return tuple(
        [sum(1 << bit for bit in bits) for bits in masks] for masks in (ball, shell)
    )


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return ``(fingerprint, hub)`` edges within ``radius`` that give the same connected components as all such pairs.

    Fingerprints sharing a variant are all within ``radius`` of any member within half the radius of that variant.
    Each is linked to the smallest such member (the hub), so a group yields one edge per member instead of all pairs.
    """
    if not 0 <= radius <= 4:
        raise ValueError(
            "radius must lie between 0 and 4; beyond that a ball has too many variants"
        )
    ball_masks, shell_masks = flip_masks(radius)
    fingerprint = col("fingerprint")
    variant = col("variant")
    estimated_variants = fingerprints.count() * (len(ball_masks) + len(shell_masks) / 2)
    n_partitions = max(
        fingerprints.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_variants / _VARIANTS_PER_TASK),
    )

    masks = when(
        bit_count(fingerprint) % 2 == 0, _long_array_literal(ball_masks + shell_masks)
    ).otherwise(_long_array_literal(ball_masks))
    hub = F.min(
        when(_hamming_distance(fingerprint, variant) <= radius // 2, fingerprint)
    ).over(Window.partitionBy(variant))
    return (
        fingerprints.select(fingerprint)
        .repartition(n_partitions, fingerprint)
        .distinct()
        .select(fingerprint, explode(masks).alias("mask"))
        .select(fingerprint, fingerprint.bitwiseXOR(col("mask")).alias("variant"))
        .repartition(n_partitions, variant)
        .select(fingerprint, hub.alias("hub"))
        .filter(_hamming_distance(fingerprint, col("hub")).between(1, radius))
        .distinct()
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns for each row ``doc_id``, ``fingerprint``, ``component_id`` (the lowest id in its component),
    ``kept`` (whether it is that canonical document) and the ``document`` key. Texts with no words all have
    fingerprint zero and therefore share a component.
    """
    scratch = Scratch(docs.sparkSession)
    fingerprints = scratch.save(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).select(
            document_key().alias("document"), "fingerprint"
        )
    )

    def with_canonical_doc(groups: DataFrame) -> DataFrame:
        groups = scratch.save(groups)
        components = connected_components_from_edges(
            find_near_duplicate_edges(groups, radius), scratch
        ).toDF("fingerprint", "component")
        component_members = scratch.save(
            groups.select("fingerprint", "first").join(components, "fingerprint")
        )
        canonical_docs = with_group_decisions(
            component_members,
            "component",
            [F.min("first").alias("leader")],
            "fingerprint",
        )
        return groups.join(
            canonical_docs.select("fingerprint", "leader"), "fingerprint", "left"
        )

    canonical_doc = coalesce("leader", "first")
    return with_group_decisions(
        fingerprints,
        "fingerprint",
        [F.min("document").alias("first")],
        "document",
        with_canonical_doc,
    ).select(
        "document.doc_id",
        "fingerprint",
        canonical_doc["doc_id"].alias("component_id"),
        (col("document") == canonical_doc).alias("kept"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the lowest id in each near-duplicate group."""
    return select_documents_by_key(
        docs,
        find_near_duplicates(docs, shingle_words, radius)
        .filter("kept")
        .select("document"),
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def _long_array_literal(unsigned_values: list[int]) -> Column:
    """Build the array as a single SQL literal, since one JVM call per element is slow."""
    return expr(
        f"array({', '.join(f'{value}L' for value in np.array(unsigned_values, np.uint64).view(np.int64))})"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for row_idx, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        if words := text.lower().split():
            shingles = zip(
                *(words[offset:] for offset in range(min(shingle_words, len(words))))
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
                np.uint64,
            )
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint32)
            )
            fingerprint_bits[row_idx] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
