"""Tests for SimHash fingerprints and near-duplicate groups, checked against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.builders import sort_rows, collect_sorted_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    read_stored_documents,
    with_conflicting_columns,
    split_words,
)
from wardlake.llm.queries import near_duplicate_groups
from wardlake.llm.simhash import (
    drop_near_duplicates,
    flip_masks,
    find_near_duplicate_edges,
    with_fingerprints,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def test_edge_case_fingerprints_match_reference_implementation(spark):
    rows = [*EDGE_CASE_ROWS, (10, "Two words"), (11, "a tie of four")]
    actual = with_fingerprints(
        with_conflicting_columns(make_corpus(spark, rows), "fingerprint")
    ).collect()
    assert [row.fingerprint % 2**64 for row in actual] == [
        reference_fingerprint(row[1]) for row in rows
    ]


def test_flip_masks_cover_every_three_bit_difference():
    ball_masks, shell_masks = map(set, flip_masks(3))
    assert len(ball_masks) == 65
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(sum(bits) - bit in shell_masks for bit in bits)


@pytest.mark.parametrize("radius", range(5))
def test_edges_yield_same_connected_components_as_brute_force(spark, radius):
    rng = Random(radius)
    fingerprints = [0, 2**63, 2**64 - 1]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    signed_fingerprints = pa.array(fingerprints, pa.uint64()).view(pa.int64())
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})), radius
    ).collect()
    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= radius
    ]
    assert reference_components(
        fingerprints, [(src % 2**64, dst % 2**64) for src, dst in edges]
    ) == reference_components(fingerprints, similar_pairs)


def test_near_duplicate_groups_match_brute_force(spark, small_data):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_stored_documents(small_data)
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min_doc_id)
        for doc_id, min_doc_id in reference_components(
            fingerprints, similar_pairs
        ).items()
    ]
    assert similar_pairs and collect_sorted_rows(
        near_duplicate_groups(spark, small_data)
    ) == sorted(expected)


def test_deduplication_keeps_one_full_row_per_group_for_edge_cases(spark):
    long_text = EDGE_CASE_ROWS[8][1]
    near_duplicates = [
        (20 + i, f"{long_text} and {i} more", "en", "web") for i in range(3)
    ]
    docs_df = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_ROWS, *near_duplicates]), "fingerprint", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "lang", "source"
    ) == sort_rows(EDGE_CASE_ROWS[i] for i in (0, 3, 6, 8, 9, 10, 11))
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []
