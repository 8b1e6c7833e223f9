"""Tests for the generic operators, compared against brute-force reference implementations."""

from collections import Counter
from itertools import combinations
from random import Random

from pyspark.sql.functions import count, lit

from tests.builders import make_df, sort_rows, collect_sorted_rows
from wardlake.operators.graph import (
    connected_components,
    resolve_pointer_chains,
    connected_components_from_edges,
)
from wardlake.operators.joins import join_null_safe, with_group_aggregates
from wardlake.operators.series import fill_gaps
from wardlake.operators.similarity import find_similar_spellings


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr_row = [i]
        for j, right_char in enumerate(right):
            curr_row.append(
                min(
                    curr_row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = curr_row
    return prev_row[-1]


def reference_resolve_chain(pointers: dict[int, int], node: int) -> tuple:
    path = [node]
    while path[-1] in pointers:
        if (target := pointers[path[-1]]) in path:
            return node, min(path[path.index(target) :]), None, True
        path.append(target)
    return node, path[-1], len(path) - 1, False


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string, one int", [("a", 1), (None, 2), ("b", 3)])
    right_df = make_df(spark, "key string, two int", [("a", 4), (None, 5)])
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"])) == [
        ("a", 1, 4),
        (None, 2, 5),
    ]
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"], "anti")) == [
        ("b", 3)
    ]


def test_group_aggregates_are_added_to_every_row_of_skewed_group(spark):
    keys = ["hot"] * 3000 + [None] * 2 + ["rare"]
    df = make_df(spark, "number int, key string", list(enumerate(keys)))
    result_df = with_group_aggregates(
        df, ["key"], count("*").alias("size"), spread_by="number"
    )
    group_sizes = Counter(keys)
    assert collect_sorted_rows(result_df) == [
        (number, key, group_sizes[key]) for number, key in enumerate(keys)
    ]


def test_gaps_in_a_series_are_filled_with_zeros(spark):
    counts_df = make_df(
        spark,
        "key string, total bigint, step int",
        [("a", 5, 1), ("a", 7, 3), (None, 2, 2)],
    )
    assert collect_sorted_rows(
        fill_gaps(counts_df, ["key"], "step"), "key", "step", "total"
    ) == [
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 7),
        (None, 2, 2),
    ]
    assert (
        fill_gaps(counts_df, ["key"], "step", first=lit(0), last=lit(4)).count() == 10
    )


def test_resolve_pointer_chains_handles_long_chains_and_cycles(spark, scratch):
    rng = Random(1)
    chain = rng.sample(range(100, 200), 70)
    cyclic_chain = rng.sample(range(200, 300), 37)
    pointers = {
        **{node: rng.randrange(100) for node in range(80)},
        **dict(zip(chain, chain[1:], strict=False)),
        **dict(zip(cyclic_chain, [*cyclic_chain[1:], cyclic_chain[20]], strict=True)),
    }
    result_df = resolve_pointer_chains(
        make_df(spark, "node int, target int", pointers.items()), scratch
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        reference_resolve_chain(pointers, node) for node in pointers
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark, scratch):
    rng = Random(2)
    path = rng.sample(range(200, 260), 60)
    edges = [
        *((rng.randrange(200), rng.randrange(200)) for _ in range(110)),
        *zip(path, path[1:], strict=False),
        *((399, leaf) for leaf in range(300, 399)),
        (5, 5),
    ]
    components = {node: {node} for node in range(400)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    nodes_df = make_df(spark, "node int", [(node,) for node in components])
    result_df = connected_components(
        nodes_df, make_df(spark, "one int, other int", edges), scratch
    )
    assert collect_sorted_rows(result_df) == [
        (node, min(members), len(members)) for node, members in components.items()
    ]


def test_converged_components_are_excluded_from_later_iterations(
    spark, scratch, monkeypatch
):
    pairs = [(node, node + 1) for node in range(100, 300, 2)]
    edges_df = make_df(
        spark, "one int, other int", [*pairs, *((node, node + 1) for node in range(5))]
    )
    original_save, saved_dfs = scratch.save, []
    monkeypatch.setattr(
        scratch, "save", lambda df: saved_dfs.append(original_save(df)) or saved_dfs[-1]
    )

    expected = [
        *((node, 0) for node in range(6)),
        *((node, pair[0]) for pair in pairs for node in pair),
    ]
    assert (
        collect_sorted_rows(connected_components_from_edges(edges_df, scratch))
        == expected
    )
    assert {df.count() for df in saved_dfs[2:]} == {5}
    assert connected_components_from_edges(
        edges_df.filter("one < 0"), scratch
    ).isEmpty()


def test_finds_all_spellings_within_edit_distance_at_any_length(spark, scratch):
    rng = Random(3)

    def add_typos(word: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos]
                + rng.choice(["", "a", "é", "𐐀"])
                + word[pos + rng.randrange(2) :]
            )
        return word

    base_words = [
        "".join(rng.choices("abc", k=length))
        for length in (1, 2, 6, 22, 23, 24, 25, 26, 27, 40, 90)
    ]
    spellings = {
        (block, add_typos(word))
        for block, word in enumerate(base_words)
        for _ in range(25)
    }
    expected = [
        (left_block, left, right, distance)
        for (left_block, left), (right_block, right) in combinations(
            sorted(spellings), 2
        )
        if left_block == right_block and (distance := edit_distance(left, right)) <= 2
    ]
    result_df = find_similar_spellings(
        make_df(spark, "block int, name string", spellings),
        ["block"],
        "name",
        2,
        scratch,
    )
    assert collect_sorted_rows(result_df) == expected
