"""Graph algorithms implemented as iterative joins. The iteration count is logarithmic in chain length.

Each iteration is checkpointed to shared storage, so query plans stay short and losing an executor
costs at most one iteration.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    struct,
    when,
)

from wardlake.operators.joins import with_group_aggregates
from wardlake.storage.scratch import Scratch


def resolve_pointer_chains(pointers_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve each ``node`` to the end of its chain, given one direct ``target`` per node.

    Returns ``node``, ``target``, ``hops`` and ``in_cycle``. A path that enters a cycle has null
    ``hops`` and resolves to the minimum node of that cycle.

    Uses pointer jumping: each iteration doubles a node's path segment by appending its target's
    segment, and tracks the minimum node on it. If two consecutive segments have the same minimum,
    that node was visited twice, so it lies on a cycle and is that cycle's minimum.
    """
    state_df = scratch.save(
        pointers_df.select("node", "target").withColumns(
            {"hops": lit(1).cast("bigint"), "least": col("target"), "done": lit(False)}
        )
    )
    target_state = col("ahead")
    closes_cycle = ~target_state["done"] & (col("least") == target_state["least"])
    updates = {
        "target": when(closes_cycle, col("least")).otherwise(
            coalesce(target_state["target"], "target")
        ),
        "hops": when(target_state.isNull(), col("hops")).when(
            ~closes_cycle, col("hops") + target_state["hops"]
        ),
        "least": least("least", target_state["least"]),
        "done": target_state.isNull() | target_state["done"] | closes_cycle,
    }
    resolved_dfs = [state_df.filter("done")]
    while not (active_df := state_df.filter(~col("done"))).isEmpty():
        all_nodes_df = reduce(DataFrame.unionByName, resolved_dfs, active_df)
        targets_df = all_nodes_df.select(
            col("node").alias("target"), struct(*updates).alias("ahead")
        )
        state_df = scratch.save(
            active_df.join(targets_df, "target", "left")
            .withColumns(updates)
            .drop("ahead")
        )
        resolved_dfs.append(state_df.filter("done"))
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        "node", "target", "hops", col("hops").isNull().alias("in_cycle")
    )


def connected_components_from_edges(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each ``node`` connected to another node, labelled with the minimum node of its ``component``.

    ``edges_df`` has two node columns, in either order. The edges are rewired by alternating
    large-star and small-star steps (Kiveris et al., Connected Components in MapReduce and Beyond,
    2014) until each component is a star centred on its minimum node. Converged components are
    excluded from later iterations, so one long chain does not force reprocessing of the whole graph.
    """
    src, dst = edges_df.columns
    active_df = scratch.save(
        _distinct_edges(edges_df.select(greatest(src, dst), least(src, dst)))
    )
    converged_dfs, has_active = [], True
    while has_active:
        state_df, (has_active,) = scratch.save_with_totals(
            _large_star(_small_star(active_df)), bool_or(~col("done"))
        )
        converged_dfs.append(state_df.filter("done").drop("done"))
        active_df = state_df.filter(~col("done")).drop("done")
    stars_df = reduce(DataFrame.union, converged_dfs)
    return stars_df.union(stars_df.select("low", "low").distinct()).toDF(
        "node", "component"
    )


def connected_components(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    scratch: Scratch,
    shown_as: Callable[[str], Column] = col,
) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component`` and the component's ``size``.

    ``shown_as`` transforms node IDs (for example, by hashing) before they are compared and returned.
    """
    members_df = connected_components_from_edges(edges_df, scratch)
    node = shown_as("node")
    agg_exprs = F.min(node).alias("least"), count("*").alias("size")
    return nodes_df.join(
        with_group_aggregates(members_df, ["component"], *agg_exprs, spread_by="node"),
        "node",
        "left",
    ).select(
        node.alias("node"),
        coalesce("least", node).alias("component"),
        coalesce("size", lit(1)).alias("size"),
    )


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.toDF("high", "low").filter(col("high") != col("low")).distinct()


def _symmetrize_edges(edges_df: DataFrame, *extra_cols: str) -> DataFrame:
    return edges_df.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour"),
        *extra_cols,
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them.

    An edge is flagged as a ``spoke`` if its high endpoint had degree 1. This step leaves such edges unchanged.
    """
    node = col("node")
    neighbour = col("neighbour")
    min_neighbour = col("least")
    agg_exprs = F.min(neighbour).alias("least"), (count("*") == 1).alias("spoke")
    return (
        with_group_aggregates(
            _symmetrize_edges(edges_df), ["node"], *agg_exprs, spread_by="neighbour"
        )
        .filter(neighbour < node)
        .groupBy(
            when(neighbour == min_neighbour, node).otherwise(neighbour).alias("high"),
            min_neighbour.alias("low"),
        )
        .agg(bool_and("spoke").alias("spoke"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    If all of a node's edges are spokes to larger nodes, it is the centre of a converged component,
    which is marked ``done``.
    """
    is_greater = col("neighbour") > col("node")
    agg_exprs = F.min("neighbour").alias("least"), bool_and(
        col("spoke") & is_greater
    ).alias("done")
    return (
        with_group_aggregates(
            _symmetrize_edges(edges_df, "spoke"),
            ["node"],
            *agg_exprs,
            spread_by="neighbour",
        )
        .filter(is_greater)
        .select(
            col("neighbour").alias("high"), least("node", "least").alias("low"), "done"
        )
        .distinct()
    )
