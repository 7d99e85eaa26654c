"""Join-based graph traversal for paths of any length. The iteration count is logarithmic in the path length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from chartlake.operators.frames import lookup_join
from chartlake.session import as_scratch_table, map_parallel


def traverse(
    start_nodes: DataFrame,
    edges: DataFrame,
    path_key: Sequence[str],
    max_steps: int | None = None,
) -> DataFrame:
    """Return every node on each path, with the `step` at which it is first visited.

    `start_nodes` has the `path_key` columns and `node`; `edges` has one row per `node` with its `successor`.
    A path starts at step 0 and ends at a node with no successor, before revisiting a node, or at `max_steps`.
    Uses pointer jumping: each iteration doubles both the known prefix of every path and the jump length.
    """
    visited = start_nodes.select(*path_key, "node", lit(0).alias("step"))
    jumps = edges.select("node", "successor").filter("successor IS NOT NULL")
    stride = 1
    while max_steps is None or stride <= max_steps:
        reached = lookup_join(visited, jumps, ["node"]).selectExpr(
            *path_key, "successor AS node", f"step + {stride} AS step"
        )
        visited = (
            visited.unionByName(reached)
            .groupBy(*path_key, "node")
            .agg(F.min("step").alias("step"))
        )
        if max_steps is not None and 2 * stride > max_steps:
            return as_scratch_table(visited.filter(col("step") <= max_steps))
        midpoints = jumps.selectExpr("node AS origin", "successor AS node")
        doubled_jumps = lookup_join(midpoints, jumps, ["node"]).selectExpr(
            "origin AS node", "successor"
        )
        visited, jumps = map_parallel(
            start_nodes.sparkSession, as_scratch_table, [visited, doubled_jumps]
        )
        stride *= 2
        if visited.filter(col("step") == stride - 1).isEmpty():
            break
    return visited


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve each `node` with a `successor` to its terminal node (`last`) and the number of `hops` to reach it.

    Both are null if the chain leads into a cycle.
    """
    state = as_scratch_table(
        edges.selectExpr(
            "node AS origin", "successor AS node", "1L AS hops", "false AS ended"
        )
    )
    active_count = state.count()
    while active_count:
        jumps = state.selectExpr(
            "origin AS node", "struct(node, hops, ended) AS onward"
        )
        advanced = lookup_join(
            state.filter("NOT ended"), jumps, ["node"], "left"
        ).selectExpr(
            "origin",
            "coalesce(onward.node, node) AS node",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        state = as_scratch_table(state.filter("ended").unionByName(advanced))
        previous_count = active_count
        active_count = state.filter("NOT ended").count()
        # Each iteration resolves the shortest remaining acyclic chain, so no progress means only cycles remain.
        if active_count == previous_count:
            break
    return state.selectExpr(
        "origin AS node",
        "if(ended, node, NULL) AS last",
        "if(ended, hops, NULL) AS hops",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to `root`, the minimum node in its component. Root nodes are omitted.

    Implements the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never exceeds that of the input, and adjacency lists are never collected.
    """
    ordered = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = as_scratch_table(ordered.distinct())
    while not _is_star_forest(edges):
        edges = as_scratch_table(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, of: str) -> DataFrame:
    return edges.groupBy(col("high").alias(of)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, of="low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbours(edges, of="high"), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
