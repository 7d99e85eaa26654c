"""Build a trie of shared conversation prefixes and measure the text saved by prefix sharing.

Text is never shuffled: each turn is reduced to a digest and a size. Conversations are range-partitioned into shards
with bounded turn counts, so a common first turn or many duplicates do not cause skew. Each shard sorts a padded
matrix of its turn IDs. A node starts wherever a row's prefix differs from the previous row's, and its members are
the rows up to the next start, so one `reduceat` per metric covers all depths. Each shard also receives the previous
shard's last conversation, so the metrics of a node that spans shards are simple sums of its partial aggregates.
"""

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lead,
    length,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    zeroifnull,
)

from chartlake.llm.corpus import digest
from chartlake.operators.frames import lookup_join
from chartlake.session import as_scratch_table

_SUM_COLUMNS = ("n_convs", "n_children", "forks", "saved_tokens", "n_ends")
_PARTS = (
    "shard long, conv_id long, depth long, parent_conv_id long, turn_tokens long, "
    f"{', '.join(f'{name} long' for name in _SUM_COLUMNS)}, ends array<long>, border binary, parent_border binary"
)

# Turns beyond this width are sorted in later passes, which include only the conversations that reach that depth.
_MAX_WIDTH = 256


class PrefixTrie(NamedTuple):
    """A trie stored as two DataFrames. Nodes are keyed by `depth` and `conv_id`, the minimum ID among their members.

    Attributes:
        nodes: One row per distinct prefix of turns, starting with the root at depth 0, with these columns.

            | Column | Meaning |
            |---|---|
            | `parent_conv_id` | the parent node's `conv_id`; null for the root |
            | `n_convs`, `n_ends` | number of conversations with this prefix, and number that end at this node |
            | `n_children`, `n_leaves` | number of child nodes, and number of leaves in the subtree |
            | `turn_tokens` | the size of the last turn |
            | `saved_tokens` | sum of `turn_tokens * (n_convs - 1)` over the node and its descendants |

        endings: The IDs of the conversations that end at each node, as ascending arrays in `ends`. A node has one
            row per shard containing such conversations, and the arrays in those rows are disjoint.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    size: Column | None = None,
    shard_turns: int = 2**19,
) -> PrefixTrie:
    """Build a prefix trie from `turns` (`conv_id`, `turn`, `role`, `text`), comparing turns by role and text.

    `size` measures each turn, for example with a stored token count, and defaults to the text length in code points.
    `conversations` can supply additional `conv_id` values; those without turns end at the root. Each task holds at
    most `shard_turns` turns plus two conversations.

    A null `turn` sorts first, and ties are broken by role and then by text digest. Duplicate rows become consecutive
    turns. A null role or text is treated as empty, a null size as 0, and rows with a null `conv_id` are dropped. Texts
    are compared in full regardless of length. Other columns are ignored. Empty input yields no nodes, not even a root.
    """
    paths = as_scratch_table(
        _build_paths(turns, conversations, length("text") if size is None else size)
    )
    shards = _assign_range_shards(paths, shard_turns).groupBy("shard")
    partial_nodes = as_scratch_table(
        shards.applyInArrow(
            lambda shard: _build_shard_nodes(shard, 8 * shard_turns), _PARTS
        )
    )

    # A node has at most one partial row per shard. Add its totals to each, then keep the row with the minimum ID.
    node_window = Window.partitionBy("border")
    aggregates = {name: F.sum(name).over(node_window) for name in _SUM_COLUMNS} | {
        "lowest": F.min("conv_id").over(node_window)
    }
    border_nodes = as_scratch_table(
        partial_nodes.filter("border IS NOT NULL").drop("ends").withColumns(aggregates)
    )
    merged_nodes = (
        partial_nodes.filter("border IS NULL")
        .drop("ends")
        .unionByName(border_nodes.filter("conv_id = lowest").drop("lowest"))
    )

    # Include the shard in the join key to avoid skew from all of the root's children sharing one key.
    canonical_ids = border_nodes.select("shard", "border", "lowest")
    parent_ids = canonical_ids.withColumnRenamed("border", "parent_border")
    nodes = lookup_join(
        merged_nodes, parent_ids, ["shard", "parent_border"], "left"
    ).selectExpr(
        "conv_id",
        "depth",
        "coalesce(lowest, parent_conv_id) AS parent_conv_id",
        "n_convs",
        "n_children",
        "forks + 1 AS n_leaves",
        "saved_tokens",
        "n_ends",
        "turn_tokens",
    )
    endings = lookup_join(
        partial_nodes.filter("n_ends > 0"), canonical_ids, ["shard", "border"], "left"
    )
    return PrefixTrie(
        nodes,
        endings.selectExpr("coalesce(lowest, conv_id) AS conv_id", "depth", "ends"),
    )


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, size: Column
) -> DataFrame:
    """Return one row per `conv_id`, with the `digests` and `sizes` of its turns in order."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turn_digest = digest(concat_ws(" ", octet_length(role), role, text))
    step = struct(
        "turn",
        role.alias("role"),
        turn_digest.alias("digest"),
        zeroifnull(size).cast("long").alias("size"),
    )
    steps = turns.select(col("conv_id").cast("long"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(col("conv_id").cast("long")), allowMissingColumns=True
        )
    grouped = (
        steps.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(expr("sort_array(collect_list(step)) AS steps"))
    )
    return grouped.selectExpr(
        "conv_id", "steps.digest AS digests", "steps.size AS sizes"
    )


def _assign_range_shards(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Assign each conversation a `shard`, copying each shard's last one into the next shard as its `forerunner`.

    Spark's range partitions have similar conversation counts, and only trailing ones can be empty. They are split
    further by turn count, because long conversations may sort together.
    """
    num_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = paths.repartitionByRange(
        num_partitions, "digests", "conv_id"
    ).withColumn("range", spark_partition_id())
    window = Window.partitionBy("range").orderBy("digests", "conv_id")
    weight = F.size("digests") + 1
    window_cols = {
        "so_far": F.sum(weight).over(window),
        "is_last": lead("conv_id").over(window).isNull(),
    }
    with_totals = partitioned.repartitionById(num_partitions, "range").withColumns(
        {"weight": weight, **window_cols}
    )
    shard_sql = f"range + (so_far - weight) DIV {shard_turns} * {num_partitions + 1}"
    next_shard_sql = f"if(is_last, range + 1, range + so_far DIV {shard_turns} * {num_partitions + 1})"
    sharded = with_totals.withColumn(
        "shard", expr(f"explode(array_distinct(array({shard_sql}, {next_shard_sql})))")
    )
    return sharded.selectExpr(
        "shard", f"shard != {shard_sql} AS forerunner", "conv_id", "digests", "sizes"
    )


def sort_paths(
    turn_ids: np.ndarray, lengths: np.ndarray, max_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and each sorted conversation's longest common prefix (LCP) length with the previous.

    `turn_ids` are positive and concatenated by conversation. `max_cells` is an approximate limit on matrix size.
    """
    offsets = lengths.cumsum() - lengths
    order = np.arange(len(lengths))
    lcp = np.zeros(len(lengths), np.int64)
    positions = order.copy()
    node_ids = np.zeros(len(lengths), turn_ids.dtype)
    depth = 0
    while len(positions):
        rows = order[positions]
        width = min(
            lengths[rows].max() - depth + 1, max(max_cells // len(rows), 1), _MAX_WIDTH
        )
        columns = depth + np.arange(width)
        matrix = np.zeros((len(rows), 1 + width), turn_ids.dtype)
        has_turn = columns < lengths[rows, None]
        matrix[:, 0], matrix[:, 1:][has_turn] = (
            node_ids,
            turn_ids[(offsets[rows, None] + columns)[has_turn]],
        )
        sort_indices = np.lexsort(matrix.T[::-1])
        order[positions], matrix = rows[sort_indices], matrix[sort_indices]
        has_diverged = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
        lcp[positions[1:]] += (~has_diverged[:, 1:] & (matrix[1:, 1:] > 0)).sum(axis=1)
        is_active = matrix[:, -1] > 0
        positions = positions[is_active]
        node_ids = np.append(0, has_diverged[:, -1].cumsum())[is_active]
        depth = depth + width
    return order, lcp


def _build_shard_nodes(shard: pa.Table, max_cells: int) -> pa.Table:
    """Return one row per node with members in the shard. Nodes on its first and last paths get a `border` digest."""
    shard = shard.sort_by([("forerunner", "descending"), ("conv_id", "ascending")])
    lengths = pc.list_value_length(shard["digests"]).to_numpy().astype(np.int64)
    turn_ids = pc.rank(
        pc.list_flatten(shard["digests"]).combine_chunks(), tiebreaker="dense"
    ).to_numpy()
    order, lcp = sort_paths(turn_ids.astype(np.int32), lengths, max_cells)
    # A conversation adds a leaf if it diverges from the previous one rather than duplicating or extending it.
    is_fork = lcp < np.append(0, lengths[order[:-1]])
    owned_rows = slice(int(shard["forerunner"][0].as_py()), None)
    shard = shard.take(order[owned_rows])
    lengths = lengths[order[owned_rows]]
    lcp = lcp[owned_rows]
    is_fork = is_fork[owned_rows]

    # A cell is a (conversation, depth) pair, for depths 0 to its length. Sorting by depth groups each node's cells.
    root_cells = (lengths + 1).cumsum() - lengths - 1
    row = np.repeat(np.arange(len(shard)), lengths + 1)
    depth = np.arange(len(row)) - root_cells[row]
    sizes = np.zeros(len(row), np.int64)
    sizes[depth > 0] = pc.list_flatten(shard["sizes"]).to_numpy()
    cumulative_sizes = sizes.cumsum()
    is_shared = depth <= lcp[row]
    is_end = depth == lengths[row]
    cell_metrics = {
        "n_convs": np.ones(len(row), bool),
        "n_children": ~is_end & (depth >= lcp[row]),
        "forks": is_shared & is_fork[row],
        "saved_tokens": is_shared
        * (cumulative_sizes[(root_cells + lcp)[row]] - cumulative_sizes + sizes),
        "n_ends": is_end,
    }
    depth_order = np.argsort(depth, kind="stable")
    is_start = (~is_shared | (row == 0))[depth_order]
    starts = np.flatnonzero(is_start)
    cell_to_node = np.empty(len(row), np.int64)
    cell_to_node[depth_order] = is_start.cumsum() - 1
    node_metrics = {
        name: np.add.reduceat(values[depth_order], starts, dtype=np.int64)
        for name, values in cell_metrics.items()
    }

    conv_ids = shard["conv_id"].to_numpy()[row[depth_order]]
    min_conv_ids = np.minimum.reduceat(conv_ids, starts)
    first_cells = depth_order[starts]
    parent_indices = pa.array(
        cell_to_node[first_cells - 1], mask=depth[first_cells] == 0
    )
    border_digests = np.full(len(starts), None)
    for border_row in {*row[:1], *row[-1:]}:
        border_digests[cell_to_node[row == border_row]] = _prefix_digests(
            shard["digests"][border_row].as_py()
        )
    border_digests = pa.array(border_digests, pa.binary())
    return pa.table(
        {
            "shard": shard["shard"].take(row[first_cells]),
            "conv_id": min_conv_ids,
            "depth": depth[first_cells],
            "parent_conv_id": pa.array(min_conv_ids).take(parent_indices),
            "turn_tokens": sizes[first_cells],
            **node_metrics,
            "ends": pa.ListArray.from_arrays(
                np.append(0, node_metrics["n_ends"].cumsum()),
                conv_ids[is_end[depth_order]],
            ),
            "border": border_digests,
            "parent_border": border_digests.take(parent_indices),
        }
    )


def _prefix_digests(turn_digests: list[bytes]) -> np.ndarray:
    hasher = hashlib.blake2b(digest_size=16)
    digests = []
    for turn_digest in (b"", *turn_digests):
        hasher.update(turn_digest)
        digests.append(hasher.digest())
    return np.array(digests, object)
