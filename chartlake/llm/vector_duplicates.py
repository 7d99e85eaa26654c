"""Near-duplicate detection for embeddings, using one small-world graph index per shard.

Distinct vectors are hash-partitioned into shards of bounded size, which also splits dense near-duplicate clusters.
Each shard's graph is built once. Each pair of shards is then compared in a task that searches in both directions,
increasing the beam width until recall against brute force meets the target. Matches are verified in double precision.
A task returns a count and one edge per vector, never all pairs, and the edges are merged into connected components.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from chartlake.llm.arrays import union_components
from chartlake.llm.corpus import digest, row_key
from chartlake.llm.small_world import BATCH, SmallWorld, distinct
from chartlake.operators.frames import lookup_join
from chartlake.operators.graphs import connected_components
from chartlake.session import as_scratch_table

# Number of (query, node) pairs scored per batch.
_PAIR_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class GraphSearchConfig:
    """Settings for the similarity threshold, graph construction and recall audit.

    Attributes:
        cosine: minimum cosine similarity for two vectors to be linked.
        recall: minimum fraction of true links that a graph must find in the audit.
        audit_size: number of real queries sampled for the audit. These may have no links at all, so the same
            number of synthetic probes is added, each at the threshold distance from a vector in the shard.
        shard_size, min_shards: approximate maximum vectors per shard, and minimum shard count. Every vector is
            searched in every shard, so shards should be as large as memory allows; each task loads two.
        shard_components: approximate maximum elements per shard, so high-dimensional vectors get smaller shards.
        degree: number of neighbours selected per node.
        build_beam, first_beam: beam width for insertion, and initial beam width for the audit.
    """

    cosine: float = 0.95
    recall: float = 0.99
    audit_size: int = 256
    shard_size: int = 100_000
    min_shards: int = 3
    shard_components: int = 2**24
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16


def find_similar_vectors(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings` (`vec_id`, `embedding`).

    `n_links` counts the other directly linked rows, `component_id` is the lowest id in the connected component, and
    `kept` is true if that is the row's own id. Vectors that are null, empty or zero, or contain a null or non-finite
    element, are never linked, nor are vectors of different lengths. Repeated rows count as duplicates of each
    other. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    is_valid = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"
    keyed_df = as_scratch_table(
        embeddings.select(
            row_key("vec_id", "embedding").alias("key"),
            "embedding",
            when(expr(is_valid), digest(col("embedding").cast("string"))).alias(
                "vector"
            ),
        )
    )
    graphs = as_scratch_table(
        _build_graphs(keyed_df.filter("vector IS NOT NULL"), config)
    )
    matches = as_scratch_table(_compare_shard_pairs(graphs, config))
    roots = connected_components(
        matches.selectExpr("key AS a", "root AS b")
    ).withColumnRenamed("node", "key")
    link_counts = matches.groupBy("key").agg(F.sum("links").alias("links"))
    vectors = lookup_join(
        lookup_join(graphs, link_counts, ["key"], "left"), roots, ["key"], "left"
    ).selectExpr(
        "vector",
        "copies - 1 + zeroifnull(links) AS n_links",
        "coalesce(root, key) AS root",
    )
    return lookup_join(keyed_df, vectors, ["vector"], "left").selectExpr(
        "key.id AS vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(root, key).id AS component_id",
        "vec_id <=> component_id AS kept",
    )


class ShardIndex:
    """Graph index over one shard's vectors, supporting range search by cosine similarity."""

    def __init__(
        self, vectors: np.ndarray, layers: list[np.ndarray], config: GraphSearchConfig
    ):
        self.search, self.vectors = config, vectors
        self.graph = SmallWorld(_l2_normalize(vectors), layers)
        self._offsets, self._neighbours = self.graph.two_way_edges()

    def audited_beam(self, queries: np.ndarray) -> int:
        """Double the beam width until sampled queries and probes reach the target recall, and return it."""
        rng = np.random.default_rng(0)
        sample_size = self.search.audit_size
        threshold = self.search.cosine
        anchors = _l2_normalize(rng.choice(self.vectors, sample_size)).astype(
            np.float64
        )
        orthogonal = rng.normal(size=anchors.shape)
        orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-3
        )
        angle = np.arccos(threshold) * 0.999
        sample = np.vstack(
            [
                rng.choice(queries, sample_size),
                anchors * np.cos(angle) + orthogonal * np.sin(angle),
            ]
        )

        def count_links(beam: int) -> np.ndarray:
            return sum(
                np.bincount(query_ids, minlength=len(sample))
                for query_ids, _ in self.links(sample, beam)
            )

        exact_counts, beam = count_links(len(self.vectors)), self.search.first_beam
        while beam < len(self.vectors) and exact_counts.any():
            if (
                np.mean(
                    count_links(beam)[exact_counts > 0] / exact_counts[exact_counts > 0]
                )
                >= self.search.recall
            ):
                break
            beam *= 2
        return beam

    def links(
        self, queries: np.ndarray, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield verified (query, node) pairs in batches. Use brute force if `beam` is at least the shard size."""
        # Also expand nodes slightly below the similarity threshold, since they may lead to further matches.
        cutoff = self.search.cosine - (1 - self.search.cosine) / 2 - 1e-4
        for start in range(0, len(queries), BATCH):
            batch = queries[start : start + BATCH]
            unit_queries = _l2_normalize(batch)
            if beam >= len(self.vectors):
                query_ids, nodes = np.nonzero(
                    unit_queries @ self.graph.vectors.T >= cutoff
                )
            else:
                hits, cosines = self.graph.search(unit_queries, beam)
                if queries is self.vectors:
                    hits = np.column_stack([hits, np.arange(start, start + len(batch))])
                    cosines = np.column_stack([cosines, np.ones(len(batch))])
                query_ids, nodes = self._flood(
                    unit_queries,
                    np.nonzero(cosines >= cutoff)[0],
                    hits[cosines >= cutoff],
                    cutoff,
                )
            is_link = (
                _pair_cosines(batch, query_ids, self.vectors, nodes)
                >= self.search.cosine
            )
            yield query_ids[is_link] + start, nodes[is_link]

    def _flood(
        self,
        unit_queries: np.ndarray,
        query_ids: np.ndarray,
        nodes: np.ndarray,
        cutoff: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand hits breadth-first through nodes with query similarity >= `cutoff`, so the beam does not cap results."""
        size = len(self.vectors)
        visited = np.zeros(len(unit_queries) * size, bool)
        queue = distinct(query_ids * size + nodes)
        visited[queue], hits = True, [queue]
        while len(queue):
            (query_ids, nodes), queue = (
                np.divmod(queue[:_PAIR_BATCH_SIZE], size),
                queue[_PAIR_BATCH_SIZE:],
            )
            degrees = self._offsets[nodes + 1] - self._offsets[nodes]
            edge_ids = np.arange(degrees.sum()) + np.repeat(
                self._offsets[nodes] - degrees.cumsum() + degrees, degrees
            )
            pairs = np.repeat(query_ids * size, degrees) + self._neighbours[edge_ids]
            pairs = distinct(pairs[~visited[pairs]])
            visited[pairs] = True
            hits.append(
                pairs[
                    _pair_cosines(
                        unit_queries, pairs // size, self.graph.vectors, pairs % size
                    )
                    >= cutoff
                ]
            )
            queue = np.concatenate([queue, hits[-1]])
        return np.divmod(np.concatenate(hits), size)


class PairBuffer:
    """Buffer of links found in one direction, used to deduplicate the matching batch of the reverse search.

    Pairs are delta-encoded and compressed, so links in a dense cluster take only a few bits each.
    """

    def __init__(self, num_queries: int):
        self._askers = num_queries
        self._by_batch: dict[int, list[bytes]] = defaultdict(list)

    def add(self, query_ids: np.ndarray, nodes: np.ndarray) -> None:
        pair_keys = np.sort(nodes * self._askers + query_ids)
        batch_ids, starts = np.unique(
            pair_keys // (BATCH * self._askers), return_index=True
        )
        for batch_id, chunk in zip(batch_ids, np.split(pair_keys, starts[1:])):
            self._by_batch[batch_id].append(zlib.compress(np.diff(chunk, prepend=0), 1))

    def lacks(self, query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of pairs that were never added. All nodes must be in one batch, which this call evicts."""
        chunks = self._by_batch.pop(nodes[0] // BATCH, []) if len(nodes) else []
        stored_keys = [
            np.frombuffer(zlib.decompress(chunk), np.int64).cumsum() for chunk in chunks
        ]
        return ~np.isin(
            nodes * self._askers + query_ids, np.concatenate([nodes[:0], *stored_keys])
        )


def _pair_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(left_rows))
    for start in range(0, len(cosines), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        a = left[left_rows[batch]]
        b = right[right_rows[batch]]
        cosines[batch] = np.vecdot(a, b) / np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
    return cosines


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each row exactly by a power of two to prevent overflow."""
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _group_round_robin(df: DataFrame, group_id: Column) -> GroupedData:
    """Group by `dimension` and `group_id`, partitioning round-robin: hashing a few expensive groups causes skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumns(
        {
            "number": group_id,
            "task": ((group_id + col("dimension")) % num_partitions).cast("int"),
        }
    )
    return df.repartitionById(num_partitions, "task").groupBy(
        "task", "dimension", "number"
    )


def _build_graphs(df: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Return one row per distinct vector with its `shard`, `node` index and `neighbours` at each graph level."""
    vectors = df.groupBy("vector", F.size("embedding").alias("dimension")).agg(
        F.min("key").alias("key"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    capacity = least(
        lit(config.shard_size), ceil(config.shard_components / col("dimension"))
    )
    num_shards = greatest(ceil(count("*") / capacity), lit(config.min_shards)).alias(
        "shards"
    )
    vectors = lookup_join(
        vectors, vectors.groupBy("dimension").agg(num_shards), ["dimension"]
    )
    vectors = vectors.withColumn("shard", pmod(xxhash64("vector"), "shards"))
    columns = vectors.columns

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vector").select(columns)
        layers = SmallWorld.build(
            _l2_normalize(_to_scaled_matrix(shard)), config.degree, config.build_beam
        ).layers
        neighbours = [
            [layer[node] for layer in layers if node < len(layer)]
            for node in range(len(shard))
        ]
        shard = shard.append_column("node", pa.array(range(len(shard)), pa.int32()))
        return shard.append_column(
            "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
        )

    schema = (
        ", ".join(f"{name} {dtype}" for name, dtype in vectors.dtypes)
        + ", node int, neighbours array<array<int>>"
    )
    return _group_round_robin(vectors, col("shard")).applyInArrow(
        build_shard_graph, schema
    )


def _compare_shard_pairs(graphs: DataFrame, config: GraphSearchConfig) -> DataFrame:
    """Return one row per shard pair and linked vector: its `key`, `links` count and local component `root`."""
    replicated = graphs.withColumn(
        "other", expr("explode(sequence(0, shards - 1))")
    ).drop("vector", "shards")
    pair_id = expr(
        "greatest(shard, other) * (greatest(shard, other) + 1) DIV 2 + least(shard, other)"
    )
    key_type = graphs.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, links long, root {key_type}"
    return _group_round_robin(replicated, pair_id).applyInArrow(
        lambda table: _link_shards(table, config), schema
    )


def _load(shard: pa.Table, config: GraphSearchConfig) -> ShardIndex:
    level_counts = pc.list_value_length(shard["neighbours"]).to_numpy()
    layers = []
    for level in range(level_counts[0]):
        adjacency = pc.list_element(
            shard["neighbours"][: np.count_nonzero(level_counts > level)], level
        )
        layers.append(pc.list_flatten(adjacency).to_numpy().reshape(len(adjacency), -1))
    return ShardIndex(_to_scaled_matrix(shard), layers, config)


def _link_shards(table: pa.Table, config: GraphSearchConfig) -> pa.Table:
    table = table.sort_by([("shard", "ascending"), ("node", "ascending")])
    copies = table["copies"].to_numpy()
    shard_ids = table["shard"].to_numpy()
    key_order = pc.sort_indices(
        table["key"], [("id", "ascending"), ("hash", "ascending")]
    ).to_numpy()
    rank = np.argsort(key_order)
    link_counts = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))

    def record_links(left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots[:] = union_components(roots, rank[left], rank[right])

    split = np.count_nonzero(shard_ids == shard_ids[0])
    left_index = _load(table[:split], config)
    # Every vector is used as a query. Count each link once, whether it is found in one direction or both.
    seen_pairs = PairBuffer(split)
    if split == len(table):
        for query_ids, nodes in left_index.links(
            left_index.vectors, left_index.audited_beam(left_index.vectors)
        ):
            is_new = query_ids < nodes
            is_reverse = query_ids > nodes
            seen_pairs.add(query_ids[is_new], nodes[is_new])
            is_new[is_reverse] = seen_pairs.lacks(
                nodes[is_reverse], query_ids[is_reverse]
            )
            record_links(query_ids[is_new], nodes[is_new])
    else:
        right_index = _load(table[split:], config)
        for query_ids, nodes in right_index.links(
            left_index.vectors, right_index.audited_beam(left_index.vectors)
        ):
            seen_pairs.add(query_ids, nodes)
            record_links(query_ids, nodes + split)
        for query_ids, nodes in left_index.links(
            right_index.vectors, left_index.audited_beam(right_index.vectors)
        ):
            is_new = seen_pairs.lacks(nodes, query_ids)
            record_links(query_ids[is_new] + split, nodes[is_new])
    linked = np.flatnonzero(link_counts)
    keys = table["key"]
    return pa.table(
        {
            "key": keys.take(linked),
            "links": link_counts[linked],
            "root": keys.take(key_order[roots[rank[linked]]]),
        }
    )
