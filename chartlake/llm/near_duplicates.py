"""Detect near-duplicate documents with a Chosen Path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree node
samples a few MinHash positions and partitions its documents by those values, so similar documents tend to
share a node. Splitting stops at small nodes, whose documents are compared pairwise on their full shingle sets.
Enough independent trees are built to reach the target recall.

Identical shingle sets are deduplicated first. Each task returns one edge per document rather than all pairs.
Large groups of near-duplicates cannot be separated by splitting, so they are divided into blocks, and blocks are
compared only where that could still merge components. MinHash also cannot separate documents that share only
boilerplate, since most of their values come from it. These are regrouped by their rarest shingles, losing no edges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from chartlake.llm.arrays import union_components
from chartlake.llm.corpus import (
    bloom_prefilter,
    pack_rows,
    row_key,
    unpack_rows,
    limit_arrow_batch_size,
    utf8_bytes,
    join_results,
)
from chartlake.llm.shingles import (
    minhash_signature,
    permutation_multipliers,
    shingle_set,
    cluster_similar_sets,
)
from chartlake.operators.frames import lookup_join, union_all
from chartlake.operators.graphs import connected_components
from chartlake.operators.ordering import latest_per_key
from chartlake.session import as_scratch_table

# Number of MinHash values, at one bit each, used to estimate a node's average similarity.
_SKETCH_BITS = 48


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and tree parameters for the Chosen Path join.

    Attributes:
        words_per_shingle, percent: shingle length, and the minimum Jaccard similarity for a match, in percent.
        recall: minimum probability that a pair exactly at the threshold is compared, even at `max_depth`.
        tokens: length of each document's MinHash signature.
        fanout, tokens_per_branch: number of independent splits per node, and MinHash values used per split.
        leaf_size: nodes with at most this many documents are compared instead of split.
        max_depth: maximum tree depth. Nodes that are still large at this depth are compared in blocks.
        block_documents, block_shingles: approximate maximum number of documents and shingles per block.
        loose_blocks: groups with more blocks than this outside their largest component are split by rare shingles.
        links_per_task: approximate maximum number of edges contracted per task.
    """

    words_per_shingle: int = 5
    percent: int = 75
    recall: float = 0.999
    tokens: int = 128
    fanout: int = 4
    tokens_per_branch: int = 3
    leaf_size: int = 512
    max_depth: int = 8
    block_documents: int = 1024
    block_shingles: int = 2**20
    loose_blocks: int = 3
    links_per_task: int = 2**20

    def trees(self) -> int:
        """Return the number of trees needed for `recall`, based on the probability that a pair shares no leaf."""
        similarity = self.percent / 100
        match_counts = np.arange(self.tokens + 1)
        binomial_coeffs = np.array(
            [float(comb(self.tokens, count)) for count in range(self.tokens + 1)]
        )
        match_pmf = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (self.tokens - match_counts)
        )
        collision_prob = (match_counts / self.tokens) ** self.tokens_per_branch
        miss_prob = 0.0
        for _ in range(self.max_depth):
            miss_prob = (1 - collision_prob + collision_prob * miss_prob) ** self.fanout
        for num_trees in range(1, 1001):
            if match_pmf @ miss_prob**num_trees <= 1 - self.recall:
                return num_trees
        raise ValueError(
            "This recall needs a larger fanout or fewer tokens per branch."
        )


def near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs` (`doc_id`, `text`).

    `component_id` is the lowest id in the document's connected component, and `kept` is true if it equals `doc_id`.
    Texts that are null or contain no words have no shingles and no matches. Null ids sort last, so a component's
    id is null only if all its ids are null. Duplicate rows get the same result, and different texts with the same
    id are separate documents. Other columns are ignored, and empty input returns no rows. Texts are shingled and
    compared without truncation, and tasks with long texts process fewer documents.
    """
    return _assign_representatives(docs, paths).selectExpr(
        "key.id AS doc_id",
        "n_shingles",
        "keeper.id AS component_id",
        "key.id <=> keeper.id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `near_duplicates` component, even if that row is duplicated."""
    dedup_decisions = (
        _assign_representatives(docs, paths)
        .groupBy("key")
        .agg(expr("bool_and(key = keeper) AS stays"), F.count("*").alias("rows"))
        .filter("rows > 1 OR NOT stays")
    )
    flagged_docs = join_results(pack_rows(docs, key=row_key()), dedup_decisions)
    deduplicated = latest_per_key(
        flagged_docs.filter("stays"), ["key"], [to_json("row")]
    )
    return unpack_rows(flagged_docs.filter("stays IS NULL").unionByName(deduplicated))


def _assign_representatives(docs: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `keeper`, the lowest key in its component."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(row_key().alias("key"), utf8_bytes("text").alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, n_shingles long, set_digest binary, tokens array<smallint>"
    )
    sketches = as_scratch_table(
        texts.mapInArrow(partial(_compute_sketches, paths=paths), schema)
    )
    unique_sets = as_scratch_table(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles")
        .agg(F.min("key").alias("key"), first("tokens").alias("tokens"))
        .withColumn("set_no", monotonically_increasing_id())
    )
    roots = _find_components(
        _build_candidate_groups(unique_sets, paths), unique_sets, texts, paths
    )
    components = lookup_join(unique_sets, roots, ["set_no"], "left").selectExpr(
        "set_digest", "key", "coalesce(root, set_no) AS root"
    )
    representatives = lookup_join(
        components.drop("key"),
        components.groupBy("root").agg(F.min("key").alias("keeper")),
        ["root"],
    )
    assignments = lookup_join(sketches, representatives, ["set_digest"], "left")
    return assignments.selectExpr(
        "key", "n_shingles", "coalesce(keeper, key) AS keeper"
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], paths: ChosenPathConfig
) -> Iterator[pa.RecordBatch]:
    multipliers = permutation_multipliers(paths.tokens)
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text.as_py(), paths.words_per_shingle)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            signatures.append(minhash_signature(shingles, multipliers))
        signatures = pa.array(signatures, pa.list_(pa.int16()))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": sizes,
                "set_digest": digests,
                "tokens": signatures,
            }
        )


def _split_nodes(parents: DataFrame, fanout: int, paths: ChosenPathConfig) -> DataFrame:
    """Assign each set to `fanout` children of its `node`, using MinHash positions determined by the node's path."""
    branch_key = [col("node"), col("branch")]
    sampled_hashes = [
        get(
            "tokens", pmod(xxhash64(*branch_key, lit(i)), lit(paths.tokens)).cast("int")
        )
        for i in range(paths.tokens_per_branch)
    ]
    children = parents.withColumn("branch", explode(sequence(lit(1), lit(fanout))))
    return children.select(
        "set_no", xxhash64(*branch_key, *sampled_hashes).alias("node")
    )


def _average_similarity(paths: ChosenPathConfig) -> Column:
    """Estimate a group's mean similarity. Two sets share a MinHash's low bit with probability (1 + similarity) / 2."""
    num_bits = min(_SKETCH_BITS, paths.tokens)
    return (
        expr(
            " + ".join(f"pow(2 * avg(tokens[{i}] & 1) - 1, 2)" for i in range(num_bits))
        )
        / num_bits
    )


def _build_candidate_groups(
    unique_sets: DataFrame, paths: ChosenPathConfig
) -> DataFrame:
    """Build the trees and return the members of their leaf nodes, keyed by `host`.

    The same documents co-occur in many nodes, so nodes are grouped by their lowest `set_no` (the `host`) and
    compared together. Each text is then shuffled once per host instead of once per node.
    """
    # Near-duplicates of one text are at least this similar. Splitting would replicate them without separating them.
    dense_threshold = 2 * paths.percent / 100 - 1
    members = _split_nodes(
        unique_sets.withColumn("node", lit(0)), paths.trees() * paths.fanout, paths
    )
    leaves = []
    for depth in range(1, paths.max_depth + 1):
        nodes = members.groupBy("node").agg(
            F.count("*").alias("size"), F.min("set_no").alias("host")
        )
        candidates = as_scratch_table(
            lookup_join(members, nodes.filter("size > 1"), ["node"])
        )
        oversized = candidates.filter(col("size") > paths.leaf_size)
        if depth == paths.max_depth or oversized.isEmpty():
            break
        oversized = lookup_join(
            oversized, bloom_prefilter(unique_sets, oversized, "set_no"), ["set_no"]
        )
        similarities = oversized.groupBy("node").agg(
            _average_similarity(paths).alias("similarity")
        )
        nodes_to_split = as_scratch_table(
            similarities.filter(col("similarity") < dense_threshold)
        )
        if nodes_to_split.isEmpty():
            break
        leaves.append(lookup_join(candidates, nodes_to_split, ["node"], "left_anti"))
        members = _split_nodes(
            lookup_join(oversized, nodes_to_split, ["node"], "left_semi"),
            paths.fanout,
            paths,
        )
    return as_scratch_table(
        union_all([*leaves, candidates]).select("host", "set_no").distinct()
    )


def _find_components(
    members: DataFrame,
    unique_sets: DataFrame,
    texts: DataFrame,
    paths: ChosenPathConfig,
) -> DataFrame:
    """Return the `root` of each set connected to a lower `set_no`, as if all pairs in each group were compared."""
    load_sql = f"greatest(1D / {paths.block_documents}, least(n_shingles / {paths.block_shingles}, 0.25D))"
    candidates = unique_sets.join(members, "set_no", "left_semi")
    candidates = candidates.selectExpr(
        "key", "set_no", "n_shingles", f"bigint({load_sql} * 1e6) AS load"
    )
    texts = as_scratch_table(
        bloom_prefilter(texts, candidates, "key")
        .dropDuplicates(["key"])
        .join(candidates, "key")
        .drop("key")
    )
    sizes = texts.drop("text")
    member_loads = lookup_join(members, sizes, ["set_no"])
    smallest_set = expr("min(struct(n_shingles, set_no)).set_no AS shortest")
    large_hosts = member_loads.groupBy("host").agg(
        _block_count("sum(load)").alias("blocks"), smallest_set
    )
    large_hosts = as_scratch_table(large_hosts.filter("blocks > 1"))
    roots = _find_roots(
        _compare(_initial_comparison_blocks(members, large_hosts), texts, paths), paths
    )
    if large_hosts.isEmpty():
        return roots
    large_groups = _with_core_membership(
        lookup_join(member_loads, large_hosts, ["host"], "left_semi"), roots
    )
    is_sparse = col("outer_blocks") > paths.loose_blocks
    if not large_groups.filter(is_sparse).isEmpty():
        regrouped = _group_by_rare_shingles(
            texts.join(large_groups.filter(is_sparse), "set_no", "left_semi"), paths
        )
        large_groups = large_groups.filter(~is_sparse).unionByName(
            _with_core_membership(lookup_join(regrouped, sizes, ["set_no"]), roots)
        )
    return _find_roots(
        _compare(_remaining_comparison_blocks(large_groups), texts, paths).unionByName(
            roots.toDF("a", "b")
        ),
        paths,
    )


def _initial_comparison_blocks(members: DataFrame, large_hosts: DataFrame) -> DataFrame:
    """Assign each small group to one block, and hash-partition each large group into blocks twice.

    Blocks from the two rounds overlap, which connects nearly all of a large group. Its smallest set has the least
    content beyond what all members share, so it is the most likely to match and is added to every first-round block.
    """
    member_rounds = lookup_join(members, large_hosts, ["host"], "left").selectExpr(
        "*", "explode(if(blocks IS NULL, array(1), array(1, 2))) AS deal"
    )
    hashed_block_sql = "array(pmod(xxhash64(host, deal, set_no), nvl(blocks, 1)))"
    blocks_sql = f"explode(if(set_no = shortest AND deal = 1, sequence(0L, blocks - 1), {hashed_block_sql})) AS block"
    return member_rounds.selectExpr("*", blocks_sql).selectExpr(
        "set_no", "xxhash64(host, deal, block) AS meeting"
    )


def _block_count(load_sql: str) -> Column:
    """Return the number of blocks needed for a load expressed in millionths of a block."""
    return expr(f"int(ceil(({load_sql}) / 1e6))")


def _with_core_membership(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Flag the sets `inside` each group's `core` (its largest component so far), and add inner and outer block counts.

    Groups with the same core are one group found under several hosts, so they are merged.
    """
    groups = lookup_join(groups, roots, ["set_no"], "left").withColumn(
        "root", coalesce("root", "set_no")
    )
    component_loads = groups.groupBy("host", "root").agg(F.sum("load").alias("load"))
    cores = component_loads.groupBy("host").agg(
        expr("max(struct(load, root)).root AS core")
    )
    merged = (
        lookup_join(groups, cores, ["host"])
        .selectExpr("core", "set_no", "load", "root = core AS inside")
        .distinct()
    )
    merged = as_scratch_table(merged)
    block_counts = merged.groupBy("core").agg(
        _block_count("sum(if(inside, load, 0))").alias("inner_blocks"),
        _block_count("sum(if(inside, 0, load))").alias("outer_blocks"),
    )
    return lookup_join(
        merged, as_scratch_table(block_counts.filter("outer_blocks > 0")), ["core"]
    )


def _group_by_rare_shingles(texts: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Build candidate groups, keyed by `host`, so that every matching pair is grouped by its rarest shared shingle.

    This is the positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    A pair can share only that shingle and more frequent ones. Their count determines `reach`, the maximum size of
    a matching set. A set joins a shingle's group only if it is within a member's reach and has a member within its own.
    """

    def extract_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                shingle_set(text.as_py(), paths.words_per_shingle).view(np.int64)
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "set_no": batch["set_no"],
                    "size": batch["n_shingles"],
                    "shingles": sets,
                }
            )

    shingle_sets = as_scratch_table(
        texts.mapInArrow(
            extract_shingles, "set_no long, size long, shingles array<long>"
        )
    )
    postings = shingle_sets.selectExpr("set_no", "size", "explode(shingles) AS shingle")
    shared_postings = lookup_join(
        postings, postings.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    max_overlap = (
        row_number()
        .over(Window.partitionBy("set_no").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    max_size_sql = (
        f"overlap * {100 + paths.percent} DIV {paths.percent} - size AS reach"
    )
    candidates = shared_postings.withColumn("overlap", max_overlap).selectExpr(
        "shingle", "set_no", "size", max_size_sql
    )
    candidates = as_scratch_table(
        candidates.filter(f"100 * reach >= {paths.percent} * size")
    )
    shingle_stats = candidates.groupBy("shingle").agg(
        F.min(struct("size", "set_no")).alias("least"),
        F.max("reach").alias("longest"),
        F.count("*").alias("sets"),
    )
    members = lookup_join(
        candidates, shingle_stats.filter("sets > 1"), ["shingle"]
    ).filter("reach >= least.size AND size <= longest")
    return as_scratch_table(
        members.selectExpr("least.set_no AS host", "set_no").distinct()
    )


def _remaining_comparison_blocks(groups: DataFrame) -> DataFrame:
    """Build comparison blocks that cover every pair in a group, except pairs within its core."""
    block_pairs = groups.selectExpr(
        "xxhash64(core, inner_blocks, outer_blocks) AS crowd",
        "set_no",
        "if(inside, outer_blocks + pmod(hash(set_no), inner_blocks), pmod(hash(set_no), outer_blocks)) AS block",
        "explode(sequence(0, outer_blocks + if(inside, 0, inner_blocks) - 1)) AS other",
    )
    return block_pairs.selectExpr(
        "set_no",
        "xxhash64(crowd, least(block, other), greatest(block, other)) AS meeting",
    )


def _compare(blocks: DataFrame, texts: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Compare full shingle sets per block (`meeting`), linking each (`a`) to the lowest in its local component (`b`)."""

    def find_block_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by("set_no")
        sets = [
            shingle_set(text.as_py(), paths.words_per_shingle) for text in block["text"]
        ]
        return _star_edges(
            block["set_no"].to_numpy(), cluster_similar_sets(sets, paths.percent)
        )

    block_texts = lookup_join(blocks, texts.select("set_no", "text"), ["set_no"])
    return block_texts.groupBy("meeting").applyInArrow(
        find_block_edges, "a long, b long"
    )


def _find_roots(edges: DataFrame, paths: ChosenPathConfig) -> DataFrame:
    """Return the `root` of each linked `set_no`. Contracting edges per partition first avoids most join iterations."""

    def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pairs := [np.column_stack([batch["a"], batch["b"]]) for batch in batches]:
            set_ids, endpoints = np.unique(np.concatenate(pairs), return_inverse=True)
            yield from _star_edges(
                set_ids,
                union_components(np.arange(len(set_ids)), *endpoints.reshape(-1, 2).T),
            ).to_batches()

    edges = as_scratch_table(edges)
    num_partitions = max(ceil(edges.count() / paths.links_per_task), 1)
    star_edges = edges.coalesce(num_partitions).mapInArrow(contract_edges, edges.schema)
    # Star graphs can only overlap across partitions, so a single partition needs no global pass.
    return (
        connected_components(star_edges)
        if num_partitions > 1
        else as_scratch_table(star_edges)
    ).toDF("set_no", "root")


def _star_edges(set_ids: np.ndarray, root_indices: np.ndarray) -> pa.Table:
    is_non_root = set_ids != set_ids[root_indices]
    return pa.table(
        {"a": set_ids[is_non_root], "b": set_ids[root_indices[is_non_root]]}
    )
