from collections import Counter
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from chartlake.llm.small_world import BATCH, SmallWorld
from chartlake.llm.vector_duplicates import (
    GraphSearchConfig,
    ShardIndex,
    _build_graphs,
    _link_shards,
    find_similar_vectors,
)
from chartlake.session import as_scratch_table
from tests.llm.samples import label_connected_components, with_clashing_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosine + orthogonal * np.sqrt(1 - cosine**2)


def test_links_have_no_false_positives_and_high_recall(spark):
    rng = np.random.default_rng(0)
    base = l2_normalise(rng.normal(size=(2400, 32)))
    above_threshold = rotate_to_cosine(base[:200], 0.95 + 1e-9, rng)
    below_threshold = rotate_to_cosine(base[200:400], 0.95 - 1e-9, rng)
    dense_cluster = rotate_to_cosine(base[[400] * 600], 0.972, rng)
    vectors = np.vstack(
        [
            base,
            above_threshold,
            below_threshold,
            dense_cluster,
            base[[401] * 50],
            base[402:410] * 1e200,
        ]
    )
    unit_vectors = l2_normalise(np.vstack([vectors[:-8], base[402:410]]))
    is_link = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    expected_components = np.array(
        label_connected_components(len(vectors), zip(*np.nonzero(np.triu(is_link))))
    )

    rows = sorted(
        find_similar_vectors(
            spark.createDataFrame(list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA)
        ).collect()
    )
    link_counts = np.array([row.n_links for row in rows])
    components = np.array([row.component_id for row in rows])
    assert (link_counts <= is_link.sum(axis=1)).all() and (
        expected_components[components] == expected_components
    ).all()
    assert link_counts.sum() >= 0.99 * is_link.sum() and link_counts[:200].sum() >= 198
    assert np.mean(components == expected_components) >= 0.999
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


@pytest.mark.parametrize("split", [300, 700])
def test_counts_each_link_once_regardless_of_search_direction(monkeypatch, split):
    is_hit = np.random.default_rng(split).random((700, 700)) < 0.3
    shards = np.arange(700) >= split

    def fake_links(shard, queries, beam):
        query_ids, member_ids = (
            np.rint(vectors[:, 0] / vectors[:, 1]).astype(int)
            for vectors in (queries, shard.vectors)
        )
        for start in range(0, len(query_ids), BATCH):
            query_indices, nodes = np.nonzero(
                is_hit[np.ix_(query_ids[start : start + BATCH], member_ids)]
            )
            yield query_indices + start, nodes

    monkeypatch.setattr(ShardIndex, "links", fake_links)
    monkeypatch.setattr(ShardIndex, "audited_beam", lambda shard, queries: 1)
    rows = [
        {
            "key": {"id": n, "hash": 0},
            "shard": shard,
            "node": n,
            "copies": 1,
            "embedding": [n, 1],
            "neighbours": [[0]],
        }
        for n, shard in enumerate(shards.tolist())
    ]
    is_candidate_pair = (
        shards[:, None] != shards if shards.any() else ~np.eye(700, dtype=bool)
    )
    link_counts = _link_shards(pa.Table.from_pylist(rows), GraphSearchConfig())[
        "links"
    ].to_pylist()
    assert link_counts == ((is_hit | is_hit.T) & is_candidate_pair).sum(axis=1).tolist()


def test_high_dimensional_vectors_use_smaller_shards(spark):
    embeddings_df = spark.range(200).selectExpr(
        "id AS key",
        "string(id) AS vector",
        "array_repeat(id + 1D, if(id < 100, 2, 50)) AS embedding",
    )
    graphs_df = _build_graphs(
        as_scratch_table(embeddings_df),
        GraphSearchConfig(min_shards=1, shard_components=1000),
    )
    assert dict(graphs_df.select("dimension", "shards").distinct().collect()) == {
        2: 1,
        50: 5,
    }


def test_handles_edge_case_vectors(spark):
    unlinked = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    linked = [
        (21, [1.0, 0.0]),
        (20, [5e-320, 0.0]),
        (22, [1.0, 0.1]),
        (22, [1.0, 0.1]),
        (None, [2.0, 0.1]),
    ]
    embeddings_df = spark.createDataFrame(
        [*enumerate(unlinked), *linked, (None, [3.0])], EMBEDDINGS_SCHEMA
    )
    assert Counter(
        map(tuple, find_similar_vectors(with_clashing_columns(embeddings_df)).collect())
    ) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(unlinked))),
            *((vec_id, 4, 20, vec_id == 20) for vec_id, _ in linked),
            (None, 0, None, True),
        ]
    )


def test_audit_widens_beam_to_reach_target_recall_on_sparse_graph():
    rng = np.random.default_rng(1)
    vectors = l2_normalise(rng.normal(size=(3000, 256)))
    graph = SmallWorld.build(vectors.astype(np.float32), degree=5, beam=12)
    shard = ShardIndex(vectors, graph.layers, GraphSearchConfig(first_beam=4))
    queries = rotate_to_cosine(vectors[:500], 0.96, rng)

    def compute_recall(beam):
        return (
            sum(len(query_indices) for query_indices, _ in shard.links(queries, beam))
            / 500
        )

    beam = shard.audited_beam(queries)
    assert [len(layer) for layer in graph.layers] == [3000, 600, 120, 24, 4]
    assert compute_recall(4) < 0.8 and compute_recall(beam) >= 0.97 and beam < 1000
