"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors, with batched search.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using Hierarchical
Navigable Small World Graphs" (2018). The vectors arrive in random order, so each layer is simply a prefix of
the one below it, and node 0 is the entry point.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of queries per batch, and number of nodes each query expands per step.
BATCH, _STRIDE = 256, 4
NO_NODE = -1

# Gather vectors in chunks of about this many elements so that they fit in the CPU cache.
_CHUNK_SIZE = 2**16


@dataclass
class SmallWorld:
    """HNSW index. `layers[level][node]` lists a node's neighbours, padded with `NO_NODE`. Level 0 holds all nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Insert the vectors in batches. Nodes have up to `degree` neighbours, and twice as many on level 0."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        graph, start = cls(vectors, layers), 1
        while start < len(vectors):
            # Batches never cross a layer boundary, so all nodes in a batch have the same level.
            end = min(
                2 * start,
                start + BATCH,
                *(len(layer) for layer in layers if len(layer) > start),
            )
            graph._insert(np.arange(start, end, dtype=np.int32), degree, beam)
            start = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam` approximate nearest neighbours of each query and their cosine similarities."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes = self._search_layer(queries, nodes, layer, _STRIDE)
        nodes = self._search_layer(queries, nodes, self.layers[0], beam)
        return nodes, self._cosines(queries, nodes)

    def two_way_edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return level 0 as an undirected graph in CSR form: node i has `neighbours[offsets[i]:offsets[i + 1]]`."""
        n_nodes = len(self.vectors)
        sources, slots = np.nonzero(self.layers[0] != NO_NODE)
        targets = self.layers[0][sources, slots].astype(np.int64)
        edges = distinct(
            np.concatenate([sources * n_nodes + targets, targets * n_nodes + sources])
        )
        return np.searchsorted(edges, np.arange(n_nodes + 1) * n_nodes), edges % n_nodes

    def _portions(self, nodes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the row slice and vectors for each chunk of a matrix of node ids."""
        step = max(_CHUNK_SIZE // (nodes.shape[1] * self.vectors.shape[1]), 1)
        for start in range(0, len(nodes), step):
            yield slice(start, start + step), self.vectors.take(
                nodes[start : start + step], axis=0
            )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each query to each node in its row, or -2 for `NO_NODE`."""
        cosines = np.empty((*nodes.shape, 1), np.float32)
        for rows, vectors in self._portions(nodes):
            np.matmul(vectors, queries[rows, :, None], out=cosines[rows])
        return np.where(nodes == NO_NODE, -2, cosines[:, :, 0])

    def _candidates(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Pack nodes into integer keys that sort nearest first: distance, then node id, then an unexpanded flag bit."""
        distances = ((1 - self._cosines(queries, nodes)) * 2**28).astype(np.int64)
        return distances << 32 | (2 * (nodes + 1) + (nodes != NO_NODE))

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding the nearest unexpanded nodes until none remain. Return the beams."""
        beam = max(beam, _STRIDE, entry_points.shape[1])
        entry_points = np.pad(
            entry_points,
            ((0, 0), (0, beam - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        beams = np.sort(self._candidates(queries, entry_points), axis=1)
        markers = np.arange(
            1,
            _STRIDE * layer.shape[1] + 1,
            dtype=np.min_scalar_type(_STRIDE * layer.shape[1]),
        )
        # Each query has one visited slot per node, preceded by a sentinel slot for `NO_NODE`.
        visited = np.zeros(len(queries) * (len(layer) + 1), markers.dtype)
        query_offsets = np.arange(1, len(visited) + 1, len(layer) + 1)[:, None]
        visited[query_offsets + entry_points] = visited[query_offsets + NO_NODE] = 1
        while len(active := np.flatnonzero((beams & 1).any(axis=1))):
            best_indices = (
                active[:, None],
                np.argsort(beams[active] & 1 == 0, axis=1, kind="stable")[:, :_STRIDE],
            )
            best = beams[best_indices]
            beams[best_indices] = best & ~1
            neighbours = np.where(
                best[:, :, None] & 1 == 1, layer[_unpack_node_ids(best)], NO_NODE
            ).reshape(len(active), -1)
            slots = query_offsets[active] + neighbours
            is_new = visited.take(slots) == 0
            # Deduplicate nodes reached by several edges: keep the occurrence whose marker was not overwritten.
            visited.put(slots, markers)
            is_new &= visited.take(slots) == markers
            candidates = self._candidates(
                queries[active], np.where(is_new, neighbours, NO_NODE)
            )
            beams[active] = np.sort(np.hstack([beams[active], candidates]), axis=1)[
                :, :beam
            ]
        return _unpack_node_ids(beams)

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[batch]
        # Nodes in this batch are not reachable in the graph yet, so add the nearest ones as candidates directly.
        batch_neighbours = batch[np.argsort(-(queries @ queries.T), axis=1)[:, :degree]]
        batch_neighbours = np.where(
            batch_neighbours == batch[:, None], NO_NODE, batch_neighbours
        )
        nodes = np.zeros((len(batch), 1), np.int32)
        for layer in self.layers[::-1]:
            in_layer = batch[0] < len(layer)
            nodes = self._search_layer(
                queries, nodes, layer, beam if in_layer else _STRIDE
            )
            if in_layer:
                neighbours = self._select(
                    batch, np.hstack([nodes, batch_neighbours]), degree
                )
                layer[batch, : neighbours.shape[1]] = neighbours
                self._link_back(
                    layer, np.repeat(batch, neighbours.shape[1]), neighbours.reshape(-1)
                )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add the reverse of each new edge, reselecting the neighbours of any node that exceeds its maximum degree."""
        is_missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        sources = sources[order]
        targets = targets[order]
        max_degree = layer.shape[1]
        rounds, slots = np.divmod(
            np.arange(len(targets)) - np.searchsorted(targets, targets), _STRIDE
        )
        for round_index in range(rounds.max(initial=-1) + 1):
            nodes, rows = np.unique(targets[rounds == round_index], return_inverse=True)
            candidates = np.pad(
                layer[nodes], ((0, 0), (0, _STRIDE)), constant_values=NO_NODE
            )
            candidates[rows, max_degree + slots[rounds == round_index]] = sources[
                rounds == round_index
            ]
            candidates = -np.sort(-candidates, axis=1)
            overflows = candidates[:, max_degree] != NO_NODE
            candidates[overflows, :max_degree] = self._select(
                nodes[overflows], candidates[overflows], max_degree
            )
            layer[nodes] = candidates[:, :max_degree]

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours nearest first, preferring candidates closer to the node than to any already selected.

        Pruned candidates fill any remaining slots. This heuristic preserves edges that lead out of a dense
        cluster, where the nearest nodes alone would all lie inside it.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        prunes = np.empty((*candidates.shape, candidates.shape[1]), bool)
        for rows, vectors in self._portions(candidates):
            prunes[rows] = (
                vectors @ vectors.transpose(0, 2, 1).copy() >= cosines[rows, None, :]
            )
        prunes &= ~np.tri(candidates.shape[1], dtype=bool)
        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_selected &= ~(is_selected[:, rank, None] & prunes[:, rank])
        return np.take_along_axis(
            candidates,
            np.argsort(~is_selected, axis=1, kind="stable")[:, :max_degree],
            1,
        )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in sorted order."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _unpack_node_ids(candidates: np.ndarray) -> np.ndarray:
    return (candidates.astype(np.int32) >> 1) - 1
