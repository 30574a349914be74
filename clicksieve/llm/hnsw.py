"""Task-local hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Nodes are numbered so that each layer holds a prefix of the nodes in the layer below, and node 0 is the entry point.
A layer is a matrix with one row of neighbours per node, padded with -1. Searches and insertions are batched, and each
step is vectorized across the batch.
"""

from typing import NamedTuple

import numpy as np

INSERT_BATCH_SIZE = 128


class Graph(NamedTuple):
    """An HNSW graph of distinct ``vectors``, with ``layers`` ordered from the bottom up. All distances are squared."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, max_neighbours: int, beam_width: int
    ) -> "Graph":
        """Index pre-shuffled vectors, with up to ``max_neighbours`` per node and twice that in the bottom layer."""
        layers = [np.full((len(vectors), 2 * max_neighbours), -1, np.int32)]
        while size := len(layers[-1]) // max_neighbours:
            layers.append(np.full((size, max_neighbours), -1, np.int32))
        graph, num_inserted = cls(vectors, layers), 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(2 * num_inserted, num_inserted + INSERT_BATCH_SIZE, len(vectors)),
            )
            nearest_nodes = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(layers):
                nodes = batch[batch < len(layer)]
                nearest_nodes, distances = graph._walk(
                    layer,
                    vectors[batch],
                    nearest_nodes[:, :1],
                    beam_width if len(nodes) else 1,
                )
                if len(nodes):
                    graph._connect(
                        layer,
                        nodes,
                        nearest_nodes[: len(nodes)],
                        distances[: len(nodes)],
                        max_neighbours,
                    )
            num_inserted += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` approximate nearest neighbours of each query, nearest first, padded with -1."""
        nearest_nodes = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers):
            nearest_nodes, _ = self._walk(
                layer,
                queries,
                nearest_nodes,
                beam_width if layer is self.layers[0] else 1,
            )
        return nearest_nodes

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search on one layer until each query has expanded all its ``beam_width`` nearest nodes."""
        shape = len(queries), beam_width
        nearest_nodes = np.full(shape, -1, np.int32)
        distances = np.full(shape, np.inf)
        unexpanded = np.zeros(shape, bool)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            differences = self.vectors[candidates[is_new]]
            differences -= np.repeat(queries[active], is_new.sum(axis=1), axis=0)
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[is_new] = np.einsum("ij,ij->i", differences, differences)

            top_indices = np.argsort(
                np.hstack([distances[active], new_distances]), axis=1, kind="stable"
            )[:, :beam_width]
            top_indices += np.arange(len(active))[:, None] * (
                beam_width + candidates.shape[1]
            )
            for current, new in (
                (nearest_nodes, np.where(is_new, candidates, -1)),
                (distances, new_distances),
                (unexpanded, is_new),
            ):
                current[active] = np.hstack([current[active], new]).take(top_indices)

            active = active[unexpanded[active].any(axis=1)]
            next_indices = unexpanded[active].argmax(axis=1)
            unexpanded[active, next_indices] = False
            candidates = layer[nearest_nodes[active, next_indices]]
        return nearest_nodes, distances

    def _connect(
        self,
        layer: np.ndarray,
        nodes: np.ndarray,
        nearest_nodes: np.ndarray,
        distances: np.ndarray,
        max_neighbours: int,
    ) -> None:
        """Add bidirectional edges from new nodes to the best of their search results and the other new nodes."""
        batch_distances = _pairwise_squared_distances(
            (self.vectors[nodes] - self.vectors[nodes[0]])[None]
        )[0]
        np.fill_diagonal(batch_distances, np.inf)
        top_indices = np.argsort(
            np.hstack([distances, batch_distances]), axis=1, kind="stable"
        )[:, : nearest_nodes.shape[1]]
        candidates = np.take_along_axis(
            np.hstack([nearest_nodes, np.tile(nodes, (len(nodes), 1))]),
            top_indices,
            axis=1,
        )
        neighbours, _ = self._most_diverse(nodes, candidates, max_neighbours)
        layer[nodes, :max_neighbours] = neighbours

        sources = neighbours[neighbours >= 0]
        targets = np.repeat(nodes, (neighbours >= 0).sum(axis=1))
        while len(sources):
            unique_sources, first_indices = np.unique(sources, return_index=True)
            is_full = layer[unique_sources, -1] >= 0
            non_full_nodes = unique_sources[~is_full]
            full_nodes = unique_sources[is_full]
            layer[non_full_nodes, (layer[non_full_nodes] < 0).argmax(axis=1)] = targets[
                first_indices[~is_full]
            ]
            if len(full_nodes):
                candidates = np.column_stack(
                    [layer[full_nodes], targets[first_indices[is_full]]]
                )
                selected_neighbours, is_diverse = self._most_diverse(
                    full_nodes, candidates, layer.shape[1]
                )
                layer[full_nodes] = np.where(
                    is_diverse | (np.arange(layer.shape[1]) < max_neighbours),
                    selected_neighbours,
                    -1,
                )
            sources = np.delete(sources, first_indices)
            targets = np.delete(targets, first_indices)

    def _most_diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select ``count`` candidates with the HNSW neighbour heuristic, and return them with a diversity mask.

        A candidate is diverse if it is nearer to the node than to any diverse candidate that precedes it by distance.
        """
        differences = self.vectors[candidates] - self.vectors[nodes, None]
        distances = np.where(
            candidates >= 0, np.einsum("ijk,ijk->ij", differences, differences), np.inf
        )
        dominates = _pairwise_squared_distances(differences) < distances[:, None, :]
        rows = np.arange(len(nodes))
        is_diverse = np.zeros(candidates.shape, bool)
        is_dominated = candidates < 0
        for column in np.argsort(distances, axis=1, kind="stable").T:
            is_diverse[rows, column] = is_selected = ~is_dominated[rows, column]
            is_dominated |= dominates[rows, column] & is_selected[:, None]
        top_indices = np.lexsort((distances, ~is_diverse), axis=1)[:, :count]
        return np.take_along_axis(candidates, top_indices, axis=1), np.take_along_axis(
            is_diverse, top_indices, axis=1
        )


def _pairwise_squared_distances(groups: np.ndarray) -> np.ndarray:
    squared_norms = np.einsum("ijk,ijk->ij", groups, groups)
    return (
        squared_norms[:, :, None]
        + squared_norms[:, None, :]
        - 2 * (groups @ groups.transpose(0, 2, 1))
    )
