"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over one shard, used within a task.

Searches and insertions process hundreds of vectors per batch so that the work is vectorised in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from coldaisle.llm.arrays import slice_by_size

_INSERT_BATCH_SIZE = 512
_DESCENT_BEAM_WIDTH = 4
_NEW_LINKS_PER_BATCH = 8
_CELLS_PER_STEP = 1 << 14


class HnswIndex:
    """An HNSW graph over unit vectors, which must be in random order.

    Each layer covers a prefix of the vectors that is ``links`` times as long as that of the layer above, which is
    equivalent to sampling each vector's level at random. A layer is a matrix of neighbour ids in which unused slots
    hold the node's own id.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers
        self._rough = vectors.astype(np.float32)

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HnswIndex:
        index = cls(vectors, [])
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > links:
            layer_sizes.append(layer_sizes[-1] // links)
        for size in reversed(layer_sizes):
            layer = np.repeat(
                np.arange(size, dtype=np.int32)[:, None], 2 * links, axis=1
            )
            num_inserted = 1
            while num_inserted < size:
                new_nodes = np.arange(
                    num_inserted,
                    min(size, num_inserted + min(num_inserted, _INSERT_BATCH_SIZE)),
                )
                index._insert(layer, new_nodes, links, beam)
                num_inserted += len(new_nodes)
            index.layers.append(layer)
        return index

    def within(
        self, queries: np.ndarray, threshold: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ``(query, node)`` pairs whose double-precision cosine similarity is at least ``threshold``.

        The beam search only needs to reach a query's neighbourhood. From there the search expands through all nodes
        within twice the allowed cosine distance, so the number of results per query is unbounded. The search is
        exhaustive if ``beam`` is at least the shard size.
        """
        num_nodes = len(self.vectors)
        expansion_threshold = 1 - 2 * (1 - threshold) - 1e-5
        for batch_slice in slice_by_size(len(queries), _INSERT_BATCH_SIZE):
            query_batch = queries[batch_slice]
            visited = np.full(len(query_batch) * num_nodes, beam >= num_nodes)
            if beam < num_nodes:
                nodes, similarities = self._search(
                    self.layers, query_batch.astype(np.float32), beam
                )
                visited[
                    (nodes + num_nodes * np.arange(len(query_batch))[:, None])[
                        similarities >= expansion_threshold
                    ]
                ] = True
            pending = [np.flatnonzero(visited)]
            while pending:
                pair_ids = pending.pop()
                for chunk in slice_by_size(len(pair_ids), _CELLS_PER_STEP):
                    query_ids, node_ids = np.divmod(pair_ids[chunk], num_nodes)
                    similarity = np.einsum(
                        "ij,ij->i", query_batch[query_ids], self.vectors[node_ids]
                    )
                    yield batch_slice.start + query_ids[
                        similarity >= threshold
                    ], node_ids[similarity >= threshold]
                    next_pair_ids = (
                        num_nodes * query_ids[similarity >= expansion_threshold, None]
                        + self.layers[-1][node_ids[similarity >= expansion_threshold]]
                    )
                    pending.append(np.unique(next_pair_ids[~visited[next_pair_ids]]))
                    visited[pending[-1]] = True

    def _search(
        self, layers: list[np.ndarray], queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search the layers top-down from node 0 and return each query's nearest nodes and cosine similarities."""
        entry_points = (
            np.zeros((len(queries), 1), np.int32),
            queries @ self._rough[:1].T,
        )
        for layer in layers[:-1]:
            entry_points = self._search_layer(
                layer, queries, *entry_points, _DESCENT_BEAM_WIDTH
            )
        return self._search_layer(
            layers[-1], queries, *entry_points, max(beam, _DESCENT_BEAM_WIDTH)
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        nodes: np.ndarray,
        similarities: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each query's best unexpanded node until none remain in its beam. Empty slots have similarity -inf."""
        padding = ((0, 0), (0, beam - nodes.shape[1]))
        nodes = np.pad(nodes, padding)
        similarities = np.pad(similarities, padding, constant_values=-np.inf)
        unexpanded = similarities > -np.inf
        visited = np.zeros((len(queries), len(layer)), bool)
        visited[np.nonzero(unexpanded)[0], nodes[unexpanded]] = True
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            slot = np.where(unexpanded[active], similarities[active], -np.inf).argmax(
                axis=1
            )
            unexpanded[active, slot] = False
            neighbours = layer[nodes[active, slot]]
            unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            candidate_scores = np.hstack(
                [
                    similarities[active],
                    np.where(
                        unvisited, self._cosines(queries[active], neighbours), -np.inf
                    ),
                ]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argpartition(candidate_scores, -beam, axis=1)[:, -beam:],
            )
            nodes[active], similarities[active] = (
                np.hstack([nodes[active], neighbours])[top_k],
                candidate_scores[top_k],
            )
            unexpanded[active] = np.hstack([unexpanded[active], unvisited])[top_k]
        return nodes, similarities

    def _insert(
        self, layer: np.ndarray, new_nodes: np.ndarray, links: int, beam: int
    ) -> None:
        """Link a batch of new nodes to their nearest neighbours in the layer and the batch, then add reverse edges."""
        new_vectors = self._rough[new_nodes]
        upper_layers = [upper for upper in self.layers if len(upper) <= new_nodes[0]]
        nodes, similarities = self._search(
            [*upper_layers, layer[: new_nodes[0]]], new_vectors, beam
        )
        batch_similarities = new_vectors @ new_vectors.T
        np.fill_diagonal(batch_similarities, -np.inf)
        nodes = np.hstack([nodes, np.tile(new_nodes, (len(new_nodes), 1))])
        similarities = np.hstack([similarities, batch_similarities])
        top_k = (
            np.arange(len(new_nodes))[:, None],
            np.argpartition(similarities, -beam, axis=1)[:, -beam:],
        )
        neighbours = self._diverse(
            new_nodes,
            np.where(similarities[top_k] > -np.inf, nodes[top_k], new_nodes[:, None]),
            links,
        )
        layer[new_nodes, : neighbours.shape[1]] = neighbours

        sources = np.tile(new_nodes, neighbours.shape[1])
        targets = neighbours.T.ravel()
        missing_edges = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
        missing_edges = missing_edges[np.argsort(targets[missing_edges], kind="stable")]
        unique_targets, first_indices, row = np.unique(
            targets[missing_edges], return_index=True, return_inverse=True
        )
        column = np.arange(len(missing_edges)) - first_indices[row]
        reverse_candidates = np.repeat(
            unique_targets[:, None], _NEW_LINKS_PER_BATCH, axis=1
        )
        within_limit = column < _NEW_LINKS_PER_BATCH
        reverse_candidates[row[within_limit], column[within_limit]] = sources[
            missing_edges[within_limit]
        ]
        for chunk in slice_by_size(len(unique_targets), _INSERT_BATCH_SIZE):
            candidates = np.hstack(
                [layer[unique_targets[chunk]], reverse_candidates[chunk]]
            )
            layer[unique_targets[chunk]] = self._diverse(
                unique_targets[chunk], candidates, 2 * links
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours for each node with the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour come first. The nearest pruned candidates
        fill the remaining slots.
        """
        similarities = np.where(
            candidates == nodes[:, None],
            -np.inf,
            self._cosines(self._rough[nodes], candidates),
        )
        order = np.arange(len(nodes))[:, None], np.argsort(-similarities, axis=1)
        candidates = candidates[order]
        similarities = similarities[order]
        candidate_vectors = self._rough[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > similarities[:, None, :]
        )
        pruned = similarities == -np.inf
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(pruned, axis=1, kind="stable")[:, :max_neighbours],
            axis=1,
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self._rough.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
