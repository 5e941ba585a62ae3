"""A hierarchical navigable small-world (HNSW) graph over one shard's unit vectors.

The structure follows Malkov and Yashunin (2016). Inserts and queries are batched, so each graph
traversal step is a single vectorized operation.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from groundstop.llm.arrays import Ragged, is_run_start

DEGREE = 12
BUILD_BEAM_WIDTH = 32

_INSERT_BATCH_SIZE = 512
_EXPANSIONS_PER_STEP = 4
_PAIR_VALUES = 2**20


def paired_dot_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``left[left_idx[i]]`` and ``right[right_idx[i]]`` for each ``i``."""
    products = np.empty(len(left_idx), left.dtype)
    chunk_size = max(1, _PAIR_VALUES // left.shape[1])
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        left_vectors = left.take(left_idx[chunk], axis=0)
        right_vectors = right.take(right_idx[chunk], axis=0)
        products[chunk] = np.einsum("ij,ij->i", left_vectors, right_vectors)
    return products


@dataclass(frozen=True)
class Graph:
    """HNSW graph where ``layers[level][node]`` lists a node's neighbours, padded with -1.

    The vectors are assumed to be in random order, so each layer holds a prefix of the layer below.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        layers, layer_size = [], len(vectors)
        while not layers or layer_size > 1:
            layers.append(np.full((layer_size, 2 * DEGREE), -1, np.int32))
            layer_size //= DEGREE
        graph, num_inserted = cls(vectors, layers), 1
        while num_inserted < len(vectors):
            stop = min(
                num_inserted + min(max(num_inserted, DEGREE), _INSERT_BATCH_SIZE),
                len(vectors),
            )
            graph._insert(np.arange(num_inserted, stop))
            num_inserted = stop
        return graph

    def within(
        self,
        queries: np.ndarray,
        threshold: float,
        beam_width: int,
        query_nodes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a query-by-node mask of the pairs found with similarity of at least ``threshold``.

        Beam search returns a limited number of nodes, so a breadth-first search then expands from
        every node that meets a relaxed threshold. For queries that are themselves graph nodes,
        ``query_nodes`` gives their indices as additional starting points.
        """
        entry_points = np.zeros((len(queries), 1), np.int64)
        for level in reversed(range(len(self.layers))):
            layer_beam_width = max(1, beam_width // 4) if level else beam_width
            entry_points, similarities = self._search(
                self.layers[level], queries, entry_points, layer_beam_width
            )
        relaxed_threshold = threshold - (1 - threshold)
        shape = (len(self.vectors), -(-len(queries) // 64) * 64)
        pending = np.zeros(shape, bool)
        matches = np.zeros((len(queries), shape[0]), bool)
        pending[
            entry_points[similarities >= relaxed_threshold],
            np.nonzero(similarities >= relaxed_threshold)[0],
        ] = True
        if query_nodes is not None:
            pending[query_nodes, np.arange(len(queries))] = True
        visited = pending = np.packbits(pending, axis=1)
        while pending.any():
            nodes, byte_idx = np.nonzero(pending)
            nonzero_idx, bit_idx = np.nonzero(
                np.unpackbits(pending[nodes, byte_idx][:, None], axis=1)
            )
            nodes = nodes[nonzero_idx]
            query_idx = byte_idx[nonzero_idx] * 8 + bit_idx
            similarities = paired_dot_products(self.vectors, nodes, queries, query_idx)
            matches[query_idx, nodes] = similarities >= threshold
            frontier = np.zeros(shape, bool)
            frontier[nodes, query_idx] = similarities >= relaxed_threshold
            neighbour_bits = (
                np.packbits(frontier, axis=1)
                .view(np.uint64)
                .take(self._around.values, 0)
            )
            pending = np.bitwise_or.reduceat(
                neighbour_bits, self._around.bounds[:-1]
            ).view(np.uint8)
            pending, visited = pending & ~visited, pending | visited
        return matches

    @cached_property
    def _around(self) -> Ragged:
        """Undirected adjacency lists of the bottom layer, including self-loops."""
        num_nodes = len(self.vectors)
        sources, slots = np.nonzero(self.layers[0] >= 0)
        targets = self.layers[0][sources, slots].astype(np.int64)
        encoded_edges = (
            sources * num_nodes + targets,
            targets * num_nodes + sources,
            np.arange(num_nodes) * (num_nodes + 1),
        )
        sorted_edges = np.sort(np.concatenate(encoded_edges))
        nodes, neighbours = np.divmod(
            sorted_edges[is_run_start(sorted_edges)], num_nodes
        )
        return Ragged.of_sizes(neighbours, np.bincount(nodes))

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer for each query's nearest nodes and similarities, nearest first."""
        # The -1 padding indexes an extra last column, which is marked as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        nodes = np.full((len(queries), beam_width), -1)
        is_open = np.zeros((len(queries), beam_width), bool)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        active = np.arange(len(queries))
        candidate_batches = [entry_points]
        while len(active):
            unvisited_masks = []
            for batch in candidate_batches:
                unvisited_masks.append(~visited[active[:, None], batch])
                visited[active[:, None], batch] = True
            is_new = np.hstack(unvisited_masks)
            candidates = np.hstack(candidate_batches)
            candidate_scores = np.full(candidates.shape, -np.inf, np.float32)
            query_idx = np.repeat(active, is_new.sum(axis=1))
            candidate_scores[is_new] = paired_dot_products(
                self.vectors, candidates[is_new], queries, query_idx
            )
            top_idx = np.argsort(
                -np.hstack([scores[active], candidate_scores]), axis=1
            )[:, :beam_width]
            updates = (np.where(is_new, candidates, -1), candidate_scores, is_new)
            for state, update in zip((nodes, scores, is_open), updates, strict=True):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], update]), top_idx, axis=1
                )
            active = active[is_open[active].any(axis=1)]
            candidate_batches = []
            for _ in range(min(beam_width, _EXPANSIONS_PER_STEP)):
                best_open_idx = is_open[active].argmax(axis=1)
                candidate_batches.append(layer[nodes[active, best_open_idx]])
                is_open[active, best_open_idx] = False
        return nodes, scores

    def _insert(self, nodes: np.ndarray) -> None:
        """Link new nodes to those already in the graph and to each other, layer by layer."""
        queries = self.vectors[nodes]
        entry_points = np.zeros((len(nodes), 1), np.int64)
        for layer in reversed(self.layers):
            layer_nodes = nodes[nodes < len(layer)]
            beam_width = BUILD_BEAM_WIDTH if len(layer_nodes) else BUILD_BEAM_WIDTH // 4
            entry_points, scores = self._search(
                layer, queries, entry_points, beam_width
            )
            if not len(layer_nodes):
                continue
            batch_scores = queries[: len(layer_nodes)] @ queries[: len(layer_nodes)].T
            np.fill_diagonal(batch_scores, -np.inf)
            batch_candidates = np.where(
                np.eye(len(layer_nodes), dtype=bool), -1, layer_nodes
            )
            top_idx = np.argsort(
                -np.hstack([scores[: len(layer_nodes)], batch_scores]), axis=1
            )[:, :BUILD_BEAM_WIDTH]
            candidates = np.take_along_axis(
                np.hstack([entry_points[: len(layer_nodes)], batch_candidates]),
                top_idx,
                axis=1,
            )
            layer[layer_nodes, :DEGREE] = self._select(layer_nodes, candidates, DEGREE)
            self._link_back(layer, layer_nodes)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, pruning neighbour lists that overflow."""
        sources = np.repeat(nodes, DEGREE)
        targets = layer[nodes, :DEGREE].ravel()
        is_missing = (targets >= 0) & (layer[targets] != sources[:, None]).all(axis=1)
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        sources, targets = sources[order], targets[order]
        batch_ids, slots = np.divmod(
            np.arange(len(order)) - np.searchsorted(targets, targets), DEGREE
        )
        for batch_id in np.unique(batch_ids):
            batch_targets, row_idx = np.unique(
                targets[batch_ids == batch_id], return_inverse=True
            )
            new_neighbours = np.full((len(batch_targets), DEGREE), -1)
            new_neighbours[row_idx, slots[batch_ids == batch_id]] = sources[
                batch_ids == batch_id
            ]
            candidates = -np.sort(
                -np.hstack([layer[batch_targets], new_neighbours]), axis=1
            )
            layer[batch_targets] = candidates[:, : 2 * DEGREE]
            overflows = candidates[:, 2 * DEGREE] >= 0
            layer[batch_targets[overflows]] = self._select(
                batch_targets[overflows], candidates[overflows], 2 * DEGREE
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Select neighbours, preferring those closer to the node than to any already selected.

        This preserves edges leaving a dense cluster, which would otherwise link only to itself.
        """
        selected = np.empty((len(nodes), num_neighbours), np.int64)
        chunk_size = max(
            1, _PAIR_VALUES // (candidates.shape[1] * self.vectors.shape[1])
        )
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores = (
                self.vectors[candidates[chunk]] @ self.vectors[nodes[chunk], :, None]
            )[:, :, 0]
            order = np.argsort(
                np.where(candidates[chunk] >= 0, -scores, np.inf), axis=1
            )
            ranked, scores = (
                np.take_along_axis(x, order, axis=1)
                for x in (candidates[chunk], scores)
            )
            vectors = self.vectors[ranked]
            occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
            is_occluded = ranked < 0
            for i in range(ranked.shape[1] - 1):
                is_occluded[:, i + 1 :] |= (
                    occludes[:, i, i + 1 :] & ~is_occluded[:, i, None]
                )
            top_idx = np.argsort(is_occluded, axis=1, kind="stable")[:, :num_neighbours]
            selected[chunk] = np.take_along_axis(ranked, top_idx, axis=1)
        return selected
