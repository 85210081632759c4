"""NumPy hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

Follows Malkov and Yashunin (IEEE TPAMI 2020), except that searches and insertions run in vectorized
batches. Vectors must be in random order: layer l then simply holds the first ``n / degree^l``
vectors, and vector 0 is the entry point.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from armsize.llm.arrays import iter_chunk_bounds, lengths_to_offsets, concat_ranges
from armsize.llm.vectors import paired_dot_products, normalize_rows

# Sentinel for an empty slot in a neighbour list or beam.
_NO_NEIGHBOUR = -1
_EF_CONSTRUCTION = 48
_INSERTS_PER_STEP = 256
_QUERIES_PER_STEP = 512
_INITIAL_EF_SEARCH = 16
_RECALL_SAMPLE_SIZE = 256
# Allowed rounding error in single-precision cosine similarities.
_ROUNDING_TOLERANCE = 1e-4


def layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return the node count and maximum neighbours per node for each layer, bottom layer first."""
    shapes = [(num_nodes, 2 * degree)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes


@dataclass(frozen=True)
class HnswGraph:
    """HNSW index where ``layers[l][i]`` lists the neighbours of ``vectors[i]`` in layer l."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int) -> HnswGraph:
        shapes = layer_shapes(len(vectors), degree)
        graph = cls(
            vectors, [np.full(shape, _NO_NEIGHBOUR, np.int32) for shape in shapes]
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            stop = min(
                num_inserted + min(num_inserted, _INSERTS_PER_STEP), len(vectors)
            )
            graph._insert(np.arange(num_inserted, stop), degree)
            num_inserted = stop
        return graph

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> np.ndarray:
        """Return a per-query mask of nodes found with cosine >= ``threshold``, up to rounding.

        A beam search locates the neighbourhood, then all edges within twice the threshold angle are
        traversed, so the beam width does not limit the number of results. The search is exact when
        the beam width is at least the shard size.
        """
        matches = np.zeros((len(queries), len(self.vectors)), bool)
        for start in range(0, len(queries), _QUERIES_PER_STEP):
            batch = slice(start, start + _QUERIES_PER_STEP)
            reached = np.full(matches[batch].shape, beam_width >= len(self.vectors))
            nodes = np.zeros((len(reached), 1), np.int32)
            for level in reversed(range(len(self.layers))):
                nodes, _ = self._search_layer(
                    queries[batch], nodes, level, 1 if level else beam_width
                )
            np.put_along_axis(reached, np.maximum(nodes, 0), True, axis=1)
            matches[batch] = self._flood(queries[batch], reached, threshold)
        return matches

    def audited_beam(
        self, queries: np.ndarray, threshold: float, min_recall: float
    ) -> int:
        """Return the first beam width, doubling from 16, that achieves ``min_recall``.

        Recall is measured against brute force. Real queries may have few matches, so synthetic ones
        are added: shard vectors perturbed until their similarity is just above the threshold.
        """
        rng = np.random.default_rng(0)
        sample = rng.permutation(queries)[:_RECALL_SAMPLE_SIZE]
        targets = self.vectors[
            rng.integers(len(self.vectors), size=2 * _RECALL_SAMPLE_SIZE)
        ]
        noise = (
            0.99
            * math.sqrt(1 - threshold**2)
            * normalize_rows(rng.normal(size=targets.shape))
        )
        eval_queries = np.vstack(
            [sample, normalize_rows(targets + noise)], dtype=np.float32
        )
        ground_truth = eval_queries @ self.vectors.T >= min(
            threshold, 1 - _ROUNDING_TOLERANCE / 2
        )
        eval_queries = eval_queries[ground_truth.any(axis=1)]
        ground_truth = ground_truth[ground_truth.any(axis=1)]
        beam_width = _INITIAL_EF_SEARCH
        while beam_width < len(self.vectors):
            true_positives = (
                self.within(eval_queries, threshold, beam_width) & ground_truth
            )
            if (
                np.mean(true_positives.sum(axis=1) / ground_truth.sum(axis=1))
                >= min_recall
            ):
                break
            beam_width *= 2
        return beam_width

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``beam_width`` nodes and cosines from a best-first search."""
        layer = self.layers[level]
        beam = np.full((len(queries), beam_width), _NO_NEIGHBOUR, np.int32)
        cosines = np.full(beam.shape, -np.inf, np.float32)
        unexpanded = np.zeros(beam.shape, bool)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, _NO_NEIGHBOUR] = True
        rows = np.arange(len(queries))
        candidates = entry_points
        while len(rows):
            unvisited = ~visited[rows[:, None], candidates]
            query_ids = rows[np.nonzero(unvisited)[0]]
            nodes = candidates[unvisited]
            visited[query_ids, nodes] = True
            candidate_cosines = np.full(candidates.shape, -np.inf, np.float32)
            candidate_cosines[unvisited] = paired_dot_products(
                queries, query_ids, self.vectors, nodes
            )
            top_indices = np.argpartition(
                np.hstack([cosines[rows], candidate_cosines]), -beam_width, axis=1
            )[:, -beam_width:]
            top_indices += np.arange(len(rows))[:, None] * (
                beam_width + candidates.shape[1]
            )
            candidates = np.where(unvisited, candidates, _NO_NEIGHBOUR)
            for state, added in (
                (beam, candidates),
                (cosines, candidate_cosines),
                (unexpanded, unvisited),
            ):
                state[rows] = np.hstack([state[rows], added]).take(top_indices)
            rows = rows[unexpanded[rows].any(axis=1)]
            nearest = np.where(unexpanded[rows], cosines[rows], -np.inf).argmax(axis=1)
            unexpanded[rows, nearest] = False
            candidates = layer[beam[rows, nearest]]
        return beam, cosines

    def _flood(
        self, queries: np.ndarray, reached: np.ndarray, threshold: float
    ) -> np.ndarray:
        offsets, neighbours = self._undirected
        expand_threshold = min(2 * threshold**2 - 1, threshold - _ROUNDING_TOLERANCE)
        matches = np.zeros_like(reached)
        visited = np.zeros_like(reached)
        while len(frontier := np.flatnonzero(reached > visited)):
            rows, nodes = np.divmod(frontier, len(self.vectors))
            cosines = paired_dot_products(queries, rows, self.vectors, nodes)
            visited[rows, nodes], matches[rows, nodes] = (
                True,
                cosines >= threshold - _ROUNDING_TOLERANCE,
            )
            rows = rows[cosines >= expand_threshold]
            nodes = nodes[cosines >= expand_threshold]
            degrees = offsets[nodes + 1] - offsets[nodes]
            for start, stop in iter_chunk_bounds(lengths_to_offsets(degrees), 1 << 19):
                next_nodes = neighbours[
                    concat_ranges(offsets[nodes[start:stop]], degrees[start:stop])
                ]
                reached[
                    np.repeat(rows[start:stop], degrees[start:stop]), next_nodes
                ] = True
        return matches

    @cached_property
    def _undirected(self) -> tuple[np.ndarray, np.ndarray]:
        """The bottom layer as an undirected graph in CSR format (offsets, neighbours)."""
        sources, slots = np.nonzero(self.layers[0] != _NO_NEIGHBOUR)
        targets = self.layers[0][sources, slots].astype(np.int64)
        num_nodes = len(self.vectors)
        edges = np.union1d(sources * num_nodes + targets, targets * num_nodes + sources)
        return (
            np.searchsorted(edges, np.arange(num_nodes + 1) * num_nodes),
            edges % num_nodes,
        )

    def _insert(self, batch: np.ndarray, degree: int) -> None:
        entry_points = np.zeros((len(batch), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            new_nodes = batch[batch < len(layer)]
            beam_width = _EF_CONSTRUCTION if len(new_nodes) else 1
            entry_points, cosines = self._search_layer(
                self.vectors[batch], entry_points, level, beam_width
            )
            if len(new_nodes):
                # Nodes in the same batch are not in the graph yet, so compare them directly.
                batch_cosines = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                batch_cosines[np.triu_indices(len(new_nodes))] = -np.inf
                candidates = np.hstack(
                    [
                        entry_points[: len(new_nodes)],
                        np.tile(new_nodes, (len(new_nodes), 1)),
                    ]
                )
                cosines = np.hstack([cosines[: len(new_nodes)], batch_cosines])
                neighbours = self._choose(candidates, cosines, degree)
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, new_nodes, neighbours)

    def _choose(
        self, candidates: np.ndarray, cosines: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select, nearest first, candidates closer to the node than to any selected neighbour."""
        order = np.argsort(-cosines, axis=1)[:, : max(_EF_CONSTRUCTION, max_neighbours)]
        candidates, cosines = (
            np.take_along_axis(x, order, axis=1) for x in (candidates, cosines)
        )
        candidate_vectors = self.vectors[candidates]
        occludes = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > cosines[:, None, :]
        )
        selected = cosines > -np.inf
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= ~(occludes[:, i, i + 1 :] & selected[:, i, None])
        top_indices = np.argsort(~selected, axis=1, kind="stable")[:, :max_neighbours]
        return np.take_along_axis(
            np.where(selected, candidates, _NO_NEIGHBOUR), top_indices, axis=1
        )

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges and prune any neighbour list that exceeds the maximum degree."""
        rows, slots = np.nonzero(neighbours != _NO_NEIGHBOUR)
        order = np.argsort(neighbours[rows, slots], kind="stable")
        targets, counts = np.unique(neighbours[rows, slots], return_counts=True)
        incoming = np.full((len(targets), counts.max()), _NO_NEIGHBOUR, np.int32)
        incoming[np.arange(counts.max()) < counts[:, None]] = new_nodes[rows[order]]
        candidates = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)
        max_neighbours = layer.shape[1]
        layer[targets] = candidates[:, :max_neighbours]
        overflows = candidates[:, max_neighbours] != _NO_NEIGHBOUR
        targets = targets[overflows]
        candidates = candidates[overflows]
        cosines = np.full(candidates.shape, -np.inf, np.float32)
        occupied = candidates != _NO_NEIGHBOUR
        repeated_targets = targets[np.nonzero(occupied)[0]]
        cosines[occupied] = paired_dot_products(
            self.vectors, repeated_targets, self.vectors, candidates[occupied]
        )
        layer[targets] = self._choose(candidates, cosines, max_neighbours)
