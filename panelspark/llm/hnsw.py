"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2020).

Inserts and queries run in batches with a vectorized beam search. A new vector within the threshold of an existing node
is assigned to that node as its representative and gets no edges. A large duplicate group therefore occupies a single
beam slot, where it would otherwise fill the beam and trap nearby searches in a local optimum.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelspark.llm.words import run_starts

DEGREE = 16
BUILD_BEAM_WIDTH = 48
MAX_BEAM_WIDTH = 1024

_UPPER_LAYER_BEAM_WIDTH = 4
_BATCH_SIZE = 512
_CELLS_PER_BATCH = 1 << 24
# Allowance for rounding error in single-precision similarities.
_TOLERANCE = 1e-4
# A beam slot is packed into one int64. From high to low bits: distance, node id and an "expanded" flag.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass
class Graph:
    """An HNSW graph of unit ``vectors`` in random order. Each layer holds -1-padded adjacency lists for a row prefix.

    ``hosts`` maps each row to its representative node. ``reach`` is a similarity cutoff per node: a query below it
    cannot be within the threshold of any row that the node represents.
    """

    vectors: np.ndarray
    hosts: np.ndarray
    reach: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, threshold: float) -> "Graph":
        """Index all unit ``vectors`` for searches at the given cosine similarity ``threshold``."""
        layers = [np.full((len(vectors), 2 * DEGREE), -1, np.int32)]
        while len(layers[-1]) > DEGREE:
            layers.append(np.full((len(layers[-1]) // DEGREE, DEGREE), -1, np.int32))
        graph = cls(vectors, np.arange(len(vectors)), np.ones(len(vectors)), layers)
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted, min(2 * n_inserted, n_inserted + _BATCH_SIZE, len(vectors))
            )
            graph._insert(batch, threshold)
            n_inserted += len(batch)
        min_similarity = np.ones(len(vectors))
        np.minimum.at(
            min_similarity,
            graph.hosts,
            np.einsum("ij,ij->i", vectors, vectors[graph.hosts]) - _TOLERANCE,
        )
        graph.reach = (
            np.cos(np.minimum(np.arccos(threshold) + np.arccos(min_similarity), np.pi))
            - _TOLERANCE
        )
        return graph

    def candidates(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, node) pairs whose similarity is at least the node's ``reach``.

        The number of matches per query is unbounded. A query whose beam is full of candidates falls back to brute
        force, as do all queries if ``beam_width`` exceeds ``MAX_BEAM_WIDTH``.
        """
        needs_full_scan = np.ones(len(queries), bool)
        for block in (
            self._blocks(np.arange(len(queries)))
            if beam_width <= MAX_BEAM_WIDTH
            else ()
        ):
            beams = self._descend(
                queries[block],
                [beam_width, *[_UPPER_LAYER_BEAM_WIDTH] * (len(self.layers) - 1)],
            )[0]
            nodes = _unpack_nodes(beams)
            similarities = _unpack_similarities(beams)
            needs_full_scan[block] = similarities[:, -1] >= self.reach.min()
            rows, slots = np.nonzero(similarities >= self.reach[nodes])
            yield block[rows], nodes[rows, slots]
        cutoffs = np.where(
            self.hosts == np.arange(len(self.hosts)), self.reach, np.inf
        ).astype(np.float32)
        for block in self._blocks(np.flatnonzero(needs_full_scan), bytes_per_cell=8):
            rows, nodes = np.nonzero(queries[block] @ self.vectors.T >= cutoffs)
            yield block[rows], nodes

    def recall(self, queries: np.ndarray, beam_width: int, threshold: float) -> float:
        """Return the mean fraction of each query's brute-force matches that its ``candidates`` represent."""
        recalls = []
        for block in self._blocks(np.arange(len(queries)), bytes_per_cell=4):
            is_match = queries[block] @ self.vectors.T >= threshold
            is_candidate = np.zeros_like(is_match)
            for rows, nodes in self.candidates(queries[block], beam_width):
                is_candidate[rows, nodes] = True
            n_matches = is_match.sum(axis=1)
            n_retrieved = (is_match & is_candidate[:, self.hosts]).sum(axis=1)
            recalls.extend(n_retrieved[n_matches > 0] / n_matches[n_matches > 0])
        return float(np.mean(recalls or [1.0]))

    def _blocks(
        self, rows: np.ndarray, bytes_per_cell: int = 1
    ) -> Iterator[np.ndarray]:
        size = int(
            np.clip(
                _CELLS_PER_BATCH // bytes_per_cell // len(self.vectors), 1, _BATCH_SIZE
            )
        )
        return (rows[start : start + size] for start in range(0, len(rows), size))

    def _insert(self, batch: np.ndarray, threshold: float) -> None:
        beam_widths = [
            BUILD_BEAM_WIDTH if batch[0] < len(layer) else _UPPER_LAYER_BEAM_WIDTH
            for layer in self.layers
        ]
        layer_beams = self._descend(self.vectors[batch], beam_widths)
        is_node = _unpack_similarities(layer_beams[0][:, 0]) < threshold
        self.hosts[batch[~is_node]] = _unpack_nodes(layer_beams[0][~is_node, 0])
        # The batch is not in the graph yet, so compare its vectors with each other directly.
        similarities = self.vectors[batch] @ self.vectors[batch].T
        matches_earlier = np.tril(similarities >= threshold, -1)
        for row in np.flatnonzero(is_node & matches_earlier.any(axis=1)):
            if (is_matching_node := matches_earlier[row] & is_node).any():
                is_node[row], self.hosts[batch[row]] = (
                    False,
                    batch[is_matching_node.argmax()],
                )

        for layer, nearest in zip(self.layers, layer_beams):
            rows = np.flatnonzero(is_node & (batch < len(layer)))
            if len(rows):
                batch_candidates = _pack_candidates(
                    similarities[np.ix_(rows, rows)], batch[rows]
                )
                np.fill_diagonal(batch_candidates, _EMPTY_SLOT)
                candidates = np.sort(np.hstack([nearest[rows], batch_candidates]))[
                    :, :BUILD_BEAM_WIDTH
                ]
                layer[batch[rows]] = self._diverse(candidates, layer.shape[1])
                self._link_back(layer, batch[rows])

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to ``new_nodes`` from their nearest neighbours, pruning nodes over the maximum degree."""
        degree = layer.shape[1]
        targets = layer[new_nodes, :DEGREE].T.ravel()
        sources = np.tile(new_nodes, DEGREE)
        order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
        is_first = run_starts(targets[order])
        rows = np.cumsum(is_first) - 1
        targets = targets[order][is_first]
        slots = np.arange(len(order)) - np.flatnonzero(is_first)[rows]
        reverse_edges = np.full((len(targets), DEGREE), -1, np.int32)
        reverse_edges[rows[slots < DEGREE], slots[slots < DEGREE]] = sources[order][
            slots < DEGREE
        ]
        candidates = -np.sort(-np.hstack([layer[targets], reverse_edges]))
        layer[targets] = candidates[:, :degree]
        for overfull in self._blocks(np.flatnonzero(candidates[:, degree] >= 0)):
            nodes = candidates[overfull][:, (candidates[overfull] >= 0).any(axis=0)]
            layer[targets[overfull]] = self._diverse(
                np.sort(self._measure(self.vectors[targets[overfull]], nodes)), degree
            )

    def _diverse(self, candidates: np.ndarray, degree: int) -> np.ndarray:
        """Select from sorted candidates, preferring those closer to the base node than to any selected neighbour."""
        nodes = _unpack_nodes(candidates)
        similarities = _unpack_similarities(candidates)
        vectors = self.vectors[nodes]
        dominates = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        is_dominated = nodes < 0
        for slot in range(nodes.shape[1] - 1):
            is_dominated[:, slot + 1 :] |= (
                dominates[:, slot, slot + 1 :] & ~is_dominated[:, slot, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(is_dominated, axis=1, kind="stable")[:, :degree], axis=1
        )

    def _descend(self, queries: np.ndarray, beam_widths: list[int]) -> list[np.ndarray]:
        """Search every layer and return its final beams, bottom first. The entry point is row 0 of the top layer."""
        layer_beams = [self._measure(queries, np.zeros((len(queries), 1), np.int32))]
        for layer, beam_width in zip(self.layers[::-1], beam_widths[::-1]):
            layer_beams.append(
                self._search_layer(
                    layer, queries, layer_beams[-1][:, :beam_width], beam_width
                )
            )
        return layer_beams[:0:-1]

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each beam's nearest unexpanded node until none remain."""
        beams = np.full((len(queries), width), _EMPTY_SLOT)
        beams[:, : entry_points.shape[1]] = np.where(
            entry_points == _EMPTY_SLOT, _EMPTY_SLOT, entry_points & ~1
        )
        active = np.arange(len(queries))
        stride = len(layer) + 1
        visited = np.zeros(len(queries) * stride, bool)
        visited[active[:, None] * stride + _unpack_nodes(entry_points)] = True
        while len(active := active[(beams[active] & 1).min(axis=1) == 0]):
            nearest = (beams[active] & 1).argmin(axis=1)
            beams[active, nearest] |= 1
            neighbours = layer[_unpack_nodes(beams[active, nearest])]
            flat_indices = active[:, None] * stride + neighbours
            neighbours[visited[flat_indices]], visited[flat_indices] = -1, True
            beams[active] = np.sort(
                np.hstack([beams[active], self._measure(queries[active], neighbours)])
            )[:, :width]
        return beams

    def _measure(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _pack_candidates(
            (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0], nodes
        )


def _pack_candidates(similarities: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack distances and nodes into sortable int64s. This works because non-negative floats sort by bit pattern."""
    distances = (
        np.maximum(1 - similarities, 0)
        .astype(np.float32)
        .view(np.int32)
        .astype(np.int64)
    )
    return np.where(nodes < 0, _EMPTY_SLOT, distances << 32 | nodes << 1)


def _unpack_nodes(packed: np.ndarray) -> np.ndarray:
    return packed.astype(np.int32) >> 1


def _unpack_similarities(packed: np.ndarray) -> np.ndarray:
    return np.where(
        packed == _EMPTY_SLOT,
        -np.inf,
        1 - (packed >> 32).astype(np.int32).view(np.float32),
    )
