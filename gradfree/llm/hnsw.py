"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

Based on Malkov and Yashunin (IEEE TPAMI 2020). Queries traverse the graph in lockstep and nodes are
inserted in batches, so both operations are vectorised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gradfree.functions.batches import slices

NO_NODE = -1

_BATCH, _GATHERED_VALUES = 512, 2**17
_UPPER_BEAM = 4
# Random edges per node, which let a search escape a dense cluster of near duplicates.
_SHORTCUTS = 2


@dataclass(frozen=True)
class Graph:
    """An HNSW graph stored as layers of adjacency lists, bottom layer first.

    The vectors are in random order, and each layer holds a prefix of the nodes in the layer below.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Graph:
        """Build a graph with up to ``degree`` neighbours per new node, growing to twice that."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 2 * degree:
            layer_sizes.append(-(-layer_sizes[-1] // degree))
        graph = cls(vectors, [])
        for size in reversed(layer_sizes):
            edges = np.full((size, 2 * degree + _SHORTCUTS), NO_NODE, np.int32)
            for batch in slices(size, _BATCH):
                graph._insert(edges, np.arange(size)[batch], degree, beam)
            graph.layers.insert(0, edges)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest nodes found per query, padded with ``NO_NODE``, and their cosines."""
        entry_points = np.arange(
            len(self.layers[-1]) if self.layers else 1, dtype=np.int32
        )
        nodes = np.tile(entry_points, (len(queries), 1))
        cosines = None
        for level in reversed(range(len(self.layers))):
            beam_width = _UPPER_BEAM if level else beam
            nodes, cosines = self._walk(self.layers[level], queries, nodes, beam_width)
        return nodes, cosines

    def _walk(
        self,
        edges: np.ndarray,
        queries: np.ndarray,
        frontier: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search on one layer, expanding the best unexpanded node until none remain."""
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        active = np.arange(len(queries))
        while len(active):
            cosines = np.empty(frontier.shape, np.float32)
            chunk_size = _GATHERED_VALUES // (frontier.shape[1] * queries.shape[1]) + 1
            for chunk in slices(len(active), chunk_size):
                vectors = self.vectors.take(frontier[chunk], 0)
                np.einsum(
                    "ijk,ik->ij", vectors, queries[active[chunk]], out=cosines[chunk]
                )
            new_entries = np.where(
                frontier == NO_NODE, _EMPTY_ENTRY, _entries(cosines, frontier)
            )
            best = np.sort(np.hstack([beams[active], new_entries]))
            # Deduplicate: a revisited node either sorts just before its existing entry or, if that
            # entry was evicted from the beam, is evicted too.
            best[:, :-1][best[:, :-1] >> 1 == best[:, 1:] >> 1] = _EMPTY_ENTRY
            best = np.sort(best)[:, :beam_width]

            first_unexpanded = np.arange(len(best)), (best & 1).argmin(axis=1)
            selected = best[first_unexpanded]
            best[first_unexpanded] |= 1
            beams[active] = best
            still_active = selected & 1 == 0
            active = active[still_active]
            frontier = edges[_decode_nodes(selected[still_active])]
        return _decode_nodes(beams), _decode_cosines(beams)

    def _insert(
        self, edges: np.ndarray, new_nodes: np.ndarray, degree: int, beam: int
    ) -> None:
        """Insert a batch of nodes into the layer being built below the existing layers."""
        queries = self.vectors[new_nodes]
        rng = np.random.default_rng(new_nodes[-1])
        # Nodes in the same batch cannot reach each other through the graph, so compare directly.
        nearest = np.argpartition(-queries @ queries.T, min(degree, len(new_nodes) - 1))
        candidates = new_nodes[nearest[:, : degree + 1]]
        if new_nodes[0]:
            entry_points = self.search(queries, 1)[0]
            graph_candidates = self._walk(
                edges,
                queries,
                np.where(entry_points < new_nodes[0], entry_points, 0),
                beam,
            )[0]
            candidates = np.hstack([candidates, graph_candidates])
        neighbours = self._diverse(new_nodes, candidates, degree)
        edges[new_nodes, :degree] = neighbours
        edges[new_nodes, -_SHORTCUTS:] = rng.integers(
            new_nodes[-1] + 1, size=(len(new_nodes), _SHORTCUTS)
        )

        # Add reverse edges, then prune any adjacency list that exceeds the maximum degree.
        rows, columns = np.nonzero(neighbours != NO_NODE)
        order = np.lexsort((columns, neighbours[rows, columns]))
        targets = neighbours[rows, columns][order]
        sources = new_nodes[rows][order]
        unique_targets, starts, groups = np.unique(
            targets, return_index=True, return_inverse=True
        )
        ranks = np.arange(len(targets)) - starts[groups]
        reverse_edges = np.full((len(unique_targets), degree), NO_NODE)
        reverse_edges[groups[ranks < degree], ranks[ranks < degree]] = sources[
            ranks < degree
        ]
        merged = _deduplicate_nodes(
            np.hstack([edges[unique_targets, : 2 * degree], reverse_edges])
        )
        overflow_rows = np.flatnonzero(merged[:, 2 * degree] != NO_NODE)
        for chunk in slices(len(overflow_rows), _BATCH):
            rows = overflow_rows[chunk]
            merged[rows, : 2 * degree] = self._diverse(
                unique_targets[rows], merged[rows], 2 * degree
            )
        edges[unique_targets, : 2 * degree] = merged[:, : 2 * degree]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select the nearest candidates that are closer to the node than to any selected so far."""
        candidates = _deduplicate_nodes(
            np.where(candidates == nodes[:, None], NO_NODE, candidates)
        )
        candidates = candidates[:, (candidates != NO_NODE).any(axis=0)]
        cosines = (self.vectors[candidates] @ self.vectors[nodes, :, None])[..., 0]
        entries = np.sort(
            np.where(candidates == NO_NODE, _EMPTY_ENTRY, _entries(cosines, candidates))
        )
        candidates = _decode_nodes(entries)
        cosines = _decode_cosines(entries)

        vectors = self.vectors[candidates]
        is_diverse = vectors @ vectors.transpose(0, 2, 1) <= cosines[:, None, :].astype(
            np.float32
        )
        is_selected = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= (
                is_diverse[:, i, i + 1 :] | ~is_selected[:, i, None]
            )
        padding = np.full((len(nodes), max_neighbours), _EMPTY_ENTRY)
        return _decode_nodes(
            np.sort(np.hstack([np.where(is_selected, entries, _EMPTY_ENTRY), padding]))[
                :, :max_neighbours
            ]
        )


# Beam entries are bit-packed so they sort as plain integers. From high to low bits: the distance in
# units of 2 ** -29, the node index plus one, and a flag set once the node has been expanded.
_EMPTY_ENTRY = 3 * 2**61 + 1


def _entries(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return ((1 - cosines) * 2**29).astype(np.int64) << 32 | (
        nodes.astype(np.int64) + 1
    ) << 1


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return ((entries & 2**32 - 1) >> 1) - 1


def _decode_cosines(entries: np.ndarray) -> np.ndarray:
    return 1 - (entries >> 32) / 2**29


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return each row's distinct nodes, right-padded with ``NO_NODE``."""
    nodes = np.sort(nodes)
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = NO_NODE
    return np.sort(nodes)[:, ::-1]
