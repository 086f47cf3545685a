"""Hierarchical navigable small world (HNSW) graph for a single shard (Malkov and Yashunin 2020).

Nodes are numbered from the highest level down, so a layer of size n holds the first n nodes and node 0 is the
entry point. All layers share one flat neighbour array. Searches and insertions run in vectorised batches.
"""

from __future__ import annotations

from typing import Self

import numpy as np

from quirelab.functions.batches import run_start_mask, span_indexes

_SEARCHES_PER_STEP = 128
_EXPANSIONS_PER_STEP = 8
_DISTANCES_PER_STEP = 2048

# A beam entry packs a distance, a node id and an expanded flag into one integer that sorts by distance.
_EMPTY_ENTRY = np.uint64(0x7F800000FFFFFFFF)


class HnswGraph:
    """HNSW graph over unit ``vectors``. A node has up to ``degree`` neighbours per layer, or twice that in layer 0."""

    def __init__(
        self,
        vectors: np.ndarray,
        layer_sizes: np.ndarray,
        degree: int,
        neighbours: np.ndarray | None = None,
    ):
        self.vectors = vectors.astype(np.float32)
        self.layer_sizes = layer_sizes
        self.degree = degree
        slots_per_layer = layer_sizes * np.where(
            np.arange(len(layer_sizes)), degree, 2 * degree
        )
        self.neighbours = (
            np.full(slots_per_layer.sum(), -1, np.int32)
            if neighbours is None
            else neighbours
        )
        flat_layers = np.split(self.neighbours, np.cumsum(slots_per_layer)[:-1])
        self._layers = [
            layer.reshape(size, -1) for layer, size in zip(flat_layers, layer_sizes)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> Self:
        """Build a graph from ``vectors``, which must be in random order. Layers shrink by a factor of ``degree``."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] >= degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(vectors, np.array(layer_sizes), degree)
        num_inserted = 1
        while num_inserted < len(vectors):
            nodes = np.arange(
                num_inserted,
                min(2 * num_inserted, num_inserted + _SEARCHES_PER_STEP, len(vectors)),
            )
            graph._insert(nodes, beam_width)
            num_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to ``beam_width`` approximate nearest neighbours per unit query, nearest first, padded with -1."""
        results = []
        for start in range(0, len(queries), _SEARCHES_PER_STEP):
            batch = queries[start : start + _SEARCHES_PER_STEP].astype(np.float32)
            nodes = np.zeros((len(batch), 1), np.int64)
            for level in reversed(range(len(self._layers))):
                nodes, _ = self._search_layer(
                    level, batch, nodes, _EXPANSIONS_PER_STEP if level else beam_width
                )
            results.append(nodes)
        return np.concatenate(results)

    def _insert(self, new_nodes: np.ndarray, beam_width: int) -> None:
        entry_points = np.zeros((len(new_nodes), 1), np.int64)
        for level in reversed(range(len(self._layers))):
            batch = new_nodes[new_nodes < self.layer_sizes[level]]
            entry_points, dists = self._search_layer(
                level,
                self.vectors[new_nodes],
                entry_points,
                beam_width if len(batch) else 1,
            )
            if len(batch):
                # Nodes in the same batch are not in the graph yet, so add them as candidates for one another.
                peers = np.where(batch[:, None] > batch, batch, -1)
                peer_dists = np.where(
                    peers >= 0,
                    _pairwise_squared_distances(self.vectors[batch][None])[0],
                    np.inf,
                )
                candidates = np.hstack([entry_points[: len(batch)], peers])
                dists = np.hstack([dists[: len(batch)], peer_dists])
                self._link(
                    self._layers[level],
                    batch,
                    self._diverse(batch, candidates, dists, self.degree, beam_width),
                )

    def _search_layer(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search from ``entry_points`` until each query's ``width`` nearest nodes are expanded."""
        layer = self._layers[level]
        candidates = entry_points
        beam = np.full((len(queries), width), _EMPTY_ENTRY)
        # Column 0 represents the padding node -1 and is marked as visited from the start.
        visited = np.zeros((len(queries), len(layer) + 1), np.uint16)
        visited[:, 0] = 1
        visited_flat = visited.ravel()
        active = np.arange(len(queries))
        while len(active):
            flat_indexes = (
                candidates + (active * visited.shape[1] + 1)[:, None]
            ).ravel()
            unvisited = np.flatnonzero(visited_flat[flat_indexes] == 0)
            row, column = np.divmod(unvisited, candidates.shape[1])
            # Deduplicate candidates: for a repeated node, keep the occurrence whose marker was not overwritten.
            visited_flat[flat_indexes[unvisited]] = column + 1
            dedup_mask = visited_flat[flat_indexes[unvisited]] == column + 1
            unvisited = unvisited[dedup_mask]
            row = row[dedup_mask]
            nodes = candidates.ravel()[unvisited]
            dists = self._gaps(nodes, queries, active[row])
            packed = np.full(candidates.size, _EMPTY_ENTRY)
            packed[unvisited] = (
                dists.view(np.uint32).astype(np.uint64) << 32
                | nodes.astype(np.uint64) << 1
            )
            merged = np.sort(
                np.hstack([beam[active], packed.reshape(candidates.shape)])
            )[:, :width]

            unexpanded = merged & 1 == 0
            expansion_rank = np.cumsum(unexpanded, axis=1, dtype=np.int32)
            row, column = np.nonzero(
                unexpanded & (expansion_rank <= _EXPANSIONS_PER_STEP)
            )
            candidates = np.full(
                (len(active), min(width, _EXPANSIONS_PER_STEP), layer.shape[1]), -1
            )
            candidates[row, expansion_rank[row, column] - 1] = layer[
                _decode_node_ids(merged[row, column])
            ]
            merged[row, column] |= 1
            beam[active], still_active = merged, expansion_rank[:, -1] > 0
            candidates = candidates.reshape(len(active), -1)[still_active]
            active = active[still_active]
        return np.where(beam == _EMPTY_ENTRY, -1, _decode_node_ids(beam)), (
            beam >> 32
        ).astype(np.uint32).view(np.float32)

    def _gaps(
        self, nodes: np.ndarray, points: np.ndarray, point_indexes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from differences, as dot products are too imprecise to separate near-duplicates."""
        dists = np.empty(len(nodes), np.float32)
        for start in range(0, len(nodes), _DISTANCES_PER_STEP):
            batch = slice(start, start + _DISTANCES_PER_STEP)
            diffs = self.vectors.take(nodes[batch], axis=0)
            diffs -= points.take(point_indexes[batch], axis=0)
            dists[batch] = np.einsum("ij,ij->i", diffs, diffs)
        return dists

    def _diverse(
        self,
        base_nodes: np.ndarray,
        candidates: np.ndarray,
        dists: np.ndarray,
        count: int,
        max_candidates: int,
    ) -> np.ndarray:
        """Select ``count`` neighbours from each base node's nearest ``max_candidates`` using the HNSW heuristic.

        Candidates closer to the base node than to any already selected neighbour take priority.
        """
        order = np.argsort(dists, axis=1)[:, :max_candidates]
        candidates = np.take_along_axis(candidates, order, 1)
        dists = np.take_along_axis(dists, order, 1)
        dominates = (
            _pairwise_squared_distances(
                self.vectors[candidates] - self.vectors[base_nodes, None]
            )
            < dists[:, None, :]
        )
        rows = np.arange(len(base_nodes))
        eligible = candidates >= 0
        selected = np.zeros(candidates.shape, bool)
        for _ in range(count):
            nearest = eligible.argmax(axis=1)
            selected[rows, nearest] |= eligible[rows, nearest]
            eligible &= ~dominates[rows, nearest]
            eligible[rows, nearest] = False
        return np.take_along_axis(
            candidates, np.argsort(~selected, axis=1, kind="stable")[:, :count], 1
        )

    def _link(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges between new nodes and their neighbours, pruning nodes over the maximum degree."""
        layer[new_nodes, : neighbours.shape[1]] = neighbours
        column, row = np.nonzero(neighbours.T >= 0)
        order = np.argsort(neighbours[row, column], kind="stable")
        targets = neighbours[row, column][order]
        sources = new_nodes[row][order]
        run_starts = np.flatnonzero(run_start_mask(targets))
        counts = np.diff(run_starts, append=len(targets))
        base_nodes = targets[run_starts]
        max_degree = layer.shape[1]
        degrees = (layer[base_nodes] >= 0).sum(axis=1)
        adjacency = np.hstack(
            [layer[base_nodes], np.full((len(base_nodes), counts.max()), -1)]
        )
        adjacency[
            np.repeat(np.arange(len(base_nodes)), counts), span_indexes(degrees, counts)
        ] = sources
        excess = degrees + counts - max_degree
        # Prune nodes far over the limit separately, so the many just over it are not padded to the same length.
        for to_prune in (
            np.flatnonzero((excess > 0) & (excess <= 4)),
            np.flatnonzero(excess > 4),
        ):
            if len(to_prune):
                candidates = adjacency[to_prune, : max_degree + excess[to_prune].max()]
                dists = self._gaps(
                    candidates.ravel(),
                    self.vectors,
                    np.repeat(base_nodes[to_prune], candidates.shape[1]),
                )
                dists = np.where(
                    candidates >= 0, dists.reshape(candidates.shape), np.inf
                )
                adjacency[to_prune, :max_degree] = self._diverse(
                    base_nodes[to_prune], candidates, dists, max_degree, 2 * max_degree
                )
        layer[base_nodes] = adjacency[:, :max_degree]


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries.astype(np.uint32) >> 1).astype(np.int64)


def _pairwise_squared_distances(groups: np.ndarray) -> np.ndarray:
    """Compute the pairwise squared distances within each group of points."""
    dot_products = groups @ np.ascontiguousarray(groups.mT)
    squared_norms = np.einsum("gii->gi", dot_products)
    return squared_norms[:, :, None] + squared_norms[:, None, :] - 2 * dot_products
