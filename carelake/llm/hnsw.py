"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin, 2016).

Searches are batched and advance one node expansion at a time. Inserts are batched too, so each step takes only a few
vectorized array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from carelake.llm.arrays import sizes_to_offsets, concat_ranges

NO_NODE = -1

# (query, node) pairs, stored as two parallel index arrays.
SearchResults = tuple[np.ndarray, np.ndarray]

_SEARCH_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 16_384
_MAX_INSERT_BATCH_SIZE = 512
# A flood fill can match every node for every query, so query batches are limited to about this many pairs.
_FLOOD_PAIRS = 1 << 22

# A beam entry packs the bits of a positive distance, the node id and an expanded flag into one sortable integer.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index in which ``layers[level][node]`` is a node's adjacency list, padded with ``NO_NODE``.

    Vectors must be in random order, so that each layer can be a prefix of the one below and node 0 the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph by inserting the vectors in batches.

        Each upper layer has ``1 / degree`` of the nodes in the layer below, with up to ``degree`` links per node. The
        base layer allows twice as many links.
        """
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), NO_NODE, np.int32)
            )
        graph = cls(vectors.astype(np.float32), layers)
        inserted = 1
        while inserted < len(vectors):
            batch = np.arange(
                inserted,
                min(
                    len(vectors),
                    inserted + np.clip(inserted // 2, beam, _MAX_INSERT_BATCH_SIZE),
                ),
            )
            graph._insert(batch, degree, beam)
            inserted += len(batch)
        return graph

    def covers(self, beam: int) -> bool:
        """Return whether the beam width times the graph degree is at least the number of nodes in the shard."""
        return beam * self.layers[0].shape[1] // 2 >= len(self.vectors)

    def within(
        self, queries: np.ndarray, similarity: float, beam: int
    ) -> Iterator[SearchResults]:
        """Run an approximate range search, yielding bounded batches of (query, node) pairs at or above ``similarity``.

        The beam search is followed by a flood fill through nearby nodes, so the beam width does not limit the number
        of matches.
        """
        for rows in slices(len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[rows].astype(np.float32)
            nearest = np.zeros((len(batch), 1), np.int64)
            for level in reversed(range(len(self.layers))):
                nearest = self._search(
                    level, batch, nearest[:, 0], 1 if level else beam
                )
            hits = np.flatnonzero(
                self._similarities(batch, nearest[:, :1])[:, 0]
                >= _near_miss_threshold(similarity)
            )
            for chunk_hits in (hits[chunk] for chunk in self._parts(len(hits))):
                query, node = self._flood(
                    batch[chunk_hits], nearest[chunk_hits], similarity
                )
                yield rows.start + chunk_hits[query], node

    def scan(self, queries: np.ndarray, similarity: float) -> Iterator[SearchResults]:
        """Run the exact, brute-force equivalent of :meth:`within` by comparing every query with every node."""
        vectors_t = self.vectors.astype(queries.dtype).T
        for rows in self._parts(len(queries)):
            query, node = np.divmod(
                np.flatnonzero(queries[rows] @ vectors_t >= similarity),
                len(self.vectors),
            )
            yield rows.start + query, node

    def _parts(self, n_queries: int) -> Iterator[slice]:
        return slices(n_queries, _FLOOD_PAIRS // len(self.vectors) + 1)

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        """Insert a batch of nodes, selecting neighbours in each layer from the search results and the batch itself."""
        queries = self.vectors[batch]
        nearest = np.zeros((len(batch), 1), np.int64)
        for level, links in reversed(list(enumerate(self.layers))):
            nodes = batch[batch < len(links)]
            nearest = self._search(
                level, queries, nearest[:, 0], beam if len(nodes) else 1
            )
            if len(nodes):
                pairwise_scores = self.vectors[nodes] @ self.vectors[nodes].T
                np.fill_diagonal(pairwise_scores, -np.inf)
                peers = nodes[
                    np.argsort(-pairwise_scores, axis=1)[
                        :, : min(degree, len(nodes) - 1)
                    ]
                ]
                links[nodes, :degree] = self._select(
                    nodes, np.hstack([nearest[: len(nodes)], peers]), degree
                )
                self._link_back(links, nodes)

    def _link_back(self, links: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links for the new nodes, pruning any adjacency list that exceeds the maximum degree."""
        capacity = links.shape[1]
        source = np.repeat(new_nodes, capacity)
        target = links[new_nodes].ravel()
        needs_reverse = (target != NO_NODE) & (links[target] != source[:, None]).all(
            axis=1
        )
        source = source[needs_reverse][np.argsort(target[needs_reverse], kind="stable")]
        targets, in_degrees = np.unique(target[needs_reverse], return_counts=True)
        row, (batch_id, column) = np.repeat(targets, in_degrees), np.divmod(
            concat_ranges(0, in_degrees), capacity // 2
        )
        for in_batch in (batch_id == i for i in range(batch_id.max(initial=-1) + 1)):
            nodes, rows = np.unique(row[in_batch], return_inverse=True)
            candidates = np.pad(
                links[nodes], [(0, 0), (0, capacity // 2)], constant_values=NO_NODE
            )
            candidates[rows, capacity + column[in_batch]] = source[in_batch]
            candidates = -np.sort(-candidates, axis=1)
            overflows = candidates[:, capacity] != NO_NODE
            links[nodes] = candidates[:, :capacity]
            links[nodes[overflows]] = self._select(
                nodes[overflows], candidates[overflows], capacity
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, room: int
    ) -> np.ndarray:
        """Select up to ``room`` neighbours, nearest first, skipping any closer to a selected one than to the node."""
        selected = np.full((len(nodes), room), NO_NODE)
        for rows in slices(len(nodes), _SEARCH_BATCH_SIZE):
            scores = self._similarities(self.vectors[nodes[rows]], candidates[rows])
            order = np.argsort(-scores, axis=1)
            scores = np.take_along_axis(scores, order, 1)
            ranked = np.take_along_axis(candidates[rows], order, 1)
            vectors = self.vectors[ranked]
            occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
            is_selected = ranked != NO_NODE
            for rank in range(is_selected.shape[1] - 1):
                is_selected[:, rank + 1 :] &= ~(
                    is_selected[:, rank, None] & occludes[:, rank, rank + 1 :]
                )
            slots = np.cumsum(is_selected, axis=1) - 1
            row, rank = np.nonzero(is_selected & (slots < room))
            selected[rows.start + row, slots[row, rank]] = ranked[row, rank]
        return selected

    def _search(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, width: int
    ) -> np.ndarray:
        """Run a beam search on one layer and return the ``width`` nearest nodes found per query, nearest first."""
        links = self.layers[level]
        rows = np.arange(len(queries))
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = True
        beams = np.full((len(queries), width), _EMPTY_ENTRY)
        frontier = entry_points[:, None]
        while len(rows):
            distances = (
                (2 - self._similarities(queries[rows], frontier))
                .view(np.int32)
                .astype(np.int64)
            )
            new_entries = np.where(
                visited[rows[:, None], frontier],
                _EMPTY_ENTRY,
                distances << 32 | frontier << 1,
            )
            visited[rows[:, None], frontier] = True
            beams[rows] = np.sort(np.hstack([beams[rows], new_entries]), axis=1)[
                :, :width
            ]
            unexpanded = beams[rows] & 1 == 0
            is_active = unexpanded.any(axis=1)
            rows = rows[is_active]
            best = unexpanded.argmax(axis=1)[is_active]
            beams[rows, best] |= 1
            frontier = links[beams[rows, best].astype(np.int32) >> 1]
        return beams.astype(np.int32) >> 1

    def _flood(
        self, queries: np.ndarray, seeds: np.ndarray, similarity: float
    ) -> SearchResults:
        """Flood fill each query's neighbourhood from the seed nodes and return the pairs at or above ``similarity``.

        Links are traversed in both directions, because the degree limit stops a hub from linking back to every node
        that links to it. Near misses are expanded too: when the threshold splits a cluster, matching nodes may be
        connected only through non-matching ones.
        """
        size, (neighbours, offsets) = len(self.vectors), self._links_both_ways
        visited = np.zeros(len(queries) * size, bool)
        matches = []
        pending = []

        def visit(pairs: np.ndarray) -> None:
            pairs = np.unique(pairs[~visited[pairs]])
            visited[pairs] = True
            for batch in slices(len(pairs), _PAIR_BATCH_SIZE):
                cosines = np.vecdot(
                    queries[pairs[batch] // size], self.vectors[pairs[batch] % size]
                )
                matches.append(pairs[batch][cosines >= similarity])
                pending.append(
                    pairs[batch][cosines >= _near_miss_threshold(similarity)]
                )

        visit((size * np.arange(len(queries))[:, None] + seeds)[seeds != NO_NODE])
        while pending:
            rows, nodes = np.divmod(pending.pop(), size)
            degrees = offsets[nodes + 1] - offsets[nodes]
            visit(
                np.repeat(size * rows, degrees)
                + neighbours[concat_ranges(offsets[nodes], degrees)]
            )
        return np.divmod(np.concatenate(matches), size)

    @cached_property
    def _links_both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer as an undirected graph in CSR format: ``(neighbours, offsets)``."""
        size, links = len(self.vectors), self.layers[0]
        source = np.nonzero(links != NO_NODE)[0]
        target = links[links != NO_NODE].astype(np.int64)
        node, neighbour = np.divmod(
            np.union1d(size * source + target, size * target + source), size
        )
        return neighbour, sizes_to_offsets(np.bincount(node, minlength=size))

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def slices(size: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, size, step))


def _near_miss_threshold(similarity: float) -> float:
    """Return the similarity that corresponds to twice the cosine distance."""
    return 2 * similarity - 1
