"""Exact cosine similarity search within a task, using pivot trees to prune whole cells of corpus rows.

Each node partitions its rows into cells by nearest pivot, and large cells are split recursively. Queries are routed
down the tree with the corpus rows and search their assigned (home) leaf first. They then backtrack towards the root,
visiting another cell only if it could contain a row at least as similar as their current k-th best match.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np

from carelake.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

SIMILARITY_SCALE = 1_000_000

_LEAF_ROWS = 256
_MAX_PIVOTS = 16
_FITTING_ROWS, _FITTING_PASSES = 2048, 4
_HOME_STRIP, _VISIT_STRIP = 64, 1024
_NO_MATCH = -(1 << 62)


class PivotNode(NamedTuple):
    """Internal node with one cell (child node or leaf rows) per pivot. A radius is a cell's max angle to its pivot."""

    pivots: np.ndarray
    radii: np.ndarray
    cells: list[PivotNode | np.ndarray]

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity between each query and any row in each cell.

        Uses the tighter of two bounds: the angle to the pivot minus the cell's radius, and the distance to the
        hyperplane separating the cell from that of the query's nearest pivot.
        """
        cosines = queries @ self.pivots.T
        radius_bounds = np.cos(np.maximum(_cosine_to_angle(cosines) - self.radii, 0))
        pivot_distances = (
            np.linalg.norm(self.pivots[:, None] - self.pivots, axis=2) + 1e-6
        )
        plane_distances = (
            cosines.max(axis=1, keepdims=True) - cosines
        ) / pivot_distances[cosines.argmax(axis=1)]
        return np.minimum(radius_bounds, np.sqrt(np.maximum(1 - plane_distances**2, 0)))


class PivotForest:
    """One pivot tree per tile, over unit vectors sorted by tile and id. A small tile's tree is a single leaf.

    Each match is packed into one integer key that ranks by scaled cosine similarity, then by lowest row index.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        is_query: np.ndarray,
        tile_ids: np.ndarray,
        limit: int,
    ):
        self._vectors = vectors
        self._is_query = is_query
        self._span = len(vectors)
        self._best = np.full((len(vectors), limit), _NO_MATCH)
        self._leaf = tile_ids.astype(np.int64)
        self._new_leaves = count(len(vectors))
        self._forks: list[tuple[PivotNode, np.ndarray, np.ndarray]] = []
        self.pairs_scored = 0
        for tile_id in np.flatnonzero(np.bincount(tile_ids[~is_query]) > _LEAF_ROWS):
            self._grow(np.arange(*np.searchsorted(tile_ids, [tile_id, tile_id + 1])))

    def search(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each top match's query row, corpus row and cosine scaled by ``SIMILARITY_SCALE``, rounded half up."""
        self._search_home_leaves()
        for node, queries, query_cells in self._forks:
            self._visit(node, queries, query_cells)
        queries, slots = np.nonzero(self._best != _NO_MATCH)
        scores, reversed_indices = np.divmod(self._best[queries, slots], self._span)
        return queries, self._span - 1 - reversed_indices, scores

    def _grow(self, rows: np.ndarray) -> PivotNode | np.ndarray:
        corpus = rows[~self._is_query[rows]]
        queries = rows[self._is_query[rows]]
        if len(corpus) <= _LEAF_ROWS:
            self._leaf[rows] = next(self._new_leaves)
            return corpus
        pivots, radii, corpus_cells = _partition_by_pivots(self._vectors[corpus])
        query_cells = (self._vectors[queries] @ pivots.T).argmax(axis=1)
        partitions = (
            np.concatenate([corpus[corpus_cells == cell], queries[query_cells == cell]])
            for cell in range(len(pivots))
        )
        node = PivotNode(
            pivots, radii, [self._grow(partition) for partition in partitions]
        )
        self._forks.append((node, queries, query_cells))
        return node

    def _search_home_leaves(self) -> None:
        """Search each query's own leaf. Adjacent leaves share a matrix product to limit overhead on tiny tiles."""
        rows_by_leaf = np.argsort(self._leaf, kind="stable")
        queries = rows_by_leaf[self._is_query[rows_by_leaf]]
        corpus = rows_by_leaf[~self._is_query[rows_by_leaf]]
        corpus_leaves = self._leaf[corpus]
        for start in range(0, len(queries), _HOME_STRIP):
            batch = queries[start : start + _HOME_STRIP]
            query_leaves = self._leaf[batch]
            candidates = corpus[
                slice(
                    *np.searchsorted(
                        corpus_leaves, [query_leaves[0], query_leaves[-1] + 1]
                    )
                )
            ]
            candidates = candidates[np.isin(self._leaf[candidates], query_leaves)]
            matches = self._as_matches(self._scores(batch, candidates), candidates)
            self._offer(
                batch,
                np.where(
                    query_leaves[:, None] == self._leaf[candidates], matches, _NO_MATCH
                ),
            )

    def _visit(
        self,
        node: PivotNode,
        queries: np.ndarray,
        searched_cells: np.ndarray | int = -1,
    ) -> None:
        """Search the cells that could improve each query's top matches, skipping the one it has already searched."""
        upper_bounds = node.ceilings(self._vectors[queries]) * SIMILARITY_SCALE
        for idx, cell in enumerate(node.cells):
            active_queries = queries[
                (upper_bounds[:, idx] >= self._floors(queries))
                & (searched_cells != idx)
            ]
            if len(active_queries):
                (self._visit if isinstance(cell, PivotNode) else self._scan)(
                    cell, active_queries
                )

    def _scan(self, leaf: np.ndarray, queries: np.ndarray) -> None:
        for start in range(0, len(queries), _VISIT_STRIP):
            batch = queries[start : start + _VISIT_STRIP]
            scores = self._scores(batch, leaf)
            can_improve = scores.max(axis=1) >= self._floors(batch)
            self._offer(batch[can_improve], self._as_matches(scores[can_improve], leaf))

    def _scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.pairs_scored += len(queries) * len(rows)
        return self._vectors[queries] @ (self._vectors[rows] * SIMILARITY_SCALE).T

    def _floors(self, queries: np.ndarray) -> np.ndarray:
        """Return pruning thresholds: each query's k-th best score minus 1, as a score 0.5 lower can round to a tie."""
        return self._best[queries, 0] // self._span - 1

    def _as_matches(self, scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (scores + np.copysign(0.5, scores)).astype(np.int64) * self._span + (
            self._span - 1 - rows
        )

    def _offer(self, queries: np.ndarray, matches: np.ndarray) -> None:
        """Merge new matches into each query's top k, keeping the k-th best at index 0."""
        limit = self._best.shape[1]
        self._best[queries] = np.partition(
            np.hstack([self._best[queries], matches]), -limit, axis=1
        )[:, -limit:]


def _partition_by_pivots(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pivots, cell radii and each row's cell assignment. No cell is empty or contains nearly all rows."""
    num_pivots = min(2 * len(vectors) // _LEAF_ROWS, _MAX_PIVOTS)
    pivots = _fit_pivots(vectors[:: len(vectors) // _FITTING_ROWS + 1], num_pivots)
    pivot_ids, cells, sizes = np.unique(
        (vectors @ pivots.T).argmax(axis=1), return_inverse=True, return_counts=True
    )
    if sizes.max() > 0.9 * len(vectors):
        # Pivots cannot split equal vectors. Round-robin over copies of one pivot, which disables hyperplane pruning.
        pivot_ids = np.full(_MAX_PIVOTS, pivot_ids[sizes.argmax()])
        cells = np.arange(len(vectors)) % _MAX_PIVOTS
    pivots = pivots[pivot_ids]
    radii = np.zeros(len(pivot_ids))
    np.maximum.at(
        radii, cells, _cosine_to_angle(np.einsum("ij,ij->i", vectors, pivots[cells]))
    )
    return pivots, radii, cells


def _fit_pivots(vectors: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit pivots with farthest-first seeding and spherical k-means. Pivot choice affects speed, never results."""
    pivots = vectors[:1].copy()
    while len(pivots) < num_pivots:
        pivots = np.vstack([pivots, vectors[(vectors @ pivots.T).max(axis=1).argmin()]])
    for _ in range(_FITTING_PASSES):
        sums = np.eye(num_pivots)[(vectors @ pivots.T).argmax(axis=1)].T @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=pivots, where=norms > 1e-9)
    return pivots


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
