"""NumPy routines that run inside Spark tasks on bounded-size blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.algorithms.pivot_tree import SIMILARITY_SCALE, PivotForest
from carelake.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def search_tiles(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Search ``(tile, is_query, id, vector)`` rows in batches of whole tiles. Rows must be sorted by tile and id."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_tile_start = pc.index(batch["tile"], batch["tile"][-1]).as_py()
        if last_tile_start or (
            buffered and buffered[-1]["tile"][-1] != batch["tile"][0]
        ):
            yield from best_matches(
                pa.Table.from_batches([*buffered, batch[:last_tile_start]]), limit
            ).to_batches()
            buffered = []
        buffered.append(batch[last_tile_start:])
    if buffered:
        yield from best_matches(pa.Table.from_batches(buffered), limit).to_batches()


def best_matches(tiles: pa.Table, limit: int) -> pa.Table:
    """Return each query's ``limit`` most similar corpus rows within its tile.

    Cosine similarities are rounded half up to six decimal places, and ties are broken by lowest id.
    """
    ids = tiles["id"].to_numpy()
    vectors = _to_matrix(tiles["vector"])
    is_query = tiles["is_query"].to_numpy()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tile_ids = tiles["tile"].combine_chunks().dictionary_encode().indices.to_numpy()
    queries, matches, scores = PivotForest(vectors, is_query, tile_ids, limit).search()
    return pa.table(
        {
            "query_id": ids[queries],
            "match_id": ids[matches],
            "similarity": scores / SIMILARITY_SCALE,
        }
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
