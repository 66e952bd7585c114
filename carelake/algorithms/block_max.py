"""Top-k search over one shard of an inverted index, run within a single task.

Items are numbered sequentially and grouped into blocks of 64. Each term has a 64-bit bitmap for every block it occurs
in. The terms present in a block give an upper bound on its items' weights (Ding and Suel, "Faster top-k document
retrieval using block-max indexes", 2011). Blocks are scored in descending order of upper bound until no remaining block
can improve the top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from carelake.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_SIZE = 64
_MAX_BLOCKS_PER_BATCH = 32


class ShardIndex:
    """Bitmap index over a shard's postings, built from parallel arrays of terms and item indices."""

    def __init__(self, terms: np.ndarray, items: np.ndarray):
        self._n_blocks = int(items.max(initial=0)) // _BLOCK_SIZE + 1
        vocabulary, term_indices = np.unique(terms, return_inverse=True)
        bitmap_keys, bitmap_indices = np.unique(
            term_indices * self._n_blocks + items // _BLOCK_SIZE, return_inverse=True
        )
        self._blocks = bitmap_keys % self._n_blocks
        self._bits = np.zeros(len(bitmap_keys), "<u8")
        np.bitwise_or.at(
            self._bits,
            bitmap_indices,
            np.uint64(1) << (items % _BLOCK_SIZE).astype(np.uint64),
        )
        offsets = np.searchsorted(
            bitmap_keys // self._n_blocks, np.arange(len(vocabulary) + 1)
        ).tolist()
        self._words_of = dict(
            zip(vocabulary.tolist(), map(slice, offsets, offsets[1:]))
        )
        self.items_scored = 0

    def heaviest(
        self, weights: dict[int, int], limit: int, min_weight: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and weights of the top ``limit`` items with a weight of at least ``min_weight``.

        Ties are broken by lowest index. Weight and index are packed into one sort key, so block bounds also account
        for ties: when thousands of items contain every term, only the first blocks are scored.
        """
        bitmaps = np.zeros((len(weights), self._n_blocks), "<u8")
        for row, term in zip(bitmaps, weights):
            term_slice = self._words_of.get(term, slice(0))
            row[self._blocks[term_slice]] = self._bits[term_slice]
        capacity = self._n_blocks * _BLOCK_SIZE
        term_weights = np.array(list(weights.values()), np.int64)
        upper_bounds = term_weights @ (bitmaps != 0) * capacity + np.arange(
            capacity - 1, -1, -_BLOCK_SIZE
        )

        pending = np.argsort(-upper_bounds)
        top_keys = np.zeros(0, np.int64)
        threshold = min_weight * capacity - 1
        batch_size = 2
        while len(pending := pending[upper_bounds[pending] > threshold]):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = min(2 * batch_size, _MAX_BLOCKS_PER_BATCH)
            items = (blocks[:, None] * _BLOCK_SIZE + np.arange(_BLOCK_SIZE)).ravel()
            has_term = np.unpackbits(
                np.ascontiguousarray(bitmaps[:, blocks]).view(np.uint8),
                axis=1,
                bitorder="little",
            )
            sort_keys = term_weights @ has_term * capacity + (capacity - 1 - items)
            top_keys = np.sort(np.append(top_keys, sort_keys[sort_keys > threshold]))[
                -limit:
            ]
            threshold = top_keys[0] if len(top_keys) == limit else threshold
            self.items_scored += len(items)
        return capacity - 1 - top_keys % capacity, top_keys // capacity


def search_shard(
    queries: pa.Table, postings: pa.Table, item_cols: list[str], limit: int
) -> pa.Table:
    """Return a shard's top items as ``(query, *item_cols, weight)`` for each ``(query, weights, floor)`` row."""
    postings = postings.select(["term", *item_cols]).sort_by(
        [(name, "ascending") for name in item_cols]
    )
    is_new_item = np.ones(len(postings), bool)
    is_new_item[1:] = np.diff([postings[name].to_numpy() for name in item_cols]).any(
        axis=0
    )
    shard = ShardIndex(postings["term"].to_numpy(), np.cumsum(is_new_item) - 1)

    matches = [np.zeros((3, 0), np.int64)]
    for query_idx, (weights, min_weight) in enumerate(
        zip(queries["weights"].to_pylist(), queries["floor"].to_pylist())
    ):
        matches.append(
            np.stack(
                np.broadcast_arrays(
                    query_idx, *shard.heaviest(dict(weights), limit, min_weight)
                )
            )
        )
    query_indices, item_indices, item_weights = np.hstack(matches)
    items = postings.select(item_cols).filter(is_new_item).take(item_indices)
    return items.add_column(
        0, "query", queries["query"].take(query_indices)
    ).append_column("weight", pa.array(item_weights))
