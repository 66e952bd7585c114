"""Bags (multisets) of word shingles and their BagMinHash signatures.

The probability that two signatures match in a slot equals the weighted Jaccard similarity of their bags
(Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    first_occurrence_indices,
    mix64,
    sizes_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)
from carelake.llm.words import hash_words, split

_MAX_SPARSE_POSTINGS = 32
_COLUMNS_PER_BATCH = 512


def shingles(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle of ``width`` lowercased words into a ragged array. A shorter text yields one shingle."""
    words = split(texts)
    # Zero padding between texts fills out short texts and prevents a shingle from spanning two texts.
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + width * len(texts), np.uint64)
    padded[concat_ranges(starts, words.sizes)] = hash_words(
        pc.utf8_lower(words.vocabulary)
    )[words.codes]
    rolling_hash = padded.copy()
    for step in range(1, width):
        rolling_hash = rolling_hash[:-1] * GOLDEN_GAMMA + padded[step:]
    sizes = np.maximum(words.sizes - width + 1, 1)
    return mix64(rolling_hash[concat_ranges(starts, sizes)]), sizes_to_offsets(sizes)


def jaccard_similarities(
    left: pa.StringArray, right: pa.StringArray, width: int
) -> np.ndarray:
    """Compute the weighted Jaccard similarity of each text pair: intersection over union of their shingle bags."""
    hashes, offsets = shingles(pa.concat_arrays([left, right]), width)
    pair_ids = offsets_to_row_ids(offsets) % len(left)
    codes = _factorize_by_group(pair_ids, hashes)
    mid = offsets[len(left)]
    left_counts, right_counts = (
        np.bincount(side, minlength=codes.max() + 1)
        for side in (codes[:mid], codes[mid:])
    )
    intersection = np.bincount(
        pair_ids[first_occurrence_indices(codes)], np.minimum(left_counts, right_counts)
    )
    return intersection / (np.bincount(pair_ids) - intersection)


def similarity_matrix(texts: pa.StringArray, width: int) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarities for a block of texts, using an inverted index of shingles.

    Numbering each repeat of a shingle within a text converts bags to sets. Shingles found in many texts are counted
    by matrix multiplication, and the rest by scanning their short posting lists.
    """
    hashes, offsets = shingles(texts, width)
    text_ids = offsets_to_row_ids(offsets)
    codes = _factorize_by_group(text_ids, hashes)
    first_indices = first_occurrence_indices(codes)
    weights = np.bincount(codes)
    element_ids = _factorize_by_group(
        concat_ranges(0, weights), np.repeat(hashes[first_indices], weights)
    )
    order = np.argsort(element_ids, kind="stable")
    element_ids = element_ids[order]
    text_ids = np.repeat(text_ids[first_indices], weights)[order]
    is_frequent = np.bincount(element_ids)[element_ids] > _MAX_SPARSE_POSTINGS

    overlap = np.zeros((len(texts), len(texts)))
    positions, step = np.flatnonzero(~is_frequent), 1
    while len(positions := positions[positions + step < len(element_ids)]):
        positions = positions[element_ids[positions] == element_ids[positions + step]]
        np.add.at(
            overlap.ravel(),
            text_ids[positions] * len(texts) + text_ids[positions + step],
            1.0,
        )
        step += 1
    overlap += overlap.T

    col_ids = factorize(element_ids[is_frequent])
    row_ids = text_ids[is_frequent]
    for start in range(0, col_ids.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(col_ids, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros((len(texts), _COLUMNS_PER_BATCH), np.float32)
        incidence[row_ids[batch], col_ids[batch] - start] = 1
        overlap += incidence @ incidence.T
    sizes = np.diff(offsets)
    np.fill_diagonal(overlap, sizes)
    return np.divide(overlap, sizes[:, None] - overlap + sizes, out=overlap)


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Compute a signature of ``num_slots`` values for each bag. An element's weight is its occurrence count.

    Each weight level 1, 2, 3... of an element has a Poisson process of rate 1, whose points map to random slots.
    A slot stores the earliest point across all levels that the bag reaches. Levels form a binary hierarchy so that
    a high-weight element needs few processes: tier 0 is level 1, and tier t merges the levels in (2^(t-1), 2^t] into
    one process, whose points are assigned a level by random bits. A process stops once it passes the
    latest point in its bag's signature, which for most processes happens at the first point.
    """
    bag_ids = offsets_to_row_ids(offsets)
    codes = _factorize_by_group(bag_ids, hashes)
    first_indices = first_occurrence_indices(codes)
    weights = np.bincount(codes)

    num_tiers = np.frexp(weights - 1)[1] + 1
    tier = concat_ranges(0, num_tiers)
    levels_below = (1 << tier) >> 1
    rate = np.maximum(levels_below, 1)
    levels_reached = np.repeat(weights, num_tiers) - levels_below
    bag_ids = np.repeat(bag_ids[first_indices], num_tiers)
    seed = mix64(np.repeat(hashes[first_indices], num_tiers) + tier.view(np.uint64))

    min_times = np.full((len(offsets) - 1, num_slots), np.inf)
    last_time = np.zeros(len(seed))
    num_drawn = 0
    while len(seed):
        # Short texts need many points per process, so draw them in increasingly large batches.
        draws = np.arange(num_drawn, num_drawn + 1 + num_drawn // 4, dtype=np.uint64)[
            :, None
        ]
        random_bits = mix64(seed + (draws + 1) * GOLDEN_GAMMA)
        marks = (mix64(random_bits) >> 1).view(np.int64)
        times = (
            last_time
            - np.cumsum(np.log(((random_bits >> 11) + 1) * 2.0**-53), axis=0) / rate
        )
        within_weight = marks & (rate - 1) < levels_reached
        flat_indices = bag_ids * num_slots + ((marks >> 32) * num_slots >> 31)
        np.minimum.at(
            min_times.ravel(),
            flat_indices.ravel(),
            np.where(within_weight, times, np.inf).ravel(),
        )

        num_drawn += len(draws)
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_ids])
        seed = seed[active]
        bag_ids = bag_ids[active]
        rate = rate[active]
        levels_reached = levels_reached[active]
        last_time = times[-1, active]
    return min_times.view(np.uint64)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots, seeded with the band index so that keys differ across bands."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for slot in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_GAMMA + slot)
    return keys.view(np.int64)


def _factorize_by_group(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Assign a dense code to each distinct (group, hash) pair."""
    return factorize(hashes + group_ids.view(np.uint64))
