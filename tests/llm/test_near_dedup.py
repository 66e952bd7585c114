"""Tests for BagMinHash signatures, and for near-duplicate clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import near_dedup, queries
from carelake.llm.arrays import mix64, sizes_to_offsets
from carelake.llm.bag_minhash import (
    compute_signatures,
    jaccard_similarities,
    similarity_matrix,
)
from carelake.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    find_connected_components,
    build_edge_case_rows,
    prose,
    load_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def bag(text: str | None) -> Counter:
    words = [word.lower() for word in split_words(text)]
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force(rows: list[tuple]) -> list[tuple]:
    bags = {doc_id: bag(text) for doc_id, text in rows if doc_id is not None}
    components = find_connected_components(
        bags,
        (
            pair
            for pair in combinations(bags, 2)
            if weighted_jaccard(*map(bags.get, pair)) >= 0.8
        ),
    )
    return [
        (doc_id, components.get(doc_id), components.get(doc_id) == doc_id)
        for doc_id, _ in rows
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["", "the", f"new{rng.random()}"])
    return " ".join(words)


def signatures_of(*weights: list[int], slots: int) -> np.ndarray:
    values = np.concatenate(
        [
            np.repeat(mix64(np.arange(1, len(counts) + 1, dtype=np.uint64)), counts)
            for counts in weights
        ]
    )
    return compute_signatures(
        values, sizes_to_offsets([sum(counts) for counts in weights]), slots
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1], [2]),
        ([5], [7]),
        ([1000, 1], [600, 1]),
        ([3, 0, 9, 1], [1, 4, 9, 2]),
        ([1] * 900 + [0] * 100, [1] * 1000),
    ],
)
def test_signature_collision_rate_approximates_weighted_jaccard(one, other):
    left_signature, right_signature = signatures_of(one, other, slots=20_000)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        np.minimum(one, other).sum() / np.maximum(one, other).sum(), abs=0.012
    )


def test_query_matches_brute_force_on_sample_data(spark, samples):
    assert_same_rows(
        queries.minhash_dedup(spark, str(samples / "sf0.001")),
        brute_force(load_sample_rows(samples)),
    )


def test_signature_is_independent_of_other_bags_in_batch():
    assert (
        signatures_of([1], [4, 2, 1] * 99, slots=64)[1]
        == signatures_of([4, 2, 1] * 99, slots=64)[0]
    ).all()


def test_similarity_counts_repeated_shingles():
    pairs = [
        ("a b c d e " * 9, "A b c d e " * 7),
        ("", " "),
        ("a b", "a b c"),
        (prose(1), prose(1)[40:]),
    ]
    actual = jaccard_similarities(*(pa.array(side) for side in zip(*pairs)), 5)
    assert actual.tolist() == [
        weighted_jaccard(bag(left), bag(right)) for left, right in pairs
    ]


def test_similarity_matrix_matches_pairwise_jaccard():
    rng = random.Random(1)
    texts = [
        *(apply_random_edits(prose(1, 600) + " la" * 40, 9, rng) for _ in range(50)),
        "",
        "a b",
        "A b",
        "la " * 30,
    ]
    bags = list(map(bag, texts))
    assert similarity_matrix(pa.array(texts), 5).tolist() == [
        [weighted_jaccard(left, right) for right in bags] for left in bags
    ]


@pytest.mark.parametrize("block_documents", [3, 1000])
def test_clusters_match_brute_force(spark, block_documents):
    rng, passage = random.Random(2), prose(3, 100)
    chain = [prose(4, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    boundary_texts = [
        " ".join(map(str, range(num_words))) for num_words in (104, 84, 67)
    ]
    texts = [
        *(apply_random_edits(prose(5, 150), rng.randint(0, 6), rng) for _ in range(80)),
        *(f"{passage} {prose(seed, rng.randint(5, 40))}" for seed in range(100, 150)),
        *("on and on it goes " * repeats for repeats in (20, 23, 60)),
        *chain,
        *boundary_texts,
    ]
    rng.shuffle(texts)
    rows = build_edge_case_rows(*texts)
    result_df = cluster_near_duplicates(
        documents(spark, rows), NearDedupConfig(block_documents=block_documents)
    )
    assert_same_rows(result_df, brute_force(rows))


def test_large_groups_verify_about_one_pair_per_document(spark, monkeypatch):
    pair_counts = []
    original_verified = near_dedup._verified
    monkeypatch.setattr(
        near_dedup,
        "_verified",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verified(pairs, *args),
    )
    rng = random.Random(3)
    near_duplicates = [apply_random_edits(prose(1, 300), 1, rng) for _ in range(1000)]
    shared_prefix_texts = [
        f"{prose(2, 80)} {prose(seed, 20)}" for seed in range(10, 1010)
    ]
    result_df = cluster_near_duplicates(
        documents(
            spark,
            list(
                enumerate([*near_duplicates, *[prose(3)] * 1000, *shared_prefix_texts])
            ),
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "class_id") == [
        (n, n if n >= 2000 else n // 1000 * 1000) for n in range(3000)
    ]
    assert sum(pair_counts) < 3000


def test_keeps_one_full_row_per_cluster(spark):
    rows = [
        (3, prose(1)),
        (2, f"{prose(1)} more"),
        (5, prose(2)),
        (5, prose(2)),
        (6, prose(2)),
        (None, prose(1)),
        (7, None),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*rows, (8, ""), (9, "this"), (9, "that")])
    )
    assert collect_sorted_rows(deduped_df.where("doc_id <=> 9"), "text") in (
        [("this",)],
        [("that",)],
    )
    assert collect_sorted_rows(
        deduped_df.where("NOT doc_id <=> 9")
    ) == collect_sorted_rows(documents(spark, [rows[1], rows[2], *rows[5:]]))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
