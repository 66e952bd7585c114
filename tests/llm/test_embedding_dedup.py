"""Tests for HNSW search and embedding deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.llm import hnsw, queries
from carelake.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    calibrate_beam_width,
    search_with_recall_check,
    cluster_duplicate_embeddings,
)
from carelake.llm.hnsw import NO_NODE, HnswGraph
from tests.llm.corpus import find_connected_components
from tests.support import assert_same_rows, frame, collect_sorted_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(
    count: int, num_clusters: int, noise: float, seed: int = 0
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, 64))[
        rng.integers(num_clusters, size=count)
    ]
    return l2_normalize(centroids + noise * rng.normal(size=(count, 64)))


def brute_force(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = l2_normalize(vectors.astype(np.float32).astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(len(labels), dtype=bool)
    )
    components = find_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), component_id, node == component_id)
        for node, component_id in components.items()
    ]


def pairs_to_matrix(batches, size: int) -> np.ndarray:
    adjacency = np.zeros((size, size), bool)
    for batch in batches:
        adjacency[batch] = True
    return adjacency


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    return frame(
        spark,
        EMBEDDING_SCHEMA,
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())),
    )


def test_hnsw_has_high_recall_near_threshold_and_in_dense_clusters():
    vectors = np.random.default_rng(0).permutation(
        np.vstack(
            [
                generate_clustered_vectors(3000, 1000, 0.27),
                generate_clustered_vectors(600, 1, 0.1, seed=1),
            ]
        )
    )
    graph = HnswGraph.build(vectors, 16, 32)
    expected = vectors @ vectors.T >= 0.93
    assert [len(links) for links in graph.layers] == [3600, 225, 14]
    actual = pairs_to_matrix(graph.within(vectors, 0.93 - 1e-4, 32), 3600)
    for mask in (expected.sum(axis=1) > 100, expected.sum(axis=1) <= 100):
        assert actual[mask][expected[mask]].mean() > 0.95


def test_narrow_beam_finds_duplicates_linked_only_to_their_original():
    cluster = generate_clustered_vectors(700, 1, 0.1)
    vectors = np.vstack([l2_normalize(cluster.mean(axis=0, keepdims=True)), cluster])
    graph = HnswGraph.build(vectors, 16, 32)
    assert (
        calibrate_beam_width(graph, vectors, EmbeddingDedupConfig()) == 32
        and pairs_to_matrix(graph.within(vectors, 0.93, 32), 701).all()
    )


def test_dense_cluster_yields_all_pairs_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(hnsw, "_FLOOD_PAIRS", 3000)
    cluster = generate_clustered_vectors(300, 1, 0.1)
    graph = HnswGraph.build(cluster, 16, 32)
    for batches in (
        list(graph.within(cluster, 0.93, 32)),
        list(graph.scan(cluster, 0.93)),
    ):
        sizes = [len(query) for query, _ in batches]
        assert (
            max(sizes) <= 3300
            and sum(sizes) == 300**2
            and pairs_to_matrix(batches, 300).all()
        )


def test_beam_widens_until_recall_check_passes():
    vectors = generate_clustered_vectors(1500, 500, 0.27)
    config = EmbeddingDedupConfig(beam=1)
    graph = HnswGraph.build(vectors, 8, 16)
    beam_width = calibrate_beam_width(graph, vectors, config)
    assert beam_width > 1 and not graph.covers(beam_width)
    assert (
        pairs_to_matrix(graph.within(vectors, 0.929, beam_width), 1500)[
            vectors @ vectors.T >= 0.93
        ].mean()
        > 0.97
    )
    edgeless_graph = HnswGraph(
        graph.vectors, [np.full_like(links, NO_NODE) for links in graph.layers]
    )
    assert pairs_to_matrix(
        search_with_recall_check(edgeless_graph, vectors, config), 1500
    )[vectors @ vectors.T >= 0.93].all()


@pytest.mark.parametrize("shard_size", [400, 8192])
def test_clustering_has_high_recall_and_no_false_positives(spark, shard_size):
    cluster = generate_clustered_vectors(300, 1, 0.1, seed=2)
    vectors = np.vstack(
        [
            generate_clustered_vectors(1800, 400, 0.27),
            cluster,
            np.repeat(cluster[:1], 500, axis=0),
        ]
    )
    labels = (np.arange(len(vectors)) % 4 == 0).astype(int)
    actual = collect_sorted_rows(
        cluster_duplicate_embeddings(
            table(spark, vectors, labels), EmbeddingDedupConfig(shard_size=shard_size)
        )
    )
    (_, degrees, components, _), (_, expected_degrees, expected_components, _) = (
        np.array(rows).T for rows in (actual, brute_force(vectors, labels))
    )
    assert (degrees <= expected_degrees).all() and (
        expected_components[components] == expected_components
    ).all()
    assert (
        degrees[:1800].sum() >= 0.98 * expected_degrees[:1800].sum() > 0
        and degrees.sum() >= 0.98 * expected_degrees.sum()
    )
    assert (components == expected_components).mean() >= 0.99


def test_transitive_matches_form_one_component_across_shards(spark):
    angles = np.random.default_rng(0).permutation(np.append(np.arange(14) * 0.3, 5))
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    labels = np.zeros(15, int)
    assert_same_rows(
        cluster_duplicate_embeddings(
            table(spark, vectors, labels), EmbeddingDedupConfig(shard_size=1)
        ),
        brute_force(vectors, labels),
    )


def test_links_are_not_double_counted_with_empty_shards(spark):
    vectors = generate_clustered_vectors(12, 1, 0.1)
    labels = np.zeros(12, int)
    result_df = cluster_duplicate_embeddings(
        table(spark, vectors, labels), EmbeddingDedupConfig(shard_values=64)
    )
    assert_same_rows(result_df, brute_force(vectors, labels))


def test_query_matches_brute_force(spark, tmp_path):
    vectors = generate_clustered_vectors(300, 60, 0.27)
    labels = np.arange(300) % 2
    table(spark, vectors, labels).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same_rows(
        queries.embedding_dedup(spark, str(tmp_path)), brute_force(vectors, labels)
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    id_label_pairs = [(20, None), (21, None), (22, 2), (None, 1), (31, 1), (31, 1)]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        *((vec_id, [1.0, 1.0], label) for vec_id, label in id_label_pairs),
        (23, [1.0, 1.0, 0.0], 1),
        (24, [5.0], 1),
        (30, [3e38, 3e38], 1),
        (32, [1e-44, 1e-44], 1),
    ]
    conflicting_columns = {
        name: F.lit(name) for name in ("node", "copies", "shard", "n_links", "kept")
    }
    result_df = cluster_duplicate_embeddings(
        frame(spark, EMBEDDING_SCHEMA, rows).withColumns(conflicting_columns)
    )
    assert_same_rows(
        result_df,
        [
            (n, 2, 30, n == 30) if n in (30, 31, 32) else (n, 0, n, True)
            for n, _, _ in rows
        ],
    )


def test_empty_input_returns_no_rows_and_query_returns_one_row_per_vector(
    spark, samples
):
    assert cluster_duplicate_embeddings(frame(spark, EMBEDDING_SCHEMA, [])).isEmpty()
    data_dir = str(samples / "sf0.001")
    assert collect_sorted_rows(
        queries.embedding_dedup(spark, data_dir), "vec_id"
    ) == collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id"
    )


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    # The two cosine similarities to the first vector differ by less than float32 resolution.
    near = np.float32(np.tan(np.arccos(0.93)))
    far = np.nextafter(near, np.float32(1))
    config = EmbeddingDedupConfig(
        threshold=float(np.mean(1 / np.hypot(1, [float(near), float(far)])))
    )
    rows = [
        (1, [1.0, 0.0], 0),
        (2, [1.0, float(near)], 0),
        (3, [1.0, -float(far)], 0),
        (4, [1.0, 0.0], 0),
    ]
    result_df = cluster_duplicate_embeddings(
        frame(spark, EMBEDDING_SCHEMA, rows), config
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == [
        (1, 2, 1),
        (2, 2, 1),
        (3, 0, 3),
        (4, 2, 1),
    ]
