"""Tests for nearest-neighbour search and k-means clustering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from carelake.__main__ import main
from carelake.algorithms import matrices, nearest
from carelake.algorithms.clustering import kmeans_by_group
from carelake.algorithms.nearest import approximate_matches, exact_matches
from carelake.algorithms.pivot_tree import PivotForest
from carelake.queries import retrieval
from carelake.queries.retrieval_sql import SIMILAR_DENIALS
from tests.brute_force.values import group_by
from tests.support import (
    assert_same_rows,
    frame,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

VECTOR_SCHEMA = "tenant_id string, id bigint, vector array<double>"


def generate_clustered_vectors(count: int, seed: int, noise: float = 0.7) -> np.ndarray:
    """Generate random unit vectors clustered around eight fixed centres."""
    centres = np.random.default_rng(0).normal(size=(8, 32))
    rng = np.random.default_rng(seed)
    points = centres[rng.integers(8, size=count)] + noise * rng.normal(size=(count, 32))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def vectors(spark, **points_by_tenant: np.ndarray):
    rows = [
        (tenant, point.tolist())
        for tenant, points in points_by_tenant.items()
        for point in points
    ]
    return frame(
        spark,
        VECTOR_SCHEMA,
        [(tenant, row_id, point) for row_id, (tenant, point) in enumerate(rows)],
    )


def test_exact_search_over_many_tiles_breaks_ties_by_id(spark):
    queries = generate_clustered_vectors(40, 1)
    corpus = np.vstack(
        [
            generate_clustered_vectors(60, 2),
            np.repeat(generate_clustered_vectors(40, 1)[:1], 30, axis=0),
        ]
    )
    similarity = np.round(queries @ corpus.T, 6)
    expected = [
        (query_id, rank, match_id, float(similarity[query_id, match_id]))
        for query_id in range(len(queries))
        for rank, match_id in enumerate(
            np.argsort(-similarity[query_id], kind="stable")[:5], 1
        )
    ]
    matches_df = exact_matches(
        vectors(spark, t1=queries),
        vectors(spark, t1=corpus, t2=queries),
        ["tenant_id"],
        5,
        block_rows=4,
    )
    assert_same_rows(
        matches_df.select("query_id", "match_rank", "match_id", "similarity"), expected
    )


def verify_single_tile_search(
    queries: np.ndarray, corpus: np.ndarray, limit: int
) -> float:
    """Assert that PivotForest agrees with brute-force search and return the fraction of pairs it scored."""
    points = np.vstack([corpus, queries])
    forest = PivotForest(
        points, np.arange(len(points)) >= len(corpus), np.zeros(len(points), int), limit
    )
    scaled_similarity = np.rint(queries @ corpus.T * 1e6)
    top_k_ids = np.argsort(-scaled_similarity, axis=1, kind="stable")[:, :limit]
    expected = [
        (len(corpus) + i, match_id, scaled_similarity[i, match_id])
        for i in range(len(top_k_ids))
        for match_id in top_k_ids[i]
    ]
    assert sorted(zip(*forest.search())) == sorted(expected)
    return forest.pairs_scored / scaled_similarity.size


def test_exact_search_prunes_cells_that_cannot_contain_a_match():
    assert (
        verify_single_tile_search(
            generate_clustered_vectors(2000, 1, noise=0.3),
            generate_clustered_vectors(5000, 2, noise=0.3),
            5,
        )
        < 1 / 4
    )


@pytest.mark.parametrize("dimensions", [2, 3, 32])
@pytest.mark.parametrize("limit", [1, 5, 300])
def test_pivot_forest_is_exact_with_ties_duplicates_and_opposite_vectors(
    dimensions, limit
):
    points = np.random.default_rng(limit).normal(size=(3000, dimensions))
    points = np.vstack(
        [
            points,
            -points[:300],
            np.tile(points[:1], (900, 1)),
            points[1] + 1e-4 * points[:900],
        ]
    )
    points = np.random.default_rng(0).permutation(
        points / np.linalg.norm(points, axis=1, keepdims=True)
    )
    verify_single_tile_search(points[:200], points[100:], limit)


def test_exact_search_emits_only_top_k_per_tile_without_materializing(
    spark, monkeypatch
):
    monkeypatch.setattr(
        nearest, "materialize", lambda *_: pytest.fail("A frame was stored.")
    )
    queries = generate_clustered_vectors(100, 1, noise=0.3)
    corpus = generate_clustered_vectors(5000, 2, noise=0.3)
    search_args = (
        vectors(spark, t1=queries),
        vectors(spark, t1=corpus),
        ["tenant_id"],
        5,
        2500,
    )
    top_k_ids = np.argsort(-np.round(queries @ corpus.T, 6), axis=1, kind="stable")[
        :, :5
    ]
    matches = collect_sorted_rows(
        exact_matches(*search_args), "query_id", "match_rank", "match_id"
    )
    assert [match_id for *_, match_id in matches] == top_k_ids.ravel().tolist()
    assert nearest._find_tile_matches(*search_args).count() == 100 * 5 * 2


def test_approximate_search_has_high_recall_for_large_tenant(spark):
    queries = generate_clustered_vectors(200, 1)
    corpus = generate_clustered_vectors(20_000, 2)
    queries_df = vectors(spark, t1=queries, t2=queries[:1])
    corpus_df = vectors(spark, t1=corpus, t2=corpus[:2])
    matches = collect_sorted_rows(
        approximate_matches(queries_df, corpus_df, ["tenant_id"], 5),
        "query_id",
        "match_id",
        "similarity",
    )
    assert [match[:2] for match in matches[1000:]] == [(200, 20_000), (200, 20_001)]

    similarity = queries @ corpus.T
    top_k_thresholds = np.sort(similarity, axis=1)[:, -5]
    assert all(
        score == pytest.approx(similarity[query_id, match_id], abs=1e-6)
        for query_id, match_id, score in matches[:1000]
    )
    assert (
        sum(
            similarity[query_id, match_id] >= top_k_thresholds[query_id]
            for query_id, match_id, _ in matches[:1000]
        )
        >= 950
    )


def test_similar_denials_approx_has_at_least_90_percent_recall(spark, samples):
    input_dir = str(samples / "sf0.1")
    exact_by_claim = group_by(
        run_sql(input_dir, SIMILAR_DENIALS), lambda match: match[0]
    )
    matches = collect_sorted_rows(
        retrieval.similar_denials_approx(spark, input_dir), "claim_key", "similarity"
    )
    hits = sum(
        similarity >= min(match[4] for match in exact_by_claim[claim_key]) - 1e-9
        for claim_key, similarity in matches
    )
    assert {claim_key for claim_key, _ in matches} == set(
        exact_by_claim
    ) and hits >= 0.9 * sum(map(len, exact_by_claim.values()))


def test_search_tiles_batches_small_tiles_without_splitting_them(monkeypatch):
    calls = []
    original_best_matches = matrices.best_matches
    monkeypatch.setattr(
        matrices,
        "best_matches",
        lambda *args: calls.append(1) or original_best_matches(*args),
    )
    ids = np.arange(900)
    table = pa.table(
        {
            "tile": (ids // 3).astype(str),
            "is_query": ids % 3 == 0,
            "id": ids,
            "vector": list(generate_clustered_vectors(900, 1)),
        }
    )
    matches = pa.Table.from_batches(
        matrices.search_tiles(iter(table.to_batches(200)), 5)
    ).to_pydict()
    assert sorted(zip(matches["query_id"], matches["match_id"])) == [
        (n - n % 3, n) for n in range(900) if n % 3
    ]
    assert len(calls) <= 6


def evaluate_cluster_quality(
    points: np.ndarray, assignments: list[tuple]
) -> np.ndarray:
    """Validate cluster labels, sizes and centroid distances, and return quality metrics.

    The metrics are the number of points assigned to their nearest centroid, the
    within-cluster sum of squares (inertia) and the total sum of squares.
    """
    labels, sizes, distances = map(np.array, zip(*assignments))
    centroid_distances = {
        label: np.linalg.norm(points - points[labels == label].mean(axis=0), axis=1)
        for label in set(labels)
    }
    assert set(centroid_distances) <= set(range(1, 9)) and list(sizes) == [
        np.sum(labels == label) for label in labels
    ]
    assert distances == pytest.approx(
        [centroid_distances[label][i] for i, label in enumerate(labels)], abs=1e-7
    )
    correctly_assigned_count = np.sum(
        distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-7
    )
    return np.array(
        [
            correctly_assigned_count,
            np.sum(distances**2),
            np.sum((points - points.mean(axis=0)) ** 2),
        ]
    )


def test_kmeans_converges_independently_of_other_tenants(spark):
    points = generate_clustered_vectors(600, 3)
    single_tenant_rows, multi_tenant_rows = (
        collect_sorted_rows(
            kmeans_by_group(df, "tenant_id", 8), "id", "cluster", "size", "distance"
        )
        for df in (
            vectors(spark, t1=points),
            vectors(spark, t1=points, t2=np.repeat(points[:1], 9, axis=0)).repartition(
                5
            ),
        )
    )
    correctly_assigned_count, inertia, total_sum_of_squares = evaluate_cluster_quality(
        points, [row[1:] for row in single_tenant_rows]
    )
    assert (
        correctly_assigned_count >= 0.98 * len(points)
        and inertia < 0.65 * total_sum_of_squares
    )
    assert multi_tenant_rows[:600] == single_tenant_rows and {
        row[1:3] for row in multi_tenant_rows[600:]
    } == {(1, 9)}


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans_by_group(
            vectors(spark, t1=generate_clustered_vectors(600, 3)),
            "tenant_id",
            2,
            tolerance=0,
            max_passes=1,
        )


def test_denial_pattern_clusters_have_low_inertia(spark, samples):
    input_dir = str(samples / "sf0.01")
    embeddings = dict(
        run_sql(input_dir, "SELECT claim_key, embedding FROM claim_history")
    )
    assignments = collect_sorted_rows(
        retrieval.denial_pattern_clusters(spark, input_dir)
    )
    metric_totals = np.zeros(3)
    for rows in group_by(assignments, lambda row: row[1]).values():
        points = np.array([embeddings[row[0]] for row in rows])
        metric_totals += evaluate_cluster_quality(
            points / np.linalg.norm(points, axis=1, keepdims=True),
            [row[2:] for row in rows],
        )
    assert (
        metric_totals[0] >= 0.95 * len(assignments)
        and metric_totals[1] <= 0.65 * metric_totals[2]
    )


def test_find_precedents_refreshes_open_claim_matches_and_audits_each_search(
    out, tmp_path
):
    def run_search(as_of: str, second_outcome: str | None) -> None:
        common_fields = {"patient_id": "p1", "embedding": [1.0] * 32}
        claims = [
            {**common_fields, "outcome": outcome}
            for outcome in (None, second_outcome, "DENIED")
        ]
        other_tenant_claim = {**common_fields, "tenant_id": "t2", "outcome": "DENIED"}
        input_dir = write_tables(
            tmp_path / as_of,
            claim_history=[*claims, other_tenant_claim],
            clinical_notes=[common_fields],
        )
        main(
            [
                "find-precedents",
                "--input",
                input_dir,
                "--output",
                out.root.path,
                "--as-of",
                as_of,
            ]
        )

    run_search("2026-07-01", None)
    assert collect_sorted_rows(
        out.similar_denials.read(), "claim_key", "precedent_key"
    ) == [(1, 3), (2, 3)]
    run_search("2026-07-02", "DENIED")
    assert collect_sorted_rows(
        out.similar_denials.read(), "claim_key", "precedent_key"
    ) == [(1, 2), (1, 3)]
    assert collect_sorted_rows(
        out.supporting_notes.read(), "tenant_id", "claim_key", "note_id"
    ) == [("t1", 1, 1)]
    audit_events = collect_sorted_rows(
        out.audit_events.read(), "tenant_id", "event_type", "item_count"
    )
    assert audit_events == [
        ("t1", "PRECEDENTS_SEARCHED", 1),
        ("t1", "PRECEDENTS_SEARCHED", 2),
    ]
