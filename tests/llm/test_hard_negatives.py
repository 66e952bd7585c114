"""Tests for hard negative mining against brute-force pairwise scoring."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.llm import queries
from carelake.llm.hard_negatives import MiningConfig, mine_negatives, search_tile
from carelake.llm.queries_sql import HARD_NEGATIVES
from tests.support import assert_same_rows, frame, run_sql


def embeddings(spark, rows: list[tuple]):
    df = frame(
        spark, "vec_id bigint, label int, embedding array<double>", rows
    ).repartition(3)
    return df.withColumns(
        {
            name: F.lit(name)
            for name in ("row", "vector", "edges", "is_anchor", "score", "tile")
        }
    )


def brute_force_hard_negatives(
    rows: list[tuple], anchor_modulus: int, config: MiningConfig
):
    valid_rows = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            row = (label, [math.floor(config.scale * x) for x in vector])
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    for anchor, (label, vector) in valid_rows.items():
        scored = [
            (
                sum(x * y for x, y in zip(vector, other_vector)),
                vec_id,
                other_label == label,
            )
            for vec_id, (other_label, other_vector) in valid_rows.items()
            if anchor % anchor_modulus == 0
            and vec_id != anchor
            and len(other_vector) == len(vector)
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        for positive_score, positive, _ in [entry for entry in scored if entry[2]][
            : config.positives
        ]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            negatives = [
                (score, vec_id)
                for score, vec_id, same_label in scored
                if not same_label and low <= 100 * score <= high
            ]
            for rank, (score, negative) in enumerate(negatives[: config.negatives], 1):
                yield anchor, positive, rank, negative, positive_score, score


def test_query_matches_sql(spark, tmp_path):
    data_dir = str(tmp_path)
    vectors = np.random.default_rng(0).normal(size=(2000, 16)).astype(np.float32)
    table = pa.table(
        {
            "vec_id": np.arange(2000),
            "label": np.arange(2000) % 7,
            "embedding": list(vectors),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_sql(data_dir, HARD_NEGATIVES)
    assert len(expected) == 1000
    assert_same_rows(queries.hard_negatives(spark, data_dir), expected)


@pytest.mark.parametrize(
    "rule",
    [
        MiningConfig(),
        MiningConfig(positives=30, negatives=3, scale=2, block_values=64 * 20),
    ],
)
def test_bucketed_search_matches_brute_force_for_every_score_range(spark, rule):
    rng = np.random.default_rng(0)
    rows = [
        (n, int(rng.choice([0, 0, 1, 2, 3])), rng.normal(size=4).tolist())
        for n in range(-20, 200)
    ]
    rows += [(n, n % 3, rows[0][2]) for n in range(200, 300)]
    invalid_vectors = [
        None,
        [1.0, None, 0.0, 0.0],
        [math.nan] * 4,
        [1.0, -math.inf, 0.0, 0.0],
    ]
    rows += [
        (300 + 5 * n, 0, vector)
        for n, vector in enumerate(
            [*invalid_vectors, [0.0] * 4, [], [1.0], [1e5, 3.0, 0.1, 7.0]]
        )
    ]
    rows += [
        (401, 1, []),
        (402, 0, []),
        (400, 9, [1.0] * 4),
        (None, 0, [9.0] * 4),
        (405, None, [9.0] * 4),
    ]
    rows += [rows[20], (5, 3, [1.0] * 4), (410, 8, [1.0] * 4), (411, 8, [-1.0] * 4)]
    result_df = mine_negatives(embeddings(spark, rows), F.expr("vec_id % 5 = 0"), rule)
    assert_same_rows(result_df, brute_force_hard_negatives(rows, 5, rule))


def test_score_range_bounds_are_inclusive(spark):
    rows = [
        (0, 0, [1.0]),
        (1, 0, [100.0]),
        *((score, 1, [float(score)]) for score in (29, 30, 90, 91)),
    ]
    result_df = mine_negatives(
        embeddings(spark, rows), F.expr("vec_id = 0"), MiningConfig(scale=1)
    )
    assert_same_rows(result_df, [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30)])


def build_single_anchor_table(
    anchor_value: int, edges: list[int], candidate_values: list[int]
) -> pa.Table:
    rows = [
        {"vec_id": n, "label": 1, "vector": [x], "edges": None}
        for n, x in enumerate(candidate_values, 1)
    ]
    return pa.Table.from_pylist(
        [{"vec_id": 0, "label": 0, "vector": [anchor_value], "edges": edges}, *rows]
    )


def test_search_tile_returns_top_k_per_bucket_without_duplicates():
    actual = search_tile(
        build_single_anchor_table(1, [90, 89, 50, 9], list(range(1, 101))),
        2,
        same_label=False,
    ).to_pydict()
    assert list(zip(actual["slot"], actual["score"])) == [
        (90, 90),
        (89, 89),
        (89, 88),
        (50, 50),
        (50, 49),
    ]


def test_scores_are_exact_within_int64_and_raise_on_overflow():
    large = 2**30 + 1
    assert search_tile(
        build_single_anchor_table(large, [2**62, 0], [large]), 1, same_label=False
    )["score"].to_pylist() == [large**2]
    with pytest.raises(OverflowError):
        search_tile(
            build_single_anchor_table(2**32, [2**62, 0], [2**32]), 1, same_label=False
        )


def test_empty_input_returns_no_rows(spark):
    assert mine_negatives(embeddings(spark, []), F.lit(True)).isEmpty()
