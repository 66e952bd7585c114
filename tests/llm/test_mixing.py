"""Tests for source mixing against reference implementations of capped allocation and sort-based Pareto sampling."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.llm import mixing, queries
from carelake.llm.mixing import (
    MixConfig,
    allocate_copies,
    assign_cyclic_weights,
    mix_corpus,
)
from tests.brute_force.values import group_by
from tests.llm.corpus import documents, build_edge_case_rows, prose, split_words
from tests.support import assert_same_rows, frame, collect_sorted_rows

SOURCES = ["hot", "hot", "hot", "", "Z", "é", "😀", "￿", None]


def build_corpus(spark):
    rng = random.Random(0)
    rows = build_edge_case_rows(
        *(prose(seed, int(rng.lognormvariate(5, 1)) + 1) for seed in range(400))
    )
    source = F.get(
        F.array(*map(F.lit, SOURCES)), (F.col("doc_id") % len(SOURCES)).cast("int")
    )
    return documents(spark, rows).withColumns(
        {"source": source, "copies": F.lit("many"), "target": F.lit(-1)}
    )


def build_weights_df(spark, weights: list[tuple]):
    return frame(spark, "source string, weight double", weights)


def compute_capped_allocation(
    sizes: dict, weights: dict, budget_ratio=Fraction(3, 2), max_copies=2
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources that exceed their limit and redistributing the rest."""
    capped = {}
    while True:
        remaining, uncapped = budget_ratio * sum(sizes.values()) - sum(
            capped.values()
        ), [name for name in sizes if name not in capped]
        allocations = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: max_copies * sizes[name]
            for name in uncapped
            if allocations[name] > max_copies * sizes[name]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def compute_expected_targets(rows: list[tuple]) -> list[tuple]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_allocation(
        sizes, dict(zip(sorted_sources, cycle((3, 1, 2))))
    )
    return [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]


def assert_near_targets(allocation_df) -> None:
    for rows in group_by(allocation_df.collect(), lambda row: row.source).values():
        doc_sizes = Counter()
        for row in rows:
            doc_sizes[row.doc_id] += row.size
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(doc_sizes.values()) / 2
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows
        )


def test_query_meets_capped_allocation_targets(spark, samples):
    table = pq.read_table(
        samples / "sf0.01" / "documents.parquet", columns=["doc_id", "text", "source"]
    )
    result_df = queries.source_mix(spark, str(samples / "sf0.01"))
    assert_same_rows(
        result_df.select(*result_df.columns[:4]),
        compute_expected_targets(list(zip(*table.to_pydict().values()))),
    )
    assert_near_targets(result_df)


def test_sample_is_pareto_order_prefix_closest_to_target(spark):
    docs = build_corpus(spark)
    result_df = allocate_copies(docs, assign_cyclic_weights(docs, (3, 1, 2)))
    assert_same_rows(
        result_df.select(*result_df.columns[:4]),
        compute_expected_targets(collect_sorted_rows(docs, "doc_id", "text", "source")),
    )
    assert_near_targets(result_df)
    draws = dict(
        collect_sorted_rows(
            mixing._with_sampling_inputs(docs, F.col("doc_id"), MixConfig()),
            "row",
            "draw",
        )
    )

    def odds_ratio(row) -> float:
        return (
            draws[row.doc_id]
            / (1 - draws[row.doc_id])
            * (1 - row.inclusion)
            / max(row.inclusion, 1e-300)
        )

    for rows in group_by(
        result_df.where("size > 0").collect(), lambda row: row.source
    ).values():
        full_copies, remaining = divmod(rows[0].target, rows[0].source_size)
        assert sum(row.inclusion * row.size for row in rows) == pytest.approx(remaining)
        for _, (*tied_rows,) in groupby(sorted(rows, key=odds_ratio), odds_ratio):
            size = sum(row.size for row in tied_rows)
            assert {row.copies for row in tied_rows} == {
                full_copies + (size / 2 <= remaining)
            }
            remaining -= size


def test_mix_replicates_full_rows_independently_of_partitioning(spark):
    docs = build_corpus(spark)
    weights = assign_cyclic_weights(docs, (3, 1, 2))
    copies = dict(
        collect_sorted_rows(
            allocate_copies(docs.coalesce(1), weights), "doc_id", "copies"
        )
    )
    mixed_df = mix_corpus(docs.repartition(7), weights)
    assert mixed_df.dtypes == docs.dtypes
    assert collect_sorted_rows(mixed_df) == [
        row for row in collect_sorted_rows(docs) for _ in range(copies[row[0]])
    ]
    assert (
        dict(
            collect_sorted_rows(
                allocate_copies(docs, weights, MixConfig(seed=1)), "doc_id", "copies"
            )
        )
        != copies
    )


def test_samples_have_fixed_size_and_follow_preference_weights(spark):
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", "'' AS text", "string(id DIV 10) AS source"
    )
    config = MixConfig(
        total=0.4,
        max_copies=1,
        size="1",
        preference="array(1, 1, 1, 1, 2, 2, 4, 4, 4, 64)[doc_id % 10]",
    )
    actual = allocate_copies(docs, assign_cyclic_weights(docs, [1]), config).collect()
    assert {
        sum(row.copies for row in rows)
        for rows in group_by(actual, lambda row: row.source).values()
    } == {4}
    rows_by_position = group_by(actual, lambda row: row.doc_id % 10)
    for position, inclusion_prob in enumerate([0.15] * 4 + [0.3] * 2 + [0.6] * 3 + [1]):
        assert rows_by_position[position][0].inclusion == pytest.approx(inclusion_prob)
        assert sum(
            row.copies for row in rows_by_position[position]
        ) / 1000 == pytest.approx(inclusion_prob, abs=0.05)


def test_unweighted_or_empty_sources_get_no_copies_and_others_are_capped(spark):
    rows = [
        (1, "a b", "x"),
        (2, "c " * 50, "unlisted"),
        (3, "d", "zero"),
        (4, None, "empty"),
        (5, "e", None),
    ]
    weights = build_weights_df(
        spark,
        [
            ("x", 1.0),
            ("x", 1.0),
            ("zero", 0.0),
            ("empty", 9.0),
            (None, 1.0),
            ("absent", 1.0),
        ],
    )
    result_df = allocate_copies(
        frame(spark, "doc_id bigint, text string, source string", rows), weights
    )
    assert collect_sorted_rows(result_df, "doc_id", "target", "copies") == [
        (1, 4, 2),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
        (5, 2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = build_corpus(spark).limit(0)
    assert (
        allocate_copies(empty_df, build_weights_df(spark, [])).isEmpty()
        and mix_corpus(empty_df, build_weights_df(spark, [])).isEmpty()
    )
