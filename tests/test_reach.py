"""Tests that tables store the same rows whether the write scope is precomputed per run or derived per write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.functions.frames import (
    KeyBounds,
    collect_by_rank,
    full_outer_join_all,
    with_aggregates,
)
from carelake.operators import audit_events
from carelake.storage import tables
from carelake.storage.tables import Table
from tests.support import frame, count_spark_jobs, collect_sorted_rows

BATCH = ["tenant_id", "batch_id"]
ROW = "tenant_id string, batch_id string, n int"


def fail_on_materialize(monkeypatch) -> None:
    monkeypatch.setattr(
        KeyBounds, "of", lambda *_: pytest.fail("A scope was summed up again.")
    )
    monkeypatch.setattr(
        tables, "materialize", lambda *_: pytest.fail("A scope was copied.")
    )


def test_full_outer_join_all_matches_native_full_join(spark):
    left_df = frame(spark, "key int, a string", [(1, "x"), (2, None)])
    right_df = frame(spark, "key int, b int", [(2, 5), (3, 6)])
    assert collect_sorted_rows(
        full_outer_join_all(["key"], left_df, right_df)
    ) == collect_sorted_rows(left_df.join(right_df, "key", "full"))


def test_with_aggregates_has_left_join_semantics_and_shuffles_once(spark):
    parent_df = frame(spark, "key int, name string", [(1, "x"), (2, None), (3, "z")])
    child_df = frame(
        spark,
        "key int, name string, rank int",
        [(1, "b", 2), (1, "a", 1), (2, "c", None), (4, "d", 1)],
    )
    aggregated_df = with_aggregates(
        parent_df,
        child_df,
        ["key"],
        count=F.count("name"),
        names=collect_by_rank(F.col("name"), "rank"),
    )
    assert count_spark_jobs(spark, aggregated_df.collect) == 2
    assert collect_sorted_rows(aggregated_df) == [
        (1, "x", 2, ["a", "b"]),
        (2, None, 1, []),
        (3, "z", 0, []),
    ]


def test_key_bounds_computed_together_are_independent(spark):
    df = frame(
        spark, ROW, [("t1", "a", 1), ("t1", "c", 2), ("t2", None, 3), ("t1", None, 4)]
    )
    key_dfs = [
        df.where("n <= 2").select(*BATCH),
        df.where("n = 3").select(*BATCH),
        df.where("n > 9").select("n"),
    ]
    all_bounds = KeyBounds.of_each(key_dfs)
    assert [bounds.partitions for bounds in all_bounds] == [["t1"], ["t2"], None]
    assert [
        collect_sorted_rows(df.where(bounds.condition), "n") for bounds in all_bounds
    ] == [[(1,), (2,)], [(3,)], []]
