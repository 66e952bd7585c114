"""Tests for running Spark actions concurrently."""

from __future__ import annotations

from functools import partial
from threading import Barrier

from carelake.functions.workers import run_concurrently


def test_concurrent_actions_inherit_local_properties_and_isolate_changes(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def set_and_read_properties(value):
        sc.setLocalProperty("own", value)
        barrier.wait()
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "parent")
    results = run_concurrently(
        spark, *(partial(set_and_read_properties, value) for value in "abc")
    )
    sc.setLocalProperty("inherited", None)
    assert results == [("parent", "a"), ("parent", "b"), ("parent", "c")]
    assert sc.getLocalProperty("own") is None
