"""Tests for the properties jobs need to scale to large and skewed data."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carelake.algorithms import graphs
from carelake.algorithms.ranking import with_row_number
from carelake.functions.frames import join_lookup
from carelake.operators import quality_checks
from carelake.sources.ndjson import parse_lines, records
from carelake.storage.scratch import materialize
from tests.expected import QUERIES
from tests.support import frame, lines, collect_sorted_rows, table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def cramped(spark):
    """Return a session with auto-broadcast disabled and AQE thresholds low enough to split a few thousand rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    return session


def build_skewed_df(session):
    return session.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 200) AS key", "xxhash64(id) AS value"
    )


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(cramped, plan_of):
    skewed_df = build_skewed_df(cramped)
    joined_df = join_lookup(
        skewed_df, skewed_df.groupBy("key").agg(F.min("value").alias("least")), ["key"]
    )
    result_df = joined_df.groupBy("key").agg(
        F.count_if(F.col("value") > F.col("least"))
    )
    assert dict(result_df.collect())[0] == 20_199
    assert "skew=true" in plan_of(result_df)


def test_row_number_distributes_skewed_group_across_tasks(cramped):
    skewed_df = build_skewed_df(cramped)
    order_by = [F.desc("value")]
    ranked_df = with_row_number(skewed_df, ["key"], order_by, "place")
    assert len(ranked_df.inputFiles()) > 30
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        skewed_df.withColumn(
            "place", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
        )
    )


@pytest.mark.parametrize(
    "name", ["patient_outreach_list", "documentation_gap_report", "phi_catalog_sampled"]
)
def test_top_n_queries_apply_limit_before_shuffle(spark, odd_tables, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_tables.folder))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    "name",
    [
        "quality_type_scores",
        "quality_issues",
        "phi_record_paths",
        "claim_risk_exposure",
        "dangling_patient_references",
    ],
)
def test_records_are_scanned_and_parsed_once_without_python_udfs(
    spark, odd_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_tables.folder))
    assert plan.count("FileScan") == plan.count("from_json") == 1
    assert "Python" not in plan


def test_resource_type_filter_is_pushed_down(spark, odd_tables, plan_of):
    assert "EqualTo(resource_type,Claim)" in plan_of(
        QUERIES["claim_denial_risk"](spark, odd_tables.folder)
    )


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records each DataFrame materialized by a graph algorithm."""
    materialized_dfs = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: materialized_dfs.append(df) or original_materialize(df),
    )
    return materialized_dfs


def test_reachability_converges_in_few_iterations_on_long_chain(spark, passes):
    edges_df = spark.range(1000).selectExpr("id AS node", "id + 1 AS successor")
    reachable_df = graphs.find_reachable_nodes(
        frame(spark, "node bigint", [(100,)]), edges_df
    )
    assert collect_sorted_rows(reachable_df) == [
        (node, node == 1000) for node in range(100, 1001)
    ]
    assert len(passes) <= 12


def test_connected_components_converge_in_few_iterations_on_path_and_star_graphs(
    spark, passes
):
    path = random.Random(1).sample(range(1000), 1000)
    edges = [("path", max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        ("hub", 999, node) for node in range(999)
    ]
    components_df = graphs.find_connected_components(
        frame(spark, "scope string, high int, low int", edges), ["scope"]
    )
    assert collect_sorted_rows(components_df) == [
        (scope, node, 0) for scope in ("hub", "path") for node in range(1, 1000)
    ]
    assert len(passes) <= 12


def test_completeness_check_traverses_only_records_with_empty_content(spark):
    bodies = [
        {"id": "a", "_missing_required": []},
        {"id": "a", "_missing_required": [], "name": []},
        {"id": "a", ',"_name': None},
        {"id": "a", "name": "b", "gender": 0},
        {"_missing_required": []},
    ]
    parsed_df = parse_lines(
        lines(
            spark,
            [{"body": json.dumps(body, separators=(",", ":"))} for body in bodies],
        )
    )
    assert collect_sorted_rows(
        quality_checks.line_checks(parsed_df).where("surely_complete"), "line_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        quality_checks.measure_lines(parsed_df),
        "line_id",
        "completeness",
        "first_missing",
    ) == [
        (1, 1000, "name,birthDate,gender"),
        (2, 500, "name,birthDate,gender"),
        (3, 500, "name,birthDate,gender"),
        (4, 1000, "birthDate,gender"),
        (5, 0, "id,name,birthDate"),
    ]
