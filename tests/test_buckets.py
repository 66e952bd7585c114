"""Tests for hash-bucketed tables, where the cost of a small write is independent of table size."""

from __future__ import annotations

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.operators import audit_events
from carelake.plans import current_versions
from carelake.storage.buckets import BucketedTable
from carelake.storage.folders import Folder
from carelake.storage.scratch import materialize
from carelake.storage.tables import COMPACTION_INTERVAL
from tests.support import FIXED_NOW, frame, lines, collect_sorted_rows

SCHEMA = "tenant_id string, id bigint, value bigint"


@pytest.fixture
def table(spark, tmp_path) -> BucketedTable:
    return BucketedTable(
        Folder(spark, str(tmp_path / "t")),
        SCHEMA,
        ["tenant_id", "id"],
        ["tenant_id"],
        (),
        10_000,
    )


def build_range_df(spark, tenant_id: str, *range_args: int):
    return spark.range(*range_args).select(
        F.lit(tenant_id).alias("tenant_id"), "id", F.xxhash64("id").alias("value")
    )


def list_data_files(table) -> set[Path]:
    return set(Path(table.folder.path).glob("*=*/bucket=*/part-*"))


def spy_on_reads(table, monkeypatch) -> dict[Path, int]:
    """Return a dict that records each folder the table scans and its row count at scan time."""
    row_counts, original_scan = {}, table._scan

    def scan_spy(reader, paths):
        for folder in map(Path, paths):
            row_counts[folder] = sum(
                pq.read_metadata(path).num_rows for path in folder.rglob("part-*")
            )
        return original_scan(reader, paths)

    monkeypatch.setattr(table, "_scan", scan_spy)
    return row_counts


def test_upsert_touches_only_affected_buckets_and_commits_once_per_day(
    spark, out, monkeypatch
):
    def build_versions(patient_ids, days_ago, tenant_id="t1"):
        metadata = {
            "tenant_id": tenant_id,
            "landed_at": FIXED_NOW - timedelta(days=days_ago),
        }
        return [
            {"body": {"id": f"p{patient_id}"}, **metadata} for patient_id in patient_ids
        ]

    target_table = out.current_resources
    history = [*build_versions(range(20_000), 3), *build_versions(range(10), 3, "t2")]
    target_table.target_bytes = 16_000
    history_df = materialize(lines(spark, history))
    current_versions.upsert_pending_days(history_df, out)
    files_before = list_data_files(target_table)
    updated_ids = {f"p{i}" for i in range(10)}
    affected_files = {
        path
        for path in files_before
        if updated_ids & set(pq.ParquetFile(path).read()["resource_id"].to_pylist())
    }
    affected_files = {path for path in affected_files if "tenant_id=t1" in path.parts}
    assert len(files_before) > 32

    scanned_buckets = spy_on_reads(target_table, monkeypatch)
    commits = []
    original_publish = target_table._publish
    monkeypatch.setattr(
        target_table, "_publish", lambda *args: commits.append(original_publish(*args))
    )
    updates = [*build_versions(range(5), 2), *build_versions(range(5, 10), 1)]
    updates_df = lines(spark, updates).withColumn(
        "line_id", F.col("line_id") + len(history)
    )
    current_versions.upsert_pending_days(history_df.union(updates_df), out)

    assert (
        set(scanned_buckets) == {path.parent for path in affected_files}
        and files_before - list_data_files(target_table) == affected_files
    )
    assert len(commits) == 2

    scanned_buckets.clear()
    keys_df = frame(
        spark,
        "tenant_id string, resource_type string, resource_id string",
        [("t1", "Patient", "p0")],
    )
    assert (
        collect_sorted_rows(
            current_versions.read_current_versions(out, keys_df), "line_id"
        )
        == [(20_011,)]
        and len(scanned_buckets) == 1
    )
    current_df = current_versions.read_current_versions(out)
    assert collect_sorted_rows(current_df.where("version_count = 2"), "line_id") == [
        (20_011 + i,) for i in range(10)
    ]
    assert current_df.count() == len(history)


def test_bucket_count_doubles_only_for_oversized_partition(spark, table):
    batches = [
        build_range_df(spark, "a/b", 10).union(build_range_df(spark, "", 1000)),
        build_range_df(spark, "", 500, 8000),
    ]
    for batch_df in batches:
        table.insert_new(batch_df)
    bucket_counts = table._all_buckets(None).counts
    assert (
        bucket_counts["a/b"] == 1
        and bucket_counts[""] >= 16
        and len(list_data_files(table)) == 1 + bucket_counts[""]
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        batches[0].union(batches[1]).distinct()
    )
    assert collect_sorted_rows(
        table.read_matching(frame(spark, "id int", [(7,), (7000,)])), "id"
    ) == [(7,), (7,), (7000,)]

    table.replace(
        build_range_df(spark, "", 3), frame(spark, "tenant_id string", [("",)])
    )
    assert table.read().count() == 13


def test_interrupted_rebucketing_loses_no_rows(spark, table, monkeypatch):
    original_save = table._save

    def fail_after_deleting_bucket(df, mode):
        if mode == "append":
            return original_save(df, mode)
        shutil.rmtree(
            Path(table.folder.path, "tenant_id=t1", "bucket=1"), ignore_errors=True
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "_save", fail_after_deleting_bucket)
        table.append(build_range_df(spark, "t1", 3000))
    table.insert_new(build_range_df(spark, "t1", 2990, 3010))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        build_range_df(spark, "t1", 3010)
    )


def test_replace_rejects_out_of_scope_rows_before_overwriting(spark, table):
    table.append(build_range_df(spark, "t1", 3).union(build_range_df(spark, "t2", 3)))
    with pytest.raises(Exception, match="outside the scope"):
        table.replace(
            build_range_df(spark, "t2", 1), frame(spark, "tenant_id string", [("t1",)])
        )
    table.recover()
    assert table.read().count() == 6


def test_small_appends_are_compacted_periodically(spark, table):
    table.target_bytes = 10**6
    for i in range(COMPACTION_INTERVAL + 1):
        table.append(build_range_df(spark, "t1", i, i + 1))
    assert len(list_data_files(table)) == 2
    table.compact()
    assert (
        len(list_data_files(table)) == 1
        and table.read().count() == COMPACTION_INTERVAL + 1
    )


def build_batch_events(spark, *range_args: int):
    """Build 40 audit events for each batch in the given range."""
    batches_df = spark.range(*range_args).selectExpr(
        "concat('t', id % 3) AS tenant_id", "concat('b', id) AS batch_id"
    )
    steps_df = batches_df.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(40))))
    return audit_events.phi_access_events(steps_df, FIXED_NOW, "step")


def test_audit_insert_scans_one_similar_sized_bucket_after_tenfold_growth(
    spark, out, monkeypatch
):
    audit_table = out.audit_events
    scanned_row_counts = []
    audit_table.target_bytes = 16_000
    for start_batch, num_batches in ((0, 100), (100, 1000)):
        audit_table.insert_new(build_batch_events(spark, start_batch, num_batches))
        with monkeypatch.context() as patch:
            scanned_buckets = spy_on_reads(audit_table, patch)
            audit_table.insert_new(build_batch_events(spark, 7, 8))
        assert (
            len(scanned_buckets) == 1 and audit_table.read().count() == 40 * num_batches
        )
        scanned_row_counts += scanned_buckets.values()
    assert scanned_row_counts[1] < 2 * scanned_row_counts[0] < 4000


def test_audit_insert_reads_only_parquet_pages_containing_the_batch(spark, out):
    audit_table = out.audit_events

    def count_scanned_rows(batch: int) -> int:
        candidates_df = audit_table._near(
            build_batch_events(spark, batch, batch + 1).select(*audit_table._locators)
        )[1]
        candidates_df.collect()
        return (
            candidates_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .metrics()
            .apply("numOutputRows")
            .value()
        )

    for start_batch, num_batches in ((0, 1), (1, 100), (100, 1000)):
        audit_table.insert_new(build_batch_events(spark, start_batch, num_batches))
        audit_table.compact()
        assert (
            count_scanned_rows(5000) == 0
            and 40 <= count_scanned_rows(start_batch) <= 600
        )


def test_events_without_batch_id_are_distributed_across_buckets_and_deduplicated(
    spark, out
):
    out.audit_events.target_bytes = 16_000
    questions_df = spark.range(3000).selectExpr(
        "id AS question_id", "'t1' AS tenant_id", "'kim' AS asked_by"
    )
    for _ in range(2):
        out.audit_events.insert_new(
            audit_events.search_events(questions_df, FIXED_NOW).union(
                build_batch_events(spark, 1)
            )
        )
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in list_data_files(out.audit_events)
    ]
    assert sum(rows_per_file) == 3040 and max(rows_per_file) < 1000
