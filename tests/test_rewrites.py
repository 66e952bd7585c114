"""Tests that large rewrites shuffle only the changed rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.functions.frames import latest_per_group
from carelake.storage import lake
from carelake.storage.buckets import BucketedTable
from tests.support import lines, collect_sorted_rows


def spy_on_shuffles(table, monkeypatch) -> list[int]:
    """Return a list that records the row count of each DataFrame the table repartitions by output folder."""
    row_counts = []
    original_by_folder = table._by_folder
    monkeypatch.setattr(
        table,
        "_by_folder",
        lambda df: row_counts.append(df.count()) or original_by_folder(df),
    )
    return row_counts


def test_upsert_across_all_buckets_shuffles_only_upserted_keys(spark, out, monkeypatch):
    table = BucketedTable(
        out.root / "t",
        "id bigint, version int, value bigint",
        ["id"],
        target_bytes=30_000,
    )
    existing_df, updates_df = (
        ids_df.select(
            F.col("id").cast("int"),
            F.lit(version).alias("version"),
            F.xxhash64("id").alias("value"),
        )
        for version, ids_df in enumerate([spark.range(6000), spark.range(5900, 6100)])
    )
    table.append(existing_df)
    shuffled_row_counts = spy_on_shuffles(table, monkeypatch)
    table.upsert(updates_df, lambda df: latest_per_group(df, ["id"], ["version"]))
    assert sum(shuffled_row_counts) < 250
    assert collect_sorted_rows(table.read(), "id", "version") == [
        (row_id, int(row_id >= 5900)) for row_id in range(6100)
    ]
    assert collect_sorted_rows(
        table.read_matching(spark.range(5899, 5901)), "version"
    ) == [(0,), (1,)]
