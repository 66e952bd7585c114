"""Tests for output file, shuffle partition and input split sizes in jobs that move full records."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from carelake.storage.sizing import SIZE_LIMITS, small_tasks
from tests.support import lines

SPLIT = "spark.sql.files.maxPartitionBytes"
SHUFFLE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_small_tasks_only_lowers_sizes_and_restores_config_on_last_exit(spark):
    session = spark.newSession()
    session.conf.set(SPLIT, "1GB")
    session.conf.set(SHUFFLE, "4k")
    original_conf = session.conf.getAll
    with pytest.raises(InterruptedError), small_tasks(session):
        with small_tasks(session):
            assert session.conf.get(SHUFFLE) == "4k"
        assert session.conf.get(SPLIT) == str(SIZE_LIMITS[SPLIT])
        raise InterruptedError
    assert session.conf.getAll == original_conf


def test_single_tenant_sort_uses_small_partitions_regardless_of_session_config(
    spark, out, monkeypatch
):
    session = spark.newSession()
    session.conf.set(SHUFFLE, "1g")
    monkeypatch.setitem(SIZE_LIMITS, SHUFFLE, 1 << 20)
    template_df = lines(session, [{"body": {}}]).drop("line_id", "body")
    records_df = session.range(0, 100_000, 1, 8).selectExpr(
        "id AS line_id", "to_json(struct(sha(string(id)) AS id)) AS body"
    )
    out.processed.append(records_df.crossJoin(template_df.hint("broadcast")))
    rows_per_file = [
        len(path.read_text().splitlines())
        for path in Path(out.processed.folder.path).glob("tenant*/**/part-*")
    ]
    assert sum(rows_per_file) == 100_000 and max(rows_per_file) <= 25_000
