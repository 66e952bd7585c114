"""Tests for reading NDJSON and flat files from tenant landing folders. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import random

import pytest

from carelake.keys import BATCH_TYPE_KEY
from carelake.sources import flat_folders, ndjson
from tests.odd_rows import EDGE_CASE_TENANTS
from tests.support import lines, collect_sorted_rows, table


def write(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_line_ids_preserve_file_order_across_splits(spark, tmp_path):
    write(
        tmp_path / "t1" / "b1" / "Patient.ndjson",
        "".join(f"{n}\n" for n in range(1, 3001)).encode(),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    assert collect_sorted_rows(
        ndjson.read_folder(session, str(tmp_path)), "line_id", "body"
    ) == [(n, str(n)) for n in range(1, 3001)]


def test_missing_ndjson_folder_returns_empty_dataframe(spark, tmp_path):
    assert ndjson.read_folder(spark, str(tmp_path / "absent")).isEmpty()


def test_ndjson_export_round_trips(spark, tmp_path):
    source_df = lines(
        spark,
        [
            {"tenant_id": tenant, "resource_type": "A.b", "body": {"id": tenant}}
            for tenant in EDGE_CASE_TENANTS
        ],
    )
    ndjson.export_folder(source_df, str(tmp_path / "export"))
    actual_df = ndjson.read_folder(spark, str(tmp_path / "export"))
    assert collect_sorted_rows(
        actual_df, *BATCH_TYPE_KEY, "body"
    ) == collect_sorted_rows(source_df, *BATCH_TYPE_KEY, "body")


def test_empty_upload_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        flat_folders.read_folder(
            spark, str(tmp_path), table(spark, "ingest_batches", [])
        )


def test_raw_zone_round_trips_through_ndjson_reader(spark, out):
    edge_case_fields = {
        "resource_type": "A.b",
        "file_name": 'x,"body":',
        "body": '{"a": 1,"body": {"é": "}"}}',
    }
    source_df = lines(
        spark,
        [
            {"tenant_id": tenant, "batch_id": tenant, **edge_case_fields}
            for tenant in EDGE_CASE_TENANTS
        ],
    )
    out.raw.replace(source_df)
    columns = [*BATCH_TYPE_KEY, "source", "origin", "body"]
    assert collect_sorted_rows(
        ndjson.read_folder(spark, out.raw.folder.path), *columns
    ) == collect_sorted_rows(source_df, *columns)
