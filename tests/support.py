"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.sources.inputs import SCHEMAS, prepare_lines
from carelake.storage.tables import Table
from carelake.storage.workspace import Workspace

FIXED_NOW = datetime(2026, 7, 1, tzinfo=UTC)

# Dummy key, used only in tests.
INDEX_KEY = b"the key of the test index"

# Default values for non-nullable columns that a test does not set.
COLUMN_DEFAULTS = {
    "tenant_id": "t1",
    "batch_id": "b1",
    "status": "UPLOADED",
    "source": "fhir",
    "resource_type": "Patient",
    "file_name": "file",
    "first_page": False,
    "http_status": 200,
    **dict.fromkeys(
        "uploaded_at landed_at fetched_at polled_at sent_at received_at enqueued_at created_at".split(),
        FIXED_NOW,
    ),
}


def build_arrow_table(table_name: str, rows: list[dict], first_id: int = 1) -> pa.Table:
    """Build an input table, auto-incrementing the first column unless provided and serializing dicts to JSON."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    rows_with_ids = (
        {
            **COLUMN_DEFAULTS,
            schema.names[0]: str(row_id) if schema.types[0] == pa.string() else row_id,
            **row,
        }
        for row_id, row in enumerate(rows, first_id)
    )
    serialized_rows = [
        {
            key: json.dumps(value) if isinstance(value, dict) else value
            for key, value in row.items()
        }
        for row in rows_with_ids
    ]
    return pa.Table.from_pylist(serialized_rows, schema)


def table(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(table_name, rows))


def lines(spark, rows: list[dict]) -> DataFrame:
    return prepare_lines(table(spark, "resource_lines", rows))


def claim(*cpt_codes: str, amount: float = 100, **overrides) -> dict:
    """Build a resource line containing a complete claim for the given CPT codes."""
    required_fields = dict.fromkeys(
        ("type", "use", "patient", "provider", "priority", "insurance"), "x"
    )
    items = [{"productOrService": {"coding": [{"code": code}]}} for code in cpt_codes]
    body = {
        "id": "+".join(cpt_codes),
        "status": "active",
        "created": "2026-05-01",
        "total": {"value": amount},
    }
    return {
        "resource_type": "Claim",
        "body": {**required_fields, **body, "item": items},
        **overrides,
    }


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def frame(spark, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def append_parquet_file(folder: Path, arrow_table: pa.Table) -> None:
    """Add one Parquet file to a folder."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, folder / f"{len(list(folder.iterdir())):03}.parquet")


def run_sql(folder: str, sql: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def snapshot_tables(workspace: Workspace) -> dict[str, list[str]]:
    """Return the sorted row reprs of every table that has been written, keyed by table name."""
    tables = {
        name: table
        for name, table in vars(workspace).items()
        if isinstance(table, Table) and table.folder.exists()
    }
    return {
        name: sorted(map(repr, table.read().collect()))
        for name, table in tables.items()
    }


def count_spark_jobs(spark, action: Callable[[], object]) -> int:
    """Count the Spark jobs an action triggers across all threads. Each shuffle and broadcast counts as one job."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def assert_same_rows(result: DataFrame | list[tuple], expected) -> None:
    """Assert rows match in any order. An expected dict matches equivalent JSON; a set lists required substrings."""
    actual = result if isinstance(result, list) else collect_sorted_rows(result)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_matches_expected, found, wanted)
        ), f"got\n{found}\nbut expected\n{wanted}"
    assert len(actual) == len(expected)


def _matches_expected(found, wanted) -> bool:
    if isinstance(wanted, dict):
        return json.loads(found) == wanted
    if isinstance(wanted, set):
        return all(substring in found for substring in wanted)
    if isinstance(wanted, float) and found is not None:
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
