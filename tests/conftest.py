from __future__ import annotations

import os
from pathlib import Path

import pytest

from carelake.session import build_session
from carelake.storage.scratch import scratch_scope
from carelake.storage.workspace import Workspace
from tests.brute_force.values import Tables
from tests.odd_rows import write_with_edge_case_rows
from tests.support import INDEX_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST; results must not depend on the session time zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(spark, samples, tmp_path_factory) -> Tables:
    """Return the smallest sample tables with edge-case rows added."""
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(samples / "sf0.001", folder)
    return Tables(folder)


@pytest.fixture
def out(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"), INDEX_KEY)


@pytest.fixture(autouse=True)
def tidy_up():
    with scratch_scope():
        yield
