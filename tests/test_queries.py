"""Tests comparing each exact-result query with its reference SQL or brute-force implementation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from carelake.storage.scratch import scratch_scope
from tests.expected import (
    EXACT_QUERIES,
    QUERIES,
    SECONDARY_REFERENCE_SQL,
    compute_expected_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark, odd_tables):
    """Run the selected queries concurrently, since a single query leaves most cores idle on tables this small."""

    @scratch_scope()
    def run_query(name):
        return collect_sorted_rows(QUERIES[name](spark, odd_tables.folder))

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_returns_expected_rows(results, odd_tables, name):
    expected = compute_expected_rows(name, odd_tables)
    assert expected
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", SECONDARY_REFERENCE_SQL)
def test_query_matches_secondary_reference_sql(spark, samples, name):
    folder = str(samples / "sf0.001")
    assert_same_rows(
        QUERIES[name](spark, folder), run_sql(folder, SECONDARY_REFERENCE_SQL[name])
    )
