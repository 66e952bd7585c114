"""Look up a query's SQL or brute-force reference implementation by query name."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

from carelake.queries.catalog import all_queries
from tests.brute_force.values import Tables
from tests.support import run_sql

QUERIES = all_queries()


def _find_reference_implementations(name: str) -> list:
    query_module = QUERIES[name].__module__
    attribute_by_module = {
        query_module.replace("carelake.queries", "tests.brute_force"): name,
        f"{query_module}_sql": name.upper(),
    }
    candidates = (
        getattr(import_module(module), attribute, None)
        for module, attribute in attribute_by_module.items()
        if find_spec(module)
    )
    return list(filter(None, candidates))


EXACT_QUERIES = [name for name in QUERIES if _find_reference_implementations(name)]
# Reference SQL for queries that also have a brute-force implementation.
SECONDARY_REFERENCE_SQL = {
    name: sql for name in QUERIES for sql in _find_reference_implementations(name)[1:]
}


def compute_expected_rows(name: str, tables: Tables) -> list[tuple]:
    reference = _find_reference_implementations(name)[0]
    return (
        run_sql(tables.folder, reference)
        if isinstance(reference, str)
        else list(reference(tables))
    )
