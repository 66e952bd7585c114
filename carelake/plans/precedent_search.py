"""Store the similar past denials and supporting notes of each open claim for reviewers to look up."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from carelake.functions.workers import run_concurrently
from carelake.keys import TENANT
from carelake.operators import audit_events
from carelake.operators.precedents import (
    SIMILARITY_THRESHOLD,
    filter_open_claims,
    similar_denials,
    supporting_notes,
)
from carelake.storage.scratch import scratch_scope
from carelake.storage.tables import Table
from carelake.storage.workspace import Workspace


@scratch_scope()
def find_precedents(
    history: DataFrame,
    notes: DataFrame,
    out: Workspace,
    as_of: datetime,
    confident: float = SIMILARITY_THRESHOLD,
) -> None:
    """Find and store matches for open claims, given the full claim history of one or more tenants.

    All existing matches for these tenants are overwritten, which removes those of claims that have since been settled.
    The search is logged for each batch before any embedding is read.
    """
    claims = filter_open_claims(history)
    tenants = history.select(TENANT).distinct()
    out.audit_events.insert_new(audit_events.precedent_search_events(claims, as_of))

    def write_matches(table: Table, matches: DataFrame) -> None:
        table.replace(
            matches.join(claims.select("claim_key", TENANT), "claim_key"), tenants
        )

    run_concurrently(
        out.spark,
        lambda: write_matches(
            out.similar_denials, similar_denials(history, confident=confident)
        ),
        lambda: write_matches(
            out.supporting_notes, supporting_notes(history, notes, confident=confident)
        ),
    )
