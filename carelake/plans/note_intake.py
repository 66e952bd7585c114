"""Ingest incoming notes into the search index, with tenant authorization and audit logging for each load."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup, union_all
from carelake.functions.text import is_blank
from carelake.functions.times import timestamp_literal, to_utc_date
from carelake.functions.workers import run_concurrently
from carelake.keys import TENANT
from carelake.operators import audit_events
from carelake.operators.entities import TermIndex
from carelake.operators.notes import NOTE_KEY
from carelake.operators.tenants import gate
from carelake.plans.note_index import index_notes
from carelake.storage.scratch import materialize, scratch_scope
from carelake.storage.workspace import Workspace

UNDATED_LOAD = "undated"


@scratch_scope()
def take_in_load(
    load_id: str,
    notes: DataFrame,
    terminology: DataFrame | TermIndex,
    tenants: DataFrame,
    out: Workspace,
    as_of: datetime,
) -> None:
    """Index authorized tenants' notes and record denied or empty notes. Indexed notes are searchable immediately.

    Authorization results and access events are logged before any text is read, using the load id as the batch id.
    Text from denied tenants is nulled on read, so it never reaches even an intermediate table.

    ``note_loads`` is written last and marks the load as complete. Completed loads are skipped unless their note count
    has changed. A note that is resent in another load replaces its previous version.
    """
    tenant_counts = (
        notes.groupBy(TENANT)
        .agg(F.count("*").alias("notes"))
        .withColumn("batch_id", F.lit(load_id))
    )
    tenant_access = materialize(gate(tenant_counts, tenants, as_of))
    load_record = tenant_access.agg(
        F.lit(load_id).alias("name"), F.zeroifnull(F.sum("notes")).alias("notes")
    )
    out.note_loads.recover()
    if not load_record.join(
        out.note_loads.read(), load_record.columns, "left_semi"
    ).isEmpty():
        return
    out.audit_events.insert_new(audit_events.note_gate_events(tenant_access, as_of))

    notes_with_access = join_lookup(
        notes, tenant_access.select(TENANT, "allowed", "reason"), [TENANT]
    )
    notes_with_access = notes_with_access.withColumn(
        "body", F.when(F.col("allowed"), F.col("body"))
    )
    outcome = (
        F.when(~F.col("allowed"), "DENIED")
        .when(is_blank("body"), "EMPTY")
        .otherwise("INDEXED")
    )
    staged = materialize(
        notes_with_access.withColumn("outcome", outcome).drop(
            "embedding", "diagnosis_code"
        )
    )
    run_concurrently(
        out.spark,
        lambda: index_notes(staged, terminology, out),
        lambda: out.skipped_notes.replace(
            staged.where("outcome != 'INDEXED'"), staged.select(*NOTE_KEY)
        ),
    )
    indexed = (
        staged.where("allowed")
        .groupBy(TENANT)
        .agg(F.count_if(F.col("outcome") == "INDEXED").alias("notes"))
    )
    out.audit_events.insert_new(
        audit_events.index_write_events(
            indexed.withColumn("batch_id", F.lit(load_id)), as_of
        )
    )
    out.note_loads.append(load_record)


@scratch_scope()
def take_in_by_quarter(
    notes: DataFrame,
    terminology: DataFrame,
    tenants: DataFrame,
    out: Workspace,
    as_of: datetime,
) -> None:
    """Backfill with :func:`take_in_load`: one load per UTC quarter of ``authored_at``, plus one for undated notes."""
    terms = TermIndex.of(terminology)
    day = to_utc_date("authored_at")
    authored_at = F.col("authored_at")
    for year, quarter in (
        notes.select(F.year(day), F.quarter(day)).distinct().orderBy(1, 2).collect()
    ):
        if year is None:
            take_in_load(
                UNDATED_LOAD,
                notes.where(F.isnull(authored_at)),
                terms,
                tenants,
                out,
                as_of,
            )
            continue
        start, end = (
            timestamp_literal(datetime(year + n // 4, 3 * (n % 4) + 1, 1, tzinfo=UTC))
            for n in (quarter - 1, quarter)
        )
        quarter_notes = notes.where((authored_at >= start) & (authored_at < end))
        take_in_load(f"{year}-Q{quarter}", quarter_notes, terms, tenants, out, as_of)


def build_intake_report(out: Workspace) -> DataFrame:
    """Return one row per indexed chunk, plus a row with ``chunk_no`` 0 for each denied or empty note."""
    indexed = out.chunks.read().withColumns(
        {"outcome": F.lit("INDEXED"), "codes": F.array_join("codes", ",")}
    )
    return union_all(
        indexed, out.skipped_notes.read().withColumn("chunk_no", F.lit(0))
    ).select(
        *(
            "note_id",
            "chunk_no",
            TENANT,
            "outcome",
            "doc_type",
            "source_system",
            "resource_ref",
            "authored_at",
        ),
        *("passage", "masked_words", "codes"),
    )
