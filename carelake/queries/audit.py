"""Audit trail queries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from carelake.keys import BATCH_KEY
from carelake.operators import audit_events, audit_trail
from carelake.plans import compliance, extraction
from carelake.queries import AS_OF
from carelake.sources.inputs import read_lines, read_table
from carelake.storage.workspace import Workspace


def stage_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the required events for each batch's pipeline stages to an audit table and return them."""
    out = Workspace.temporary(spark)
    compliance.audit_stages(read_lines(spark, data_dir), out, AS_OF)
    return out.audit_events.read().select(
        *BATCH_KEY, "stage_no", "event_type", "item_count"
    )


def audit_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a compliance record for every run and return the archived records."""
    out = Workspace.temporary(spark)
    runs = read_table(spark, data_dir, "ingest_batches")
    events = read_table(spark, data_dir, "audit_log")
    compliance.archive_runs(runs, events, out)
    return out.audit_archive.read()


def audit_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose prerequisite control event is missing or out of order."""
    return audit_trail.order_violations(read_table(spark, data_dir, "audit_log"))


def retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy to a copy of the audit log and count live, cold and expired events per tenant."""
    out = Workspace.temporary(spark)
    compliance.store_events(read_table(spark, data_dir, "audit_log"), out)
    return compliance.sweep(out, AS_OF)


def intake_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the intake jobs against the existing audit trail, move it to cold storage, and summarize their events."""
    out = Workspace.temporary(spark)
    compliance.store_events(read_table(spark, data_dir, "audit_log"), out)
    extraction.extract_all(data_dir, out, AS_OF)
    compliance.sweep(out, AS_OF + timedelta(days=audit_trail.LIVE_DAYS + 1))
    return audit_events.intake_totals(out.cold_audit.read())
