"""Queries for dashboards, metrics and the tenant portal."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import dashboard
from carelake.plans import analysis
from carelake.queries import AS_OF
from carelake.sources.inputs import read_lines, read_table
from carelake.storage.workspace import Workspace

DASHBOARD_READ_AT = datetime(2026, 9, 24, tzinfo=UTC)


def dashboard_rows_upsert(
    spark: SparkSession, data_dir: str, read_at: datetime = DASHBOARD_READ_AT
) -> DataFrame:
    """Upsert a dashboard row for each batch that needs no review and return the rows not expired at ``read_at``."""
    workspace = Workspace.temporary(spark)
    analysis.refresh_dashboard(
        analysis.route_landed(read_lines(spark, data_dir), AS_OF), workspace, read_at
    )
    return workspace.dashboard.read()


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six monitoring metrics for each batch accepted by the quality gate."""
    return dashboard.metric_series(
        analysis.measure_landed(read_lines(spark, data_dir), AS_OF)
    )


def latest_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metrics of each tenant's latest batch and return the resulting table."""
    table = Workspace.temporary(spark).latest_metrics
    table.upsert(
        analysis.measure_landed(read_lines(spark, data_dir), AS_OF),
        dashboard.latest_metrics,
    )
    return table.read()


def portal_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portal KPIs for each tenant."""
    return dashboard.portal_kpis(read_table(spark, data_dir, "ingest_batches"))


def recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's batches, review tasks and audit events, ranked newest first for pagination."""
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("ingest_batches", "review_tasks", "audit_log")
    )
    return dashboard.recent_activity(*feeds)


def denial_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate denied claims by payer and reason, with subtotals."""
    return dashboard.denial_drivers(read_table(spark, data_dir, "claim_history"))
