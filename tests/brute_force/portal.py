from __future__ import annotations

from datetime import UTC, datetime, timedelta

from tests.brute_force.analyses import route_batch
from tests.brute_force.quality import verdict
from tests.brute_force.values import batch, group_by

METRICS_TTL = timedelta(days=90)


def dashboard_rows_upsert(tables):
    for key, lines in group_by(tables.lines, batch).items():
        routing = route_batch(lines)
        stored_at = max(line.landed_at for line in lines)
        if routing.alert and stored_at + METRICS_TTL >= datetime(
            2026, 9, 24, tzinfo=UTC
        ):
            totals = routing.claims, routing.high_risk, routing.revenue
            yield *key, routing.route, routing.alert, *totals, routing.route == "MEDIUM", stored_at, stored_at + METRICS_TTL


def metrics(tables):
    for key, lines in group_by(tables.lines, batch).items():
        routing, (_, score, outcome) = route_batch(lines), verdict(lines)
        if outcome != "STOP":
            values = {
                "ClaimsAnalyzed": routing.claims,
                "HighRiskCount": routing.high_risk,
                "RevenueAtRisk": routing.revenue,
                "DataQualityScore": score,
                "PatientsStratified": routing.patients,
                "DocumentationGaps": routing.gaps,
            }
            yield max(line.landed_at for line in lines), key, values


def metric_series(tables):
    for timestamp, key, values in metrics(tables):
        for name, value in values.items():
            yield *key, name, float(value), (
                "Count" if isinstance(value, int) else "None"
            ), timestamp


def latest_metrics_upsert(tables):
    for tenant_metrics in group_by(metrics(tables), lambda entry: entry[1][0]).values():
        timestamp, key, values = max(tenant_metrics)
        yield *key, timestamp, *values.values(), timestamp + METRICS_TTL
