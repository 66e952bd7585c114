from __future__ import annotations

from fractions import Fraction

from carelake.queries.reviews_sql import REVIEW_CLOSEOUT
from tests.brute_force import analyses, intake, quality
from tests.brute_force.values import batch, group_by, round_half_up
from tests.support import run_sql


def get_expected_notifications(tables):
    """Yield each notification's batch key, kind, escalation level and required message substrings."""
    for key, lines in group_by(tables.lines, batch).items():
        routing, (_, score, outcome) = analyses.route_batch(lines), quality.verdict(
            lines
        )
        if outcome != "PASS":
            formatted_score = f"{float(round_half_up(Fraction(str(score)), 2)):.2f}"
            expected_substrings = {
                formatted_score,
                *(issue for _, issue, _ in quality.issues(lines)[:10]),
            }
            yield key, (
                "QUALITY_WARNING" if outcome == "WARN" else "REMEDIATION_REQUIRED"
            ), None, expected_substrings
        if outcome != "STOP" and routing.alert:
            yield key, "COMPLETED", None, {f"analyzed: {routing.claims}."}
    for *key, channel, _ in intake.extraction_fallback(tables):
        if channel == "NONE":
            yield key, "EXTRACTION_FAILED", None, {"1. ", "2. "}
    escalation_sql = f"SELECT tenant_id, batch_id, min(escalation_level) FROM ({REVIEW_CLOSEOUT}) GROUP BY ALL"
    for *key, level in run_sql(tables.folder, escalation_sql):
        if level:
            yield key, "SLA_ESCALATION", level, {level}


def notification_outbox(tables):
    email_by_tenant = {tenant[0]: tenant[7] for tenant in intake.tenant_config(tables)}
    for key, kind, level, expected_substrings in get_expected_notifications(tables):
        yield *key, kind, (
            "escalations" if level else "notifications"
        ), level, email_by_tenant.get(key[0]), expected_substrings
