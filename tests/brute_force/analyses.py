from __future__ import annotations

from bisect import bisect
from collections import namedtuple
from datetime import UTC, timedelta
from fractions import Fraction

from tests.brute_force.normalization import extract_codings, get_first_code, normalized
from tests.brute_force.values import (
    FIXED_NOW,
    batch,
    filled,
    group_by,
    round_half_up,
    id_of,
    iso_time,
    items,
    number,
    filter_by_resource_type,
    text,
)

RISK_LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
Finding = namedtuple("Finding", "line_id item_type item_id level score amount")
Routing = namedtuple(
    "Routing", "claims patients gaps high_risk revenue route sla_hours alert"
)


def display_id(line):
    return id_of(line) or "UNKNOWN"


def labels(**conditions):
    return ",".join(label for label, applies in conditions.items() if applies)


def codes(line, system="cpt"):
    codings = (
        coding
        for coding in extract_codings("Claim", normalized(line))
        if system in (text(coding, "system") or "").lower()
    )
    return [coding["code"] for coding in codings if text(coding, "code") is not None]


def amount(line):
    def get_fraction(node, key, default):
        return Fraction(str(number(node, key, "value", default=default)))

    charges = sum(
        get_fraction(item, "quantity", 1) * get_fraction(item, "unitPrice", 0)
        for item in items(line.doc, "item")
    )
    return float(round_half_up(get_fraction(line.doc, "total", charges), 2))


def denial_risk(line, weights=(15, 30, 10)):
    """Return a claim's denial risk percentage, risk level, and high-cost and many-codes flags."""
    cpt_codes = codes(line)
    is_high_cost = not {"99215", "99214", "27447", "43239", "70553"}.isdisjoint(
        cpt_codes
    )
    has_many_codes = len(cpt_codes) > 3
    percent = min(
        100, weights[0] + is_high_cost * weights[1] + has_many_codes * weights[2]
    )
    return (
        percent,
        RISK_LEVELS[bisect([30, 60, 80], percent)],
        is_high_cost,
        has_many_codes,
    )


def features(lines):
    """Yield each Patient record in a batch with its four risk features."""
    lines_by_subject = group_by(
        lines, lambda line: text(line.doc, "subject", "reference")
    )
    for patient in filter_by_resource_type(lines, "Patient"):
        patient_lines = (
            lines_by_subject[f"Patient/{id_of(patient)}"] if id_of(patient) else []
        )
        visits = set()
        for doc in map(normalized, filter_by_resource_type(patient_lines, "Encounter")):
            if start := iso_time(text(doc, "period", "start")):
                visits.add(
                    (
                        text(doc, "class", "code"),
                        (FIXED_NOW.date() - start.astimezone(UTC).date()).days,
                        start,
                    )
                )
        diagnoses = {
            ((text(coding, "code") or "")[:3], get_first_code(doc, "clinicalStatus"))
            for doc in map(
                normalized, filter_by_resource_type(patient_lines, "Condition")
            )
            for coding in extract_codings("Condition", doc)
        }
        yield (
            patient,
            sum(
                class_code == "EMER" and 0 <= days_ago < 90
                for class_code, days_ago, _ in visits
            ),
            sum(
                (category, "active") in diagnoses
                for category in ("E11", "I10", "I50", "J44", "J45", "N18")
            ),
            min(
                (
                    days_ago
                    for class_code, days_ago, _ in visits
                    if class_code == "AMB" and days_ago >= 0
                ),
                default=None,
            ),
            any(
                category == f"Z{code}"
                for category, _ in diagnoses
                for code in range(55, 66)
            ),
        )


def patient_risks(lines):
    for patient, ed_visits, chronic_count, days_since_visit, has_sdoh in features(
        lines
    ):
        bands = (
            bisect([1, 3], ed_visits),
            bisect([1, 3], chronic_count),
            bisect([181, 366], days_since_visit or 0),
            2 * has_sdoh,
        )
        score = sum(
            points[band]
            for points, band in zip(
                [(0, 15, 35), (0, 10, 25), (0, 10, 20), (0, 0, 20)], bands
            )
        )
        factors = ",".join(
            name
            for name, band in zip(("ED_USE", "CHRONIC", "CARE_GAP", "SDOH"), bands)
            if band == 2
        )
        yield patient, score, RISK_LEVELS[bisect([25, 50, 75], score)], factors


def gaps(line):
    doc = line.doc
    roles = [
        text(role, "coding", 0, "code")
        for participant in items(doc, "participant")
        for role in items(participant, "type")
    ]
    documented = {
        ("reasonCode", "HIGH"): filled(doc, "reasonCode"),
        ("period.start", "HIGH"): filled(doc, "period", "start"),
        ("participant[ATND]", "HIGH"): "ATND" in roles,
        ("serviceProvider", "MEDIUM"): filled(doc, "serviceProvider"),
        ("type", "MEDIUM"): filled(doc, "type", 0, "coding"),
        ("period.end", "LOW"): filled(doc, "period", "end"),
    }
    return [gap for gap, present in documented.items() if not present]


def high_gaps(line):
    return sum(severity == "HIGH" for _, severity in gaps(line))


def findings(lines):
    for line in filter_by_resource_type(lines, "Claim"):
        percent, level, *_ = denial_risk(line)
        yield Finding(
            line.line_id, "claim", id_of(line), level, percent / 100, amount(line)
        )
    for line, score, tier, _ in patient_risks(lines):
        yield Finding(line.line_id, "patient", id_of(line), tier, float(score), None)
    for line in filter(high_gaps, filter_by_resource_type(lines, "Encounter")):
        yield Finding(
            line.line_id, "encounter", id_of(line), "HIGH", float(high_gaps(line)), None
        )


def most_severe_findings(lines):
    for group in group_by(
        findings(lines),
        lambda finding: (finding.item_type, finding.item_id or finding.line_id),
    ).values():
        yield min(group, key=lambda finding: (-finding.score, finding.line_id)), len(
            group
        )


def route_batch(lines):
    batch_findings = list(findings(lines))
    routing_levels = [
        finding.level
        for finding in batch_findings
        if finding.level != "MEDIUM" or finding.item_type == "claim"
    ]
    route = max(routing_levels, key=RISK_LEVELS.index, default="LOW")
    high_risk = [
        finding
        for finding in batch_findings
        if finding.level in RISK_LEVELS[2:] and finding.item_type != "encounter"
    ]
    return Routing(
        len(filter_by_resource_type(lines, "Claim")),
        len(filter_by_resource_type(lines, "Patient")),
        sum(len(gaps(line)) for line in filter_by_resource_type(lines, "Encounter")),
        len(high_risk),
        sum((finding.amount or 0 for finding in high_risk), 0.0),
        route,
        {"CRITICAL": 4, "HIGH": 24}.get(route),
        {"MEDIUM": "DASHBOARD_WARNING", "LOW": "NONE"}.get(route),
    )


def claim_features(tables):
    for line in tables.records("Claim"):
        cpt_codes = codes(line)
        payer = text(line.doc, "insurer", "reference")
        code_features = (
            ",".join(cpt_codes),
            len(cpt_codes),
            ",".join(codes(line, "icd")),
        )
        yield line.line_id, *batch(line), display_id(
            line
        ), *code_features, payer, amount(line)


def claim_denial_risk(tables):
    for line in tables.records("Claim"):
        percent, level, is_high_cost, has_many_codes = denial_risk(line)
        reasons = labels(HIGH_COST=is_high_cost, MANY_CODES=has_many_codes)
        recommendations = labels(
            ATTACH_NOTES=percent > 50,
            VERIFY_LINKAGE=percent > 30,
            REVIEW_MODIFIERS=has_many_codes,
        )
        yield line.line_id, *batch(line), display_id(line), amount(
            line
        ), percent / 100, level, reasons, recommendations, 0.85, True


def claim_modifier_checks(tables):
    for line in tables.records("Claim"):
        for position, code in enumerate(codes(line), 1):
            if code in ("27447", "27446", "29881", "29882"):
                yield line.line_id, position, line.tenant_id, display_id(line), code, {
                    code,
                    "-50",
                    "-RT",
                    "-LT",
                }


def claim_risk_exposure(tables):
    for scenario, weights in (("default", (15, 30, 10)), ("strict", (20, 45, 20))):
        scored = [
            (line.tenant_id, denial_risk(line, weights)[1], amount(line))
            for line in tables.records("Claim")
        ]
        for (tenant, level), group in group_by(scored, lambda claim: claim[:2]).items():
            total = sum(claim[2] for claim in group)
            yield tenant, scenario, level, len(group), total, (
                total if level in RISK_LEVELS[2:] else 0.0
            )


def prior_auth_flags(tables):
    prior_auth_codes = {
        "27447",
        "27446",
        "70553",
        "43239",
        "43240",
        "29827",
        "29826",
        "62322",
        "62323",
        "90837",
        "90834",
    }
    for line in tables.records("Encounter", "Claim"):
        if line.resource_type == "Encounter":
            code = text(normalized(line), "class", "code")
            reasons = [("ENCOUNTER_CLASS", code, code in ("IMP", "EMER"))]
        else:
            matched_codes = ",".join(sorted(prior_auth_codes.intersection(codes(line))))
            reasons = [
                ("PROCEDURE", matched_codes, matched_codes),
                ("HIGH_AMOUNT", "", amount(line) >= 5000),
            ]
        for reason, detail, applies in reasons:
            if applies:
                yield line.line_id, reason, *batch(line), display_id(
                    line
                ), detail, "REVIEW"


def patient_features(tables):
    for key, lines in group_by(tables.lines, batch).items():
        yield from (
            (line.line_id, *key, id_of(line), *values)
            for line, *values in features(lines)
        )


def patient_risk_scores(tables):
    for key, lines in group_by(tables.lines, batch).items():
        yield from (
            (line.line_id, *key, id_of(line), *risk, True)
            for line, *risk in patient_risks(lines)
        )


def patient_outreach_list(tables):
    for key, lines in group_by(tables.lines, batch).items():
        high_risk = {
            (id_of(line), *risk)
            for line, *risk in patient_risks(lines)
            if risk[1] in RISK_LEVELS[2:]
        }
        for rank, patient in enumerate(
            sorted(high_risk, key=lambda patient: (-patient[1], patient[0]))[:50], 1
        ):
            yield *key, rank, *patient


def patient_tier_summary(tables):
    for key, lines in group_by(tables.lines, batch).items():
        tiers = [tier for _, _, tier, _ in patient_risks(lines)]
        yield *key, len(tiers), *map(tiers.count, RISK_LEVELS)


def encounter_gaps(tables):
    for line in tables.records("Encounter"):
        yield from (
            (line.line_id, field, *batch(line), display_id(line), severity)
            for field, severity in gaps(line)
        )


def documentation_gap_report(tables):
    for key, lines in group_by(tables.records("Encounter"), batch).items():
        totals = (
            len(lines),
            sum(len(gaps(line)) for line in lines),
            sum(map(high_gaps, lines)),
        )
        top_encounters = sorted(
            lines, key=lambda line: (-high_gaps(line), -len(gaps(line)), line.line_id)
        )[:100]
        for rank, line in enumerate(top_encounters, 1):
            yield *key, rank, line.line_id, display_id(line), len(
                gaps(line)
            ), high_gaps(line), *totals


def merged_findings(tables):
    for key, lines in group_by(tables.lines, batch).items():
        yield from (
            (finding.line_id, *key, *finding[1:], count)
            for finding, count in most_severe_findings(lines)
        )


def analyze_and_route(tables):
    return [
        (*key, *route_batch(lines))
        for key, lines in group_by(tables.lines, batch).items()
    ]


def review_queue_messages(tables):
    def sort_key(finding):
        return (
            finding.item_type,
            -finding.score,
            finding.item_id is None,
            finding.item_id or "",
            finding.line_id,
        )

    for key, lines in group_by(tables.lines, batch).items():
        routing = route_batch(lines)
        if routing.sla_hours:
            route_findings = (
                finding
                for finding, _ in most_severe_findings(lines)
                if finding.level == routing.route
            )
            ranked = sorted(
                (
                    finding
                    for finding in route_findings
                    if finding.item_type != "encounter"
                ),
                key=sort_key,
            )
            top_items = ",".join(
                f"{finding.item_type}:{finding.item_id or 'UNKNOWN'}"
                for finding in ranked[:20]
            )
            is_critical = routing.route == "CRITICAL"
            deadline = FIXED_NOW + timedelta(hours=routing.sla_hours)
            queue_fields = (
                routing.route,
                "critical" if is_critical else "standard",
                routing.sla_hours,
                is_critical,
            )
            yield *key, *queue_fields, len(
                ranked
            ), top_items, routing.revenue, FIXED_NOW, deadline
