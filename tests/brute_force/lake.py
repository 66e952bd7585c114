from __future__ import annotations

import re
from collections import defaultdict

from tests.brute_force import intake, quality
from tests.brute_force.normalization import normalized
from tests.brute_force.values import (
    get_nested,
    batch,
    batch_type,
    group_by,
    id_of,
    number,
    text,
)

# JSON path of each scalar lake column, by resource type.
SCALAR_FIELD_PATHS = {
    "birthdate": {"Patient": ["birthDate"]},
    "gender": {"Patient": ["gender"]},
    "status": {
        "Claim": ["status"],
        "Encounter": ["status"],
        "Condition": ["clinicalStatus", "coding", 0, "code"],
    },
    "claim_use": {"Claim": ["use"]},
    "patient_ref": {
        "Claim": ["patient", "reference"],
        "Encounter": ["subject", "reference"],
        "Condition": ["subject", "reference"],
    },
    "created": {"Claim": ["created"]},
    "total_value": {"Claim": ["total", "value"]},
    "class_code": {"Encounter": ["class", "code"]},
    "period_start": {"Encounter": ["period", "start"]},
    "period_end": {"Encounter": ["period", "end"]},
    "code": {"Condition": ["code", "coding", 0, "code"]},
    "onset_date": {"Condition": ["onsetDateTime"]},
}


def scalars(line):
    doc, row = normalized(line), {}
    for column, paths in {
        "resource_id": {line.resource_type: ["id"]},
        **SCALAR_FIELD_PATHS,
    }.items():
        raw_value = (
            get_nested(doc, *paths[line.resource_type])
            if line.resource_type in paths
            else None
        )
        typed_value = (
            float(number(raw_value, default=0))
            if column == "total_value"
            else text(raw_value) or ""
        )
        row[column] = None if raw_value is None else typed_value
    return row


def sum_billed_amount(claims):
    return sum((scalars(line)["total_value"] or 0 for line in claims), 0.0)


def lake_store(tables):
    for line in tables.records():
        yield line.line_id, line.resource_type.lower(), *batch(line), *scalars(
            line
        ).values()


def lake_current_upsert(tables):
    def get_recency_key(line):
        updated_at = intake.last_updated(line)
        return updated_at.timestamp() if updated_at else float("-inf"), line.line_id

    versions = group_by(
        filter(id_of, tables.records()),
        lambda line: (line.tenant_id, line.resource_type, id_of(line)),
    )
    for key, lines in versions.items():
        latest = max(lines, key=get_recency_key)
        yield *key, latest.line_id, latest.batch_id, intake.last_updated(latest), len(
            lines
        )


def lake_tenant_sql(tables):
    monthly_lines = defaultdict(lambda: defaultdict(list))
    for resource_type, column in (("Encounter", "period_start"), ("Claim", "created")):
        for line in tables.records(resource_type):
            if month := re.match("[0-9]{4}-[0-9]{2}", scalars(line)[column] or ""):
                monthly_lines[line.tenant_id, month[0]][resource_type].append(line)
    for key, lines in monthly_lines.items():
        encounters = list(map(scalars, lines["Encounter"]))
        emergency_count = sum(
            encounter["class_code"] == "EMER" for encounter in encounters
        )
        patient_refs = {encounter["patient_ref"] for encounter in encounters} - {
            None,
            "",
        }
        yield *key, len(encounters), emergency_count, len(patient_refs), len(
            lines["Claim"]
        ), sum_billed_amount(lines["Claim"])


def raw_zone_to_lake(tables):
    allowed_records = (
        line
        for line in tables.records()
        if not intake.denial_reasons(tables)[line.tenant_id]
    )
    for records in group_by(
        (line for line, _ in intake.survivors(allowed_records)), batch
    ).values():
        outcome = quality.verdict(records)[2]
        for key, lines in group_by(
            [] if outcome == "STOP" else records, batch_type
        ).items():
            total = sum_billed_amount(lines) if key[2] == "Claim" else None
            yield *key, len(lines), len(
                set(map(id_of, lines)) - {None}
            ), total, outcome == "WARN"
