from __future__ import annotations

import re
from collections import Counter
from functools import cache

from tests.brute_force.values import (
    FIXED_NOW,
    WHITESPACE,
    batch,
    decimal_number,
    group_by,
    to_iso_date,
)

MESSAGE_TYPES_BY_RESOURCE = {
    "Encounter": ("ADT^A01", "ADT^A08", "ADT^A11"),
    "Observation": ("ORU^R01",),
    "Claim": ("DFT^P03", "BAR^P01"),
}


class Message:
    def __init__(self, row):
        self.id = row.message_id
        self.tenant_id = row.tenant_id
        self.batch_id = row.batch_id
        lines = [
            line
            for line in (
                part.strip(WHITESPACE) for part in re.split("[\r\n]", row.body or "")
            )
            if line
        ]
        self.segments = (
            lines if lines and lines[0].startswith("MSH") and len(lines[0]) > 3 else []
        )
        self.kind, self.target = None, "ERROR"
        if self.segments:
            self.between_fields = lines[0][3]
            self.between_components = lines[0][4:5] or "^"
            type_parts = [self.value("MSH", 8, component) for component in (0, 1)]
            self.kind = "^".join(type_parts) if all(type_parts) else ""
            self.target = next(
                (
                    name
                    for name, message_types in MESSAGE_TYPES_BY_RESOURCE.items()
                    if self.kind in message_types
                ),
                "NONE",
            )
            self.patient = f"Patient/{self.value('PID', 3) or 'UNKNOWN'}"

    def named(self, segment_id):
        return [segment for segment in self.segments if segment[:3] == segment_id]

    def piece(self, segment, field, component=None):
        field_value = "".join(segment.split(self.between_fields)[field : field + 1])
        return (
            field_value
            if component is None
            else "".join(
                field_value.split(self.between_components)[component : component + 1]
            )
        )

    def value(self, segment_id, field, component=0):
        return (
            self.piece("".join(self.named(segment_id)[:1]), field, component).strip(
                WHITESPACE
            )
            or None
        )

    def visit(self):
        timestamps = [
            format_hl7_timestamp(self.value("PV1", field)) for field in (44, 45)
        ]
        return (
            self.value("PV1", 2) or "unknown",
            self.value("PV1", 3, 3) or "",
            *timestamps,
        )

    def results(self):
        return [
            (self.piece(obx, 3, 0), self.piece(obx, 3, 1), self.piece(obx, 5))
            for obx in self.named("OBX")
        ]

    def charges(self):
        return [
            (
                self.piece(ft1, 7, 0),
                decimal_number((self.piece(ft1, 10) or "1").strip(WHITESPACE)),
                decimal_number((self.piece(ft1, 22) or "0").strip(WHITESPACE)),
            )
            for ft1 in self.named("FT1")
        ]

    def rejected(self):
        return self.target == "ERROR" or (
            self.target == "Claim" and any(None in charge for charge in self.charges())
        )

    def records(self):
        if self.rejected() or self.target == "NONE":
            return []
        patient = {"reference": self.patient}
        if self.target == "Encounter":
            code, facility, start, end = self.visit()
            visit = {"class": {"code": code}, "period": {"start": start, "end": end}}
            source, resources = "HL7_ADT", [
                {**visit, "subject": patient, "serviceProvider": {"display": facility}}
            ]
        elif self.target == "Observation":
            source, resources = "HL7_ORU", []
            for code, display, value in self.results():
                coding = {
                    "system": "http://loinc.org",
                    "code": code,
                    "display": display,
                }
                resources.append(
                    {
                        "subject": patient,
                        "valueString": value,
                        "status": "final",
                        "code": {"coding": [coding]},
                    }
                )
        else:
            claim_items = [
                {
                    "sequence": position,
                    "quantity": {"value": quantity},
                    "unitPrice": {"value": price, "currency": "USD"},
                    "productOrService": {
                        "coding": [
                            {"system": "http://www.ama-assn.org/go/cpt", "code": code}
                        ]
                    },
                }
                for position, (code, quantity, price) in enumerate(self.charges(), 1)
            ]
            source, resources = "HL7_DFT", [
                {"patient": patient, "status": "active", "item": claim_items}
            ]
        metadata = {
            "tenant_id": self.tenant_id,
            "_source": source,
            "_extracted_at": FIXED_NOW.isoformat(),
        }
        return [
            {"resourceType": self.target, **record, **metadata} for record in resources
        ]


def format_hl7_timestamp(raw_timestamp):
    if raw_timestamp is None:
        return None
    digits = re.sub("[^0-9]", "", raw_timestamp)
    iso_date = len(digits) >= 8 and to_iso_date(digits[:4], digits[4:6], digits[6:8])
    hour, minute, second = re.findall(
        "..", digits[8:14] if len(digits) >= 14 else "000000"
    )
    return (
        f"{iso_date}T{hour}:{minute}:{second}"
        if iso_date and hour < "24" and minute < "60" and second < "60"
        else digits
    )


@cache
def messages(tables):
    return [
        Message(row)
        for row in {row.message_id: row for row in tables.hl7_messages}.values()
    ]


def hl7_segments(tables):
    for message in messages(tables):
        for position, segment in enumerate(message.segments, 1):
            yield message.id, position, segment[:3], segment.count(
                message.between_fields
            ) + 1, segment


def hl7_routing(tables):
    return [
        (message.id, *batch(message), message.kind, message.target)
        for message in messages(tables)
    ]


def hl7_encounters(tables):
    for message in messages(tables):
        if message.target == "Encounter":
            yield message.id, message.tenant_id, message.patient, *message.visit()


def hl7_observations(tables):
    for message in messages(tables):
        if message.target == "Observation":
            for position, result in enumerate(message.results(), 1):
                yield message.id, position, message.tenant_id, message.patient, *result, "final"


def hl7_claims(tables):
    for message in messages(tables):
        if message.target == "Claim" and not message.rejected():
            for position, charge in list(enumerate(message.charges(), 1)) or [
                (0, (None, None, None))
            ]:
                yield message.id, position, message.tenant_id, message.patient, *charge


def hl7_feed_extract(tables):
    for key, group in group_by(messages(tables), batch).items():
        resource_counts = Counter(
            record["resourceType"] for message in group for record in message.records()
        )
        unrouted_count = sum(message.target == "NONE" for message in group)
        yield *key, len(group), sum(
            message.rejected() for message in group
        ), unrouted_count, *(
            resource_counts[name] for name in MESSAGE_TYPES_BY_RESOURCE
        )
