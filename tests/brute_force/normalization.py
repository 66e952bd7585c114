from __future__ import annotations

import re
from copy import deepcopy

from tests.brute_force.values import (
    MISSING,
    FIXED_NOW,
    WHITESPACE,
    get_nested,
    filled,
    items,
    to_iso_date,
    text,
)

ICD = "http://hl7.org/fhir/sid/icd-10-cm"
CODE_SYSTEM_BASE_URL = "http://terminology.hl7.org/CodeSystem/"
ENCOUNTER_CLASS_MAP = dict(zip("IOEP", ("IMP", "AMB", "EMER", "PRENC")))


def build_codeable_concept(system, code):
    return {"coding": [{"system": CODE_SYSTEM_BASE_URL + system, "code": code}]}


RESOURCE_DEFAULTS = {
    "Patient": {"extension": []},
    "Claim": {
        "use": "claim",
        "status": "active",
        "priority": build_codeable_concept("processpriority", "normal"),
    },
    "Condition": {
        "clinicalStatus": build_codeable_concept("condition-clinical", "active"),
        "verificationStatus": build_codeable_concept(
            "condition-ver-status", "confirmed"
        ),
    },
}


def extract_codings(resource_type, doc):
    concepts = {
        "Claim": [get_nested(item, "productOrService") for item in items(doc, "item")],
        "Condition": [get_nested(doc, "code")],
    }
    return [
        coding
        for concept in concepts.get(resource_type, [])
        for coding in items(concept, "coding")
    ]


def infer_code_system(resource_type, coding):
    system = text(coding, "system") or ""
    code = text(coding, "code") or ""
    if filled(coding, "system"):
        return (
            ICD
            if resource_type == "Condition"
            and "icd" in system.lower()
            and "hl7" not in system
            else None
        )
    if resource_type == "Claim" and re.fullmatch("[0-9]{5}[A-Z]?", code):
        return "http://www.ama-assn.org/go/cpt"
    return ICD if re.match("[A-Z][0-9]{2}", code) else None


def get_normalized_fields(resource_type, doc):
    """Yield ``(field, value)`` for each top-level field that normalization rewrites."""
    if resource_type == "Patient":
        if text(doc, "name") is not None:
            *given, family = re.findall(f"[^{WHITESPACE}]+", doc["name"]) or [""]
            yield "name", [{"use": "official", "family": family, "given": given}]
        digits = re.sub("[^0-9]", "", text(doc, "birthDate") or "")
        if len(digits) == 8 and (
            birth_date := to_iso_date(digits[:4], digits[4:6], digits[6:])
        ):
            yield "birthDate", birth_date
    if resource_type == "Encounter":
        class_text = text(doc, "class")
        code = get_nested(doc, "class", "code")
        system = CODE_SYSTEM_BASE_URL + "v3-ActCode"
        if class_text is not None:
            yield "class", {
                "system": system,
                "code": (
                    class_text
                    if class_text in ENCOUNTER_CLASS_MAP.values()
                    else ENCOUNTER_CLASS_MAP.get(class_text, "AMB")
                ),
            }
        elif code is not MISSING and not filled(doc, "class", "system"):
            yield "class", {
                **doc["class"],
                "system": system,
                "code": ENCOUNTER_CLASS_MAP.get(text(code), code),
            }


def normalized(line):
    resource_type = line.resource_type
    doc = {
        **RESOURCE_DEFAULTS.get(resource_type, {}),
        **deepcopy(line.doc),
        **dict(get_normalized_fields(resource_type, line.doc)),
    }
    for coding in extract_codings(resource_type, doc):
        if system := infer_code_system(resource_type, coding):
            coding["system"] = system
    return doc


def summarize_code_systems(line):
    resource_type = line.resource_type
    systems = "|".join(
        text(coding, "system") or ""
        for coding in extract_codings(resource_type, normalized(line))
    )
    return systems, sum(
        bool(infer_code_system(resource_type, coding))
        for coding in extract_codings(resource_type, line.doc)
    )


def get_first_code(doc, key):
    return text(doc, key, "coding", 0, "code")


def normalize_patients(tables):
    for line in tables.records("Patient"):
        doc = normalized(line)
        name, given, extension = (
            get_nested(doc, "name", 0),
            get_nested(doc, "name", 0, "given"),
            doc["extension"],
        )
        yield (
            line.line_id,
            text(name, "use"),
            text(name, "family"),
            (
                " ".join(part for part in given if isinstance(part, str))
                if isinstance(given, list)
                else None
            ),
            text(doc, "birthDate"),
            len(extension) if isinstance(extension, list) else None,
        )


def normalize_claims(tables):
    for line in tables.records("Claim"):
        doc = normalized(line)
        yield line.line_id, text(doc, "use"), text(doc, "status"), get_first_code(
            doc, "priority"
        ), *summarize_code_systems(line)


def normalize_conditions(tables):
    for line in tables.records("Condition"):
        statuses = (
            get_first_code(normalized(line), key)
            for key in ("clinicalStatus", "verificationStatus")
        )
        yield line.line_id, *summarize_code_systems(line), *statuses


def normalize_encounters(tables):
    for line in tables.records("Encounter"):
        doc = normalized(line)
        yield line.line_id, text(doc, "class", "system"), text(
            doc, "class", "code"
        ), doc != line.doc


def normalize_to_processed(tables):
    for line in tables.records():
        displays = {
            "tenant": line.tenant_id,
            "batch": line.batch_id,
            "normalized": "true",
        }
        tags = [
            {"system": "urn:carelake:lineage", "code": code, "display": display}
            for code, display in displays.items()
        ]
        meta = {
            "lastUpdated": FIXED_NOW.isoformat(),
            "source": "urn:carelake:normalize",
            "tag": tags,
        }
        doc = {
            **normalized(line),
            "meta": meta,
            "_phi_tagged": True,
            "_uscdi_v3_applied": True,
        }
        yield line.line_id, line.resource_type, ",".join(sorted(doc)), ",".join(
            displays.values()
        ), doc
