from __future__ import annotations

import re

from tests.brute_force.values import batch, batch_type, group_by

# The identifier patterns and PHI/safe keys are deliberately duplicated so that tests catch changes to the library's.
PATTERNS = {
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "phone": r"\b(\+1[-.\s]?)?\(?\d{3}\)?[-.\s]\d{3}[-.\s]\d{4}\b",
    "email": r"\b[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}\b",
    "ip_address": r"\b(?:\d{1,3}\.){3}\d{1,3}\b",
    "url": r"https?://[^\s]+",
    "date_full": r"\b\d{1,2}/\d{1,2}/\d{4}\b|\b\d{4}-\d{2}-\d{2}\b",
    "zip_extended": r"\b\d{5}-\d{4}\b",
    "mrn_pattern": r"\b(MRN|mrn|PatientID)[\s:#]*[\w\-]+\b",
    "npi": r"\b\d{10}\b",
    "account_num": r"(?i)\bAcct[#:\s]*[\w\-]{6,}\b",
}
PHI_KEYS = """name telecom address birthDate identifier contact photo generalPractitioner managingOrganization link
    text.div""".split()
SAFE_KEYS = """resourceType id meta status class type code category severity clinicalStatus verificationStatus
    onsetDateTime recordedDate effectiveDateTime issued valueQuantity valueCodeableConcept interpretation bodySite
    method device""".split()

LABEL_BY_KEY = {
    key.lower(): label
    for label, keys in (("PHI", PHI_KEYS), ("SAFE", SAFE_KEYS))
    for key in keys
}


def classify_paths(doc):
    """Classify a document's paths as PHI or SAFE, mapping each ``(path, label)`` to the matching pattern names."""
    classifications, stack = {}, [("", doc)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, dict):
            classifications.update(
                {
                    (f"{path}.{key}"[1:], LABEL_BY_KEY[key.lower()]): set()
                    for key in node
                    if key.lower() in LABEL_BY_KEY
                }
            )
            stack += [
                (f"{path}.{key}", child)
                for key, child in node.items()
                if key.lower() not in LABEL_BY_KEY
            ]
        elif isinstance(node, list):
            stack += [(f"{path}[{index}]", child) for index, child in enumerate(node)]
        elif isinstance(node, str) and (
            pattern_names := {
                name for name, pattern in PATTERNS.items() if re.search(pattern, node)
            }
        ):
            classifications.setdefault((f"{path[1:]}[regex]", "PHI"), set()).update(
                pattern_names
            )
    return classifications


def get_paths_with_label(lines, label):
    return {
        (line.resource_type, path)
        for line in lines
        for path, path_label in classify_paths(line.doc)
        if path_label == label
    }


def phi_text_scan(tables):
    for note in tables.clinical_notes:
        for name, pattern in PATTERNS.items():
            if count := len(re.findall(pattern, note.body or "")):
                yield note.note_id, name, note.tenant_id, count


def phi_record_paths(tables):
    for line in tables.records():
        yield from (
            (line.line_id, *key, ",".join(sorted(pattern_names)))
            for key, pattern_names in classify_paths(line.doc).items()
        )


def phi_classification(tables):
    for key, lines in group_by(tables.lines, batch).items():
        phi_paths, record_count = get_paths_with_label(lines, "PHI"), sum(
            line.doc is not None for line in lines
        )
        phi_types = {"address", "date", "name"} | {
            name for name in PATTERNS for _, path in phi_paths if name in path.lower()
        }
        yield *key, record_count, len(phi_paths), len(
            get_paths_with_label(lines, "SAFE")
        ), ",".join(sorted(phi_types))


def phi_catalog_sampled(tables):
    for key, lines in group_by(tables.lines, batch_type).items():
        sample = lines[:100]
        sampled_phi_paths = get_paths_with_label(sample, "PHI")
        record_count = sum(line.doc is not None for line in sample)
        yield *key, record_count, len(sampled_phi_paths), len(
            get_paths_with_label(sample, "SAFE")
        ), len(get_paths_with_label(lines, "PHI") - sampled_phi_paths)
