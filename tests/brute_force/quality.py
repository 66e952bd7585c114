from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from statistics import mean

from tests.brute_force.values import (
    batch,
    batch_type,
    filled,
    group_by,
    round_half_up,
    id_of,
    iso_time,
    items,
    text,
)


def split_word_lists(**words: str) -> dict[str, list[str]]:
    return {resource_type: names.split() for resource_type, names in words.items()}


# Required fields, USCDI elements and statuses are deliberately duplicated so that tests catch changes to the library's.
REQUIRED_FIELDS = split_word_lists(
    Patient="id name birthDate gender",
    Encounter="id status class subject",
    Claim="id status type use patient created provider priority insurance",
    Condition="id clinicalStatus code subject",
    Procedure="id status code subject",
    Observation="id status code subject",
    Coverage="id status beneficiary payor",
    Organization="id name",
    Practitioner="id name",
)
USCDI_FIELDS = split_word_lists(
    Patient="birthDate gender name address telecom identifier",
    Encounter="type period reasonCode",
    Condition="code onsetDateTime clinicalStatus verificationStatus",
    Procedure="code performedDateTime",
    Observation="code effectiveDateTime valueQuantity",
)
VALID_STATUSES = split_word_lists(
    Encounter="planned arrived triaged in-progress onleave finished cancelled entered-in-error unknown",
    Claim="active cancelled draft entered-in-error",
    Condition="active recurrence relapse inactive remission resolved",
    Procedure="preparation in-progress not-done on-hold stopped completed entered-in-error unknown",
    Observation="registered preliminary final amended corrected cancelled entered-in-error unknown",
)
CODED_RESOURCE_TYPES = ("Condition", "Procedure", "Observation")


def get_missing_fields(line, fields_by_type):
    return [
        field
        for field in fields_by_type.get(line.resource_type, [])
        if not filled(line.doc, field)
    ]


def compute_presence_ratio(line, fields_by_type):
    return 1 - Fraction(
        len(get_missing_fields(line, fields_by_type)),
        len(fields_by_type.get(line.resource_type, [])) or 1,
    )


def bad_status(line):
    return (
        line.resource_type in VALID_STATUSES
        and text(line.doc, "status") not in VALID_STATUSES[line.resource_type]
    )


def count_codings(records):
    codings = [
        coding
        for line in records
        if line.resource_type in CODED_RESOURCE_TYPES
        for coding in items(line.doc, "code", "coding")
    ]
    valid_codings = [coding for coding in codings if text(coding, "system")]
    code_patterns = {
        "icd": r"[A-Z]\d\d(\.\d{1,4})?",
        "cpt": r"\d{5}[A-Z]?",
        "loinc": r"\d{4,5}-\d",
        "": "(?s).*",
    }

    def matches_code_pattern(coding):
        pattern = next(
            pattern
            for keyword, pattern in code_patterns.items()
            if keyword in coding["system"].lower()
        )
        return bool(re.fullmatch(pattern, text(coding, "code") or "", re.ASCII))

    return (
        len(codings),
        len(valid_codings),
        sum(map(matches_code_pattern, valid_codings)),
    )


def period_verdict(line):
    bounds = [text(line.doc, "period", field) for field in ("start", "end")]
    if not all(bounds) or line.resource_type != "Encounter":
        return "OPEN"
    start, end = map(iso_time, bounds)
    return "UNREADABLE" if not (start and end) else "REVERSED" if start > end else "OK"


def compute_key_completeness(doc):
    values, nodes = [], [doc]
    for _ in range(6):
        field_values = [
            value
            for node in nodes
            if isinstance(node, dict)
            for key, value in node.items()
            if key[:1] != "_"
        ]
        nodes = field_values + [
            element for node in nodes if isinstance(node, list) for element in node
        ]
        values += field_values
    populated_count = sum(value not in (None, "", [], {}) for value in values)
    return (
        len(values),
        populated_count,
        round_half_up(Fraction(populated_count, len(values) or 1), 3),
    )


def count_duplicates(records):
    return sum(
        count - 1
        for resource_id, count in Counter(map(id_of, records)).items()
        if resource_id
    )


def compute_quality_metrics(records):
    coding_count, valid_count, _ = count_codings(records)
    metrics = [
        mean(compute_key_completeness(line.doc)[2] for line in records),
        mean(compute_presence_ratio(line, REQUIRED_FIELDS) for line in records),
        mean(compute_presence_ratio(line, USCDI_FIELDS) for line in records),
        Fraction(valid_count, coding_count) if coding_count else 1,
        1 - Fraction(count_duplicates(records), len(records)),
    ]
    score = sum(
        metric * Fraction(weight, 100)
        for metric, weight in zip(metrics, (30, 35, 15, 10, 10))
    )
    return [round_half_up(value, 3) for value in (*metrics, score)]


def group_by_resource_type(lines):
    return group_by(
        (line for line in lines if line.doc is not None),
        lambda line: line.resource_type,
    )


def verdict(lines):
    """Return the record count, composite quality score and quality gate outcome for a batch."""
    groups = group_by_resource_type(lines).values()
    count = sum(map(len, groups))
    score = (
        round_half_up(
            sum(
                compute_quality_metrics(records)[-1] * len(records)
                for records in groups
            )
            / count,
            3,
        )
        if count
        else 1
    )
    return (
        count,
        float(score),
        "PASS" if score * 100 >= 75 else "WARN" if score * 100 >= 60 else "STOP",
    )


def issues(lines):
    top_issues = []
    for resource_type, records in group_by_resource_type(lines).items():
        missing_fields = (get_missing_fields(line, REQUIRED_FIELDS) for line in records)
        counts = Counter(
            f"missing:{','.join(fields[:3])}" for fields in missing_fields if fields
        )
        counts.update(
            invalid_status=sum(map(bad_status, records)),
            duplicate_ids=count_duplicates(records),
            bad_periods=sum(
                period_verdict(line) not in ("OK", "OPEN") for line in records
            ),
        )
        top_issues += sorted(
            (-count, resource_type, issue) for issue, count in counts.items() if count
        )[:10]
    return [
        (resource_type, issue, -count)
        for count, resource_type, issue in sorted(top_issues)[:20]
    ]


def quality_field_presence(tables):
    for line in tables.records():
        ratios = (
            float(compute_presence_ratio(line, fields_by_type))
            for fields_by_type in (REQUIRED_FIELDS, USCDI_FIELDS)
        )
        yield line.line_id, line.resource_type, *ratios, ",".join(
            get_missing_fields(line, REQUIRED_FIELDS)
        )


def quality_status_check(tables):
    for key, records in group_by(tables.records(), batch_type).items():
        yield *key, len(records), sum(map(bad_status, records))


def quality_code_check(tables):
    return [
        (*key, *count_codings(records))
        for key, records in group_by(
            tables.records(*CODED_RESOURCE_TYPES), batch_type
        ).items()
    ]


def quality_period_check(tables):
    for line in tables.records("Encounter"):
        yield line.line_id, *batch(line), period_verdict(line), period_verdict(
            line
        ) in ("OK", "OPEN")


def quality_completeness(tables):
    for line in tables.records():
        field_count, populated_count, completeness = compute_key_completeness(line.doc)
        yield line.line_id, field_count, populated_count, float(completeness)


def quality_type_scores(tables):
    for key, lines in group_by(tables.lines, batch_type).items():
        if records := [line for line in lines if line.doc is not None]:
            yield *key, len(records), count_duplicates(records), *map(
                float, compute_quality_metrics(records)
            ), False
        else:
            yield *key, 0, 0, None, None, None, None, None, 1.0, True


def quality_issues(tables):
    for key, lines in group_by(tables.lines, batch).items():
        yield from ((*key, rank, *issue) for rank, issue in enumerate(issues(lines), 1))


def quality_gate(tables):
    for key, lines in group_by(tables.lines, batch).items():
        count, score, outcome = verdict(lines)
        yield *key, len(group_by_resource_type(lines)), count, score, outcome, (
            0 if outcome == "STOP" else count
        )


def dangling_patient_references(tables):
    reference_fields = {
        **dict.fromkeys(("Encounter", *CODED_RESOURCE_TYPES), "subject"),
        "Claim": "patient",
        "Coverage": "beneficiary",
    }
    known_patients = {
        (line.tenant_id, text(line.doc, "id")) for line in tables.records("Patient")
    }
    lines_by_reference = group_by(
        tables.records(*reference_fields),
        lambda line: (
            line.tenant_id,
            text(line.doc, reference_fields[line.resource_type], "reference") or "",
        ),
    )
    for (tenant_id, reference), lines in lines_by_reference.items():
        if (
            reference.startswith("Patient/")
            and (tenant_id, reference[8:]) not in known_patients
        ):
            yield tenant_id, reference[8:], len(lines), len(
                set(map(batch, lines))
            ), lines[0].line_id
