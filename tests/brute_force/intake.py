from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from types import SimpleNamespace

from tests.brute_force import analyses, flat_files, hl7, quality
from tests.brute_force.normalization import normalized
from tests.brute_force.values import (
    FIXED_NOW,
    WHITESPACE,
    get_nested,
    batch,
    batch_type,
    decimal_number,
    group_by,
    id_of,
    iso_time,
    items,
    parse_json_object,
    malformed,
    text,
)

BAA_EXPIRY_PATH = ("baa_details", "M", "expiry_date", "S")


def tenant_config(tables):
    for row in tables.tenant_registry:
        item = parse_json_object(row.item)
        baa, flags, notification_config = (
            get_nested(item, name, "M")
            for name in ("baa", "feature_flags", "notification_config")
        )
        retention_days = decimal_number(
            (text(item, "data_retention_days", "N") or "").strip(WHITESPACE)
        )
        channels = [
            text(channel, "S")
            for channel in items(notification_config, "channels", "L")
        ]
        yield (
            row.tenant_id,
            text(item, "tenant_name", "S") or "",
            text(item, "status", "S") or "",
            bool(text(item, "baa", "S") or (isinstance(baa, dict) and baa)),
            iso_time(text(item, *BAA_EXPIRY_PATH)),
            2555 if retention_days is None else int(retention_days),
            ",".join(
                sorted(
                    name for name in flags if get_nested(flags, name, "BOOL") is True
                )
                if isinstance(flags, dict)
                else []
            ),
            text(notification_config, "email", "S"),
            ",".join(channel for channel in channels if channel is not None),
        )


@cache
def denial_reasons(tables):
    reasons = defaultdict(lambda: "NOT_REGISTERED")
    for row, (tenant_id, _, status, has_baa, expiry, *_) in zip(
        tables.tenant_registry, tenant_config(tables)
    ):
        expired = (
            expiry < FIXED_NOW
            if expiry
            else text(parse_json_object(row.item), *BAA_EXPIRY_PATH)
        )
        checks = (
            ("NOT_ACTIVE", status != "ACTIVE"),
            ("NO_BAA", not has_baa),
            ("BAA_EXPIRED", expired),
        )
        reasons[tenant_id] = next((reason for reason, failed in checks if failed), None)
    return reasons


def tenant_gate(tables):
    reasons = denial_reasons(tables)
    return [
        (*batch(row), not reasons[row.tenant_id], reasons[row.tenant_id])
        for row in tables.ingest_batches
    ]


@cache
def searches(tables):
    """Map page URLs to parsed bodies per batch and resource type, using None if no fetch returned a valid body."""
    pages_by_search = defaultdict(dict)
    for fetch in sorted(tables.bundle_pages, key=lambda fetch: fetch.page_id):
        pages = pages_by_search[batch_type(fetch)]
        if pages.get(fetch.url) is None:
            pages[fetch.url] = (
                parse_json_object(fetch.body) if fetch.http_status == 200 else None
            )
    return dict(pages_by_search)


def extract_bundle_resources(pages):
    resources = [
        get_nested(entry, "resource")
        for page in pages
        for entry in items(page, "entry")
    ]
    return [resource if isinstance(resource, dict) else {} for resource in resources]


def fhir_api_extract(tables):
    for key, pages in searches(tables).items():
        failed_pages, resources = list(pages.values()).count(
            None
        ), extract_bundle_resources(pages.values())
        ids = {text(resource, "id") for resource in resources} - {None, ""}
        yield *key, len(pages) - failed_pages, failed_pages, len(
            resources
        ), resources.count({}), len(ids)


def bundle_page_chain(tables):
    first_pages = sorted(
        (fetch for fetch in tables.bundle_pages if fetch.first_page),
        key=lambda fetch: -fetch.page_id,
    )
    start_urls = {batch_type(fetch): fetch.url for fetch in first_pages}
    for key, pages in searches(tables).items():
        url, visited = start_urls.get(key), {}
        while url not in visited and pages.get(url) is not None:
            visited[url] = pages[url]
            next_links = [
                link
                for link in items(pages[url], "link")
                if text(link, "relation") == "next"
            ]
            url = text(next_links, 0, "url") or None
        status = (
            "LOOP"
            if url in visited
            else "COMPLETE" if visited and url is None else "BROKEN"
        )
        orphan_count = sum(page is not None for page in pages.values()) - len(visited)
        yield *key, status, len(visited), len(
            extract_bundle_resources(visited.values())
        ), orphan_count, (url if status == "BROKEN" else None)


def count_valid_and_malformed_lines(lines):
    return sum(line.doc is not None for line in lines), sum(map(malformed, lines))


def bulk_export_load(tables):
    lines_by_file = group_by(
        tables.lines, lambda line: (line.source, *batch_type(line), line.file_name)
    )
    for key, polls in group_by(
        (poll for poll in tables.export_polls if poll.http_status != 202), batch
    ).items():
        poll = min(polls, key=lambda poll: (poll.polled_at, poll.poll_id))
        manifest = parse_json_object(poll.body) if poll.http_status == 200 else None
        outputs = [
            (text(entry, "type"), text(entry, "url"))
            for entry in items(manifest, "output")
        ]
        for file_key in {
            (entry[0], entry[1].split("?")[0].split("/")[-1])
            for entry in outputs
            if None not in entry
        }:
            lines = lines_by_file["bulk", *key, *file_key]
            status = "LOADED" if lines else "MISSING"
            yield *key, *file_key, status, *count_valid_and_malformed_lines(
                lines
            ), text(manifest, "transactionTime") or ""


def last_updated(line):
    return iso_time(text(line.doc, "meta", "lastUpdated"))


def incremental_filter(tables):
    cutoffs = {batch(row): row.since_date for row in tables.ingest_batches}
    common_types = ["Patient", "Encounter", "Claim", "Condition", "Procedure"]
    types_by_source = {
        "bulk": common_types,
        "fhir": [*common_types, "Coverage", "Organization", "Practitioner"],
    }
    for line in tables.records():
        if batch(line) in cutoffs and line.resource_type in types_by_source.get(
            line.source, []
        ):
            since = cutoffs[batch(line)]
            updated_at = last_updated(line)
            if since is None or (updated_at and updated_at >= since):
                yield line.line_id, *batch_type(line), updated_at


def build_patient_identity_key(line):
    family = re.sub(
        "[^a-z0-9]", "", (text(line.doc, "name", 0, "family") or "").lower()
    )
    return f"{text(line.doc, 'id') or ''}|{text(line.doc, 'birthDate') or ''}|{family}"


def patient_fingerprints(tables):
    for line in tables.records("Patient"):
        yield line.line_id, *batch(line), sha256(
            build_patient_identity_key(line).encode()
        ).hexdigest()[:16]


def survivors(records):
    """Deduplicate multi-source records, yielding each retained record and the number of duplicates removed."""
    for (*_, resource_type), group in group_by(records, batch_type).items():
        is_multi_source = len({line.source for line in group}) > 1
        lines_by_key = defaultdict(list)
        for line in sorted(
            group, key=lambda line: (line.source != "fhir", line.line_id)
        ):
            dedup_key = (
                (
                    build_patient_identity_key(line) != "||"
                    and build_patient_identity_key(line)
                )
                if resource_type == "Patient"
                else id_of(line)
            )
            lines_by_key[
                dedup_key if is_multi_source and dedup_key else line.line_id
            ].append(line)
        for ranked in lines_by_key.values():
            yield (
                max(ranked, key=lambda line: len(line.body))
                if resource_type == "Patient"
                else ranked[0]
            ), len(ranked) - 1


def multi_source_merge(tables):
    return [
        (line.line_id, *batch_type(line), line.source, duplicate_count)
        for line, duplicate_count in survivors(tables.records())
    ]


def patient_identity_links(tables):
    components, first_patient_by_key = {}, {}
    for line in filter(id_of, tables.records("Patient")):
        patient, birth_date = (line.tenant_id, id_of(line)), text(
            normalized(line), "birthDate"
        )
        components.setdefault(patient, {patient})
        for identifier in items(line.doc, "identifier"):
            if birth_date and text(identifier, "value"):
                matched_patient = first_patient_by_key.setdefault(
                    (line.tenant_id, birth_date, identifier["value"]), patient
                )
                merged = components[patient] | components[matched_patient]
                components.update(dict.fromkeys(merged, merged))
    return [
        (*patient, min(component)[1], len(component))
        for patient, component in components.items()
    ]


def ingest_stats(tables):
    stats = [(*batch(file), "FLAT_FILE", 1, 0, 0) for file in tables.flat_files]
    for (*key, _, _), lines in group_by(
        tables.lines, lambda line: (*batch(line), line.source, line.file_name)
    ).items():
        stats.append((*key, "RAW_ZONE", 1, *count_valid_and_malformed_lines(lines)))
    for (
        tenant_id,
        batch_id,
        _,
        valid_pages,
        failed_pages,
        record_count,
        *_,
    ) in fhir_api_extract(tables):
        stats.append(
            (
                tenant_id,
                batch_id,
                "FHIR_API",
                valid_pages + failed_pages,
                record_count,
                failed_pages,
            )
        )
    for message in hl7.messages(tables):
        stats.append(
            (*batch(message), "HL7", 1, len(message.records()), message.rejected())
        )
    for upload in flat_files.get_valid_uploads(tables):
        incomplete_flags = [is_incomplete for _, _, is_incomplete in upload.records()]
        stats.append(
            (
                *batch(upload),
                "FLAT_FILE",
                0,
                len(incomplete_flags),
                len(upload.rows) - len(incomplete_flags) + sum(incomplete_flags),
            )
        )
    for grouping_key in (
        lambda row: (*row[:3], False),
        lambda row: (row[0], "", row[2], True),
    ):
        for key, group in group_by(stats, grouping_key).items():
            yield *key, *(sum(row[column] for row in group) for column in (3, 4, 5))


def extraction_fallback(tables):
    batches_by_channel = {
        "RAW_ZONE": set(map(batch, tables.lines)),
        "FHIR_API": {row[:2] for row in fhir_api_extract(tables) if row[3]},
        "HL7": set(map(batch, tables.hl7_messages)),
        "FLAT_FILE": set(map(batch, flat_files.get_valid_uploads(tables))),
    }
    for row in tables.ingest_batches:
        if row.status == "UPLOADED":
            start_index = {
                "HL7_V2": 1,
                "BULK_EXPORT": 1,
                "FLAT_FILE": 2,
                "MULTI_SOURCE": 3,
            }.get(row.source_type, 0)
            fallback_chain = ["FHIR_API", "HL7", "FLAT_FILE"][start_index:]
            channel = next(
                (
                    name
                    for name in ["RAW_ZONE", *fallback_chain]
                    if batch(row) in batches_by_channel[name]
                ),
                "NONE",
            )
            yield *batch(row), channel, channel in fallback_chain[1:]


def extracted(tables):
    """Yield ``(channel, batch key, resource type, document)`` for every record extracted from any channel."""
    for line, _ in survivors(tables.records()):
        yield "RAW_ZONE", batch(line), line.resource_type, line.doc
    for key, pages in searches(tables).items():
        yield from (
            ("FHIR_API", key[:2], key[2], doc)
            for doc in extract_bundle_resources(pages.values())
        )
    for message in hl7.messages(tables):
        yield from (
            ("HL7", batch(message), message.target, doc) for doc in message.records()
        )
    for upload in flat_files.get_valid_uploads(tables):
        yield from (
            ("FLAT_FILE", batch(upload), upload.resource_type, doc)
            for _, doc, _ in upload.records()
        )


def batch_workflow(tables):
    records_by_channel_batch = defaultdict(list)
    for index, (channel, key, resource_type, doc) in enumerate(extracted(tables)):
        records_by_channel_batch[channel, *key].append(
            SimpleNamespace(line_id=index, resource_type=resource_type, doc=doc)
        )
    for *key, channel, _ in extraction_fallback(tables):
        if denial_reasons(tables)[key[0]]:
            yield *key, "DENIED", None, None, None
        elif channel == "NONE":
            yield *key, "EXTRACTION_FAILED", None, None, None
        else:
            count, score, outcome = quality.verdict(
                records_by_channel_batch[channel, *key]
            )
            route = analyses.route_batch(records_by_channel_batch[channel, *key]).route
            yield *key, (
                "QUALITY_STOPPED" if outcome == "STOP" else route
            ), channel, count, score


def record_reconciliation(tables):
    landed_counts = Counter(map(batch_type, tables.records()))
    outcomes = {
        (channel, (tenant_id, batch_id)): outcome
        for tenant_id, batch_id, outcome, channel, *_ in batch_workflow(tables)
    }
    for (channel, key, resource_type), deduplicated_count in Counter(
        record[:3] for record in extracted(tables)
    ).items():
        if outcome := outcomes.get((channel, key)):
            total = (
                landed_counts[*key, resource_type]
                if channel == "RAW_ZONE"
                else deduplicated_count
            )
            stored_count = 0 if outcome == "QUALITY_STOPPED" else deduplicated_count
            yield *key, resource_type, channel, outcome, total, total - deduplicated_count, deduplicated_count - stored_count, stored_count, stored_count, True
