"""Edge-case rows to append to the sample tables. All names, identifiers and malformed text are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from carelake.sources.inputs import SCHEMAS
from tests.brute_force.values import parse_json_object
from tests.support import FIXED_NOW, build_arrow_table

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)
EDGE_CASE_TENANTS = ["t1", "T1", "007", "a b/c=d%20'e", ""]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2026-06-30",
        "2026-04-03T00:30:00+01:00",
        "2026-04-02T23:30:00-01:00",
        "2026-07-01T23:59:59.999",
        "2026-03-08T02:30:00",
    ),
    *(
        "2026-02-30",
        "2026-06-30T24:00:00",
        "2026-06-30T10:00:60Z",
        "2026-06-30T10:00",
        "2026-06-30Z",
        "2026-06-30\n",
    ),
    *("0000-01-01", "2026-6-3", "19800501", "05/01/1980", "٢٠٢٦-٠٦-٣٠"),
]
EDGE_CASE_VALUES = [
    *(
        None,
        "",
        " ",
        [],
        {},
        0,
        0.0,
        False,
        True,
        7,
        -1.005,
        "7",
        "true",
        [None],
        [[]],
        [{}],
        {"0": 1},
        {"_a": 1},
    ),
    *(
        "E",
        "EMER",
        "99214",
        "27447A",
        "99214\n",
        "E11.9",
        "Z59",
        "urn:ICD",
        "urn:hl7:icd",
        "CPT",
        "Patient/",
        "Patient/x",
    ),
    *(
        {"code": "E"},
        {"code": None, "system": ""},
        {"value": 2.675},
        "Ána \tMaría  Díaz 😀",
        "a@b.example 123-45-6789",
    ),
    *(
        "é1234567890",
        "(555) 010-0199",
        "acct 123456",
        "10.0.0.1",
        *EDGE_CASE_TIMESTAMPS,
    ),
]


def damaged(node, rng: random.Random):
    """Return a copy of a JSON value, randomly dropping keys and substituting edge-case values of any type."""
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(node, dict):
        return {
            key: damaged(child, rng)
            for key, child in node.items()
            if rng.random() > 0.08
        }
    return [damaged(child, rng) for child in node] if isinstance(node, list) else node


def make_corrupted_copies(
    rows: list[dict], column: str, rng: random.Random
) -> list[dict]:
    """Copy rows with a non-empty JSON object in `column`, dropping the ID column and corrupting the object."""
    parsed_rows = (
        (dict(list(row.items())[1:]), parse_json_object(row[column])) for row in rows
    )
    return [
        {**row, column: json.dumps(damaged(doc, rng), ensure_ascii=False)}
        for row, doc in parsed_rows
        if doc
    ]


def tenant_registry(sample_rows, rng):
    valid_item = {"status": {"S": "ACTIVE"}, "baa": {"S": "signed"}}
    expiring_items = [
        {**valid_item, "baa_details": {"M": {"expiry_date": {"S": expiry}}}}
        for expiry in ("2026-07-01", "soon", "")
    ]
    items = [
        *expiring_items,
        '{"status":',
        *(row["item"] for row in make_corrupted_copies(sample_rows, "item", rng)),
    ]
    return [
        *({"tenant_id": tenant, "item": valid_item} for tenant in EDGE_CASE_TENANTS),
        *({"tenant_id": f"odd-{i}", "item": item} for i, item in enumerate(items)),
    ]


def ingest_batches(sample_rows, rng):
    def make_mapping_entry(
        column, path, data_type=None, required=None, start=None, width=None
    ):
        return {
            "csv_column": column,
            "fhir_path": path,
            "type": data_type,
            "required": required,
            "start": start,
            "width": width,
        }

    mapping = [
        make_mapping_entry("id", "id", required=True, start=1, width=3),
        make_mapping_entry("n", "item.10.quantity.value", "integer", start=4, width=2),
        make_mapping_entry("x", "item.9.net.value", "float", start=0, width=2),
        make_mapping_entry("day", "birthDate", "date", start=6, width=100),
        make_mapping_entry("ok", "active", "boolean", required=False),
        make_mapping_entry("alias", "id", "Integer", start=2, width=None),
        make_mapping_entry(None, "nowhere", required=True),
        make_mapping_entry("id", None),
        None,
    ]
    formats = {
        "csv": None,
        "pipe": "PIPE",
        "tab": "tab",
        "semicolon": "Semicolon",
        "fixed": "FIXED",
        "headless": "xml",
    }
    scores = [92.5, 0.0, -3.0, float("nan"), float("inf"), None, 84.9, 100.1]
    return [
        *(
            {"tenant_id": tenant}
            for tenant in [*EDGE_CASE_TENANTS, *(f"odd-{i}" for i in range(30))]
        ),
        *(
            {"batch_id": batch_id}
            for batch_id in ("crowd", "junk", "pages", "long", "no-entries")
        ),
        {"batch_id": "damaged", "since_date": FIXED_NOW - 30 * DAY},
        {"batch_id": "feed", "source_type": "fhir_r4_api"},
        {"batch_id": "unrouted", "source_type": "BULK_EXPORT"},
        *(
            {
                "batch_id": batch_id,
                "source_type": "FLAT_FILE",
                "file_format": file_format,
                "column_mapping": mapping,
            }
            for batch_id, file_format in formats.items()
        ),
        {"batch_id": "unmapped", "resource_type": None},
        *(
            {"batch_id": f"old-{i}", "status": "COMPLETE", "portal_score": score}
            for i, score in enumerate(scores)
        ),
    ]


def resource_lines(sample_rows, rng):
    nested_value = "call 555-010-0199"
    for level in range(40):
        nested_value = (
            [nested_value, {"NAME": level}]
            if level % 3
            else {"next": nested_value, "blank": ""}
        )
    invalid_bodies = [
        None,
        "",
        " \t",
        "[]",
        "null",
        '"text"',
        '{"id":"a"} x',
        '{"id":"a"}{"id":"b"}',
        '{"id":"a"},1]',
        '{"id":"a"},"b":1',
        '{"a":NaN}',
        "{'a':1}",
    ]
    records = [
        {},
        ' {"id":\r\n"spaced"}\t',
        {"deep": nested_value},
        {
            "a.b": "a@b.example",
            "a": {"b": "123-45-6789"},
            "text.div": 1,
            "text": {"div": "MRN 7"},
            "ssn_url": "http://x",
        },
        {
            "a": 0,
            "b": "",
            "c": {"d": None},
            "_x": 1,
            "big": 12345678901234567890,
            'quote"é😀': '","body":{',
        },
    ]
    corrupted_rows = make_corrupted_copies(sample_rows, "body", rng)
    return [
        *({"batch_id": "junk", "body": body} for body in invalid_bodies),
        *(
            {"tenant_id": tenant, "body": body}
            for tenant in EDGE_CASE_TENANTS
            for body in records
        ),
        *(
            {
                **row,
                "tenant_id": "t1",
                "batch_id": "damaged",
                "source": rng.choice(["fhir", "hl7"]),
            }
            for row in corrupted_rows
        ),
        *(
            {**row, "batch_id": "damaged"}
            for row in make_corrupted_copies(sample_rows, "body", rng)
        ),
        *(
            {
                "resource_type": "Encounter",
                "body": {
                    "id": "e",
                    "period": {"start": timestamp, "end": "2026-04-03"},
                    "meta": {"lastUpdated": timestamp},
                },
            }
            for timestamp in EDGE_CASE_TIMESTAMPS
        ),
        *({"batch_id": "crowd", **row} for row in crowd(rng)),
    ]


def crowd(rng):
    """Yield resources for enough urgent patients to exceed list limits, transitively linked by shared record numbers."""
    patient_ids = [f"p{n}" for n in range(70)]
    rng.shuffle(patient_ids)
    for i, patient_id in enumerate(patient_ids):
        identifiers = [{"value": f"n{i}"}, {"value": f"n{i + 1}"}, {"value": ""}]
        yield {
            "body": {
                "id": patient_id,
                "birthDate": rng.choice(["19800501", "1980-05-01"]),
                "identifier": identifiers,
            }
        }
        subject = {"subject": {"reference": f"Patient/{patient_id}"}}
        codes = [
            {"code": code}
            for code in ("E11.9", "E11.2", "I10", "J45", "Z65" if i % 4 else "Z66")
        ]
        yield {
            "resource_type": "Condition",
            "body": {**subject, "code": {"coding": codes}},
        }
        for encounter_class, days_ago in (
            ("E", 0),
            ("E", 0),
            ("EMER", 89),
            ("E", 90),
            ("E", -1),
            ("E", 5),
            ("O", rng.choice([180, 181, 365, 366])),
        ):
            encounter = {
                **subject,
                "class": encounter_class,
                "period": {"start": (FIXED_NOW - days_ago * DAY).date().isoformat()},
            }
            yield {"resource_type": "Encounter", "body": encounter}


def bundle_pages(sample_rows, rng):
    def make_page(resource_type, url, next_url=None, **overrides):
        body = {
            "link": [{"relation": "self"}, {"relation": "next", "url": next_url}],
            "entry": [{"resource": {"id": url}}, 5],
        }
        return {
            "batch_id": "pages",
            "resource_type": resource_type,
            "url": url,
            "body": body,
            **overrides,
        }

    long_chain = [
        make_page(
            "Patient",
            f"u{n}",
            f"u{n + 1}" if n < 69 else "",
            batch_id="long",
            first_page=n == 0,
        )
        for n in range(70)
    ]
    rng.shuffle(long_chain)
    return [
        *(
            make_page("Patient", "a", "b", first_page=True),
            make_page("Patient", "b", "c"),
            make_page("Patient", "c", "b"),
            make_page("Patient", "d", "a"),
        ),
        *(
            make_page("Claim", "a", "b", first_page=True),
            make_page("Claim", "b", http_status=503),
            make_page("Claim", "c", first_page=True),
        ),
        *(
            make_page("Encounter", "a", first_page=True, body="{} x"),
            make_page("Encounter", "a", "a"),
            make_page("Encounter", "a"),
        ),
        *(
            make_page("Condition", "a"),
            make_page("Procedure", "a", first_page=True, body=None),
        ),
        make_page("Patient", "a", batch_id="no-entries", first_page=True, body={}),
        make_page("Patient", "a", batch_id="feed", first_page=True, http_status=500),
        *long_chain,
        *(
            {**row, "batch_id": "damaged"}
            for row in make_corrupted_copies(sample_rows, "body", rng)
        ),
    ]


def export_polls(sample_rows, rng):
    files = [
        {"type": "Patient", "url": "a/file?b=/c"},
        {"type": "Patient", "url": "file"},
        {"type": 1, "url": "x"},
        None,
    ]
    return [
        {"http_status": 202, "polled_at": FIXED_NOW - HOUR},
        {"body": {"transactionTime": 5, "output": files}},
        {"http_status": 500},
        {"batch_id": "failed", "http_status": 500},
        {"batch_id": "failed", "body": {"output": files}},
        {"batch_id": "running", "http_status": 202},
    ]


def hl7_messages(sample_rows, rng):
    def make_message(message_type, *segments):
        return "\r".join(
            [f"MSH|^~\\&|||||||{message_type}", "PID|1|| p1 ^x", *segments]
        )

    timestamps = [
        "20260501123045-0500",
        "202605011230",
        "2026-13-01",
        "20260501240000",
        "00000101",
        "soon",
        "",
    ]
    amounts = [
        "2",
        " 1.5e1 ",
        ".5",
        "-3.",
        "",
        " ",
        "1,200",
        "3d",
        "NaN",
        "1e999",
        "45.00^USD",
    ]
    base_messages = [
        *(
            make_message(
                "ADT^A08^x", "PV1|1|E^x|a^b^c^ Ward é" + "|" * 41 + timestamp + "|"
            )
            for timestamp in timestamps
        ),
        *(
            make_message("DFT^P03", "FT1|1", "FT1|||||||99214 ^x|||" + amount + "|")
            for amount in amounts
        ),
        make_message("ORU^R01", "OBX", "OBX|1||1-1^ a ||b^c 😀", "OBXX|1|| "),
        *map(
            make_message, ("ORU^R01", "BAR^P01", " ADT ^ A01", "adt^a01", "ADT", "^A01")
        ),
    ]
    separators = ["|^", ".*", "\\$", "QW", "😀é", "[("]
    bodies = [
        body.translate(str.maketrans("|^", pair))
        for body in base_messages
        for pair in separators
    ]
    bodies += [
        None,
        "",
        "MSH",
        " MSH \nPID|1",
        "MSH|",
        "MSH |",
        "msh|^",
        "PID|1\rMSH|^",
    ]
    rows = [
        {"message_id": f"odd-{i}", "batch_id": "feed", "body": body}
        for i, body in enumerate(bodies)
    ]
    return [
        *rows,
        *rows[::7],
        {"batch_id": "unrouted", "body": make_message("ORM^O01")},
    ]


def flat_files(sample_rows, rng):
    date_strings = [
        "5/1/2026",
        "20260501",
        "01-MAY-2026",
        "2026-5-1",
        "2/30/2026",
        "1-Foo-2026",
        "1-5-2026",
        "0000-01-01",
        "soon",
    ]
    numbers = [
        "+7",
        "1.0",
        "9223372036854775807",
        "9223372036854775808",
        ".5",
        "5.",
        "1e3",
        "$5",
        "12d",
        "inf",
        "٧",
    ]
    csv_contents = [
        '\ufeff\r\n"id",n,n,alias\r\n\r\n"a,""b""\r\nc",1,2\r\n""\n \nx"y,,3,"z"!,surplus\nlone\rreturn,1\n,,,\nlast\r',
        "day,id,ok\n"
        + "\n".join(
            f"{date_string},é😀,{rng.choice([' Y', 'TRUE', 'maybe', ''])}"
            for date_string in date_strings
        ),
        "id,n,x\n" + "\n".join(f"a,{number},\nb,,{number}" for number in numbers),
        f'id\n"{"long " * 10_000}"',
        *("id", "id\n", "\n\n", "\ufeff", "", None),
    ]
    delimiters = {"csv": ",", "pipe": "|", "tab": "\t", "semicolon": ";"}
    return [
        *(
            {"batch_id": batch_id, "content": text and text.replace(",", delimiter)}
            for batch_id, delimiter in delimiters.items()
            for text in csv_contents
        ),
        *(
            {"batch_id": "fixed", "content": text}
            for text in ('\ufeffé😀a 15/1/2026\r\n\n   \n"b\nabcxx\n', "", None)
        ),
        *(
            {"batch_id": "headless", "content": text}
            for text in ("id\n" + "a\n" * 2001, "ID, id\na,b")
        ),
        *(
            {"batch_id": batch_id, "content": "a,b\n1,2"}
            for batch_id in ("unmapped", "unknown")
        ),
    ]


def embeddings(rng):
    valid_vectors = [[rng.gauss(0, 1) for _ in range(32)] for _ in range(4)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [1.0] * 31,
        *(
            [1.0] * 31 + [invalid_value]
            for invalid_value in (None, float("nan"), -float("inf"))
        ),
    ]
    return [
        *valid_vectors,
        *[valid_vectors[0]] * 7,
        [2 * x for x in valid_vectors[0]],
        [-x for x in valid_vectors[0]],
        *invalid_vectors,
    ]


def claim_history(sample_rows, rng):
    return [
        {
            "batch_id": f"review-{i % 12}",
            "claim_id": rng.choice([None, "c1", "c2"]),
            "patient_id": rng.choice([None, "p1", "p1"]),
            "payer": rng.choice([None, " ", "Fund\t", "Fund", "UNKNOWN"]),
            "service_date": rng.choice([None, date(2026, 3, 31), date(2026, 4, 1)]),
            "billed_amount": rng.choice([None, Decimal("-1.05"), Decimal("10.10")]),
            "documentation_status": rng.choice([None, " INCOMPLETE\n"]),
            "cpt_codes": rng.choice([None, [], [None] * 4, [None, "99214"]]),
            "outcome": outcome,
            "denial_code": rng.choice([None, "UNKNOWN", "CO-1"]),
            "embedding": embedding,
        }
        for outcome in (None, "DENIED", "denied", "PAID")
        for i, embedding in enumerate(embeddings(rng))
    ]


def clinical_notes(sample_rows, rng):
    bodies = [
        None,
        " \t\n",
        *(
            " \r\n".join(f"w{n}" for n in range(n_words))
            for n_words in (1, 20, 100, 101, 180, 181)
        ),
    ]
    bodies += [
        "é1234567890 ١٢٣٤٥٦٧٨٩٠ +1 (555) 010-0199\u00a0https://a.example\u2003ACCT#é12345 MRN:_ 12345-6789-01-02"
    ]
    return [
        *({"body": body} for body in bodies),
        *({"patient_id": "p1", "embedding": vector} for vector in embeddings(rng)),
    ]


def review_tasks(sample_rows, rng):
    ages = [48 * HOUR] * 6 + [24 * HOUR, 4 * HOUR, HOUR, -HOUR]
    rows = [
        {
            "task_id": -1 - i,
            "batch_id": f"review-{i % 9}",
            "priority": ("CRITICAL", None, "critical")[i % 3],
            "enqueued_at": FIXED_NOW - age,
        }
        for i, age in enumerate(ages)
    ]
    return rows + rows[:2]


def review_decisions(sample_rows, rng):
    approved_items = [
        None,
        {"item_id": "UNKNOWN"},
        {"item_id": "a"},
        {"item_id": "a", "action_payload": "😀" * 300},
    ]
    array_columns = {
        "approved_items": approved_items,
        "rejected_items": [None, {"item_id": "a"}, {}],
        "rejection_reasons": [None, ""],
    }
    enqueued_at = FIXED_NOW - 48 * HOUR
    decisions = [
        (-1, "APPROVED", enqueued_at + 4 * HOUR),
        (-2, "APPROVED", enqueued_at - TICK),
        (-2, None, enqueued_at),
        (-2, "APPROVED", enqueued_at),
        (-3, "PARTIALLY_APPROVED", enqueued_at + 24 * HOUR),
        (-4, "APPROVED", enqueued_at + 4 * HOUR + TICK),
        (-5, "approved", enqueued_at + HOUR),
        (-9, "APPROVED", FIXED_NOW + TICK),
        (-99, "APPROVED", FIXED_NOW),
    ]
    return [
        {
            "task_id": task_id,
            "decision": decision,
            "received_at": received_at,
            **array_columns,
        }
        for task_id, decision, received_at in decisions
    ]


def audit_log(sample_rows, rng):
    ages = [-DAY, 90 * DAY, 90 * DAY + TICK, 2555 * DAY, 2555 * DAY + HOUR]
    extraction_details = [
        {"ai_model": "é"},
        {"ai_model": "Z"},
        {"ai_model": ""},
        {"ai_model": 5},
        '{"ai_model":"x"} y',
        "[]",
        None,
    ]
    notification_details = [{"proceed": False}, {"proceed": "false"}, {"proceed": 0}]
    return [
        *(
            {"event_type": "PHI_ACCESS_INITIATED", "created_at": FIXED_NOW - age}
            for age in ages
        ),
        {"event_type": "TENANT_AUTHENTICATED", "created_at": FIXED_NOW - 90 * DAY},
        {
            "event_type": "DATA_LAKE_STORED",
            "batch_id": None,
            "tenant_id": "gone",
            "created_at": FIXED_NOW - 3000 * DAY,
        },
        *(
            {"event_type": "OTHER_EXTRACTION_COMPLETE", "detail": detail}
            for detail in extraction_details
        ),
        *(
            {
                "event_type": "QUALITY_NOTIFICATION_SENT",
                "batch_id": f"old-{i}",
                "detail": detail,
            }
            for i, detail in enumerate(notification_details)
        ),
    ]


def terminology(sample_rows, rng):
    entries = [
        ("W7", "FAMILY_NAME"),
        (" w19  W20 ", "given_name "),
        ("w3", "DIAGNOSIS"),
        (None, "DIAGNOSIS"),
        (" ", None),
    ]
    return [{"term": term, "category": category} for term, category in entries]


def note_questions(sample_rows, rng):
    texts = [
        None,
        "",
        "?!",
        "w0",
        "W0 w0",
        "w99 w100 w179",
        "unheard w180",
        "é1234567890",
        "١٢٣٤٥٦٧٨٩٠ w7",
    ]
    return [*({"text": text} for text in texts), {"text": "w0", "tenant_id": "T1"}]


def write_with_edge_case_rows(sample_dir: Path, output_dir: Path) -> None:
    """Write each sample table to `output_dir`, appending edge-case rows from the function named after the table."""
    for table_name in SCHEMAS:
        sample_table = pq.read_table(sample_dir / f"{table_name}.parquet")
        edge_case_table = build_arrow_table(
            table_name,
            globals()[table_name](sample_table.to_pylist(), random.Random(table_name)),
            first_id=10**15,
        )
        pq.write_table(
            pa.concat_tables(
                [
                    sample_table.select(edge_case_table.schema.names).cast(
                        edge_case_table.schema
                    ),
                    edge_case_table,
                ]
            ),
            output_dir / f"{table_name}.parquet",
        )
