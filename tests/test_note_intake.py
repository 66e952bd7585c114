"""Tests for incremental note ingestion into the search index. All notes, names and identifiers are synthetic."""

from __future__ import annotations

import hmac
import re

import pytest
from pyspark.sql import functions as F

from carelake.__main__ import main
from carelake.functions.keyed_hash import keyed_hash
from carelake.plans import note_intake
from carelake.plans.note_index import search_index
from carelake.sources import registry
from carelake.storage.workspace import Workspace
from tests.support import (
    FIXED_NOW,
    INDEX_KEY,
    frame,
    collect_sorted_rows,
    snapshot_tables,
    table,
    write_tables,
)

ACTIVE_TENANTS = [
    {"tenant_id": name, "item": {"status": {"S": "ACTIVE"}, "baa": {"S": "signed"}}}
    for name in ("t1", "t2")
]
TERMS = [
    {"term": "Zelda", "category": "GIVEN_NAME"},
    {"term": "Quorvath", "category": "FAMILY_NAME"},
    {"term": "heart failure", "category": "DIAGNOSIS", "code": "I50"},
    {"term": "gout", "category": "DIAGNOSIS", "code": "M10"},
]
NOTES_BY_LOAD = {
    "first": [
        {
            "note_id": 1,
            "body": "Zelda Quorvath, MRN: kx7781 and 987-65-4329, has gout. [PHI]",
        },
        {"note_id": 2, "body": " \n"},
        {"note_id": 3, "tenant_id": "stranger", "body": "confidential gout"},
        {"note_id": 4, "tenant_id": "t2", "body": "Zelda has gout"},
    ],
    "second": [{"note_id": 5, "body": "well " * 99 + "heart failure and gout"}],
}
EXPECTED_REPORT = [
    (1, 1, "INDEXED", 5, "M10"),
    (2, 0, "EMPTY", None, None),
    (3, 0, "DENIED", None, None),
    (4, 1, "INDEXED", 1, "M10"),
    (5, 1, "INDEXED", 0, ""),
    (5, 2, "INDEXED", 0, "I50,M10"),
]


def ingest_notes(
    workspace: Workspace, load_id: str, notes: list[dict] | None = None
) -> None:
    spark = workspace.spark
    notes_df = table(spark, "clinical_notes", notes or NOTES_BY_LOAD[load_id])
    terms_df = table(spark, "terminology", TERMS)
    tenants_df = registry.parse_tenants(table(spark, "tenant_registry", ACTIVE_TENANTS))
    note_intake.take_in_load(
        load_id, notes_df, terms_df, tenants_df, workspace, FIXED_NOW
    )


def collect_report_rows(workspace: Workspace) -> list[tuple]:
    return collect_sorted_rows(
        note_intake.build_intake_report(workspace),
        "note_id",
        "chunk_no",
        "outcome",
        "masked_words",
        "codes",
    )


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Workspace:
    """Return a workspace with both loads ingested, failing if the second reads index data written by the first."""
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("notes")), INDEX_KEY)
    ingest_notes(workspace, "first")
    with pytest.MonkeyPatch.context() as patch:
        for index_table in (
            workspace.chunks,
            workspace.chunk_terms,
            workspace.note_mentions,
        ):
            patch.setattr(
                index_table,
                "_scan",
                lambda *_: pytest.fail("An earlier load was read."),
            )
        ingest_notes(workspace, "second")
    return workspace


def test_ingestion_records_note_outcomes_and_audit_events(loaded):
    assert collect_report_rows(loaded) == EXPECTED_REPORT
    assert collect_sorted_rows(loaded.skipped_notes.read(), "note_id", "reason") == [
        (2, None),
        (3, "NOT_REGISTERED"),
    ]
    events_df = loaded.audit_events.read().where(
        "batch_id = 'first' AND tenant_id != 't2'"
    )
    assert collect_sorted_rows(events_df, "tenant_id", "event_type", "item_count") == [
        ("stranger", "TENANT_DENIED", None),
        ("t1", "NOTES_INDEXED", 1),
        ("t1", "PHI_ACCESS_INITIATED", 2),
        ("t1", "TENANT_AUTHENTICATED", None),
    ]


def test_phi_is_searchable_but_never_stored_in_plaintext(spark, loaded):
    stored_words = set(re.findall(r"[^\W_]+", str(snapshot_tables(loaded)).lower()))
    assert "gout" in stored_words
    assert stored_words.isdisjoint(
        {"zelda", "quorvath", "kx7781", "987", "65", "4329", "confidential"}
    )
    term_tenant_pairs = set(
        collect_sorted_rows(loaded.chunk_terms.read(), "term", "tenant_id")
    )
    assert len(dict(term_tenant_pairs)) == len(term_tenant_pairs)

    results_df = search_index(
        table(spark, "note_questions", [{"text": "quorvath KX7781"}]), loaded, FIXED_NOW
    )
    assert collect_sorted_rows(results_df, "note_id", "score", "passage") == [
        (1, 1, "[PHI] " * 4 + "and [PHI] has gout. [PHI]")
    ]


def test_index_rejects_missing_short_or_mismatched_key(spark, loaded):
    for key, expected_error in (
        (None, "needs a secret"),
        (b"short", "needs a secret"),
        (INDEX_KEY[::-1], "another"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            search_index(
                table(spark, "note_questions", []),
                Workspace(spark, loaded.root.path, key),
                FIXED_NOW,
            )


@pytest.mark.parametrize("key", [INDEX_KEY, INDEX_KEY * 5])
def test_keyed_hash_matches_hmac_and_hides_key_from_query_plan(spark, capsys, key):
    words = ["", "gout", "é😀" * 40]
    hashed_df = frame(spark, "word string", list(zip(words))).withColumn(
        "hash", keyed_hash(spark, key, F.col("word"))
    )
    expected_digests = [
        int.from_bytes(hmac.digest(key, word.encode(), "sha256")[:8], signed=True)
        for word in words
    ]
    assert collect_sorted_rows(hashed_df) == list(zip(words, expected_digests))
    hashed_df.explain(extended=True)
    assert (
        bytes(byte ^ 0x36 for byte in INDEX_KEY).hex()
        not in capsys.readouterr().out.lower()
    )


def test_loads_are_resumable_idempotent_and_order_independent(loaded, out, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    ingest_notes(out, "second")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(out.chunk_terms, "append", raise_interrupted)
        ingest_notes(out, "first")
    assert (
        out.audit_events.read()
        .where("batch_id = 'first' AND event_type = 'PHI_ACCESS_INITIATED'")
        .count()
        == 2
    )
    ingest_notes(out, "first")

    monkeypatch.setattr(
        note_intake,
        "index_notes",
        lambda *_: pytest.fail("A finished load was indexed again."),
    )
    ingest_notes(out, "first")
    expected = {
        name: [row for row in rows if "SEARCHED" not in row]
        for name, rows in snapshot_tables(loaded).items()
    }
    assert snapshot_tables(out) == expected


def test_cli_uses_key_file_and_reingested_note_replaces_previous_version(out, tmp_path):
    tables = {
        "tenant_registry": ACTIVE_TENANTS,
        "terminology": TERMS,
        "note_questions": [{"text": "gout"}],
    }
    folder = write_tables(
        tmp_path / "in", clinical_notes=NOTES_BY_LOAD["first"][:2], **tables
    )
    (tmp_path / "key").write_bytes(INDEX_KEY)
    cli_args = [
        "--input",
        folder,
        "--output",
        out.root.path,
        "--index-key-file",
        str(tmp_path / "key"),
    ]
    main(["index-notes", *cli_args])
    assert collect_report_rows(out) == EXPECTED_REPORT[:2]

    ingest_notes(
        out,
        "corrections",
        [{"note_id": 1, "body": None}, {"note_id": 2, "body": "gout"}],
    )
    assert collect_report_rows(out) == [
        (1, 0, "EMPTY", None, None),
        (2, 1, "INDEXED", 0, "M10"),
    ]
    main(["search-notes", *cli_args])
    assert collect_sorted_rows(out.answers.read(), "note_id", "passage") == [
        (2, "gout")
    ]
