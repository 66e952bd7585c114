"""Maintain and query each tenant's search index of note chunks.

The index contains no plaintext PHI: passages are masked, and terms are hashed with the workspace's ``index_key``.
Names and record numbers remain searchable because query terms are hashed in the same way.
"""

from __future__ import annotations

import hmac
from datetime import datetime

from pyspark.sql import DataFrame

from carelake.functions.frames import drop_matching
from carelake.functions.workers import run_concurrently
from carelake.operators import audit_events, entities, notes
from carelake.operators.entities import TermIndex
from carelake.storage.scratch import materialize, scratch_scope
from carelake.storage.sizing import in_small_tasks
from carelake.storage.tables import Table
from carelake.storage.workspace import Workspace

MIN_KEY_BYTES = 16


@scratch_scope()
@in_small_tasks
def index_notes(
    clinical_notes: DataFrame, terminology: DataFrame | TermIndex, out: Workspace
) -> None:
    """Write the notes' mentions, masked passages and terms, replacing their existing index entries.

    Each note is registered in ``known_notes`` before its rows are written. A load of entirely new notes can therefore
    append without reading earlier loads, while retrying an interrupted load replaces its partial output. Empty notes
    are removed from the index.
    """
    key = _get_validated_key(out)
    out.known_notes.recover()
    note_keys = clinical_notes.select(*notes.NOTE_KEY)
    existing_keys = materialize(out.known_notes.read_matching(note_keys))
    all_new = existing_keys.isEmpty()
    mentions, _ = run_concurrently(
        out.spark,
        lambda: materialize(entities.extract(clinical_notes, terminology)),
        lambda: out.known_notes.append(
            drop_matching(note_keys, existing_keys, notes.NOTE_KEY)
        ),
    )

    def write(table: Table, df: DataFrame) -> None:
        if all_new:
            table.append(df)
        else:
            table.replace(df, existing_keys)

    run_concurrently(
        out.spark,
        lambda: write(out.note_mentions, mentions),
        lambda: write(
            out.chunks,
            notes.build_masked_passages(
                clinical_notes, entities.build_mask_spans(clinical_notes, mentions)
            ),
        ),
        lambda: write(
            out.chunk_terms, notes.embed_chunks(notes.chunk_notes(clinical_notes), key)
        ),
    )


def search_index(
    questions: DataFrame,
    out: Workspace,
    as_of: datetime,
    limit: int = 5,
    score_threshold: float = 0.7,
) -> DataFrame:
    """Return the top-ranked passages, with citations, for ``(question_id, tenant_id, asked_by, text)`` rows.

    Each question is logged before the search runs. Matches below ``score_threshold`` are flagged, not dropped.
    """
    key = _get_validated_key(out)
    out.audit_events.insert_new(audit_events.search_events(questions, as_of))
    tenants = questions.select("tenant_id").distinct()
    chunks, postings = (
        table.read_matching(tenants) for table in (out.chunks, out.chunk_terms)
    )
    return notes.search(questions, chunks, postings, key, limit, score_threshold)


def _get_validated_key(out: Workspace) -> bytes:
    """Validate and return the index key. It must match the original key, or searches would silently return nothing."""
    if len(out.index_key or b"") < MIN_KEY_BYTES:
        raise ValueError(
            f"The note index needs a secret index key of at least {MIN_KEY_BYTES} random bytes."
        )
    digest = hmac.new(out.index_key, b"key check", "sha256").hexdigest()
    stored = out.root.read("_index_key_check")
    if not stored:
        out.root.write("_index_key_check", digest.encode())
    elif stored != digest:
        raise ValueError("The note index was built with another index key.")
    return out.index_key
