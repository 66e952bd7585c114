"""Boundary-value tests for the business rules. All patient data is synthetic."""

from __future__ import annotations

import pytest

from carelake.operators import claims, notes, patients
from carelake.operators.normalize import normalize
from carelake.sources.inputs import read_lines
from carelake.sources.ndjson import records
from carelake.storage.scratch import materialize
from tests.support import FIXED_NOW, claim, frame, lines, collect_sorted_rows, table


def test_normalize_is_idempotent(spark, odd_tables):
    normalized_df = materialize(
        normalize(records(read_lines(spark, odd_tables.folder)), FIXED_NOW).drop("doc")
    )
    assert collect_sorted_rows(
        normalize(records(normalized_df), FIXED_NOW), "line_id", "body"
    ) == collect_sorted_rows(normalized_df, "line_id", "body")


def test_denial_risk_under_default_and_custom_weights(spark):
    codes_per_claim = [["11111"], ["11111"] * 4, ["27447"], ["27447", *["11111"] * 3]]
    features_df = claims.with_features(
        records(lines(spark, [claim(*codes) for codes in codes_per_claim]))
    )
    assert collect_sorted_rows(
        claims.with_denial_risk(features_df),
        "risk_score",
        "risk_level",
        "recommendations",
    ) == [
        (0.15, "LOW", ""),
        (0.25, "LOW", "REVIEW_MODIFIERS"),
        (0.45, "MEDIUM", "VERIFY_LINKAGE"),
        (0.55, "MEDIUM", "ATTACH_NOTES,VERIFY_LINKAGE,REVIEW_MODIFIERS"),
    ]
    custom_rule = claims.DenialRule(
        base=0.1, high_cost=0.7, many_codes=0.5, high_cost_codes=("11111",)
    )
    assert collect_sorted_rows(
        claims.with_denial_risk(features_df, custom_rule),
        "line_id",
        "risk_score",
        "risk_level",
    ) == [
        (1, 0.8, "CRITICAL"),
        (2, 1.0, "CRITICAL"),
        (3, 0.1, "LOW"),
        (4, 1.0, "CRITICAL"),
    ]


def test_patient_risk_tier_lower_bounds_are_inclusive(spark):
    feature_rows = [
        (0, 0, 180, False),
        (1, 1, None, False),
        (1, 3, 181, False),
        (3, 0, 366, True),
    ]
    features_df = frame(
        spark,
        "ed_visits_90d int, chronic_count int, days_since_pcp int, has_sdoh boolean",
        feature_rows,
    )
    scored_rows = collect_sorted_rows(
        patients.with_risk(features_df), "risk_score", "risk_tier"
    )
    assert scored_rows == [(0, "LOW"), (25, "MEDIUM"), (50, "HIGH"), (75, "CRITICAL")]


def test_custom_chunk_size_covers_every_word(spark):
    notes_df = table(spark, "clinical_notes", [{"body": "a b c d e f"}])
    assert collect_sorted_rows(
        notes.chunk_notes(notes_df, size=3, overlap=1), "chunk_text"
    ) == [("a b c",), ("c d e",), ("e f",)]
    with pytest.raises(ValueError):
        notes.chunk_notes(notes_df, size=3, overlap=3)
