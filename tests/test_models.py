"""Tests for model accuracy on held-out data and for data leakage. All notes are synthetic."""

from __future__ import annotations

from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.models import denial_risk, diagnosis_codes, emergency_risk
from carelake.operators import claims, narratives
from carelake.operators.narratives import LanguageModel, assessments
from carelake.queries import analyses, learning
from carelake.queries.learning import QUARTER_START
from carelake.sources.inputs import read_lines, read_table
from carelake.sources.ndjson import records
from tests.brute_force.normalization import normalized
from tests.brute_force.values import Tables, group_by, id_of, iso_time, text
from tests.support import (
    FIXED_NOW,
    assert_same_rows,
    claim,
    lines,
    collect_sorted_rows,
    table,
    write_tables,
)


def assert_prediction_quality(
    probabilities: list[float], outcomes: list[bool], min_auc: float
) -> None:
    scores = np.array(probabilities)
    labels = np.array(outcomes)
    auc = (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2
    assert auc >= min_auc
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.08)


@pytest.mark.parametrize(("scale", "least_auc"), [("sf0.01", 0.65), ("sf0.1", 0.75)])
def test_denial_model_predicts_held_out_denials(spark, samples, scale, least_auc):
    outcomes = {
        row.claim_key: row.outcome for row in Tables(samples / scale).claim_history
    }
    predictions = collect_sorted_rows(
        learning.denial_risk_model(spark, str(samples / scale)),
        "claim_key",
        "denial_probability",
    )
    labeled_predictions = [
        (probability, outcomes[key] == "DENIED")
        for key, probability in predictions
        if outcomes[key]
    ]
    assert_prediction_quality(*zip(*labeled_predictions), least_auc)


def test_denial_model_scores_edge_case_claims_without_label_leakage(
    spark, odd_tables, tmp_path
):
    history_df = read_table(spark, odd_tables.folder, "claim_history")
    cutoff = QUARTER_START.date()
    is_held_out = ~F.coalesce(F.col("service_date") < cutoff, F.lit(False))
    relabeled_df = history_df.withColumns(
        {
            name: F.when(is_held_out, "DENIED").otherwise(F.col(name))
            for name in ("outcome", "denial_code")
        }
    )
    results = []
    for name, claims_df in (("plain", history_df), ("tampered", relabeled_df)):
        denial_risk.train(claims_df, cutoff, str(tmp_path / name))
        results.append(denial_risk.score(claims_df, str(tmp_path / name)))
    assert_same_rows(results[0], collect_sorted_rows(results[1]))
    assert results[0].where("denial_probability BETWEEN 0 AND 1").count() == len(
        odd_tables.claim_history
    )


def test_denial_model_predicts_even_odds_without_training_data(spark, tmp_path):
    unlabeled_df = table(spark, "claim_history", [{}])
    denial_risk.train(unlabeled_df, QUARTER_START.date(), str(tmp_path / "model"))
    assert collect_sorted_rows(
        denial_risk.score(unlabeled_df, str(tmp_path / "model")), "denial_probability"
    ) == [(0.5,)]


def test_emergency_model_predicts_next_quarter_visits(spark, samples):
    tables = Tables(samples / "sf0.01")
    emergency_patients = set()
    for line in tables.records("Encounter"):
        start = iso_time(text(line.doc, "period", "start"))
        if (
            start
            and QUARTER_START <= start < FIXED_NOW
            and text(normalized(line), "class", "code") == "EMER"
        ):
            emergency_patients.add(
                (line.tenant_id, text(line.doc, "subject", "reference"))
            )
    predictions = collect_sorted_rows(learning.patient_risk_model(spark, tables.folder))
    assert [row[:2] for row in predictions] == sorted(
        {
            (line.tenant_id, id_of(line))
            for line in filter(id_of, tables.records("Patient"))
        }
    )
    assert_prediction_quality(
        [row[2] for row in predictions],
        [(row[0], f"Patient/{row[1]}") in emergency_patients for row in predictions],
        0.78,
    )


def test_emergency_model_ignores_events_after_cutoff(spark, odd_tables, tmp_path):
    timeline_df = emergency_risk.build_timeline(read_lines(spark, odd_tables.folder))
    pre_cutoff_df = timeline_df.where(
        F.col("is_birth") | (F.col("happened_at") < QUARTER_START)
    )
    results = []
    for name, events_df in (("all", timeline_df), ("earlier", pre_cutoff_df)):
        emergency_risk.train(events_df, QUARTER_START, str(tmp_path / name))
        results.append(
            emergency_risk.score(events_df, QUARTER_START, str(tmp_path / name))
        )
    assert_same_rows(results[0], collect_sorted_rows(results[1]))


def test_diagnosis_suggestions_meet_top_3_accuracy_threshold(spark, samples):
    labels = {
        note.note_id: note.diagnosis_code
        for note in Tables(samples / "sf0.01").clinical_notes
    }
    suggestions_by_note = group_by(
        collect_sorted_rows(
            learning.diagnosis_code_suggestions(spark, str(samples / "sf0.01"))
        ),
        lambda row: row[0],
    )
    for rows in suggestions_by_note.values():
        assert [row[1] for row in rows] == [1, 2, 3] and rows == sorted(
            rows, key=lambda row: (-row[3], row[2])
        )
        assert 0 < sum(row[3] for row in rows) <= 1
    assert (
        mean(
            labels[note_id] in [row[2] for row in rows]
            for note_id, rows in suggestions_by_note.items()
            if labels[note_id]
        )
        >= 0.75
    )


def test_suggestions_per_note_are_limited_to_codes_seen_in_training(spark):
    labeled_notes = [
        {"body": "wheeze " * 50, "diagnosis_code": "J45"},
        *[{"body": "thirst " * 50, "diagnosis_code": "E11"}] * 2,
    ]
    unlabeled_df = table(
        spark,
        "clinical_notes",
        [{"body": body} for body in ("Wheeze " * 5000, "12345")],
    )
    model = diagnosis_codes.train(table(spark, "clinical_notes", labeled_notes))
    suggestions = collect_sorted_rows(
        diagnosis_codes.suggest_codes(unlabeled_df, model),
        "note_id",
        "suggestion_rank",
        "suggested_code",
    )
    assert suggestions == [(1, 1, "J45"), (1, 2, "E11"), (2, 1, "E11"), (2, 2, "J45")]
    assert diagnosis_codes.suggest_codes(
        unlabeled_df, diagnosis_codes.train(unlabeled_df.limit(0))
    ).isEmpty()


def test_missing_encounter_reason_is_suggested_from_linked_notes(spark, tmp_path):
    labeled_notes = [
        {"body": "wheeze " * 50, "diagnosis_code": "J45"},
        {"body": "thirst " * 50, "diagnosis_code": "E11"},
    ]
    linked_notes = [
        ("t1", "e1", "thirst"),
        ("t1", "e1", "wheeze wheeze"),
        ("t2", "e2", "thirst"),
        ("t1", "e3", "thirst"),
    ]
    linked_notes += [("t1", "e2", "Parking validated."), ("t1", "e2", "Denies wheeze.")]
    notes = [
        {
            "tenant_id": tenant_id,
            "resource_ref": f"Encounter/{encounter_id}",
            "body": body,
        }
        for tenant_id, encounter_id, body in linked_notes
    ]
    encounters = [{"id": "e1"}, {"id": "e2"}, {"id": "e3", "reasonCode": ["given"]}, {}]
    folder = write_tables(
        tmp_path,
        clinical_notes=notes + labeled_notes,
        resource_lines=[
            {"resource_type": "Encounter", "body": encounter}
            for encounter in encounters
        ],
    )
    suggestions_df = learning.encounter_reason_suggestions(spark, folder)
    assert collect_sorted_rows(
        suggestions_df, "encounter_id", "suggested_code", "note_id"
    ) == [("e1", "J45", 2)]


def test_narratives_cite_only_same_tenant_history(spark):
    scored_df = claims.with_denial_risk(
        claims.with_features(records(lines(spark, [claim("99214", "11111"), claim()])))
    )
    settled_claims = [
        {"cpt_codes": ["99214"], "outcome": "DENIED", "denial_reason": "No referral"},
        {"cpt_codes": ["99214", "11111"], "outcome": "PAID"},
        {"cpt_codes": ["11111"], "outcome": "DENIED", "tenant_id": "t2"},
    ]
    history_df = table(spark, "claim_history", settled_claims)
    expected_phrases = {
        "MEDIUM",
        "Of 2 settled claims with CPT 99214, 1 were",
        "No referral",
    }
    template_df = assessments(scored_df, history_df).select(
        "line_id", "written_by", "narrative"
    )
    assert_same_rows(
        template_df,
        [(1, "template", expected_phrases), (2, "template", {"0 CPT codes", "LOW"})],
    )

    # Stub language model that echoes each prompt.
    echo_model = LanguageModel(
        "echo", lambda prompts: [f"Answer to: {prompt}" for prompt in prompts]
    )
    generated_df = assessments(scored_df, history_df, echo_model).select(
        "line_id", "written_by", "narrative"
    )
    assert_same_rows(
        generated_df,
        [(1, "echo", {"Answer to", *expected_phrases}), (2, "echo", {"Answer to"})],
    )


def test_every_claim_has_a_narrative_with_author(spark, odd_tables):
    narrative_rows = collect_sorted_rows(
        analyses.claim_narrative_review(spark, odd_tables.folder),
        "line_id",
        "written_by",
        "narrative",
    )
    assert [row[:2] for row in narrative_rows if row[2]] == [
        (line.line_id, "template") for line in odd_tables.records("Claim")
    ]


def test_narratives_never_broadcast_claims(spark, monkeypatch, capsys):
    session = spark.newSession()
    original_materialize = narratives.materialize
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    scored_df = claims.with_denial_risk(
        claims.with_features(records(lines(session, [claim("10007", "99999")])))
    )
    column_exprs = (
        "'t1' AS tenant_id",
        "'DENIED' AS outcome",
        "md5(string(id)) AS denial_reason",
    )
    history_df = original_materialize(
        session.range(20_000).selectExpr(
            *column_exprs, "array(string(id)) AS cpt_codes"
        )
    )
    monkeypatch.setattr(
        narratives, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    narratives_df = assessments(scored_df, history_df)
    narratives_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert_same_rows(
        narratives_df.select("narrative"),
        [({"Of 1 settled claims with CPT 10007, 1 were denied."},)],
    )
