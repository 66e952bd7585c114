"""Queries that train models on historical data and score the remaining rows."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from carelake.models import denial_risk, diagnosis_codes, emergency_risk
from carelake.operators import documentation
from carelake.sources.inputs import read_lines, read_table
from carelake.sources.ndjson import records
from carelake.storage.workspace import Workspace

QUARTER_START = datetime(2026, 4, 1, tzinfo=UTC)
YEAR_START = datetime(2026, 1, 1, tzinfo=UTC)


def denial_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = QUARTER_START
) -> DataFrame:
    """Train on settled claims with a service date before the cutoff and predict denial probability for the rest."""
    history = read_table(spark, data_dir, "claim_history")
    model_path = _model_path(spark, "denial_risk")
    denial_risk.train(history, cutoff.date(), model_path)
    return denial_risk.score(
        history.where(~denial_risk.is_training_row(cutoff.date())), model_path
    )


def patient_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = QUARTER_START
) -> DataFrame:
    """Predict each patient's probability of an emergency visit in the quarter starting at the cutoff."""
    timeline = emergency_risk.build_timeline(read_lines(spark, data_dir))
    model_path = _model_path(spark, "emergency_risk")
    emergency_risk.train(timeline, cutoff, model_path)
    return emergency_risk.score(timeline, cutoff, model_path)


def diagnosis_code_suggestions(
    spark: SparkSession, data_dir: str, cutoff: datetime = YEAR_START
) -> DataFrame:
    """Train on coded notes written before the cutoff and suggest three diagnosis codes for each remaining note."""
    notes = diagnosis_codes.filter_non_blank_notes(
        read_table(spark, data_dir, "clinical_notes")
    )
    is_training = diagnosis_codes.is_training_note(cutoff)
    return diagnosis_codes.suggest_codes(
        notes.where(~is_training), diagnosis_codes.train(notes.where(is_training))
    )


def encounter_reason_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a diagnosis, with its supporting note, for each encounter that has notes but no reason code."""
    notes = diagnosis_codes.filter_non_blank_notes(
        read_table(spark, data_dir, "clinical_notes")
    )
    model = diagnosis_codes.train(notes)
    encounter_notes = notes.where("startswith(resource_ref, 'Encounter/')")
    gaps = documentation.encounter_gaps(
        records(read_lines(spark, data_dir), "Encounter")
    )
    suggestions = diagnosis_codes.suggest_codes(encounter_notes, model)
    return documentation.suggest_reasons(
        gaps,
        encounter_notes,
        suggestions,
        diagnosis_codes.filter_significant_cues(model),
    )


def _model_path(spark: SparkSession, name: str) -> str:
    return (Workspace.temporary(spark).models / name).path
