"""Retrieval queries over past denials and clinical notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.algorithms.nearest import approximate_matches
from carelake.models import diagnosis_codes
from carelake.operators import entities, notes, precedents
from carelake.plans.note_index import index_notes, search_index
from carelake.plans.note_intake import build_intake_report, take_in_by_quarter
from carelake.queries import AS_OF
from carelake.sources import registry
from carelake.sources.inputs import read_table
from carelake.storage.workspace import Workspace


def similar_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar past denials for each open claim, within the same tenant."""
    return precedents.similar_denials(read_table(spark, data_dir, "claim_history"))


def similar_denials_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``similar_denials``, but using approximate nearest neighbor search over each tenant's history."""
    return precedents.similar_denials(
        read_table(spark, data_dir, "claim_history"), search=approximate_matches
    )


def denial_precedent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the denial codes of each open claim's most similar past denials."""
    return precedents.aggregate_precedent_codes(similar_denials(spark, data_dir))


def denial_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each tenant's past denials into up to eight clusters."""
    return precedents.cluster_denials(read_table(spark, data_dir, "claim_history"))


def note_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's three most relevant notes for each open claim."""
    history = read_table(spark, data_dir, "claim_history")
    return precedents.supporting_notes(
        history, read_table(spark, data_dir, "clinical_notes")
    )


def note_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split notes into 100-word chunks with a 20-word overlap."""
    return notes.chunk_notes(read_table(spark, data_dir, "clinical_notes")).drop(
        "patient_id"
    )


def note_chunk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each tenant's note chunk index and return its entries with citations."""
    workspace = _build_indexed_workspace(spark, data_dir)
    term_counts = (
        workspace.chunk_terms.read()
        .groupBy(*notes.CHUNK_KEY)
        .agg(F.count("*").alias("term_count"))
    )
    entries = workspace.chunks.read().select(
        *notes.CHUNK_KEY, "doc_type", "resource_ref", notes.citation().alias("citation")
    )
    return entries.join(term_counts, notes.CHUNK_KEY, "left").fillna({"term_count": 0})


def note_passage_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five passages from the tenant's index for each reviewer question, with PHI masked."""
    questions = read_table(spark, data_dir, "note_questions")
    return search_index(
        questions, _build_indexed_workspace(spark, data_dir), AS_OF
    ).drop("citation")


def note_entity_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract clinical and PHI entity mentions from each note."""
    return entities.extract(
        read_table(spark, data_dir, "clinical_notes"),
        read_table(spark, data_dir, "terminology"),
    )


def note_intake_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run tenant validation and indexing on the notes one quarter at a time, and return each note's outcome."""
    clinical_notes, terminology = (
        read_table(spark, data_dir, name) for name in ("clinical_notes", "terminology")
    )
    tenants = registry.parse_tenants(read_table(spark, data_dir, "tenant_registry"))
    workspace = Workspace.temporary(spark)
    take_in_by_quarter(clinical_notes, terminology, tenants, workspace, AS_OF)
    return build_intake_report(workspace)


def claim_supporting_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find any passages in the patient's notes that support each diagnosis on an open claim."""
    clinical_notes, history = (
        read_table(spark, data_dir, name)
        for name in ("clinical_notes", "claim_history")
    )
    cues = diagnosis_codes.filter_significant_cues(
        diagnosis_codes.train(clinical_notes)
    )
    return notes.find_supporting_passages(
        history, notes.chunk_notes(clinical_notes), cues
    )


def _build_indexed_workspace(spark: SparkSession, data_dir: str) -> Workspace:
    workspace = Workspace.temporary(spark)
    index_notes(
        read_table(spark, data_dir, "clinical_notes"),
        read_table(spark, data_dir, "terminology"),
        workspace,
    )
    return workspace
