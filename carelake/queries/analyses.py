"""Queries that analyze claims, patients and documentation, and route the findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.keys import BATCH_KEY
from carelake.operators import claims, documentation, findings, narratives, patients
from carelake.plans import analysis
from carelake.queries import AS_OF
from carelake.sources.inputs import read_lines, read_table
from carelake.sources.ndjson import distinct_batches, records
from carelake.storage.workspace import Workspace


def claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's procedure codes, diagnosis codes, payer and amount."""
    return _load_claim_features(spark, data_dir).select(
        "line_id",
        *BATCH_KEY,
        "claim_id",
        F.array_join("cpt_codes", ",").alias("cpt_codes"),
        F.size("cpt_codes").alias("cpt_count"),
        F.array_join("icd_codes", ",").alias("icd_codes"),
        "payer_ref",
        "claim_amount",
    )


def claim_denial_risk(
    spark: SparkSession, data_dir: str, rule: claims.DenialRule = claims.DEFAULT_RULE
) -> DataFrame:
    """Score each claim's denial risk using the given rule, with reasons and recommendations."""
    risk_cols = [
        "risk_score",
        "risk_level",
        "reasons",
        "recommendations",
        "confidence",
        "requires_human_review",
    ]
    scored = claims.with_denial_risk(_load_claim_features(spark, data_dir), rule)
    return scored.select("line_id", *BATCH_KEY, "claim_id", "claim_amount", *risk_cols)


def claim_modifier_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each billed procedure that may need a bilateral or laterality modifier."""
    return claims.modifier_warnings(_load_claim_features(spark, data_dir))


def claim_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim counts and amounts by tenant and risk level, under both the default and strict weights."""
    rules = {"default": claims.DEFAULT_RULE, "strict": claims.STRICT_RULE}
    return claims.risk_exposure(_load_claim_features(spark, data_dir), rules)


def claim_narrative_review(
    spark: SparkSession, data_dir: str, model: narratives.LanguageModel | None = None
) -> DataFrame:
    """Generate a narrative assessment of each claim using the language model, or a template if none is given."""
    scored = claims.with_denial_risk(_load_claim_features(spark, data_dir))
    return narratives.assessments(
        scored, read_table(spark, data_dir, "claim_history"), model
    )


def prior_auth_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters and claims that may need prior authorization."""
    return claims.prior_auth_flags(
        records(read_lines(spark, data_dir), "Encounter", "Claim")
    )


def patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's emergency visits, chronic conditions, care gap and social risk."""
    return patients.features(read_lines(spark, data_dir), AS_OF)


def patient_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's outreach score, risk tier and main risk factors."""
    scored = patients.with_risk(patient_features(spark, data_dir))
    return scored.select(
        "line_id",
        *BATCH_KEY,
        "patient_id",
        "risk_score",
        "risk_tier",
        "risk_factors",
        "requires_human_review",
    )


def patient_outreach_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-risk patients in each batch."""
    return patients.outreach_list(patient_risk_scores(spark, data_dir))


def patient_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's patients by risk tier."""
    batches = distinct_batches(read_table(spark, data_dir, "resource_lines"))
    return patients.tier_summary(patient_risk_scores(spark, data_dir), batches)


def encounter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documentation gaps for each encounter."""
    return documentation.encounter_gaps(
        records(read_lines(spark, data_dir), "Encounter")
    )


def documentation_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 worst-documented encounters in each batch, along with batch totals."""
    return documentation.gap_report(records(read_lines(spark, data_dir), "Encounter"))


def merged_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-severity finding for each claim, patient and encounter."""
    return findings.merge_findings(findings.assess(read_lines(spark, data_dir), AS_OF))


def analyze_and_route(
    spark: SparkSession, data_dir: str, rule: claims.DenialRule = claims.DEFAULT_RULE
) -> DataFrame:
    """Run the three analyses, route each batch to review or the dashboard, and return its totals and route."""
    lines = read_lines(spark, data_dir)
    routes = analysis.analyze_and_route(
        lines, distinct_batches(lines), Workspace.temporary(spark), AS_OF, rule
    )
    return routes.drop("updated_at", "total_encounters")


def review_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue every CRITICAL or HIGH batch for review and return the queued messages."""
    lines = read_lines(spark, data_dir)
    out = Workspace.temporary(spark)
    routes, merged = analysis.analyze(lines, distinct_batches(lines), AS_OF)
    analysis.enqueue(routes, merged, out, AS_OF)
    return out.review_queue.read().drop("task_id")


def _load_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims.with_features(records(read_lines(spark, data_dir), "Claim"))
