"""Data quality queries over raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.keys import BATCH_KEY, BATCH_TYPE_KEY
from carelake.operators import quality_checks as checks
from carelake.operators import quality_scores as scores
from carelake.operators.identity import find_dangling_references
from carelake.plans.screening import apply_quality_gate
from carelake.sources.inputs import read_lines
from carelake.sources.ndjson import parse_lines, records
from carelake.storage.workspace import Workspace


def quality_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of required fields and USCDI elements present in each record."""
    return _load_checked_records(spark, data_dir).select(
        "line_id",
        "resource_type",
        checks.field_presence_ratio(
            F.size("missing_required"), checks.REQUIRED_FIELDS
        ).alias("required_ratio"),
        checks.field_presence_ratio(F.col("uscdi_missing"), checks.USCDI_FIELDS).alias(
            "uscdi_ratio"
        ),
        F.array_join("missing_required", ",").alias("missing_required"),
    )


def quality_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records whose status is outside their type's value set, per batch and resource type."""
    grouped = _load_checked_records(spark, data_dir).groupBy(*BATCH_TYPE_KEY)
    return grouped.agg(
        F.count("*").alias("record_count"),
        F.count_if("bad_status").alias("status_failures"),
    )


def quality_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count codings that have a system and those whose code is valid for it, per batch and coded resource type."""
    grouped = _load_checked_records(spark, data_dir, *checks.CODED_TYPES).groupBy(
        *BATCH_TYPE_KEY
    )
    return grouped.agg(
        *(
            F.sum(name).alias(name)
            for name in ("total_codes", "valid_codes", "strict_valid_codes")
        )
    )


def quality_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each encounter starts no later than it ends."""
    return _load_checked_records(spark, data_dir, "Encounter").select(
        "line_id",
        *BATCH_KEY,
        F.col("period_verdict").alias("verdict"),
        (~checks.has_invalid_period()).alias("consistent"),
    )


def quality_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of keys with a non-empty value in each record."""
    key_counts = checks.count_keys(
        records(read_lines(spark, data_dir)).select("line_id", "doc")
    )
    return key_counts.withColumn("completeness", checks.completeness() / 1000)


def quality_type_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five quality metrics and the overall score per batch and resource type."""
    type_scores = scores.type_scores(
        scores.tally(checks.measure_lines(parse_lines(read_lines(spark, data_dir))))
    )
    return type_scores.select(
        *BATCH_TYPE_KEY,
        "record_count",
        "duplicate_count",
        *scores.WEIGHTS,
        "quality_score",
        "skipped",
    )


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's top issues, limited to 10 per resource type and 20 in total."""
    return scores.top_issues(
        checks.line_checks(parse_lines(read_lines(spark, data_dir)))
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass, warn on or block each batch based on its score, writing accepted and blocked records separately."""
    outcomes = apply_quality_gate(
        read_lines(spark, data_dir), Workspace.temporary(spark)
    )
    return outcomes.drop("line_count", "malformed_count")


def dangling_patient_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced patients that have no Patient record in the same tenant."""
    return find_dangling_references(read_lines(spark, data_dir))


def _load_checked_records(
    spark: SparkSession, data_dir: str, *resource_types: str
) -> DataFrame:
    return checks.check_records(records(read_lines(spark, data_dir), *resource_types))
