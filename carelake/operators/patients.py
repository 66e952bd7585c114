"""Stratify patients by risk for care outreach, based on their encounters and conditions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import variants as V
from carelake.functions.frames import join_lookup, top_n_per_group
from carelake.functions.numbers import score_to_band
from carelake.functions.text import concat_matching_labels, map_lookup
from carelake.functions.times import timestamp_literal, parse_iso, to_utc_date
from carelake.keys import BATCH_KEY
from carelake.operators import normalize
from carelake.operators.claims import HIGH_RISK_LEVELS
from carelake.operators.identity import referenced_patient_id
from carelake.sources.ndjson import doc_for_type, records

# ICD-10 categories: diabetes, hypertension, heart failure, COPD, asthma and chronic kidney disease.
CHRONIC_CATEGORIES = ("E11", "I10", "I50", "J44", "J45", "N18")
# ICD-10 categories of social determinants of health (SDOH).
SDOH_CATEGORIES = tuple(f"Z{number}" for number in range(55, 66))
EMERGENCY_WINDOW_DAYS = 90
# Minimum score for each tier. Scores below all thresholds are LOW.
TIER_THRESHOLDS = {"MEDIUM": 25, "HIGH": 50, "CRITICAL": 75}

HISTORY_COLUMNS = ["subject_id", "class_code", "started_at", "chronic_bits", "has_sdoh"]


def with_history(records: DataFrame) -> DataFrame:
    """Add ``HISTORY_COLUMNS``, the patient history fields derived from each encounter or condition.

    ``chronic_bits`` is a bitmask of active chronic categories, so a bitwise OR yields the distinct categories.
    """
    encounter = doc_for_type("Encounter")
    condition = doc_for_type("Condition")
    categories = F.transform(
        normalize.diagnosis_codings(condition)["code"],
        lambda code: F.substring(code, 1, 3),
    )

    def set_category_bit(bitmask: Column, category: Column) -> Column:
        bit = map_lookup(
            {name: 1 << index for index, name in enumerate(CHRONIC_CATEGORIES)},
            category,
            "int",
        )
        return bitmask.bitwiseOR(F.coalesce(bit, F.lit(0)))

    chronic_bits = F.aggregate("_categories", F.lit(0), set_category_bit)
    extracted = records.withColumns(
        {"_categories": categories, "_start": V.text(encounter, "$.period.start")}
    )
    return extracted.withColumns(
        {
            "subject_id": referenced_patient_id("subject"),
            "class_code": normalize.class_code(encounter),
            "started_at": parse_iso(F.col("_start")),
            "chronic_bits": F.when(
                normalize.clinical_status(condition) == "active", chronic_bits
            ).otherwise(0),
            "has_sdoh": F.arrays_overlap(
                "_categories", F.lit(list(SDOH_CATEGORIES))
            ).eqNullSafe(True),
        }
    ).drop("_categories", "_start")


def with_features(
    patients: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Add four risk features to rows with a ``patient_id``, using history from the same batch.

    History is aggregated to one row per patient before the join, so patients with many records do not cause skew.
    """
    days_ago = F.datediff(
        to_utc_date(timestamp_literal(as_of)), to_utc_date("started_at")
    )
    is_recent_ed_visit = (F.col("class_code") == "EMER") & days_ago.between(
        0, EMERGENCY_WINDOW_DAYS - 1
    )
    is_ambulatory_visit = (F.col("class_code") == "AMB") & (days_ago >= 0)
    by_patient = history.groupBy(
        *BATCH_KEY, F.col("subject_id").alias("patient_id")
    ).agg(
        F.count_distinct(F.when(is_recent_ed_visit, F.col("started_at")))
        .cast("int")
        .alias("ed_visits_90d"),
        F.bit_count(F.bit_or("chronic_bits")).alias("chronic_count"),
        F.min(F.when(is_ambulatory_visit, days_ago)).alias("days_since_pcp"),
        F.bool_or("has_sdoh").alias("has_sdoh"),
    )
    joined = join_lookup(
        patients,
        by_patient.where("patient_id IS NOT NULL"),
        [*BATCH_KEY, "patient_id"],
        "left",
    )
    return joined.fillna({"ed_visits_90d": 0, "chronic_count": 0, "has_sdoh": False})


def features(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Compute risk features for every Patient record in ``lines``."""
    patients = records(lines, "Patient").select(
        "line_id", *BATCH_KEY, V.record_id().alias("patient_id")
    )
    return with_features(
        patients, with_history(records(lines, "Encounter", "Condition")), as_of
    )


def with_risk(features: DataFrame) -> DataFrame:
    """Add ``risk_score`` (0 to 100), ``risk_tier`` and the main ``risk_factors``."""
    ed_visits = F.col("ed_visits_90d")
    chronic_count = F.col("chronic_count")
    days_since_pcp = F.col("days_since_pcp")
    factors = {
        "ED_USE": ed_visits >= 3,
        "CHRONIC": chronic_count >= 3,
        "CARE_GAP": days_since_pcp > 365,
        "SDOH": F.col("has_sdoh"),
    }
    score = (
        F.when(factors["ED_USE"], 35).when(ed_visits >= 1, 15).otherwise(0)
        + F.when(factors["CHRONIC"], 25).when(chronic_count >= 1, 10).otherwise(0)
        + F.when(factors["CARE_GAP"], 20).when(days_since_pcp > 180, 10).otherwise(0)
        + F.when(factors["SDOH"], 20).otherwise(0)
    )
    return features.withColumn("risk_score", score).withColumns(
        {
            "risk_tier": score_to_band(F.col("risk_score"), TIER_THRESHOLDS, "LOW"),
            "risk_factors": concat_matching_labels(factors),
            "requires_human_review": F.lit(True),
        }
    )


def outreach_list(scored: DataFrame, limit: int = 50) -> DataFrame:
    """Return the highest-scoring distinct HIGH and CRITICAL patients in each batch."""
    output_columns = ["patient_id", "risk_score", "risk_tier", "risk_factors"]
    high_risk = (
        scored.where(F.col("risk_tier").isin(*HIGH_RISK_LEVELS))
        .select(*BATCH_KEY, *output_columns)
        .distinct()
    )
    ranked = top_n_per_group(
        high_risk,
        BATCH_KEY,
        [F.desc("risk_score"), "patient_id"],
        limit,
        "outreach_rank",
    )
    return ranked.select(*BATCH_KEY, "outreach_rank", *output_columns)


def tier_summary(scored: DataFrame, batches: DataFrame) -> DataFrame:
    """Count scored patient records per risk tier for every batch in ``batches``."""
    counts = scored.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("patients_analyzed"),
        *(
            F.count_if(F.col("risk_tier") == tier).alias(f"{tier.lower()}_count")
            for tier in ("LOW", *TIER_THRESHOLDS)
        ),
    )
    return batches.join(counts, BATCH_KEY, "left").fillna(0)
