"""Predict the probability that a patient visits an emergency department (ED) in the next quarter.

The model is trained on features as of one quarter before the cutoff, with labels from the quarter that follows.
Scoring uses features as of the cutoff. No data dated on or after the cutoff is used.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import variants as V
from carelake.functions.frames import create_null_row
from carelake.functions.times import timestamp_literal, parse_iso
from carelake.keys import PATIENT_KEY
from carelake.models import logistic
from carelake.operators.normalize import standardize_birth_date
from carelake.operators.patients import with_history
from carelake.sources.ndjson import doc_for_type, records
from carelake.storage.scratch import materialize

QUARTER = timedelta(days=91)


def build_timeline(lines_df: DataFrame) -> DataFrame:
    """Return timestamped birth, encounter and condition events per tenant and patient, deduplicated across batches."""
    is_patient = F.col("resource_type") == "Patient"
    onset = V.text(doc_for_type("Condition"), "$.onsetDateTime")
    birth_date = standardize_birth_date(V.text(doc_for_type("Patient"), "$.birthDate"))
    history_df = with_history(records(lines_df, "Patient", "Encounter", "Condition"))
    events_df = history_df.withColumn("dated", F.coalesce(onset, birth_date)).select(
        "tenant_id",
        F.when(is_patient, V.record_id())
        .otherwise(F.col("subject_id"))
        .alias("patient_id"),
        is_patient.alias("is_birth"),
        F.coalesce("started_at", parse_iso(F.col("dated"))).alias("happened_at"),
        "class_code",
        "chronic_bits",
        "has_sdoh",
    )
    return materialize(events_df.distinct()).where("patient_id IS NOT NULL")


def train(timeline_df: DataFrame, cutoff: datetime, path: str) -> None:
    """Train on labels from the last quarter before the cutoff and save the model to the new directory ``path``."""
    history_df = timeline_df.where(
        F.col("is_birth") | (F.col("happened_at") < timestamp_literal(cutoff))
    )
    baseline_df = create_null_row(
        timeline_df.sparkSession, timeline_df.schema
    ).withColumn("is_birth", F.lit(True))
    logistic.fit(
        _build_labeled_features(history_df, cutoff - QUARTER),
        _build_labeled_features(baseline_df, cutoff),
        path,
        penalty=1.0,
    )


def score(timeline_df: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Predict each patient's ``ed_probability`` for the quarter starting at the cutoff using the saved model."""
    scored_df = logistic.with_probability(
        _build_labeled_features(timeline_df, cutoff).drop("label"),
        path,
        "ed_probability",
    )
    return scored_df.select(
        *PATIENT_KEY, "ed_probability", F.lit(True).alias("requires_human_review")
    )


def _build_labeled_features(timeline_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build each patient's point-in-time ``features`` and a ``label`` marking an ED visit in the following quarter."""
    quarters_ago_expr = (
        F.unix_seconds(timestamp_literal(as_of)) - F.unix_seconds("happened_at")
    ) / QUARTER.total_seconds()
    quarters_ago = F.col("quarters_ago")
    is_past = quarters_ago > 0

    def count_visits(class_code: str, lower: int, upper: int) -> Column:
        return F.count_if(
            (F.col("class_code") == class_code)
            & (quarters_ago > lower)
            & (quarters_ago <= upper)
        )

    features = [
        F.log1p(count_visits("EMER", 0, 2)),
        F.log1p(count_visits("EMER", 0, 1)),
        F.log1p(count_visits("IMP", 0, 2)),
        F.least(count_visits("AMB", 0, 4), F.lit(1)),
        F.bit_count(F.bit_or(F.when(is_past, F.col("chronic_bits")))),
        F.bool_or(is_past & F.col("has_sdoh")),
        F.max(
            F.when(
                F.col("is_birth") & quarters_ago.between(0, 480),
                quarters_ago / 400 - 0.5,
            )
        ),
    ]
    vector = array_to_vector(
        F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
    )
    features_df = (
        timeline_df.withColumn("quarters_ago", quarters_ago_expr)
        .groupBy(*PATIENT_KEY)
        .agg(
            vector.alias("features"),
            (count_visits("EMER", -1, 0) > 0).alias("label"),
            F.bool_or("is_birth").alias("is_patient"),
        )
    )
    return features_df.where("is_patient").drop("is_patient")
