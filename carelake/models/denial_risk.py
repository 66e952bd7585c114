"""Predict claim denial probability with a model trained on settled claims."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import create_null_row
from carelake.functions.text import ascii_lower, is_blank, coalesce_array, strip
from carelake.functions.vectors import DIMENSIONS, is_valid_embedding, l2_normalize
from carelake.models import logistic
from carelake.operators.claims import DEFAULT_RULE, PRIOR_AUTH_CODES, risk_level
from carelake.storage.scratch import materialize

NUM_HASHED_FEATURES = 1 << 13
PENALTIES = (100.0, 10.0, 1.0)
VALIDATION_DAYS = 91


def is_training_row(cutoff: date) -> Column:
    """Return whether a claim is paid or denied and has a service date before the cutoff."""
    return (
        F.col("outcome").isin("PAID", "DENIED") & (F.col("service_date") < cutoff)
    ).eqNullSafe(True)


def train(history_df: DataFrame, cutoff: date, path: str) -> None:
    """Train on settled claims with a service date before the cutoff and save the model to the new directory ``path``.

    The L2 penalty is tuned on a time-based split, holding out the last quarter before the cutoff for validation.
    """
    labeled_df = with_features(history_df.where(is_training_row(cutoff))).withColumn(
        "label", F.col("outcome") == "DENIED"
    )
    labeled_df = materialize(labeled_df.select("features", "label", "service_date"))
    baseline_df = with_features(
        create_null_row(history_df.sparkSession, history_df.schema)
    )
    is_holdout = F.col("service_date") >= cutoff - timedelta(days=VALIDATION_DAYS)
    penalty = logistic.select_best_penalty(
        labeled_df.where(~is_holdout),
        labeled_df.where(is_holdout),
        baseline_df,
        PENALTIES,
    )
    logistic.fit(labeled_df, baseline_df, path, penalty)


def score(claims_df: DataFrame, path: str) -> DataFrame:
    """Predict each claim's ``denial_probability`` and ``risk_level`` using the saved model."""
    return logistic.with_probability(
        with_features(claims_df), path, "denial_probability"
    ).select(
        "claim_key",
        "tenant_id",
        "denial_probability",
        risk_level(F.col("denial_probability")).alias("risk_level"),
        F.lit(True).alias("requires_human_review"),
    )


def with_features(claims_df: DataFrame) -> DataFrame:
    """Add a ``features`` vector built only from fields available before adjudication.

    Categorical features are hashed, so no encoder is fitted and unseen payers or codes need no special handling.
    """

    def feature_token(name: str, value: Column | str) -> Column:
        return F.concat_ws("=", F.lit(name), ascii_lower(strip(value)))

    def code_tokens(name: str) -> Column:
        return F.transform(coalesce_array(name), lambda code: feature_token(name, code))

    codes = F.array_compact(coalesce_array("cpt_codes"))
    is_unauthorized = is_blank("authorization_id")
    flags = {
        "unauthorized": is_unauthorized,
        "lacks_needed_authorization": is_unauthorized
        & F.arrays_overlap(codes, F.lit(list(PRIOR_AUTH_CODES))),
        "high_cost": DEFAULT_RULE.has_high_cost(codes),
        "many_codes": DEFAULT_RULE.has_many_codes(codes),
    }
    scalar_tokens = F.array(
        *(
            feature_token(name, name)
            for name in ("payer", "provider_location", "documentation_status")
        ),
        *(feature_token(name, flag.cast("string")) for name, flag in flags.items()),
    )
    log_amount = F.log10(F.greatest(F.col("billed_amount").cast("double"), F.lit(1.0)))
    zero_vector = F.array_repeat(F.lit(0.0), DIMENSIONS)
    embedding = F.when(
        is_valid_embedding("embedding"), l2_normalize(F.col("embedding"))
    ).otherwise(zero_vector)
    numeric_features = array_to_vector(F.array_append(embedding, log_amount))
    inputs_df = claims_df.select(
        "*",
        F.array_distinct(
            F.concat(
                scalar_tokens, code_tokens("cpt_codes"), code_tokens("icd10_codes")
            )
        ).alias("tokens"),
        numeric_features.alias(
            "numbers", metadata={"ml_attr": {"num_attrs": DIMENSIONS + 1}}
        ),
    )
    hashed_df = HashingTF(
        inputCol="tokens", outputCol="categories", numFeatures=NUM_HASHED_FEATURES
    ).transform(inputs_df)
    assembled_df = VectorAssembler(
        inputCols=["categories", "numbers"], outputCol="features"
    ).transform(hashed_df)
    # Keep only the vector size: VectorAssembler's per-feature column metadata would be serialized with every task.
    size_metadata = {"ml_attr": {"num_attrs": NUM_HASHED_FEATURES + DIMENSIONS + 1}}
    return assembled_df.select(
        *claims_df.columns, F.col("features").alias("features", metadata=size_metadata)
    )
