"""Train, save and apply logistic regression models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.workers import run_concurrently
from carelake.storage.scratch import materialize


def fit(train_df: DataFrame, baseline_df: DataFrame, path: str, penalty: float) -> None:
    """Fit a ridge logistic regression on ``(features, label)`` rows and save it to the new directory ``path``.

    ``baseline_df`` is a single row of uninformative features. It is added once per label, so training works even when
    a class has no examples. ``penalty`` is the inverse variance of the prior on each weight, so its effect decreases
    as the training set grows.
    """
    _fit_model(_add_prior_rows(train_df, baseline_df), penalty).save(path)


def select_best_penalty(
    train_df: DataFrame,
    validation_df: DataFrame,
    baseline_df: DataFrame,
    penalties: Sequence[float],
) -> float:
    """Return the penalty with the lowest squared error on the validation set, or the first if that set is empty."""
    augmented_df = _add_prior_rows(train_df, baseline_df)

    def compute_error(penalty: float) -> float:
        residual = vector_to_array(F.col("probability"))[1] - F.col("label").cast(
            "double"
        )
        return (
            _fit_model(augmented_df, penalty)
            .transform(validation_df)
            .agg(F.round(F.sum(residual * residual), 6))
            .first()[0]
            or 0.0
        )

    errors = run_concurrently(
        augmented_df.sparkSession,
        *(partial(compute_error, penalty) for penalty in penalties),
    )
    return penalties[errors.index(min(errors))]


def with_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Score ``features`` with the model saved at ``path`` and add the positive-class probability as ``output_col``."""
    scored_df = LogisticRegressionModel.load(path).transform(df)
    return scored_df.select(
        *df.columns,
        F.round(vector_to_array(F.col("probability"))[1], 6).alias(output_col),
    )


def _add_prior_rows(train_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    prior_df = baseline_df.select(
        "features", F.explode(F.lit([0.0, 1.0])).alias("label")
    )
    return materialize(
        train_df.select("features", F.col("label").cast("double")).unionByName(prior_df)
    )


def _fit_model(df: DataFrame, penalty: float) -> LogisticRegressionModel:
    return LogisticRegression(
        regParam=penalty / df.count(), standardization=False, maxIter=50, tol=1e-4
    ).fit(df)
