"""Embedding similarity search that matches open claims to past denials and patient notes.

Searches are scoped to a single tenant. Matches below the ``confident`` similarity threshold are flagged, not dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.algorithms.clustering import kmeans_by_group
from carelake.algorithms.nearest import exact_matches
from carelake.functions.vectors import is_valid_embedding, l2_normalize
from carelake.keys import PATIENT_KEY

SIMILARITY_THRESHOLD = 0.7

_OPEN = "outcome IS NULL"
_DENIED = "outcome = 'DENIED'"


def filter_open_claims(history: DataFrame) -> DataFrame:
    """Return the claims that the payer has not yet adjudicated."""
    return history.where(_OPEN)


def similar_denials(
    history: DataFrame,
    limit: int = 5,
    search: Callable[..., DataFrame] = exact_matches,
    confident: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find the denied claims most similar to each open claim, using the given ``search`` function."""
    group_cols = ["tenant_id"]
    claims, denials = (
        _vectors(history.where(predicate), "claim_key", group_cols)
        for predicate in (_OPEN, _DENIED)
    )
    matches = search(claims, denials, group_cols, limit)
    denial_codes = history.where(_DENIED).selectExpr(
        "claim_key AS match_id", "denial_code"
    )
    return matches.join(denial_codes, "match_id").selectExpr(
        "query_id AS claim_key",
        "match_rank",
        "match_id AS precedent_key",
        "denial_code",
        "similarity",
        f"similarity < {confident} AS low_confidence",
    )


def aggregate_precedent_codes(
    matches: DataFrame, confident: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Compute denial code frequencies and the mean similarity across each claim's matches."""
    by_code = matches.groupBy(
        "claim_key", F.coalesce("denial_code", F.lit("UNKNOWN")).alias("denial_code")
    ).agg(
        F.count("*").cast("int").alias("match_count"),
        F.sum(F.rint(F.col("similarity") * 1e6)).alias("millionths"),
    )
    claim_window = Window.partitionBy("claim_key")
    total_matches = F.sum("match_count").over(claim_window)
    confidence = F.sum("millionths").over(claim_window) / (total_matches * 1e6)
    return by_code.select(
        "claim_key",
        "denial_code",
        "match_count",
        (F.col("match_count") / total_matches).alias("frequency"),
        confidence.alias("search_confidence"),
        (confidence < confident).alias("low_confidence"),
    )


def supporting_notes(
    history: DataFrame,
    notes: DataFrame,
    limit: int = 3,
    confident: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Find the patient's most similar notes for each open claim, returning source references but no note text."""
    has_patient = "patient_id IS NOT NULL"
    claims = _vectors(
        filter_open_claims(history).where(has_patient), "claim_key", PATIENT_KEY
    )
    matches = exact_matches(
        claims,
        _vectors(notes.where(has_patient), "note_id", PATIENT_KEY),
        PATIENT_KEY,
        limit,
    )
    return matches.join(
        notes.selectExpr("note_id AS match_id", "doc_type", "resource_ref"), "match_id"
    ).selectExpr(
        "query_id AS claim_key",
        "match_rank",
        "match_id AS note_id",
        "doc_type",
        "resource_ref",
        "similarity",
        f"similarity < {confident} AS low_confidence",
    )


def cluster_denials(history: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Cluster each tenant's denied claims with k-means to identify recurring patterns."""
    denials = _vectors(history.where(_DENIED), "claim_key", ["tenant_id"])
    normalized = denials.withColumn("vector", l2_normalize(F.col("vector")))
    return kmeans_by_group(normalized, "tenant_id", num_clusters).selectExpr(
        "id AS claim_key",
        "tenant_id",
        "cluster AS pattern_no",
        "size AS pattern_size",
        "distance",
    )


def _vectors(df: DataFrame, id_col: str, group_cols: list[str]) -> DataFrame:
    return df.where(is_valid_embedding("embedding")).selectExpr(
        *group_cols, f"{id_col} AS id", "embedding AS vector"
    )
