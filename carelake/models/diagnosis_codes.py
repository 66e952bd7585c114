"""Suggest diagnosis codes for notes using a sparse naive Bayes model stored as a table.

The model keeps only *cues*: terms that co-occur with a code significantly more often than expected by chance.
Common words are not cues for any code, so scoring a note involves only a few codes regardless of how many exist.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup, union_all
from carelake.functions.text import is_blank
from carelake.functions.times import timestamp_literal
from carelake.operators.notes import terms
from carelake.storage.scratch import materialize

NUM_SUGGESTIONS = 3
# A cue must pass a G-test at p = 0.01 and meet the minimum lift (observed count over expected count).
MIN_SIGNIFICANCE = 6.63
MIN_LIFT = 1.5

# Sentinel term added once per note. Its counts give the code priors, and it marks the most frequent codes as fallbacks.
_ALL_NOTES_TERM = ""


def filter_non_blank_notes(notes_df: DataFrame) -> DataFrame:
    """Return the notes whose body is not blank."""
    return notes_df.where(~is_blank("body"))


def is_training_note(cutoff: datetime) -> Column:
    """Return whether a note has a diagnosis code and was authored before the cutoff."""
    return (
        (F.col("diagnosis_code") != "")
        & (F.col("authored_at") < timestamp_literal(cutoff))
    ).eqNullSafe(True)


def train(notes_df: DataFrame) -> DataFrame:
    """Train the model on non-blank notes that have a diagnosis code.

    Returns ``(term, code, evidence, significance, prior)`` rows, where ``evidence`` is a log-likelihood ratio.
    """
    labeled_df = filter_non_blank_notes(notes_df).where("diagnosis_code != ''")
    terms_df = labeled_df.select(
        F.col("diagnosis_code").alias("code"), _explode_note_terms()
    )
    counts_df = materialize(
        terms_df.groupBy("term", "code").agg(F.count("*").alias("seen"))
    )
    is_sentinel = F.col("term") == _ALL_NOTES_TERM
    agg_exprs = [
        F.sum("seen").alias("code_terms"),
        F.sum(F.when(is_sentinel, F.col("seen"))).alias("code_notes"),
    ]
    total_terms, total_notes = counts_df.agg(*agg_exprs).first()
    code_stats_df = (
        counts_df.groupBy("code")
        .agg(*agg_exprs)
        .withColumn("prior", F.col("code_notes") / total_notes)
    )
    term_stats_df = counts_df.groupBy("term").agg(F.sum("seen").alias("term_total"))

    observed = F.col("seen")
    expected = F.col("term_total") * (F.col("code_terms") / total_terms)
    stats_df = join_lookup(
        join_lookup(counts_df.where(~is_sentinel), term_stats_df, ["term"]),
        code_stats_df,
        ["code"],
    )
    cues_df = stats_df.where(observed >= expected * MIN_LIFT).select(
        "term",
        "code",
        F.log((observed + 1) / (expected + 1)).alias("evidence"),
        (2 * (observed * F.log(observed / expected) - (observed - expected))).alias(
            "significance"
        ),
        "prior",
    )
    top_codes_df = code_stats_df.orderBy(F.desc("prior"), "code").limit(NUM_SUGGESTIONS)
    fallback_df = top_codes_df.select(
        F.lit(_ALL_NOTES_TERM).alias("term"),
        "code",
        F.lit(0.0).alias("evidence"),
        "prior",
    )
    return materialize(
        union_all(cues_df.where(F.col("significance") >= MIN_SIGNIFICANCE), fallback_df)
    )


def filter_significant_cues(
    model_df: DataFrame, min_significance: float = 15.0
) -> DataFrame:
    """Return the cues significant enough to count as mentions of their diagnosis."""
    return model_df.where(F.col("significance") >= min_significance)


def suggest_codes(notes_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return the most likely codes for each note's body, with their ``confidence``, for a medical coder to review.

    Evidence is summed in fixed point (millionths), so identical bodies produce exactly the same results.
    """
    cue_matches_df = join_lookup(
        notes_df.select("note_id", F.explode(terms("body")).alias("term")),
        model_df,
        ["term"],
    )
    top_codes = [
        row.asDict()
        for row in model_df.where(F.col("term") == _ALL_NOTES_TERM).take(
            NUM_SUGGESTIONS
        )
    ]
    fallback = F.from_json(
        F.lit(json.dumps(top_codes)),
        "array<struct<code:string,evidence:double,prior:double>>",
    )
    matches_df = union_all(
        cue_matches_df, notes_df.select("note_id", F.inline(fallback))
    )
    evidence = F.sum(F.rint(F.col("evidence") * 1e6)) / 1e6
    candidates_df = matches_df.groupBy("note_id", "code", "prior").agg(
        evidence.alias("evidence")
    )
    candidate = F.struct(
        (-F.log("prior") - F.col("evidence")).alias("surprise"), "code", "prior"
    )
    ranked_df = candidates_df.groupBy("note_id").agg(
        F.sort_array(F.collect_list(candidate)).alias("codes")
    )

    min_surprisal = F.get("codes", 0)["surprise"]

    def relative_odds(entry: Column) -> Column:
        return F.exp(min_surprisal - entry["surprise"])

    # Codes with no cue in the note keep their prior. The 1e-9 epsilon stops rounding from pushing confidence above 1.
    remaining_prior = F.greatest(
        F.aggregate("codes", F.lit(1.0), lambda acc, entry: acc - entry["prior"]),
        F.lit(0.0),
    )
    candidate_odds = F.aggregate(
        "codes", F.lit(1e-9), lambda acc, entry: acc + relative_odds(entry)
    )
    normalizer = candidate_odds + remaining_prior * F.exp(min_surprisal)
    suggestions = F.transform(
        F.slice("codes", 1, NUM_SUGGESTIONS),
        lambda entry: F.struct(
            (-relative_odds(entry) / F.col("total")).alias("doubt"),
            entry["code"].alias("code"),
        ),
    )
    suggestions_df = ranked_df.withColumn("total", normalizer).select(
        "note_id", F.posexplode(F.sort_array(suggestions)).alias("position", "choice")
    )
    return suggestions_df.selectExpr(
        "note_id",
        "position + 1 AS suggestion_rank",
        "choice.code AS suggested_code",
        "abs(choice.doubt) AS confidence",
        "true AS requires_human_review",
    )


def _explode_note_terms() -> Column:
    return F.explode(F.array_append(terms("body"), _ALL_NOTES_TERM)).alias("term")
