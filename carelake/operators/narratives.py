"""Generate denial-risk narratives for billing staff.

Spark aggregates the evidence. The text is generated by a caller-supplied language model, or from a plain
template if none is given. Risk scores and levels never depend on the model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup
from carelake.functions.text import strip_to_null
from carelake.keys import BATCH_KEY
from carelake.storage.scratch import materialize
from carelake.storage.sizing import in_small_tasks

PROMPT_INSTRUCTION = (
    "Write a short denial-risk assessment of this claim for a billing specialist, who makes the decision. "
    "Use only the facts below.\n\n"
)
REASON_SENTENCES = {
    "HIGH_COST": "It includes a high-cost procedure.",
    "MANY_CODES": "It combines an unusual number of procedures.",
    "ATTACH_NOTES": "Attach the clinical notes.",
    "VERIFY_LINKAGE": "Confirm that a diagnosis supports each procedure.",
    "REVIEW_MODIFIERS": "Check the modifiers.",
}


@dataclass(frozen=True)
class LanguageModel:
    """A model ``name`` and a picklable function that answers a batch of prompts on an executor."""

    name: str
    answer: Callable[[list[str]], list[str]]


def denial_stats_by_code(history: DataFrame) -> DataFrame:
    """Return ``settled`` and ``denied`` claim counts and the most common denial reason per tenant and CPT code."""
    is_denied = F.col("outcome") == "DENIED"
    billed_codes = history.where(F.col("outcome").isin("PAID", "DENIED")).select(
        "tenant_id",
        is_denied.alias("denied"),
        F.when(is_denied, strip_to_null("denial_reason")).alias("reason"),
        F.explode(F.array_distinct(F.array_compact("cpt_codes"))).alias("cpt_code"),
    )
    by_reason = billed_codes.groupBy("tenant_id", "cpt_code", "reason").agg(
        F.count("*").alias("claims"), F.count_if("denied").alias("denials")
    )
    return by_reason.groupBy("tenant_id", "cpt_code").agg(
        F.sum("claims").alias("settled"),
        F.sum("denials").alias("denied"),
        F.max_by(
            "reason", F.when(F.isnotnull("reason"), F.struct("denials", "reason"))
        ).alias("usual_reason"),
    )


@in_small_tasks
def assessments(
    scored: DataFrame, history: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Generate a ``narrative`` per scored claim, attributed in ``written_by``. The model receives no patient data."""
    output_columns = ["line_id", *BATCH_KEY, "claim_id", "risk_score", "risk_level"]
    claims = materialize(
        scored.select(
            *output_columns, "cpt_codes", "claim_amount", "reasons", "recommendations"
        )
    )
    billed_codes = claims.select(
        "line_id", "tenant_id", F.explode("cpt_codes").alias("cpt_code")
    )
    denial_summary = F.concat_ws(
        " ",
        F.format_string(
            "Of %d settled claims with CPT %s, %d were denied.",
            "settled",
            "cpt_code",
            "denied",
        ),
        F.concat(F.lit("The commonest reason was: "), "usual_reason", F.lit(".")),
    )
    smoothed_rate = (F.col("denied") / (F.col("settled") + 1)).alias("rate")
    code_stats = denial_stats_by_code(history).select(
        "tenant_id", "cpt_code", smoothed_rate, denial_summary.alias("record")
    )
    # Materialized claims are compact enough that Spark would broadcast them. The left side of a left join cannot be.
    highest_risk = (
        join_lookup(billed_codes, code_stats, ["tenant_id", "cpt_code"], "left")
        .groupBy("line_id")
        .agg(F.max_by("record", F.struct("rate", "cpt_code")).alias("record"))
    )
    highest_risk = materialize(highest_risk).hint("merge")

    labels = F.split(F.concat_ws(",", "reasons", "recommendations"), ",")
    intro_template = (
        "The claim bills %.2f USD for %d CPT codes. Its denial risk is %s (%.2f)."
    )
    evidence = F.concat_ws(
        " ",
        F.format_string(
            intro_template,
            "claim_amount",
            F.size("cpt_codes"),
            "risk_level",
            "risk_score",
        ),
        "record",
        *(
            F.when(F.array_contains(labels, label), sentence)
            for label, sentence in REASON_SENTENCES.items()
        ),
    )
    narrative = evidence
    if model:
        generate = model.answer
        generate_udf = F.arrow_udf(
            lambda prompts: pa.array(generate(prompts.to_pylist()), pa.string()),
            "string",
        )
        narrative = generate_udf.asNondeterministic()(
            F.concat(F.lit(PROMPT_INSTRUCTION), evidence)
        )
    return claims.join(highest_risk, "line_id", "left").select(
        *output_columns,
        narrative.alias("narrative"),
        F.lit(model.name if model else "template").alias("written_by"),
        F.lit(True).alias("requires_human_review"),
    )
