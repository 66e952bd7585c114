"""Rule-based review of claims before they are billed: denial risk, modifiers and prior authorization.

These operators accept raw or normalized records and infer missing code systems the same way normalization does.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import variants as V
from carelake.functions.numbers import score_to_band, round_money, sum_money
from carelake.functions.text import ascii_lower, concat_matching_labels, coalesce_array
from carelake.keys import BATCH_KEY
from carelake.operators import normalize
from carelake.sources.ndjson import doc_for_type

# CPT codes for procedures that can be performed on either side of the body.
BILATERAL_CODES = ("27447", "27446", "29881", "29882")
# CPT codes, encounter classes and the amount threshold for which payers commonly require prior authorization.
PRIOR_AUTH_CODES = (
    "27447",
    "27446",
    "70553",
    "43239",
    "43240",
    "29827",
    "29826",
    "62322",
    "62323",
    "90837",
    "90834",
)
PRIOR_AUTH_CLASSES = ("IMP", "EMER")
PRIOR_AUTH_AMOUNT = 5000

# Minimum denial risk score for each level. Scores below all thresholds are LOW.
RISK_THRESHOLDS = {"MEDIUM": 0.3, "HIGH": 0.6, "CRITICAL": 0.8}
HIGH_RISK_LEVELS = ("HIGH", "CRITICAL")


@dataclass(frozen=True)
class DenialRule:
    """Scores a claim's denial risk as a base score plus weights for any high-cost code and for a high code count."""

    base: float = 0.15
    high_cost: float = 0.30
    many_codes: float = 0.10
    high_cost_codes: tuple[str, ...] = ("99215", "99214", "27447", "43239", "70553")
    usual_code_count: int = 3

    def has_high_cost(self, codes: Column) -> Column:
        return F.arrays_overlap(codes, F.lit(list(self.high_cost_codes)))

    def has_many_codes(self, codes: Column) -> Column:
        return F.size(codes) > self.usual_code_count

    def score(self, codes: Column) -> Column:
        """Return the risk score for an array of CPT codes, rounded to avoid floating-point error at the thresholds."""
        cost_weight = self.has_high_cost(codes).cast("int") * self.high_cost
        count_weight = self.has_many_codes(codes).cast("int") * self.many_codes
        return F.least(F.round(cost_weight + count_weight + self.base, 9), F.lit(1.0))


DEFAULT_RULE = DenialRule()
STRICT_RULE = DenialRule(base=0.20, high_cost=0.45, many_codes=0.20)


def risk_level(risk_score: Column) -> Column:
    """Map a denial risk score between 0 and 1 to LOW, MEDIUM, HIGH or CRITICAL."""
    return score_to_band(risk_score, RISK_THRESHOLDS, "LOW")


def id_or_unknown() -> Column:
    """Return the record id for display, or ``UNKNOWN`` if it is missing."""
    return F.coalesce(V.record_id(), F.lit("UNKNOWN"))


def with_features(records_df: DataFrame) -> DataFrame:
    """Add a claim's ``claim_id``, arrays of ``cpt_codes`` and ``icd_codes``, ``payer_ref`` and ``claim_amount``.

    The amount is the stated total, falling back to the sum of quantity times unit price over all line items.
    """
    doc = doc_for_type("Claim")

    def normalize_coding(coding: Column) -> Column:
        system = F.coalesce(
            normalize.item_system(coding["system"], coding["code"]),
            V.text(coding["system"]),
        )
        return V.build_struct(system=ascii_lower(system), code=coding["code"])

    def extract_codes(system_name: str) -> Column:
        return F.array_compact(
            F.filter("_codings", lambda coding: coding["system"].contains(system_name))[
                "code"
            ]
        )

    def add_item_charge(acc: Column, item: Column) -> Column:
        quantity = F.coalesce(V.number(item, "$.quantity.value"), F.lit(1.0))
        return acc + quantity * F.coalesce(
            V.number(item, "$.unitPrice.value"), F.lit(0.0)
        )

    total_charges = F.aggregate(
        coalesce_array(V.elements(doc, "$.item")), F.lit(0.0), add_item_charge
    )
    return (
        records_df.withColumn(
            "_codings", F.transform(normalize.item_codings(doc), normalize_coding)
        )
        .withColumns(
            {
                "claim_id": id_or_unknown(),
                "cpt_codes": extract_codes("cpt"),
                "icd_codes": extract_codes("icd"),
                "payer_ref": V.text(doc, "$.insurer.reference"),
                "claim_amount": round_money(
                    F.coalesce(V.number(doc, "$.total.value"), total_charges)
                ),
            }
        )
        .drop("_codings")
    )


def with_denial_risk(
    features_df: DataFrame, rule: DenialRule = DEFAULT_RULE
) -> DataFrame:
    """Add the ``risk_score`` and ``risk_level``, their ``reasons``, and ``recommendations`` for the biller."""
    codes = F.col("cpt_codes")
    score = F.col("risk_score")
    has_many_codes = rule.has_many_codes(codes)
    return features_df.withColumn("risk_score", rule.score(codes)).withColumns(
        {
            "risk_level": risk_level(score),
            "reasons": concat_matching_labels(
                {"HIGH_COST": rule.has_high_cost(codes), "MANY_CODES": has_many_codes}
            ),
            "recommendations": concat_matching_labels(
                {
                    "ATTACH_NOTES": score > 0.5,
                    "VERIFY_LINKAGE": score > 0.3,
                    "REVIEW_MODIFIERS": has_many_codes,
                }
            ),
            "confidence": F.least(F.lit(0.85), 1 - score / 10),
            "requires_human_review": F.lit(True),
        }
    )


def modifier_warnings(features_df: DataFrame) -> DataFrame:
    """Return one warning per billed code that may need a bilateral or laterality modifier."""
    billed_codes_df = features_df.select(
        "*", F.posexplode_outer("cpt_codes").alias("position", "cpt_code")
    )
    message = "CPT %s can be billed for one side or both: check whether it needs modifier -50, -RT or -LT."
    return billed_codes_df.where(F.col("cpt_code").isin(*BILATERAL_CODES)).select(
        "line_id",
        (F.col("position") + 1).alias("code_no"),
        "tenant_id",
        "claim_id",
        "cpt_code",
        F.format_string(message, "cpt_code").alias("message"),
    )


def risk_exposure(features_df: DataFrame, rules: Mapping[str, DenialRule]) -> DataFrame:
    """Aggregate claim counts and amounts by tenant, rule and risk level in a single pass over the claims."""
    scores = (
        V.build_struct(weight_set=name, score=rule.score(F.col("cpt_codes")))
        for name, rule in rules.items()
    )
    totals_df = (
        features_df.select("tenant_id", "claim_amount", F.inline(F.array(*scores)))
        .withColumn("risk_level", risk_level(F.col("score")))
        .groupBy("tenant_id", "weight_set", "risk_level")
        .agg(
            F.count("*").alias("claim_count"),
            sum_money(F.col("claim_amount")).alias("total_amount"),
        )
    )
    revenue_at_risk = F.when(
        F.col("risk_level").isin(*HIGH_RISK_LEVELS), F.col("total_amount")
    ).otherwise(0.0)
    return totals_df.withColumn("revenue_at_risk", revenue_at_risk)


def prior_auth_flags(records_df: DataFrame) -> DataFrame:
    """Return one row for each reason an encounter or claim may need prior authorization."""
    matched_codes = F.sort_array(
        F.array_intersect("cpt_codes", F.lit(list(PRIOR_AUTH_CODES)))
    )
    features_df = with_features(records_df).withColumns(
        {
            "class_code": normalize.class_code(doc_for_type("Encounter")),
            "procedures": F.array_join(matched_codes, ","),
        }
    )
    details = {
        "ENCOUNTER_CLASS": F.when(
            F.col("class_code").isin(*PRIOR_AUTH_CLASSES), F.col("class_code")
        ),
        "PROCEDURE": F.when(F.col("procedures") != "", F.col("procedures")),
        "HIGH_AMOUNT": F.when(F.col("claim_amount") >= PRIOR_AUTH_AMOUNT, ""),
    }
    reasons = F.array(
        *(
            V.build_struct(reason=reason, detail=detail)
            for reason, detail in details.items()
        )
    )
    flags_df = features_df.select("*", F.inline(reasons)).where("detail IS NOT NULL")
    return flags_df.selectExpr(
        "line_id",
        "reason",
        *BATCH_KEY,
        "claim_id AS item_id",
        "detail",
        "'REVIEW' AS urgency",
    )
