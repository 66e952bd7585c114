"""Record-level data quality checks, run on raw records before normalization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import variants as V
from carelake.functions.numbers import to_thousandths
from carelake.functions.text import (
    ascii_lower,
    map_lookup,
    is_full_match,
    empty_to_null,
    coalesce_array,
)
from carelake.functions.times import parse_iso
from carelake.keys import BATCH_TYPE_KEY
from carelake.terminology import CODE_PATTERNS

# Top-level fields that FHIR R4 requires for each resource type.
REQUIRED_FIELDS = {
    "Patient": ["id", "name", "birthDate", "gender"],
    "Encounter": ["id", "status", "class", "subject"],
    "Claim": [
        "id",
        "status",
        "type",
        "use",
        "patient",
        "created",
        "provider",
        "priority",
        "insurance",
    ],
    "Condition": ["id", "clinicalStatus", "code", "subject"],
    "Procedure": ["id", "status", "code", "subject"],
    "Observation": ["id", "status", "code", "subject"],
    "Coverage": ["id", "status", "beneficiary", "payor"],
    "Organization": ["id", "name"],
    "Practitioner": ["id", "name"],
}

# Data elements from USCDI v3 (United States Core Data for Interoperability).
USCDI_FIELDS = {
    "Patient": ["birthDate", "gender", "name", "address", "telecom", "identifier"],
    "Encounter": ["type", "period", "reasonCode"],
    "Condition": ["code", "onsetDateTime", "clinicalStatus", "verificationStatus"],
    "Procedure": ["code", "performedDateTime"],
    "Observation": ["code", "effectiveDateTime", "valueQuantity"],
}

# The FHIR R4 value sets for `status`.
STATUS_VALUES = {
    "Encounter": [
        "planned",
        "arrived",
        "triaged",
        "in-progress",
        "onleave",
        "finished",
        "cancelled",
        "entered-in-error",
        "unknown",
    ],
    "Claim": ["active", "cancelled", "draft", "entered-in-error"],
    "Condition": [
        "active",
        "recurrence",
        "relapse",
        "inactive",
        "remission",
        "resolved",
    ],
    "Procedure": [
        "preparation",
        "in-progress",
        "not-done",
        "on-hold",
        "stopped",
        "completed",
        "entered-in-error",
        "unknown",
    ],
    "Observation": [
        "registered",
        "preliminary",
        "final",
        "amended",
        "corrected",
        "cancelled",
        "entered-in-error",
        "unknown",
    ],
}

CODED_TYPES = ("Condition", "Procedure", "Observation")
COMPLETENESS_DEPTH = 5


def check_records(parsed: DataFrame) -> DataFrame:
    """Add result columns for all row-level quality checks.

    Non-record lines pass through without failing any check. Unused check columns are pruned and never computed.
    """
    coded_doc = F.when(F.col("resource_type").isin(*CODED_TYPES), F.col("doc"))
    is_encounter = F.col("resource_type") == "Encounter"
    extracted = parsed.withColumns(
        {
            "_keys": V.keys("doc"),
            "_texts": V.view(
                "doc",
                "$",
                "struct<id:string,status:string,period:struct<start:string,`end`:string>>",
            ),
            "_suspect": V.may_hold_falsy_member("body"),
            "_codings": coalesce_array(
                V.view(
                    coded_doc,
                    "$.code.coding",
                    "array<struct<system:string,code:string>>",
                )
            ),
        }
    ).withColumns(
        {
            "_filled": F.when(F.col("_suspect"), _populated_fields()).otherwise(
                F.col("_keys")
            ),
            "_start": F.when(is_encounter, empty_to_null("_texts.period.start")),
            "_end": F.when(is_encounter, empty_to_null("_texts.period.end")),
        }
    )
    valid_statuses = map_lookup(STATUS_VALUES, "resource_type", "array<string>")
    status = F.coalesce("_texts.status", F.lit(""))
    has_counted_key = F.exists("_keys", lambda key: ~key.startswith("_"))
    return extracted.select(
        *parsed.columns,
        F.isnotnull("doc").alias("is_record"),
        empty_to_null("_texts.id").alias("resource_id"),
        (has_counted_key & ~F.col("_suspect")).alias("surely_complete"),
        _missing_fields(REQUIRED_FIELDS).alias("missing_required"),
        F.size(_missing_fields(USCDI_FIELDS)).alias("uscdi_missing"),
        (
            F.isnotnull("doc")
            & F.array_contains(valid_statuses, status).eqNullSafe(False)
        ).alias("bad_status"),
        F.size("_codings").alias("total_codes"),
        F.size(F.filter("_codings", lambda coding: coding["system"] != "")).alias(
            "valid_codes"
        ),
        F.size(F.filter("_codings", _is_valid_for_system)).alias("strict_valid_codes"),
        _period_status(F.col("_start"), F.col("_end")).alias("period_verdict"),
    )


def field_presence_ratio(
    num_missing: Column, rules: dict[str, list[str]], num_rows: Column | int = 1
) -> Column:
    """Return the fraction of expected fields that are present, or 1 for a resource type with no rule."""
    expected = (
        map_lookup(
            {name: len(fields) for name, fields in rules.items()},
            "resource_type",
            "bigint",
        )
        * num_rows
    )
    return F.coalesce(F.try_divide(expected - num_missing, expected), F.lit(1.0))


def has_invalid_period() -> Column:
    """Return whether a checked encounter's period is unparseable or reversed. Open-ended periods are valid."""
    return F.col("period_verdict").isin("UNREADABLE", "REVERSED")


def count_keys(parsed: DataFrame) -> DataFrame:
    """Replace ``doc`` with the counts ``total_keys`` and ``present_keys`` (keys with a non-empty value).

    Objects deeper than COMPLETENESS_DEPTH and everything under a key that starts with ``_`` are excluded.
    The remaining columns form the grouping key, so they must uniquely identify each row and should be few.

    The document is exploded level by level into one row per leaf. Each key is counted on its first descendant
    leaf, and only leaves can be empty. This uses codegen, which is several times faster than nested higher-order
    functions, and the leaf rows are partially aggregated before the shuffle.
    """
    id_cols = [name for name in parsed.columns if name != "doc"]
    nodes = parsed.selectExpr(*id_cols, "doc AS node", "false AS keyed", "0 AS keys")
    is_counted_key = "coalesce(NOT startswith(key, '_'), false)"
    for _ in range(COMPLETENESS_DEPTH + 1):
        nodes = V.explode_children(nodes, "node").selectExpr(
            *id_cols,
            f"CASE WHEN pos IS NULL THEN node WHEN key IS NULL OR {is_counted_key} THEN value END AS node",
            f"if(pos IS NULL, keyed, {is_counted_key}) AS keyed",
            f"if(pos > 0, 0, keys) + int({is_counted_key}) AS keys",
        )
    empty = F.count_if(F.col("keyed") & V.is_empty("node"))
    return nodes.groupBy(*id_cols).agg(
        F.sum("keys").alias("total_keys"), (F.sum("keys") - empty).alias("present_keys")
    )


def line_checks(parsed: DataFrame) -> DataFrame:
    """Select the per-line check results used to build scores and issues, along with ``doc``."""
    return check_records(parsed).select(
        "line_id",
        *BATCH_TYPE_KEY,
        "is_record",
        F.isnotnull("reject_reason").alias("malformed"),
        "resource_id",
        F.size("missing_required").alias("required_missing"),
        F.array_join(F.slice("missing_required", 1, 3), ",").alias("first_missing"),
        "uscdi_missing",
        "total_codes",
        "valid_codes",
        "bad_status",
        has_invalid_period().alias("bad_period"),
        "surely_complete",
        "doc",
    )


def measure_lines(parsed: DataFrame) -> DataFrame:
    """Run :func:`line_checks` and replace ``doc`` with the record's completeness in thousandths.

    Document traversal is skipped when the raw text shows that a record has no empty values.
    """
    is_complete = F.col("surely_complete")
    key_counts = count_keys(
        line_checks(parsed).withColumn("doc", F.when(~is_complete, F.col("doc")))
    )
    metrics = key_counts.withColumn(
        "completeness", F.when(is_complete, 1000).otherwise(completeness())
    )
    return metrics.drop("surely_complete", "total_keys", "present_keys")


def completeness() -> Column:
    """Return the fraction of populated keys in thousandths, or 0 if there are no keys."""
    return F.coalesce(
        to_thousandths(F.try_divide("present_keys", "total_keys")), F.lit(0)
    )


def _missing_fields(rules: dict[str, list[str]]) -> Column:
    return coalesce_array(
        F.array_except(map_lookup(rules, "resource_type", "array<string>"), "_filled")
    )


def _populated_fields() -> Column:
    """Return the top-level fields that appear in any rule and are not null, empty, 0 or false."""
    names = sorted(
        {
            name
            for rules in (REQUIRED_FIELDS, USCDI_FIELDS)
            for fields in rules.values()
            for name in fields
        }
    )
    return F.map_keys(
        F.map_filter(
            V.members("doc"), lambda name, value: name.isin(names) & V.is_truthy(value)
        )
    )


def _is_valid_for_system(coding: Column) -> Column:
    system = ascii_lower(coding["system"])
    code = F.coalesce(coding["code"], F.lit(""))
    checks = (
        F.when(system.contains(name), is_full_match(code, pattern))
        for name, pattern in CODE_PATTERNS.items()
    )
    return F.coalesce(*checks, system != "")


def _period_status(start: Column, end: Column) -> Column:
    in_order = (parse_iso(start) <= parse_iso(end)).cast("int")
    status = F.get(F.array(F.lit("REVERSED"), F.lit("OK")), in_order)
    return F.when(F.isnull(start) | F.isnull(end), "OPEN").otherwise(
        F.coalesce(status, F.lit("UNREADABLE"))
    )
