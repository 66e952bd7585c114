"""Normalize records to standard FHIR form without data loss.

Records are edited as VARIANT, so unknown keys, nulls and array order are preserved at every nesting level. Defaults
apply only to missing keys; null and empty values are treated as intentional and kept. Normalization is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake import terminology
from carelake.functions import variants as V
from carelake.functions.text import extract_digits, map_lookup, is_full_match, words
from carelake.functions.times import as_utc, normalize_compact_date

# Maps HL7 v2 patient classes to FHIR encounter classes.
CLASS_CODES = {"I": "IMP", "O": "AMB", "E": "EMER", "P": "PRENC"}
DEFAULT_CLASS = "AMB"

LINEAGE_SOURCE = "urn:carelake:normalize"
LINEAGE_TAGS = "urn:carelake:lineage"

_ICD_PREFIX_PATTERN = r"\A[A-Z]\d\d"
_CODINGS_SCHEMA = "array<struct<system:variant,code:string>>"

SystemRule = Callable[[Column, Column], Column]


def standardize_birth_date(text: Column) -> Column:
    """Format text as ``YYYY-MM-DD`` if its digits form a valid ``YYYYMMDD`` date; otherwise return it unchanged."""
    return F.coalesce(
        F.when(
            ~is_full_match(text, r"\d{4}-\d\d-\d\d"),
            normalize_compact_date(extract_digits(text)),
        ),
        text,
    )


def item_system(system: Column, code: Column) -> Column:
    """Infer a claim item's code system from the code format if its coding has no ``system`` (a VARIANT)."""
    inferred_system = F.when(
        is_full_match(code, terminology.CODE_PATTERNS["cpt"]), terminology.CPT
    )
    return F.when(
        ~V.is_truthy(system),
        inferred_system.when(code.rlike(_ICD_PREFIX_PATTERN), terminology.ICD_10_CM),
    )


def diagnosis_system(system: Column, code: Column) -> Column:
    """Infer ICD-10-CM for a condition coding with an ICD code but no ``system`` (a VARIANT), or a local ICD system."""
    system_text = V.text(system)
    is_implicit_icd = ~V.is_truthy(system) & code.rlike(_ICD_PREFIX_PATTERN)
    is_local_icd = ~system_text.contains("hl7") & system_text.rlike("(?i)icd")
    return F.when(is_implicit_icd | is_local_icd, terminology.ICD_10_CM)


def item_codings(doc: Column | str) -> Column:
    """Return the ``system`` (as VARIANT) and ``code`` of every coding across a claim's items, in order."""
    items = V.view(
        doc,
        "$.item",
        f"array<struct<productOrService:struct<coding:{_CODINGS_SCHEMA}>>>",
    )
    return F.coalesce(
        F.flatten(F.array_compact(items["productOrService"]["coding"])), F.array()
    )


def diagnosis_codings(doc: Column | str) -> Column:
    """Return the ``system`` (as VARIANT) and ``code`` of a condition's codings."""
    return F.coalesce(V.view(doc, "$.code.coding", _CODINGS_SCHEMA), F.array())


def count_inferred_systems(codings: Column, rule: SystemRule) -> Column:
    """Count the codings for which ``rule`` infers a system."""
    return F.size(
        F.filter(
            codings, lambda coding: F.isnotnull(rule(coding["system"], coding["code"]))
        )
    )


def class_needs_mapping(doc: Column) -> Column:
    """Check whether an encounter's class is plain text, or a coding with a code key but no system."""
    is_missing_system = F.isnotnull(V.value(doc, "$.class.code")) & ~V.is_truthy(
        V.value(doc, "$.class.system")
    )
    return F.isnotnull(V.text(doc, "$.class")) | is_missing_system


def class_code(doc: Column) -> Column:
    """Return an encounter's normalized class code."""
    class_text = V.text(doc, "$.class")
    raw_code = V.text(doc, "$.class.code")
    code_mapping = {**CLASS_CODES, **{code: code for code in CLASS_CODES.values()}}
    return (
        F.when(
            F.isnotnull(class_text),
            F.coalesce(map_lookup(code_mapping, class_text), F.lit(DEFAULT_CLASS)),
        )
        .when(V.is_truthy(V.value(doc, "$.class.system")), raw_code)
        .otherwise(F.coalesce(map_lookup(CLASS_CODES, raw_code), raw_code))
    )


def clinical_status(doc: Column) -> Column:
    """Return a condition's normalized clinical status code."""
    return V.text(
        F.coalesce(V.value(doc, "$.clinicalStatus"), _active_status()),
        "$.coding[0].code",
    )


def normalize_type(records: DataFrame, resource_type: str) -> DataFrame:
    """Add the edited document as a ``normalized`` column. All records must be of ``resource_type``."""
    return records.withColumn(
        "normalized",
        V.set_members(F.col("doc"), **_EDITS_BY_TYPE[resource_type](F.col("doc"))),
    )


def normalize(records: DataFrame, as_of: datetime) -> DataFrame:
    """Normalize ``doc`` for any resource type, and replace ``body`` with its JSON plus lineage metadata.

    Numbers that VARIANT cannot represent exactly pass through the edits as text, so ``body`` preserves them verbatim.
    """
    doc = F.col("doc")
    patches = (
        F.when(F.col("resource_type") == name, V.build_patch(build_edits(doc)))
        for name, build_edits in _EDITS_BY_TYPE.items()
    )
    patched_doc = F.when(F.size("_edit") > 0, V.apply_patch(doc, "_edit")).otherwise(
        doc
    )

    tag_values = {
        "tenant": F.col("tenant_id"),
        "batch": F.col("batch_id"),
        "normalized": "true",
    }
    tags = (
        V.build_struct(system=LINEAGE_TAGS, code=code, display=display)
        for code, display in tag_values.items()
    )
    meta = V.build_struct(
        lastUpdated=as_utc(as_of).isoformat(), source=LINEAGE_SOURCE, tag=F.array(*tags)
    )
    lineage_fields = {
        "meta": meta,
        "_phi_tagged": F.lit(True),
        "_uscdi_v3_applied": F.lit(True),
    }
    payload_fields = F.map_filter(
        V.members(doc), lambda key, _: ~key.isin(*lineage_fields)
    )

    def replace_if_inexact(name: str, replacement: Column) -> dict[str, Column]:
        return {name: F.when(F.col("_inexact"), replacement).otherwise(F.col(name))}

    flagged = records.withColumn(
        "_inexact", F.isnotnull(doc) & V.has_inexact_number("body")
    )
    return (
        flagged.withColumns(
            replace_if_inexact("doc", V.parse_variant(V.wrap_inexact_numbers("body")))
        )
        .withColumn("_edit", F.coalesce(*patches))
        .withColumn("doc", patched_doc)
        .withColumn("body", F.to_json(payload_fields))
        .withColumns(replace_if_inexact("body", V.unwrap_numbers("body")))
        .withColumns(replace_if_inexact("doc", V.parse_variant("body")))
        .withColumn("_stamps", F.to_json(V.build_struct(**lineage_fields)))
        .withColumn("body", V.concat_json_objects(F.col("_stamps"), F.col("body")))
        .drop("_edit", "_inexact", "_stamps")
    )


def drop_redundant_bodies(lines: DataFrame) -> DataFrame:
    """If lines have a stored document, null out ``body`` unless :func:`normalize` needs it for numeric precision."""
    if V.STORED_DOCUMENT_COLUMN not in lines.columns:
        return lines
    return lines.withColumn("body", F.when(V.has_inexact_number("body"), F.col("body")))


def _patient_edits(doc: Column) -> dict[str, Column]:
    full_name = V.text(doc, "$.name")
    birth_date = V.text(doc, "$.birthDate")
    name_parts = words(full_name)
    last_index = F.greatest(F.size(name_parts) - 1, F.lit(0))
    family = F.coalesce(F.get(name_parts, last_index), F.lit(""))
    name = V.build_struct(
        use="official", family=family, given=F.slice(name_parts, 1, last_index)
    )
    return {
        "name": F.when(F.isnotnull(full_name), F.to_variant_object(F.array(name))),
        "birthDate": F.nullif(standardize_birth_date(birth_date), birth_date).cast(
            "variant"
        ),
        **_default_edits(doc, extension=V.variant_literal([])),
    }


def _claim_edits(doc: Column) -> dict[str, Column]:
    def fill_item_systems(item: Column) -> Column:
        return V.set_members(
            item,
            productOrService=_with_systems(
                V.value(item, "$.productOrService"), item_system
            ),
        )

    needs_update = count_inferred_systems(item_codings(doc), item_system) > 0
    return {
        "item": F.when(needs_update, V.map_elements(doc, "$.item", fill_item_systems)),
        **_default_edits(
            doc,
            use=V.variant_literal("claim"),
            status=V.variant_literal("active"),
            priority=_codeable_concept(terminology.PROCESS_PRIORITY, "normal"),
        ),
    }


def _condition_edits(doc: Column) -> dict[str, Column]:
    needs_update = count_inferred_systems(diagnosis_codings(doc), diagnosis_system) > 0
    return {
        "code": F.when(
            needs_update, _with_systems(V.value(doc, "$.code"), diagnosis_system)
        ),
        **_default_edits(
            doc,
            clinicalStatus=_active_status(),
            verificationStatus=_codeable_concept(
                terminology.CONDITION_VERIFICATION, "confirmed"
            ),
        ),
    }


def _encounter_edits(doc: Column) -> dict[str, Column]:
    coding = F.when(V.is_object(doc, "$.class"), V.value(doc, "$.class")).otherwise(
        V.variant_literal({})
    )
    normalized = V.set_members(
        coding,
        system=V.variant_literal(terminology.ACT_CODE),
        code=class_code(doc).cast("variant"),
    )
    return {"class": F.when(class_needs_mapping(doc), normalized)}


_EDITS_BY_TYPE = {
    "Patient": _patient_edits,
    "Claim": _claim_edits,
    "Condition": _condition_edits,
    "Encounter": _encounter_edits,
}


def _with_systems(concept: Column, rule: SystemRule) -> Column:
    def apply_rule(coding: Column) -> Column:
        system = rule(
            V.view(coding, "$", "struct<system:variant>")["system"],
            V.text(coding, "$.code"),
        )
        return V.set_members(coding, system=system.cast("variant"))

    return V.set_members(
        concept, coding=V.map_elements(concept, "$.coding", apply_rule)
    )


def _default_edits(doc: Column, **defaults: Column) -> dict[str, Column]:
    return {
        key: F.when(F.isnull(V.value(doc, f"$.{key}")), default)
        for key, default in defaults.items()
    }


def _codeable_concept(system: str, code: str) -> Column:
    return V.variant_literal({"coding": [{"system": system, "code": code}]})


def _active_status() -> Column:
    return _codeable_concept(terminology.CONDITION_CLINICAL, "active")
