"""Normalization queries. The per-type queries return the normalized fields of each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import variants as V
from carelake.operators import normalize
from carelake.plans.lake_load import write_processed
from carelake.queries import AS_OF
from carelake.sources.inputs import read_lines
from carelake.sources.ndjson import records
from carelake.storage.workspace import Workspace


def normalize_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's normalized name, birth date and extension count."""
    return _load_normalized(spark, data_dir, "Patient").select(
        "line_id",
        *_texts(name_use="name[0].use", family="name[0].family"),
        F.array_join(
            V.view("normalized", "$.name[0].given", "array<string>"), " "
        ).alias("given_names"),
        *_texts(birth_date="birthDate"),
        F.array_size(V.elements("normalized", "$.extension")).alias("extension_count"),
    )


def normalize_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim with defaults applied and item code systems inferred."""
    return _load_normalized(spark, data_dir, "Claim").select(
        "line_id",
        *_texts(
            claim_use="use", status="status", priority_code="priority.coding[0].code"
        ),
        _concat_systems(normalize.item_codings("normalized")).alias("item_systems"),
        normalize.count_inferred_systems(
            normalize.item_codings("doc"), normalize.item_system
        ).alias("systems_inferred"),
    )


def normalize_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each condition with standardized code systems and default statuses applied."""
    changed_count = normalize.count_inferred_systems(
        normalize.diagnosis_codings("doc"), normalize.diagnosis_system
    )
    return _load_normalized(spark, data_dir, "Condition").select(
        "line_id",
        _concat_systems(normalize.diagnosis_codings("normalized")).alias(
            "code_systems"
        ),
        changed_count.alias("systems_changed"),
        *_texts(clinical_status="clinicalStatus.coding[0].code"),
        *_texts(verification_status="verificationStatus.coding[0].code"),
    )


def normalize_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's class as a standard coding."""
    return _load_normalized(spark, data_dir, "Encounter").select(
        "line_id",
        *_texts(class_system="class.system", class_code="class.code"),
        normalize.class_needs_mapping(F.col("doc")).alias("changed"),
    )


def normalize_to_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and tag all records, write them to the processed zone and return the stored rows."""
    processed = write_processed(
        read_lines(spark, data_dir), Workspace.temporary(spark), AS_OF
    )
    tags = F.from_json(F.col("members")["meta"], "tag array<struct<display:string>>")[
        "tag"
    ]
    return processed.withColumn(
        "members", F.from_json("body", "map<string,string>")
    ).select(
        "line_id",
        "resource_type",
        F.array_join(F.sort_array(F.map_keys("members")), ",").alias("top_keys"),
        F.array_join(tags["display"], ",").alias("tag_displays"),
        F.col("body").alias("resource"),
    )


def _load_normalized(
    spark: SparkSession, data_dir: str, resource_type: str
) -> DataFrame:
    return normalize.normalize_type(
        records(read_lines(spark, data_dir), resource_type), resource_type
    )


def _texts(**paths: str) -> list[Column]:
    return [
        V.text("normalized", f"$.{path}").alias(name) for name, path in paths.items()
    ]


def _concat_systems(codings: Column) -> Column:
    return F.array_join(
        F.transform(codings, lambda coding: V.text(coding["system"])), "|", ""
    )
