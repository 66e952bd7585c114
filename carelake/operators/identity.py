"""Patient identity resolution within a tenant: record linkage and detection of dangling patient references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.algorithms.graphs import find_connected_components
from carelake.functions import variants as V
from carelake.functions.frames import with_pushdown_barrier, join_lookup
from carelake.functions.text import empty_to_null
from carelake.keys import PATIENT_KEY
from carelake.operators.normalize import standardize_birth_date
from carelake.sources.ndjson import records
from carelake.storage.scratch import materialize

# Maps each patient reference field to the resource types that use it.
PATIENT_REFERENCE_FIELDS = {
    "subject": ("Encounter", "Condition", "Procedure", "Observation"),
    "patient": ("Claim",),
    "beneficiary": ("Coverage",),
}
_PATIENT_PREFIX = "Patient/"


def referenced_patient_id(field: str) -> Column:
    """Extract the id from a record's ``<field>.reference`` if it has the form ``Patient/<id>``."""
    reference = V.text("doc", f"$.{field}.reference")
    return F.when(
        reference.startswith(_PATIENT_PREFIX),
        F.substr(reference, F.lit(len(_PATIENT_PREFIX) + 1)),
    )


def find_dangling_references(lines: DataFrame) -> DataFrame:
    """Find referenced patient ids that have no Patient record in any of the tenant's batches.

    Patients and references are counted in a single aggregation, so lines are parsed once and no join is needed.
    """
    resource_type = F.col("resource_type")
    is_patient = resource_type == "Patient"
    referenced_ids = (
        F.when(resource_type.isin(*types), referenced_patient_id(field))
        for field, types in PATIENT_REFERENCE_FIELDS.items()
    )
    resources = records(
        lines,
        "Patient",
        *(name for types in PATIENT_REFERENCE_FIELDS.values() for name in types),
    )
    patient_id = F.coalesce(F.when(is_patient, V.text("doc", "$.id")), *referenced_ids)
    keyed_resources = with_pushdown_barrier(resources, "patient_id", patient_id)
    by_patient = keyed_resources.where("patient_id IS NOT NULL").groupBy(*PATIENT_KEY)
    counts = by_patient.agg(
        F.count("*").alias("reference_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.min("line_id").alias("first_line_id"),
        F.bool_or(is_patient).alias("exists"),
    )
    return counts.where(~F.col("exists")).drop("exists")


def link_patients(lines: DataFrame) -> DataFrame:
    """Transitively link each tenant's patient ids that share a record number and birth date.

    ``person_id`` is the minimum id in the group. Matching ids are each linked to their minimum id rather than
    pairwise, so a placeholder record number shared by many patients adds only one edge per patient.
    """
    patients = with_pushdown_barrier(
        records(lines, "Patient"), "patient_id", V.record_id()
    ).where("patient_id IS NOT NULL")
    with_birth_date = patients.withColumn("birth_date", V.text("doc", "$.birthDate"))
    record_numbers = V.view("doc", "$.identifier", "array<struct<value:string>>")[
        "value"
    ]
    identifiers = materialize(
        with_birth_date.select(
            *PATIENT_KEY,
            empty_to_null(standardize_birth_date(F.col("birth_date"))).alias(
                "birth_date"
            ),
            F.explode_outer(record_numbers).alias("record_number"),
        ).distinct()
    )
    match_key = ["tenant_id", "record_number", "birth_date"]
    linkable = identifiers.where("record_number != '' AND birth_date IS NOT NULL")
    min_ids = linkable.groupBy(*match_key).agg(
        F.min("patient_id").alias("low"), F.count("*").alias("holders")
    )
    edges = join_lookup(linkable, min_ids.where("holders > 1"), match_key).where(
        "patient_id != low"
    )
    components = find_connected_components(
        edges.selectExpr("tenant_id", "patient_id AS high", "low"), ["tenant_id"]
    )

    components = components.selectExpr(
        "tenant_id", "high AS patient_id", "low AS person_id"
    )
    group_sizes = components.groupBy("tenant_id", "person_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    all_patients = (
        identifiers.select(*PATIENT_KEY)
        .distinct()
        .join(components, PATIENT_KEY, "left")
    )
    linked = all_patients.withColumn("person_id", F.coalesce("person_id", "patient_id"))
    with_group_size = join_lookup(
        linked, group_sizes, ["tenant_id", "person_id"], "left"
    ).fillna(1, ["group_size"])
    return with_group_size.select(*PATIENT_KEY, "person_id", "group_size")
