"""Queries that detect and classify protected health information (PHI)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import phi
from carelake.plans.screening import classify_phi
from carelake.queries import AS_OF
from carelake.sources.inputs import read_lines, read_table
from carelake.sources.ndjson import distinct_batches, records
from carelake.storage.workspace import Workspace


def phi_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the identifiers in each note by PHI type."""
    notes = read_table(spark, data_dir, "clinical_notes")
    return phi.scan_text(notes, "body").select(
        "note_id", "phi_type", "tenant_id", "match_count"
    )


def phi_record_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PHI and non-PHI field paths of each record."""
    return phi.record_paths(records(read_lines(spark, data_dir)))


def phi_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog each batch's PHI paths, log the access for auditing and return a summary of the catalog."""
    lines = read_lines(spark, data_dir)
    return classify_phi(
        lines, distinct_batches(lines), Workspace.temporary(spark), AS_OF
    )


def phi_catalog_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PHI detected and missed by a catalog that samples the first 100 lines of each resource type."""
    return phi.sampled_catalog(read_lines(spark, data_dir))
