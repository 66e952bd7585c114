"""Reconcile extracted record counts against the processed zone and the data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup, latest_per_group, union_all
from carelake.keys import BATCH_KEY, BATCH_TYPE_KEY
from carelake.storage.tables import Table
from carelake.storage.workspace import Workspace

_COUNT_COLUMNS = ("extracted", "merged_away", "processed_rows", "lake_rows")


def reconcile(out: Workspace, batches: DataFrame | None = None) -> DataFrame:
    """Reconcile record counts for the given batches, or all completed batches by default. This job is read-only.

    Returns one row per batch and resource type with any extracted or stored records. Of the ``extracted`` records,
    ``merged_away`` counts removed duplicates, and ``held_back`` counts the rest if the batch failed the quality gate.
    A row is ``balanced`` if the counts read back from the processed zone and the lake both equal the remainder.
    For batches with multiple runs, the latest run is used.
    """

    def read(table: Table) -> DataFrame:
        return (
            table.read()
            if batches is None
            else table.read_matching(batches.select(*BATCH_KEY))
        )

    sinks = {"processed_rows": out.processed, "lake_rows": out.lake}
    stored = (
        read(table).select(*BATCH_TYPE_KEY, F.lit(1).cast("bigint").alias(name))
        for name, table in sinks.items()
    )
    entries = union_all(read(out.record_counts), *stored)
    counts = entries.groupBy(*BATCH_TYPE_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    )

    latest_runs = latest_per_group(
        read(out.runs), BATCH_KEY, ["uploaded_at", "workflow_id"]
    )
    expected_count = F.expr("extracted - merged_away - held_back")
    return (
        join_lookup(
            counts, latest_runs.select(*BATCH_KEY, "source_used", "outcome"), BATCH_KEY
        )
        .withColumn(
            "held_back",
            F.expr("if(outcome = 'QUALITY_STOPPED', extracted - merged_away, 0)"),
        )
        .select(
            *(
                *BATCH_TYPE_KEY,
                "source_used",
                "outcome",
                "extracted",
                "merged_away",
                "held_back",
                *sinks,
            ),
            (
                (F.col("processed_rows") == expected_count)
                & (F.col("lake_rows") == expected_count)
            ).alias("balanced"),
        )
    )
