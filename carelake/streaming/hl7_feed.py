"""Streaming ingestion of the HL7 feed into the raw zone."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions import variants as V
from carelake.functions.times import now
from carelake.functions.workers import run_concurrently
from carelake.keys import BATCH_TYPE_KEY
from carelake.sources import hl7
from carelake.sources.ndjson import IS_RECORD
from carelake.storage.tables import Table
from carelake.storage.workspace import Workspace
from carelake.streaming.increments import (
    MicroBatch,
    StreamOptions,
    read_landing_stream,
    run_micro_batches,
)


def ingest_hl7(
    landing: str,
    out: Workspace,
    pace: StreamOptions = StreamOptions(),
    clock: Callable[[], datetime] = now,
) -> StreamingQuery:
    """Append each message's records to the raw zone exactly once, and quarantine invalid messages."""

    def write_micro_batch(lines_df: DataFrame, micro_batch: MicroBatch) -> None:
        def write(table: Table, df: DataFrame) -> None:
            if micro_batch.repeated:
                table.replace(df, df.select(*table.key, "origin").distinct())
            else:
                table.append(df)

        rejected_df = lines_df.where("reject_reason IS NOT NULL").withColumn(
            "stage", F.lit(hl7.SOURCE)
        )
        run_concurrently(
            out.spark,
            lambda: write(out.raw, lines_df.where(IS_RECORD)),
            lambda: write(out.quarantine, rejected_df),
        )

    messages_df = hl7.distinct_messages(
        read_landing_stream(out.spark, landing, "hl7_messages", pace)
    )
    return run_micro_batches(
        messages_df,
        "hl7_feed",
        out,
        pace,
        prepare=lambda df: hl7.extract(df, clock()),
        store=write_micro_batch,
    )


def read_ingested_records(out: Workspace) -> DataFrame:
    """Read the raw zone's HL7 records with their message id, patient reference and, for claims, item count."""
    patient_ref = F.coalesce(
        V.text("doc", "$.subject.reference"), V.text("doc", "$.patient.reference")
    )
    return V.with_parsed_document(
        out.raw.read().where(F.col("source") == hl7.SOURCE)
    ).select(
        F.col("origin").alias("message_id"),
        F.col("record_no").cast("int"),
        *BATCH_TYPE_KEY,
        patient_ref.alias("patient_ref"),
        F.array_size(V.elements("doc", "$.item")).alias("item_count"),
    )
