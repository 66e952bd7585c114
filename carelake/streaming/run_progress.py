"""Stream the audit log into the ``run_progress`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from carelake.keys import BATCH_KEY
from carelake.operators.audit_trail import run_progress
from carelake.storage.workspace import Workspace
from carelake.streaming.increments import (
    MicroBatch,
    StreamOptions,
    read_landing_stream,
    run_micro_batches,
)


def follow_runs(
    landing: str, out: Workspace, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Track the latest stage of each ingest batch. Each micro-batch upserts only the batches that changed."""

    def upsert_progress(updates: DataFrame, _: MicroBatch) -> None:
        out.run_progress.replace(updates, updates.select(*BATCH_KEY))

    progress = run_progress(read_landing_stream(out.spark, landing, "audit_log", pace))
    return run_micro_batches(
        progress, "run_progress", out, pace, store=upsert_progress, mode="update"
    )
