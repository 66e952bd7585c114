"""Stream review tasks and decisions, and resolve each task as decided or escalated."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from carelake.functions.frames import join_lookup, union_all
from carelake.functions.text import map_lookup
from carelake.functions.times import as_utc, timestamp_literal, now
from carelake.keys import BATCH_KEY
from carelake.operators.review import ESCALATION_LEVELS, with_deadline
from carelake.storage.scratch import materialize
from carelake.storage.workspace import Workspace
from carelake.streaming.increments import (
    MicroBatch,
    StreamOptions,
    read_landing_stream,
    run_micro_batches,
)
from carelake.streaming.review_state import (
    OUTPUT_SCHEMA,
    STATE_SCHEMA,
    update_review_state,
)

_MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=UTC)


def watch_reviews(
    task_landing: str,
    decision_landing: str,
    out: Workspace,
    pace: StreamOptions = StreamOptions(),
    clock: Callable[[], datetime] = now,
) -> StreamingQuery:
    """Maintain one row per resolved task in ``review_outcomes``.

    State is keyed by task, with a timeout for the task's deadline. Each micro-batch processes only tasks with new
    events or an expired timeout and appends their outcomes, so its cost does not grow with history. There is no
    watermark because a decision may arrive before its task or days late. A late-arriving decision that met the
    deadline corrects the task's outcome.

    State per task is bounded. If too many decisions arrive before their task, they spill to ``early_decisions``,
    which is read only for those tasks and only after the task arrives.

    Timeouts use processing time, but an outcome is also held in ``open_reviews`` until both the job's ``clock`` and
    the decision feed have passed its timestamp. A stream catching up on a backlog therefore keeps escalating overdue
    tasks without falsely escalating those whose decisions it has not read yet.
    """
    spark = out.spark
    events = _union_review_streams(
        read_landing_stream(spark, task_landing, "review_tasks", pace),
        read_landing_stream(spark, decision_landing, "review_decisions", pace),
    )
    # Add 1 ms because processing time has only millisecond precision.
    clock_offset_us = max(
        0, (as_utc(clock()) - now()) // timedelta(microseconds=1) + 1000
    )
    updates = events.groupBy("task_id").applyInPandasWithState(
        lambda key, pdf_iter, state: update_review_state(
            key, pdf_iter, state, clock_offset_us
        ),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    query = run_micro_batches(
        updates,
        "review_deadlines",
        out,
        pace,
        store=lambda df, micro_batch: _write_outcomes(df, micro_batch, out, clock()),
    )
    if not pace.interval:
        _publish_due_outcomes(out, _is_due(clock(), timestamp_literal(_MAX_TIMESTAMP)))
    return query


def _union_review_streams(tasks: DataFrame, decisions: DataFrame) -> DataFrame:
    """Union both streams. Numeric nulls are filled so pandas does not cast to float and lose ID precision."""
    time_cols = (
        F.unix_micros("enqueued_at").alias("moment"),
        F.unix_micros("deadline").alias("deadline"),
    )
    # Heartbeats trigger a micro-batch even without new input, so timeouts still fire while the stream is idle.
    heartbeats = (
        tasks.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    events = union_all(
        with_deadline(tasks).select(
            "task_id", F.lit(True).alias("is_task"), *BATCH_KEY, "priority", *time_cols
        ),
        decisions.selectExpr(
            "task_id",
            "false AS is_task",
            "unix_micros(received_at) AS moment",
            "decision_id",
        ),
        heartbeats.select(),
    )
    return events.dropna(subset=["task_id", "moment"]).fillna(
        0, ["deadline", "decision_id"]
    )


def _to_outcomes(updates: DataFrame) -> DataFrame:
    is_escalated = F.isnull("decision_id")
    return updates.withColumns(
        {
            "outcome": F.when(is_escalated, "ESCALATED").otherwise("DECIDED"),
            "settled_at": F.timestamp_micros("settled"),
            "escalation_level": F.when(
                is_escalated, map_lookup(ESCALATION_LEVELS, "priority")
            ),
        }
    )


def _apply_early_decisions(outcomes: DataFrame, out: Workspace) -> DataFrame:
    """Update the outcomes of tasks that a spilled decision resolves earlier."""
    out.early_decisions.recover()
    lookup_ranges = outcomes.where("look_up_from IS NOT NULL").select(
        "task_id", "look_up_from", "settled"
    )
    spilled_df = join_lookup(
        out.early_decisions.read_matching(lookup_ranges.select("task_id")),
        lookup_ranges,
        ["task_id"],
    )
    received_us = F.unix_micros("received_at")
    eligible_df = spilled_df.where(
        received_us.between(F.col("look_up_from"), F.col("settled"))
    )
    earliest_df = eligible_df.groupBy("task_id").agg(
        F.min(F.struct(received_us.alias("settled"), "decision_id")).alias("first")
    )

    current = F.struct("settled", "decision_id")
    resolution = F.coalesce(
        F.least("first", F.when(F.isnotnull("decision_id"), current)), current
    )
    updated_cols = {name: resolution[name] for name in ("settled", "decision_id")}
    return materialize(
        outcomes.join(earliest_df, "task_id", "left")
        .withColumns(updated_cols)
        .drop("first")
    )


def _write_outcomes(
    updates: DataFrame, micro_batch: MicroBatch, out: Workspace, as_of: datetime
) -> None:
    """Append due outcomes that cannot have been written before, and stage the rest in ``open_reviews``."""
    counts = map(F.count, ("settled", "set_aside", "look_up_from"))
    outcome_count, spill_count, lookup_count, read_up_to = updates.agg(
        *counts, F.max("read_up_to")
    ).first()
    if spill_count:
        spilled_df = updates.where("set_aside IS NOT NULL").withColumn(
            "received_at", F.timestamp_micros("set_aside")
        )
        out.early_decisions.append(spilled_df)
    is_due = _is_due(as_of, F.timestamp_micros(F.lit(read_up_to).cast("bigint")))
    if outcome_count:
        outcomes = updates.where("settled IS NOT NULL")
        outcomes = _to_outcomes(
            _apply_early_decisions(outcomes, out) if lookup_count else outcomes
        )
        can_append = is_due & ~F.col("is_correction") & F.lit(not micro_batch.repeated)
        append_count = outcomes.where(can_append).count()
        if append_count:
            out.review_outcomes.append(outcomes.where(can_append))
        if append_count < outcome_count:
            out.open_reviews.replace(outcomes.where(~can_append))
    _publish_due_outcomes(out, is_due)


def _is_due(as_of: datetime, read_up_to: Column) -> Column:
    """Return whether an outcome is ready to publish. ``read_up_to`` is null if there were no decisions to read."""
    settled_at = F.col("settled_at")
    as_of_ts = timestamp_literal(as_of)
    return (settled_at <= as_of_ts) & (
        F.isnotnull("decision_id") | (settled_at < F.least(as_of_ts, read_up_to))
    )


def _publish_due_outcomes(out: Workspace, is_due: Column) -> None:
    out.open_reviews.recover()
    due_df = out.open_reviews.read().where(is_due)
    if not due_df.isEmpty():
        out.review_outcomes.replace(due_df)
        out.open_reviews.delete(is_due)
