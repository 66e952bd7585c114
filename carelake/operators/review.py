"""Human review: task resolution against SLA deadlines, approved actions and rejection feedback.

Jobs never block on a reviewer. Tasks and decisions are stored in separate tables, and the review state at any point
in time is derived by joining them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup, latest_per_group
from carelake.functions.text import map_lookup, coalesce_array
from carelake.functions.times import timestamp_literal, add_hours
from carelake.keys import BATCH_KEY

# Decision SLA in hours for each priority, and the role to escalate to when it is breached.
SLA_HOURS = {"CRITICAL": 4, "HIGH": 24}
ESCALATION_LEVELS = {"CRITICAL": "SUPERVISOR", "HIGH": "TEAM_LEAD"}
APPROVING_DECISIONS = ("APPROVED", "PARTIALLY_APPROVED")
PAYLOAD_SUMMARY_LENGTH = 200


def with_deadline(deliveries: DataFrame) -> DataFrame:
    """Return one task row per delivery with its ``deadline``. Any priority other than CRITICAL is treated as HIGH."""
    priority = F.when(F.col("priority") == "CRITICAL", "CRITICAL").otherwise("HIGH")
    tasks = deliveries.select(
        "task_id", *BATCH_KEY, priority.alias("priority"), "enqueued_at"
    )
    return tasks.withColumn(
        "deadline", add_hours("enqueued_at", map_lookup(SLA_HOURS, "priority", "int"))
    )


def deduplicate_tasks(deliveries: DataFrame) -> DataFrame:
    """Return the distinct tasks, each with its ``deadline``."""
    return with_deadline(deliveries).distinct()


def close_out_tasks(
    deliveries: DataFrame, decisions: DataFrame, as_of: datetime
) -> DataFrame:
    """Derive the ``state`` of each task: APPLIED, REJECTION_LOGGED, PENDING_ESCALATION or WAITING.

    A task is closed by the first decision received between its enqueue time and its deadline, inclusive.
    A late decision never clears an escalation.
    """
    tasks = deduplicate_tasks(deliveries)
    now = timestamp_literal(as_of)
    received = decisions.select(
        "task_id", "received_at", "decision_id", "decision"
    ).where(F.col("received_at") <= now)
    on_time = join_lookup(received, tasks, ["task_id"]).where(
        "received_at BETWEEN enqueued_at AND deadline"
    )
    closing = on_time.groupBy("task_id").agg(
        F.min(F.struct("received_at", "decision_id", "decision")).alias("closing")
    )

    is_overdue = F.isnull("closing") & (F.col("deadline") < now)
    state = (
        F.when(F.col("closing.decision").isin(*APPROVING_DECISIONS), "APPLIED")
        .when(F.isnotnull("closing"), "REJECTION_LOGGED")
        .when(is_overdue, "PENDING_ESCALATION")
        .otherwise("WAITING")
    )
    return tasks.join(closing, "task_id", "left").select(
        *tasks.columns,
        state.alias("state"),
        "closing.decision_id",
        F.col("closing.received_at").alias("decided_at"),
        F.when(is_overdue, map_lookup(ESCALATION_LEVELS, "priority")).alias(
            "escalation_level"
        ),
    )


def get_closing_decisions(
    closeouts: DataFrame, decisions: DataFrame, state: str
) -> DataFrame:
    """Return the decisions that closed tasks in the given state, with each task's batch key."""
    return decisions.join(
        closeouts.where(F.col("state") == state).select("decision_id", *BATCH_KEY),
        "decision_id",
    )


def approved_actions(approvals: DataFrame) -> DataFrame:
    """Explode approvals into one ledger row per item. Use :func:`get_latest_actions` to deduplicate the result."""
    items = approvals.select(
        "*", F.posexplode("approved_items").alias("item_no", "item")
    )
    return items.select(
        *BATCH_KEY,
        _fill_null("item.item_id", "UNKNOWN"),
        "decision_id",
        _fill_null("item.action_type", ""),
        _fill_null("reviewer_id", "UNKNOWN"),
        F.coalesce("reviewed_at", "received_at").alias("reviewed_at"),
        _fill_null("override_reason", ""),
        F.substring(
            _fill_null("item.action_payload", "{}"), 1, PAYLOAD_SUMMARY_LENGTH
        ).alias("payload_summary"),
        F.lit(True).alias("human_authorized"),
        "received_at",
        "item_no",
    )


def get_latest_actions(actions: DataFrame) -> DataFrame:
    """Return the latest approval for each batch and item."""
    return latest_per_group(
        actions, [*BATCH_KEY, "item_id"], ["received_at", "decision_id", "item_no"]
    )


def applied_counts(approvals: DataFrame) -> DataFrame:
    """Count the items applied by each approval."""
    return approvals.select(
        "decision_id",
        *BATCH_KEY,
        F.size(coalesce_array("approved_items")).alias("applied_count"),
    )


def rejection_feedback(rejections: DataFrame) -> DataFrame:
    """Explode rejections into one row per item, matching items to reasons by array position."""
    items = rejections.select(
        "*", F.posexplode("rejected_items").alias("item_no", "item")
    )
    has_reason = F.col("item_no") < F.array_size("rejection_reasons")
    reason = F.when(has_reason, F.get("rejection_reasons", "item_no")).otherwise(
        "No reason provided"
    )
    return items.select(
        "decision_id",
        "item_no",
        *BATCH_KEY,
        F.coalesce("item.item_id", F.format_string("item-%d", "item_no")).alias(
            "item_id"
        ),
        _fill_null("item.item_type", ""),
        _fill_null("item.ai_recommendation", ""),
        reason.alias("rejection_reason"),
        _fill_null("reviewer_id", "UNKNOWN"),
        F.lit("REJECTION").alias("feedback_type"),
        F.lit(False).alias("used_for_training"),
    )


def filter_valid_decisions(deliveries: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the decisions shown in the portal: non-null decisions on known tasks, including late ones."""
    tasks = deliveries.select("task_id", *BATCH_KEY).distinct()
    candidates = decisions.select(
        "decision_id", "task_id", "decision", "reviewer_id", "received_at"
    )
    return join_lookup(candidates.where("decision IS NOT NULL"), tasks, ["task_id"])


def task_statuses(deliveries: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each task with its latest decision as ``status``, defaulting to PENDING."""
    latest = latest_per_group(decisions, ["task_id"], ["received_at", "decision_id"])
    statuses = latest.selectExpr("task_id", "decision AS status", "decision_id")
    tasks = deliveries.select("task_id", *BATCH_KEY).distinct()
    return tasks.join(statuses, "task_id", "left").fillna({"status": "PENDING"})


def batch_statuses(batches: DataFrame, decisions: DataFrame) -> DataFrame:
    """Update each batch's ``status`` from its latest decision, keeping the previous value as ``old_status``."""
    latest = F.max(F.struct("received_at", "decision_id", "task_id", "decision"))
    batch_decisions = decisions.groupBy(*BATCH_KEY).agg(
        latest.alias("latest"), F.count("*").alias("decision_count")
    )
    decision = F.col("latest.decision")
    return (
        batches.join(batch_decisions, BATCH_KEY, "left")
        .withColumns(
            {
                "old_status": F.col("status"),
                "status": F.when(decision == "APPROVED", "PUBLISHED").otherwise(
                    F.coalesce(decision, "status")
                ),
                "task_id": F.col("latest.task_id"),
                "decision_id": F.col("latest.decision_id"),
            }
        )
        .fillna({"decision_count": 0})
        .drop("latest")
    )


def _fill_null(column: str, default: str) -> Column:
    return F.coalesce(column, F.lit(default)).alias(column.rpartition(".")[2])
