"""Queries for human review and related notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.keys import BATCH_KEY
from carelake.operators import dashboard, review
from carelake.plans import reviews
from carelake.plans.notifications import fill_outbox
from carelake.queries import AS_OF
from carelake.sources.inputs import read_batches, read_table
from carelake.storage.scratch import materialize
from carelake.storage.workspace import Workspace


def review_closeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close out all reviews and return the state of each task."""
    tasks, decisions = _load_tasks_and_decisions(spark, data_dir)
    return reviews.close_reviews(
        tasks, decisions, Workspace.temporary(spark), AS_OF
    ).drop("enqueued_at")


def approved_actions_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert items approved by the deadline into the ledger and return its contents."""
    (tasks, decisions), workspace = _load_tasks_and_decisions(
        spark, data_dir
    ), Workspace.temporary(spark)
    reviews.apply_approvals(
        materialize(review.close_out_tasks(tasks, decisions, AS_OF)),
        decisions,
        workspace,
    )
    return workspace.approved_actions.read().drop("received_at", "item_no")


def rejection_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each rejected item with its reason and return the feedback log."""
    (tasks, decisions), workspace = _load_tasks_and_decisions(
        spark, data_dir
    ), Workspace.temporary(spark)
    reviews.log_rejections(
        materialize(review.close_out_tasks(tasks, decisions, AS_OF)),
        decisions,
        workspace,
    )
    return workspace.feedback.read()


def review_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge review decisions into the portal statuses and return each batch's old and new status."""
    workspace = Workspace.temporary(spark)
    reviews.merge_statuses(
        read_table(spark, data_dir, "ingest_batches"),
        *_load_tasks_and_decisions(spark, data_dir),
        workspace,
    )
    return workspace.batch_statuses.read().selectExpr(
        *BATCH_KEY,
        "old_status",
        "status AS new_status",
        "task_id",
        "decision_id",
        "decision_count",
    )


def claim_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's lane on the status board and write the totals per tenant and lane."""
    board = materialize(_build_status_board(spark, data_dir))
    Workspace.temporary(spark).lane_totals.replace(dashboard.lane_totals(board))
    return board


def claim_board_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics for each tenant's status board."""
    return dashboard.board_summary(
        _build_status_board(spark, data_dir), read_batches(spark, data_dir)
    )


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all due notifications to the outbox and return its contents."""
    workspace = Workspace.temporary(spark)
    fill_outbox(data_dir, workspace, AS_OF)
    return workspace.outbox.read().drop("occasion")


def _build_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    closeouts = review.close_out_tasks(
        *_load_tasks_and_decisions(spark, data_dir), AS_OF
    )
    history = read_table(spark, data_dir, "claim_history")
    batches = read_batches(spark, data_dir)
    return dashboard.status_board(history, batches, closeouts, AS_OF)


def _load_tasks_and_decisions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "review_tasks"), read_table(
        spark, data_dir, "review_decisions"
    )
