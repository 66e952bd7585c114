"""Build the audit events for each pipeline stage. Events contain counts and outcomes, never patient data.

An event id is a hash of the event's content and its run. A run is identified by its workflow id if it has one, and
otherwise by its timestamp. Restarts are therefore idempotent: they produce the same events, which the audit table
deduplicates, while each new run produces distinct events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import union_all
from carelake.functions.text import map_lookup
from carelake.functions.times import timestamp_literal, to_utc_date
from carelake.functions.variants import build_struct
from carelake.keys import BATCH_KEY

# Event types by extraction channel and by review closeout state.
EXTRACTION_EVENTS = {
    "RAW_ZONE": "RAW_ZONE_EXTRACTION_COMPLETE",
    "FHIR_API": "FHIR_EXTRACTION_COMPLETE",
    "HL7": "HL7_EXTRACTION_COMPLETE",
    "FLAT_FILE": "FLATFILE_EXTRACTION_COMPLETE",
    "NONE": "EXTRACTION_FAILED",
}
CLOSEOUT_EVENTS = {
    "APPLIED": "APPROVED_ACTIONS_APPLIED",
    "REJECTION_LOGGED": "REJECTIONS_LOGGED",
    "PENDING_ESCALATION": "REVIEW_ESCALATED",
}


def tenant_gate_events(
    gate_results_df: DataFrame, as_of: datetime, run: str | None = None
) -> DataFrame:
    """Build a tenant authenticated or denied event per batch. ``run`` names the workflow id column, if any."""
    event_type = F.when(F.col("allowed"), "TENANT_AUTHENTICATED").otherwise(
        "TENANT_DENIED"
    )
    return _emit_events(
        gate_results_df,
        timestamp_literal(as_of),
        _event_struct(event_type, reason=F.col("reason")),
        run=run,
    )


def extraction_events(sources_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build an event per batch recording the source channel used, or a failure if none was usable."""
    event = _event_struct(
        map_lookup(EXTRACTION_EVENTS, "source_used"), fell_back=F.col("fell_back")
    )
    return _emit_events(sources_df, timestamp_literal(as_of), event)


def intake_events(totals_df: DataFrame, event_type: str, as_of: datetime) -> DataFrame:
    """Build an intake job completion event per batch from its ``record_count`` and ``problem_count``."""
    return _emit_events(
        totals_df,
        timestamp_literal(as_of),
        _event_struct(
            event_type, count="record_count", problem_count=F.col("problem_count")
        ),
    )


def source_merge_events(counts_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build a merge event for each batch with records from multiple sources."""
    merged_df = counts_df.where("several_sources")
    totals_df = merged_df.withColumnsRenamed(
        {"survivors": "record_count", "duplicates_removed": "problem_count"}
    )
    return intake_events(totals_df, "SOURCES_MERGED", as_of)


def intake_totals(events_df: DataFrame) -> DataFrame:
    """Extract the record and problem counts from intake job events."""
    problem_count = (
        F.get_json_object("detail", "$.problem_count")
        .try_cast("bigint")
        .alias("problem_count")
    )
    return events_df.select(
        *BATCH_KEY,
        "event_type",
        F.col("item_count").alias("record_count"),
        problem_count,
    ).dropna()


def phi_access_events(
    batches_df: DataFrame, as_of: datetime, count: str | None = None
) -> DataFrame:
    """Build an event per batch recording the start of PHI access."""
    event = _event_struct(
        "PHI_ACCESS_INITIATED",
        1,
        count,
        purpose=F.lit("analytics"),
        minimum_necessary=F.lit(True),
    )
    return _emit_events(batches_df, timestamp_literal(as_of), event)


def phi_classification_events(summary_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build a PHI classification completion event per batch."""
    return _emit_events(
        summary_df,
        timestamp_literal(as_of),
        _event_struct("PHI_CLASSIFICATION_COMPLETE", 2, "total_phi_fields"),
    )


def quality_gate_events(quality_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build a score event per batch, a notification event if it did not pass, and a storage event if it proceeds.

    ``quality_df`` must also include each batch's ``issue_count``.
    """
    proceed = F.col("outcome") != "STOP"
    return _emit_events(
        quality_df,
        timestamp_literal(as_of),
        _event_struct(
            "QUALITY_SCORED",
            3,
            "record_count",
            composite_score=F.col("composite_score"),
        ),
        _event_struct(
            F.when(F.col("outcome") != "PASS", "QUALITY_NOTIFICATION_SENT"),
            4,
            "issue_count",
            proceed=proceed,
        ),
        _event_struct(F.when(proceed, "DATA_LAKE_STORED"), 5, "record_count"),
    )


def analysis_events(routes_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build events for each analysis that had input records, the merge of their results, and the batch's routing."""

    def event_if_nonempty(count_col: str, event_type: str) -> Column:
        return F.when(F.col(count_col) > 0, event_type)

    routing_event_type = F.when(
        F.isnull("alert_type"), "RESULTS_ENQUEUED_FOR_REVIEW"
    ).otherwise("DASHBOARD_UPDATED")
    return _emit_events(
        routes_df,
        timestamp_literal(as_of),
        _event_struct(
            event_if_nonempty("total_claims", "CLAIMS_AGENT_COMPLETED"),
            6,
            "total_claims",
        ),
        _event_struct(
            event_if_nonempty("patients_analyzed", "RISK_STRATIFICATION_COMPLETE"),
            7,
            "patients_analyzed",
        ),
        _event_struct(
            event_if_nonempty("total_encounters", "DOCUMENTATION_ANALYSIS_COMPLETE"),
            8,
            "documentation_gaps",
        ),
        _event_struct("RESULTS_MERGED", 9, "high_risk_count"),
        _event_struct(routing_event_type, 10, priority=F.col("route")),
    )


def closeout_events(closeouts_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Build an event for each closed or escalated review task, timestamped with its decision time or deadline."""
    actioned_df = closeouts_df.where("state != 'WAITING'")
    decided_df = actioned_df.join(
        decisions_df.select("decision_id", "reviewer_id"), "decision_id"
    )
    tasks_df = union_all(decided_df, actioned_df.where("decision_id IS NULL"))
    event = _event_struct(
        map_lookup(CLOSEOUT_EVENTS, "state"),
        task_id=F.col("task_id"),
        decision_id=F.col("decision_id"),
    )
    return _emit_events(
        tasks_df, F.coalesce("decided_at", "deadline"), event, actor=_decision_actor()
    )


def decision_events(decisions_df: DataFrame) -> DataFrame:
    """Build an event for each review decision made in the portal."""
    event = _event_struct(
        F.concat(F.lit("REVIEW_"), "decision"),
        task_id=F.col("task_id"),
        decision_id=F.col("decision_id"),
    )
    return _emit_events(
        decisions_df, F.col("received_at"), event, actor=_decision_actor()
    )


def search_events(questions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build an event for each note search, recording the user but not the question text."""
    searches_df = questions_df.withColumn("batch_id", F.lit(None).cast("string"))
    event = _event_struct("NOTES_SEARCHED", question_id=F.col("question_id"))
    return _emit_events(
        searches_df,
        timestamp_literal(as_of),
        event,
        actor=F.coalesce("asked_by", F.lit("UNKNOWN")),
    )


def note_gate_events(gate_results_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build a gate event per tenant in a load, plus a PHI access event with the ``notes`` count for allowed tenants.

    The load serves as both the batch and the run.
    """
    access_event = _event_struct(
        "PHI_ACCESS_INITIATED",
        1,
        "notes",
        purpose=F.lit("note_indexing"),
        minimum_necessary=F.lit(True),
    )
    events_df = union_all(
        tenant_gate_events(gate_results_df, as_of),
        _emit_events(
            gate_results_df.where("allowed"), timestamp_literal(as_of), access_event
        ),
    )
    return events_df.withColumn("event_id", _event_id("batch_id"))


def index_write_events(indexed_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build an event per tenant recording how many ``notes`` a load indexed."""
    events_df = _emit_events(
        indexed_df, timestamp_literal(as_of), _event_struct("NOTES_INDEXED", 2, "notes")
    )
    return events_df.withColumn("event_id", _event_id("batch_id"))


def precedent_search_events(claims_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build an event per batch counting the claims for which past denials and notes were searched."""
    counts_df = claims_df.groupBy(*BATCH_KEY).count()
    return _emit_events(
        counts_df,
        timestamp_literal(as_of),
        _event_struct("PRECEDENTS_SEARCHED", count="count"),
    )


def with_workflow_event_ids(events_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Recompute event ids from each batch's ``workflow_id``, so they are stable across restarts at any later time."""
    joined_df = events_df.join(runs_df.select(*BATCH_KEY, "workflow_id"), BATCH_KEY)
    return joined_df.withColumn("event_id", _event_id("workflow_id")).drop(
        "workflow_id"
    )


def utc_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month, which is the partition key of the audit stores."""
    return F.trunc(to_utc_date(timestamp), "month")


def _event_id(run: str) -> Column:
    return F.xxhash64(*BATCH_KEY, "event_type", "item_count", "detail", run)


def _decision_actor() -> Column:
    return F.when(F.isnull("decision_id"), "system").otherwise(
        F.coalesce("reviewer_id", F.lit("UNKNOWN"))
    )


def _event_struct(
    event_type: Column | str,
    stage_no: int | None = None,
    count: str | None = None,
    **detail: Column,
) -> Column:
    """Build the struct for one event. ``_emit_events`` drops it for rows where ``event_type`` is null."""
    return build_struct(
        event_type=event_type,
        stage_no=F.lit(stage_no).cast("int"),
        item_count=(F.col(count) if count else F.lit(None)).cast("bigint"),
        detail=F.to_json(build_struct(**detail)) if detail else "{}",
    )


def _emit_events(
    df: DataFrame,
    created_at: Column,
    *events: Column,
    actor: Column | str = "system",
    run: str | None = None,
) -> DataFrame:
    events_df = df.select(
        *BATCH_KEY,
        F.lit(actor).alias("actor"),
        created_at.alias("created_at"),
        (F.col(run) if run else created_at).alias("run"),
        F.inline(F.array(*events)),
    )
    derived_cols = {
        "event_id": _event_id("run"),
        "month": utc_month_start("created_at"),
    }
    return (
        events_df.where("event_type IS NOT NULL").withColumns(derived_cols).drop("run")
    )
