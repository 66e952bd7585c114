"""The layout of an output folder: every table that the jobs write, with its schema and key."""

from __future__ import annotations

import secrets
from copy import copy

from pyspark.sql import SparkSession

from carelake.keys import BATCH_KEY
from carelake.sources.inputs import SCHEMAS
from carelake.storage.buckets import BucketedTable
from carelake.storage.folders import Folder
from carelake.storage.lake import Lake
from carelake.storage.scratch import create_scratch_folder
from carelake.storage.tables import RunScope, Table, AggregateTable
from carelake.storage.zones import JsonTable, Zone

_BATCH_SCHEMA = "tenant_id string, batch_id string"
# Streams rewrite a few rows of these tables in every micro-batch, so their buckets are small.
_LIVE_BUCKET_BYTES = 1 << 20


class Workspace:
    """The output tables under one root folder. Nothing is created until a job writes it.

    The secret ``index_key`` is needed only by the note index, which uses it to hash terms. The key is never stored.
    """

    def __init__(self, spark: SparkSession, path: str, index_key: bytes | None = None):
        self.spark = spark
        self.index_key = index_key
        self.root = root = Folder(spark, path)

        # Ingestion
        self.raw = Zone(root / "raw")
        self.merged = Zone(root / "merged")
        self.quarantine = Table(
            root / "quarantine",
            f"{Zone.SCHEMA}, stage string, reject_reason string",
            key=[*BATCH_KEY, "stage"],
        )
        self.denied_batches = Table(
            root / "denied_batches", f"{_BATCH_SCHEMA}, reason string", key=BATCH_KEY
        )
        self.failed_pages = Table(
            root / "failed_pages",
            f"{_BATCH_SCHEMA}, resource_type string, url string, fetches bigint, last_http_status int",
            key=BATCH_KEY,
        )
        self.incomplete_exports = Table(
            root / "incomplete_exports",
            f"{_BATCH_SCHEMA}, export_status string, http_status int",
            key=BATCH_KEY,
        )
        self.header_failures = Table(
            root / "header_failures",
            f"{_BATCH_SCHEMA}, file_id bigint, file_name string, missing_columns string",
            key=BATCH_KEY,
        )
        self.merge_counts = AggregateTable(
            root / "merge_counts",
            f"{_BATCH_SCHEMA}, survivors bigint, duplicates_removed bigint",
            key=BATCH_KEY,
        )
        self.record_counts = AggregateTable(
            root / "record_counts",
            f"{_BATCH_SCHEMA}, resource_type string, extracted bigint, merged_away bigint",
            key=BATCH_KEY,
        )

        # PHI and quality
        self.phi_catalog = AggregateTable(
            root / "phi_catalog",
            f"{_BATCH_SCHEMA}, resource_type string, path string, label string",
            key=BATCH_KEY,
        )
        self.quality_reports = AggregateTable(
            root / "quality_reports",
            f"""{_BATCH_SCHEMA}, resource_type string, record_count bigint, duplicate_count bigint,
            completeness double, required double, uscdi double, code_validity double, uniqueness double,
            quality_score double, skipped boolean""",
            key=BATCH_KEY,
        )
        self.quality_outcomes = AggregateTable(
            root / "quality_outcomes",
            f"{_BATCH_SCHEMA}, type_count int, record_count bigint, composite_score double, outcome string",
            key=BATCH_KEY,
        )
        self.gated_records = Table(
            root / "gated_records",
            f"{Zone.SCHEMA}, gate string",
            key=BATCH_KEY,
            partition_by=["gate", "tenant_id"],
        )

        # Processed zone and lake
        self.processed = Zone(root / "processed")
        self.normalization_counts = AggregateTable(
            root / "normalization_counts",
            f"{_BATCH_SCHEMA}, record_count bigint, malformed_count bigint",
            key=BATCH_KEY,
        )
        self.lake = Lake(root / "lake")
        self.current_resources = BucketedTable(
            root / "current_resources",
            """tenant_id string, resource_type string, resource_id string, line_id bigint, batch_id string,
            last_updated timestamp, body string, daily_versions array<struct<day:date,versions:bigint>>""",
            key=["tenant_id", "resource_type", "resource_id"],
            partition_by=["tenant_id"],
        )
        self.unidentified_records = Table(
            root / "unidentified_records",
            f"landed_day date, line_id bigint, {_BATCH_SCHEMA}, resource_type string, body string",
            key=["landed_day"],
        )
        self.applied_days = Table(
            root / "applied_days", "landed_day date, lines bigint", key=["landed_day"]
        )

        # Analyses and routing
        self.findings = Table(
            root / "findings",
            f"""line_id bigint, {_BATCH_SCHEMA}, item_type string, item_id string, risk_level string, score double,
            amount double, merged_count bigint, requires_human_review boolean""",
            key=BATCH_KEY,
            partition_by=["tenant_id"],
        )
        self.review_queue = Table(
            root / "review_queue",
            f"""{_BATCH_SCHEMA}, priority string, queue_name string, sla_hours int, escalation_required boolean,
            item_count bigint, top_items string, revenue_at_risk double, enqueued_at timestamp,
            deadline timestamp, task_id bigint""",
            key=BATCH_KEY,
            partition_by=["queue_name", "tenant_id"],
        )
        self.dashboard = AggregateTable(
            root / "dashboard",
            f"""{_BATCH_SCHEMA}, priority string, alert_type string, claim_count bigint, high_risk_count bigint,
            revenue_at_risk double, requires_action boolean, stored_at timestamp, expires_at timestamp""",
            key=[*BATCH_KEY, "priority"],
        )
        self.metrics = AggregateTable(
            root / "metrics",
            f"{_BATCH_SCHEMA}, metric_name string, metric_value double, unit string, measured_at timestamp",
            key=BATCH_KEY,
        )
        self.latest_metrics = AggregateTable(
            root / "latest_metrics",
            f"""{_BATCH_SCHEMA}, updated_at timestamp, claims_analyzed bigint, high_risk_count bigint,
            revenue_at_risk double, quality_score double, patients_stratified bigint,
            documentation_gaps bigint, expires_at timestamp""",
            key=["tenant_id"],
        )
        self.outbox = Table(
            root / "outbox",
            f"""{_BATCH_SCHEMA}, kind string, occasion string, topic string, escalation_level string,
            recipient string, message string""",
            key=[*BATCH_KEY, "kind", "occasion"],
        )
        self.runs = AggregateTable(
            root / "runs",
            f"""workflow_id string, {_BATCH_SCHEMA}, outcome string, source_used string, record_count bigint,
            composite_score double, uploaded_at timestamp""",
            key=["workflow_id"],
        )

        # Human review
        self.ended_reviews = Table(
            root / "ended_reviews",
            f"task_id bigint, {_BATCH_SCHEMA}, state string, decision_id bigint, escalation_level string",
            key=["task_id"],
        )
        self.approved_actions = Table(
            root / "approved_actions",
            f"""{_BATCH_SCHEMA}, item_id string, decision_id bigint, action_type string, reviewer_id string,
            reviewed_at timestamp, override_reason string, payload_summary string, human_authorized boolean,
            received_at timestamp, item_no int""",
            key=[*BATCH_KEY, "item_id"],
        )
        self.applied_counts = Table(
            root / "applied_counts",
            f"decision_id bigint, {_BATCH_SCHEMA}, applied_count int",
            key=["decision_id"],
        )
        self.feedback = JsonTable(
            root / "feedback",
            f"""decision_id bigint, item_no int, {_BATCH_SCHEMA}, item_id string, item_type string,
            ai_recommendation string, rejection_reason string, reviewer_id string, feedback_type string,
            used_for_training boolean""",
            key=[*BATCH_KEY, "decision_id"],
            partition_by=["tenant_id"],
        )
        self.batch_statuses = Table(
            root / "batch_statuses",
            f"{SCHEMAS['ingest_batches']}, old_status string, task_id bigint, decision_id bigint, "
            "decision_count bigint",
            key=BATCH_KEY,
        )
        self.verdicts = Table(
            root / "verdicts",
            "task_id bigint, decision_id bigint, decision string, reviewer_id string, received_at timestamp",
            key=["task_id", "decision_id"],
        )
        self.task_statuses = Table(
            root / "task_statuses",
            f"task_id bigint, {_BATCH_SCHEMA}, status string, decision_id bigint",
            key=["task_id"],
        )
        self.lane_totals = Table(
            root / "lane_totals",
            "tenant_id string, lane string, claim_count bigint, billed_amount decimal(28,2)",
            key=["tenant_id"],
        )

        # Audit
        event_schema = (
            f"{SCHEMAS['audit_log']}, stage_no int, item_count bigint, month date"
        )
        self.audit_events, self.cold_audit = (
            BucketedTable(
                root / name,
                event_schema,
                key=["month", "event_id"],
                partition_by=["month"],
                sort_by=BATCH_KEY,
            )
            for name in ("audit_events", "cold_audit")
        )
        self.audit_archive = JsonTable(
            root / "audit_archive",
            f"""workflow_id string, {_BATCH_SCHEMA}, archive_day date, event_count bigint,
            extraction_completed boolean, phi_accessed boolean, phi_classified boolean,
            quality_assessed boolean, normalization_completed boolean, analysis_completed boolean,
            human_review_completed boolean, models string, audit_version string, retention_days int""",
            key=[*BATCH_KEY, "workflow_id"],
            partition_by=["tenant_id", "archive_day"],
        )

        # Streams
        self.stream_progress = root / "stream_progress"
        self.run_progress = BucketedTable(
            root / "run_progress",
            f"""{_BATCH_SCHEMA}, event_count bigint, started_at timestamp, updated_at timestamp, last_event string,
            run_state string""",
            key=BATCH_KEY,
            target_bytes=_LIVE_BUCKET_BYTES,
        )
        self.quality_tallies = BucketedTable(
            root / "quality_tallies",
            f"""{_BATCH_SCHEMA}, resource_type string, line_count bigint, malformed_count bigint, record_count bigint,
            completeness_sum bigint, required_missing bigint, uscdi_missing bigint, total_codes bigint,
            valid_codes bigint, id_count bigint, distinct_ids bigint, increment bigint""",
            key=[*BATCH_KEY, "increment"],
            sort_by=BATCH_KEY,
            target_bytes=_LIVE_BUCKET_BYTES,
        )
        self.live_quality = BucketedTable(
            root / "live_quality",
            f"""{_BATCH_SCHEMA}, line_count bigint, malformed_count bigint, record_count bigint,
            composite_score double, outcome string""",
            key=BATCH_KEY,
            target_bytes=_LIVE_BUCKET_BYTES,
        )
        outcome_schema = f"""task_id bigint, {_BATCH_SCHEMA}, priority string, outcome string, decision_id bigint,
            settled_at timestamp, escalation_level string"""
        self.open_reviews, self.review_outcomes = (
            BucketedTable(
                root / name,
                outcome_schema,
                key=["task_id"],
                target_bytes=_LIVE_BUCKET_BYTES,
            )
            for name in ("open_reviews", "review_outcomes")
        )
        self.early_decisions = BucketedTable(
            root / "early_decisions",
            "task_id bigint, decision_id bigint, received_at timestamp",
            key=["task_id", "decision_id"],
            sort_by=["task_id"],
        )

        # Retrieval and models
        note_schema = "tenant_id string, note_id bigint"
        provenance_schema = "doc_type string, source_system string, resource_ref string, authored_at timestamp"
        self.note_loads = Table(
            root / "note_loads", "name string, notes bigint", key=["name", "notes"]
        )
        self.known_notes = BucketedTable(
            root / "known_notes", note_schema, key=["tenant_id", "note_id"]
        )
        self.skipped_notes = Table(
            root / "skipped_notes",
            f"{note_schema}, outcome string, reason string, {provenance_schema}",
            key=["tenant_id", "note_id"],
        )
        self.note_mentions = Table(
            root / "note_mentions",
            f"""{note_schema}, span_start int, span_length int, entity_type string, is_phi boolean, mention_text string,
            code string""",
            key=["tenant_id", "note_id"],
            partition_by=["tenant_id"],
        )
        self.chunks = Table(
            root / "chunks",
            f"""{note_schema}, chunk_no int, first_word int, word_count int, passage string, masked_words int,
            codes array<string>, {provenance_schema}""",
            key=["tenant_id", "note_id"],
            partition_by=["tenant_id"],
        )
        self.chunk_terms = Table(
            root / "chunk_terms",
            f"{note_schema}, chunk_no int, term bigint",
            key=["tenant_id", "term", "note_id"],
            partition_by=["tenant_id"],
        )
        self.answers = Table(
            root / "answers",
            """question_id bigint, match_rank int, tenant_id string, note_id bigint, chunk_no int, score double,
            low_confidence boolean, doc_type string, resource_ref string, passage string, citation string""",
            key=["tenant_id", "question_id"],
            partition_by=["tenant_id"],
        )
        match_schema = "tenant_id string, claim_key bigint, match_rank int, similarity double, low_confidence boolean"
        self.similar_denials = Table(
            root / "similar_denials",
            f"{match_schema}, precedent_key bigint, denial_code string",
            key=["tenant_id", "claim_key"],
            partition_by=["tenant_id"],
        )
        self.supporting_notes = Table(
            root / "supporting_notes",
            f"{match_schema}, note_id bigint, doc_type string, resource_ref string",
            key=["tenant_id", "claim_key"],
            partition_by=["tenant_id"],
        )
        self.models = root / "models"

    def within(self, run_scope: RunScope) -> Workspace:
        """Return a copy with its tables scoped to one run. See :meth:`Table.within`."""
        scoped_workspace = copy(self)
        for name, table in vars(self).items():
            if isinstance(table, Table):
                setattr(scoped_workspace, name, table.within(run_scope))
        return scoped_workspace

    @classmethod
    def temporary(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the session's shared checkpoint folder, with a random index key."""
        return cls(
            spark,
            create_scratch_folder(spark, "workspace").path,
            secrets.token_bytes(32),
        )
