"""Declared schemas and Parquet readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.frames import top_n_per_group
from carelake.functions.text import strip_bom
from carelake.keys import BATCH_KEY

SCHEMAS = {
    "tenant_registry": "tenant_id string, item string",
    "ingest_batches": """workflow_id string, tenant_id string, batch_id string, source_type string,
        use_case string, uploaded_by string, uploaded_at timestamp, status string, portal_score double,
        since_date timestamp, file_format string, resource_type string,
        column_mapping array<struct<
            csv_column:string, fhir_path:string, type:string, required:boolean, start:int, width:int>>""",
    "resource_lines": """line_id bigint, tenant_id string, batch_id string, source string, resource_type string,
        file_name string, landed_at timestamp, body string""",
    "bundle_pages": """page_id bigint, tenant_id string, batch_id string, resource_type string, url string,
        first_page boolean, fetched_at timestamp, http_status int, body string""",
    "export_polls": """poll_id bigint, tenant_id string, batch_id string, polled_at timestamp, http_status int,
        body string""",
    "hl7_messages": """message_id string, tenant_id string, batch_id string, sent_at timestamp,
        received_at timestamp, body string""",
    "flat_files": """file_id bigint, tenant_id string, batch_id string, file_name string, uploaded_at timestamp,
        content string""",
    "claim_history": """claim_key bigint, tenant_id string, batch_id string, claim_id string, patient_id string,
        payer string, provider_location string, service_date date, billed_amount decimal(18,2),
        authorization_id string, documentation_status string, cpt_codes array<string>,
        icd10_codes array<string>, outcome string, denial_code string, denial_reason string,
        embedding array<float>""",
    "clinical_notes": """note_id bigint, tenant_id string, patient_id string, doc_type string,
        source_system string, resource_ref string, authored_at timestamp, body string, diagnosis_code string,
        embedding array<float>""",
    "review_tasks": """task_id bigint, tenant_id string, batch_id string, priority string, enqueued_at timestamp,
        created_by string, confidence double""",
    "review_decisions": """decision_id bigint, task_id bigint, decision string, reviewer_id string,
        reviewed_at timestamp, received_at timestamp, override_reason string, comments string,
        approved_items array<struct<item_id:string, action_type:string, action_payload:string>>,
        rejected_items array<struct<item_id:string, item_type:string, ai_recommendation:string>>,
        rejection_reasons array<string>""",
    "audit_log": """event_id bigint, tenant_id string, batch_id string, event_type string, actor string,
        created_at timestamp, detail string""",
    "terminology": "term_id bigint, term string, category string, code string",
    "note_questions": "question_id bigint, tenant_id string, asked_by string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a single file or a folder of files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest row for each batch, which is the source of truth for its status and settings."""
    return get_latest_batches(read_table(spark, folder, "ingest_batches"))


def get_latest_batches(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each batch, breaking ties by the highest ``workflow_id``."""
    return top_n_per_group(
        uploads, BATCH_KEY, [F.desc("uploaded_at"), F.desc("workflow_id")], 1
    ).drop("rank")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed NDJSON lines and normalize them to the schema the operators expect."""
    return prepare_lines(read_table(spark, folder, "resource_lines"))


def prepare_lines(resource_lines: DataFrame) -> DataFrame:
    """Align the lineage columns of landed lines with those of extracted records, and strip byte-order marks."""
    lines = resource_lines.withColumnRenamed("file_name", "origin")
    return lines.withColumns(
        {"body": strip_bom("body"), "record_no": F.expr("bigint(NULL)")}
    )
