"""What the audit queries return, stated in DuckDB SQL over the input tables. Tests compare the two."""

from carelake.queries import AS_OF

AUDIT_ARCHIVE = """
    WITH logged AS (
        SELECT *, CASE WHEN json_type(try_cast(detail AS JSON), '$.ai_model') = 'VARCHAR'
                       THEN nullif(try_cast(detail AS JSON) ->> '$.ai_model', '') END AS model
        FROM (SELECT DISTINCT * FROM audit_log)
    )
    SELECT workflow_id, tenant_id, batch_id,
           make_timestamp(epoch_us(coalesce(max(created_at), uploaded_at)))::DATE AS archive_day,
           count(event_id) AS event_count,
           count(*) FILTER (event_type = 'BULK_EXPORT_DOWNLOADED' OR ends_with(event_type, '_EXTRACTION_COMPLETE')) > 0
               AS extraction_completed,
           count(*) FILTER (event_type = 'PHI_ACCESS_INITIATED') > 0 AS phi_accessed,
           count(*) FILTER (event_type = 'PHI_CLASSIFICATION_COMPLETE') > 0 AS phi_classified,
           count(*) FILTER (event_type = 'QUALITY_SCORED') > 0 AS quality_assessed,
           count(*) FILTER (event_type = 'DATA_LAKE_STORED') > 0 AS normalization_completed,
           count(*) FILTER (event_type = 'RESULTS_MERGED') > 0 AS analysis_completed,
           count(*) FILTER (event_type IN ('APPROVED_ACTIONS_APPLIED', 'REJECTIONS_LOGGED')) > 0
               AS human_review_completed,
           coalesce(string_agg(DISTINCT model, ',' ORDER BY model), '') AS models,
           '1.0' AS audit_version, 2555 AS retention_days
    FROM ingest_batches LEFT JOIN logged USING (tenant_id, batch_id)
    GROUP BY workflow_id, tenant_id, batch_id, uploaded_at
"""

AUDIT_ORDER_CHECK = """
    WITH needs(event_type, needed_type) AS (
        VALUES ('PHI_ACCESS_INITIATED', 'TENANT_AUTHENTICATED'),
               ('PHI_CLASSIFICATION_COMPLETE', 'PHI_ACCESS_INITIATED'),
               ('DATA_LAKE_STORED', 'QUALITY_SCORED'),
               ('CLAIMS_AGENT_COMPLETED', 'PHI_CLASSIFICATION_COMPLETE'),
               ('RISK_STRATIFICATION_COMPLETE', 'PHI_CLASSIFICATION_COMPLETE'),
               ('DOCUMENTATION_ANALYSIS_COMPLETE', 'PHI_CLASSIFICATION_COMPLETE'),
               ('APPROVED_ACTIONS_APPLIED', 'RESULTS_ENQUEUED_FOR_REVIEW')
    )
    SELECT e.event_id, e.tenant_id, e.batch_id, e.event_type, needed_type,
           CASE WHEN count(control.event_id) = 0 THEN 'MISSING' ELSE 'OUT_OF_ORDER' END AS finding
    FROM audit_log e
    JOIN needs USING (event_type)
    LEFT JOIN audit_log control
      ON control.tenant_id = e.tenant_id AND control.batch_id = e.batch_id AND control.event_type = needed_type
    WHERE e.batch_id IS NOT NULL
    GROUP BY e.event_id, e.tenant_id, e.batch_id, e.event_type, needed_type
    HAVING count(*) FILTER (control.created_at <= e.created_at) = 0
"""

RETENTION_SWEEP = f"""
    WITH aged AS (
        SELECT DISTINCT event_id, tenant_id, created_at,
               (epoch_us(TIMESTAMPTZ '{AS_OF.isoformat()}') - epoch_us(created_at)) / 86400e6 AS days
        FROM audit_log
    )
    SELECT tenant_id,
           count(*) FILTER (days <= 90) AS live_events,
           count(*) FILTER (days > 90 AND days <= 2555) AS cold_events,
           count(*) FILTER (days > 2555) AS expired_events,
           min(created_at) FILTER (days <= 2555) AS oldest_kept
    FROM aged
    GROUP BY tenant_id
"""
