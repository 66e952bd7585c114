"""DuckDB reference SQL for the portal queries. Tests run it on the input tables and compare the results."""

_WHITESPACE_SQL = "' ' || chr(9) || chr(10) || chr(13)"

PORTAL_KPIS = """
    WITH scored AS (
        SELECT *, CASE WHEN portal_score > 0 AND isfinite(portal_score)
                       THEN portal_score::VARCHAR::DECIMAL(38, 20) END AS score
        FROM ingest_batches
    )
    SELECT tenant_id, count(*) AS total_batches,
           count(*) FILTER (status = 'AWAITING_REVIEW') AS awaiting_review,
           count(*) FILTER (status IN ('PUBLISHED', 'COMPLETE')) AS published,
           coalesce((floor(2 * sum(score))::BIGINT + count(score)) // nullif(2 * count(score), 0), 0)::INT
               AS average_quality
    FROM scored
    GROUP BY tenant_id
"""

RECENT_ACTIVITY = " UNION ALL ".join(
    f"""
    SELECT tenant_id, '{feed}' AS feed,
           row_number() OVER (PARTITION BY tenant_id ORDER BY {time_col} DESC, {key_col} DESC) AS feed_rank,
           {key_col}::VARCHAR AS entry_id, {time_col} AS happened_at
    FROM (SELECT DISTINCT tenant_id, {key_col}, {time_col} FROM {table})
    """
    for feed, table, key_col, time_col in (
        ("batch", "ingest_batches", "batch_id", "uploaded_at"),
        ("review", "review_tasks", "task_id", "enqueued_at"),
        ("audit", "audit_log", "event_id", "created_at"),
    )
)

DENIAL_DRIVERS = f"""
    WITH denied AS (
        SELECT tenant_id, billed_amount,
               coalesce(nullif(trim(payer, {_WHITESPACE_SQL}), ''), 'UNKNOWN') AS who,
               coalesce(nullif(trim(denial_reason, {_WHITESPACE_SQL}), ''), 'UNKNOWN') AS why,
               coalesce(trim(authorization_id, {_WHITESPACE_SQL}), '') = '' AS unauthorized,
               lower(trim(documentation_status, {_WHITESPACE_SQL})) = 'incomplete' AS incomplete
        FROM claim_history
        WHERE outcome = 'DENIED'
        QUALIFY claim_id IS NULL OR claim_key = max(claim_key) OVER (PARTITION BY tenant_id, claim_id)
    )
    SELECT tenant_id,
           CASE WHEN who IS NULL THEN 'tenant' WHEN why IS NULL THEN 'payer' ELSE 'reason' END AS group_level,
           coalesce(who, '') AS payer, coalesce(why, '') AS denial_reason, count(*) AS claim_count,
           coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) AS billed_amount,
           count(*) FILTER (unauthorized) AS missing_authorizations,
           count(*) FILTER (incomplete) AS incomplete_documents
    FROM denied
    GROUP BY tenant_id, ROLLUP (who, why)
"""
