"""DuckDB reference SQL for the review queries. Tests run it on the input tables and compare the results."""

from carelake.queries import AS_OF
from carelake.queries.portal_sql import PORTAL_KPIS

_AS_OF_SQL = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"

REVIEW_CLOSEOUT = f"""
    WITH tasks AS (
        SELECT DISTINCT task_id, tenant_id, batch_id, enqueued_at,
               CASE priority WHEN 'CRITICAL' THEN 'CRITICAL' ELSE 'HIGH' END AS level,
               enqueued_at + to_hours(CASE priority WHEN 'CRITICAL' THEN 4 ELSE 24 END) AS deadline
        FROM review_tasks
    )
    SELECT t.task_id, tenant_id, batch_id, level AS priority, deadline,
           CASE WHEN decision IN ('APPROVED', 'PARTIALLY_APPROVED') THEN 'APPLIED'
                WHEN decision_id IS NOT NULL THEN 'REJECTION_LOGGED'
                WHEN deadline < {_AS_OF_SQL} THEN 'PENDING_ESCALATION'
                ELSE 'WAITING' END AS state,
           decision_id, received_at AS decided_at,
           CASE WHEN decision_id IS NULL AND deadline < {_AS_OF_SQL}
                THEN CASE level WHEN 'CRITICAL' THEN 'SUPERVISOR' ELSE 'TEAM_LEAD' END END AS escalation_level
    FROM tasks t
    LEFT JOIN review_decisions d
      ON d.task_id = t.task_id AND received_at BETWEEN enqueued_at AND deadline AND received_at <= {_AS_OF_SQL}
    QUALIFY row_number() OVER (PARTITION BY t.task_id ORDER BY received_at, decision_id) = 1
"""

SETTLED_REVIEWS = f"""
    SELECT task_id, tenant_id, batch_id, priority, if(decision_id IS NULL, 'ESCALATED', 'DECIDED') AS outcome,
           decision_id, coalesce(decided_at, deadline) AS settled_at, escalation_level
    FROM ({REVIEW_CLOSEOUT})
    WHERE state != 'WAITING'
"""

APPROVED_ACTIONS_LEDGER = f"""
    WITH items AS (
        SELECT c.tenant_id, c.batch_id, d.*,
               unnest(approved_items) AS item, generate_subscripts(approved_items, 1) AS place
        FROM ({REVIEW_CLOSEOUT}) c JOIN review_decisions d USING (decision_id)
        WHERE state = 'APPLIED'
    )
    SELECT tenant_id, batch_id, coalesce(item.item_id, 'UNKNOWN') AS item_id, decision_id,
           coalesce(item.action_type, '') AS action_type, coalesce(reviewer_id, 'UNKNOWN') AS reviewer_id,
           coalesce(reviewed_at, received_at) AS reviewed_at, coalesce(override_reason, '') AS override_reason,
           left(coalesce(item.action_payload, '{{}}'), 200) AS payload_summary, true AS human_authorized
    FROM items
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, batch_id, coalesce(item.item_id, 'UNKNOWN')
        ORDER BY received_at DESC, decision_id DESC, place DESC) = 1
"""

REJECTION_FEEDBACK = f"""
    WITH items AS (
        SELECT c.tenant_id, c.batch_id, d.*,
               unnest(rejected_items) AS item, generate_subscripts(rejected_items, 1) AS place
        FROM ({REVIEW_CLOSEOUT}) c JOIN review_decisions d USING (decision_id)
        WHERE state = 'REJECTION_LOGGED'
    )
    SELECT decision_id, (place - 1)::INT AS item_no, tenant_id, batch_id,
           coalesce(item.item_id, 'item-' || (place - 1)) AS item_id, coalesce(item.item_type, '') AS item_type,
           coalesce(item.ai_recommendation, '') AS ai_recommendation,
           CASE WHEN place <= len(rejection_reasons) THEN rejection_reasons[place]
                ELSE 'No reason provided' END AS rejection_reason,
           coalesce(reviewer_id, 'UNKNOWN') AS reviewer_id, 'REJECTION' AS feedback_type, false AS used_for_training
    FROM items
"""

REVIEW_STATUS_MERGE = """
    WITH latest AS (
        SELECT tenant_id, batch_id, task_id, decision_id, decision, count(*) OVER batch AS decisions
        FROM review_decisions JOIN (SELECT DISTINCT task_id, tenant_id, batch_id FROM review_tasks) USING (task_id)
        WHERE decision IS NOT NULL
        WINDOW batch AS (PARTITION BY tenant_id, batch_id)
        QUALIFY row_number() OVER (PARTITION BY tenant_id, batch_id ORDER BY received_at DESC, decision_id DESC) = 1
    )
    SELECT tenant_id, batch_id, status AS old_status,
           CASE decision WHEN 'APPROVED' THEN 'PUBLISHED' ELSE coalesce(decision, status) END AS new_status,
           task_id, decision_id, coalesce(decisions, 0) AS decision_count
    FROM ingest_batches LEFT JOIN latest USING (tenant_id, batch_id)
"""

CLAIM_STATUS_BOARD = f"""
    WITH latest AS (
        SELECT c.*, t.enqueued_at
        FROM ({REVIEW_CLOSEOUT}) c JOIN review_tasks t USING (task_id)
        QUALIFY row_number() OVER (PARTITION BY c.tenant_id, c.batch_id ORDER BY enqueued_at DESC, task_id DESC) = 1
    ), placed AS (
        SELECT claim_key, tenant_id, billed_amount, enqueued_at, deadline,
               CASE WHEN outcome = 'DENIED' OR state = 'REJECTION_LOGGED' THEN 'DENIED'
                    WHEN state = 'WAITING' THEN 'PENDING_REVIEW'
                    WHEN state = 'PENDING_ESCALATION' THEN 'ESCALATED'
                    WHEN state = 'APPLIED' OR status IN ('PUBLISHED', 'COMPLETE') THEN 'APPROVED'
                    WHEN status IS NULL OR status = 'UPLOADED' THEN 'QUEUED'
                    WHEN status = 'REJECTED' THEN 'DENIED'
                    ELSE 'PROCESSING' END AS lane,
               15 + CASE WHEN list_has_any(cpt_codes, ['99215', '99214', '27447', '43239', '70553']) THEN 30 ELSE 0 END
                  + CASE WHEN list_count(cpt_codes) > 3 THEN 10 ELSE 0 END AS risk
        FROM claim_history
        LEFT JOIN latest USING (tenant_id, batch_id)
        LEFT JOIN ingest_batches USING (tenant_id, batch_id)
    )
    SELECT claim_key, tenant_id, lane,
           CASE WHEN risk < 30 THEN 'LOW' WHEN risk < 60 THEN 'MEDIUM' WHEN risk < 80 THEN 'HIGH'
                ELSE 'CRITICAL' END AS risk_level,
           billed_amount,
           CASE WHEN lane = 'PENDING_REVIEW' THEN greatest(
               0, (epoch_us({_AS_OF_SQL}) - epoch_us(enqueued_at)) / (epoch_us(deadline) - epoch_us(enqueued_at))
           ) END AS sla_progress
    FROM placed
"""

CLAIM_BOARD_SUMMARY = f"""
    SELECT tenant_id, count(*) AS submissions,
           count(*) FILTER (lane = 'QUEUED') AS queued, count(*) FILTER (lane = 'PROCESSING') AS processing,
           count(*) FILTER (lane = 'PENDING_REVIEW') AS pending_review,
           count(*) FILTER (lane = 'ESCALATED') AS escalated,
           count(*) FILTER (lane = 'APPROVED') AS approved, count(*) FILTER (lane = 'DENIED') AS denied,
           coalesce(sum(billed_amount) FILTER (lane IN ('PENDING_REVIEW', 'ESCALATED')), 0)::DECIMAL(28, 2)
               AS amount_in_review,
           coalesce(any_value(average_quality), 0) AS average_quality
    FROM ({CLAIM_STATUS_BOARD}) LEFT JOIN ({PORTAL_KPIS}) USING (tenant_id)
    GROUP BY tenant_id
"""
