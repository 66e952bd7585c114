"""Write notifications to the outbox table. Downstream consumers are responsible for delivery."""

from __future__ import annotations

from datetime import datetime

from carelake.functions.frames import union_all
from carelake.functions.workers import run_concurrently
from carelake.keys import BATCH_KEY
from carelake.operators import intake, notices, review
from carelake.operators.quality_scores import admitted
from carelake.plans.analysis import route_landed
from carelake.plans.screening import assess_quality
from carelake.sources import registry
from carelake.sources.inputs import read_batches, read_table
from carelake.sources.ndjson import distinct_batches
from carelake.storage.scratch import materialize, scratch_scope
from carelake.storage.workspace import Workspace


@scratch_scope()
def fill_outbox(input_dir: str, out: Workspace, as_of: datetime) -> None:
    """Insert all due quality, failure, escalation and completion notifications that are not already in the outbox."""
    spark = out.spark
    channels = intake.Channels.read(spark, input_dir)
    batches = read_batches(spark, input_dir)
    tasks, decisions, tenants = (
        read_table(spark, input_dir, name)
        for name in ("review_tasks", "review_decisions", "tenant_registry")
    )
    quality, routes, failures, escalations = run_concurrently(
        spark,
        lambda: assess_quality(channels.lines, distinct_batches(channels.lines)),
        lambda: materialize(route_landed(channels.lines, as_of)),
        lambda: materialize(
            notices.failure_notices(
                intake.choose_sources(intake.waiting(batches), channels)
            )
        ),
        lambda: materialize(
            notices.batch_escalations(review.close_out_tasks(tasks, decisions, as_of))
        ),
    )
    notifications = union_all(
        notices.quality_notices(quality.outcomes, quality.issues),
        notices.completion_notices(routes.join(admitted(quality.outcomes), BATCH_KEY)),
        failures,
        escalations,
    )
    out.outbox.insert_new(
        notices.addressed(notifications, registry.parse_tenants(tenants))
    )
