"""Maintain the current version of every resource through daily incremental upserts.

Each tenant's resources are bucketed by a hash of type and id. A daily upsert reads and rewrites only the affected
buckets, in one staged commit, regardless of the table's size.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import variants as V
from carelake.functions.times import timestamp_literal, to_utc_date
from carelake.functions.workers import run_concurrently
from carelake.operators.intake import with_last_updated
from carelake.sources.ndjson import records
from carelake.storage.scratch import materialize, scratch_scope
from carelake.storage.sizing import in_small_tasks
from carelake.storage.workspace import Workspace

RESOURCE_KEY = ["tenant_id", "resource_type", "resource_id"]
_VERSION_COLUMNS = ["line_id", "batch_id", "last_updated", "body"]


@scratch_scope()
def upsert_pending_days(lines: DataFrame, out: Workspace) -> None:
    """Upsert the lines for each UTC landing date that is new or has received more lines since it was last applied.

    Each day is recorded after its upsert commits, so a restarted job resumes where it left off.
    """
    dated_lines = lines.withColumn("landed_day", to_utc_date("landed_at"))
    daily_counts = dated_lines.groupBy("landed_day").agg(F.count("*").alias("lines"))
    pending_days = materialize(
        daily_counts.join(out.applied_days.read(), ["landed_day", "lines"], "left_anti")
    )
    for day in sorted(row.landed_day for row in pending_days.collect()):
        day_bounds = (
            timestamp_literal(datetime.combine(day, time_of_day))
            for time_of_day in (time.min, time.max)
        )
        upsert_days(dated_lines.where(F.col("landed_at").between(*day_bounds)), out)
        out.applied_days.append(pending_days.where(F.col("landed_day") == day))


@scratch_scope()
@in_small_tasks
def upsert_days(lines: DataFrame, out: Workspace) -> None:
    """Upsert complete days of lines, each tagged with ``landed_day``. Records without an id are quarantined.

    The version with the latest ``meta.lastUpdated`` is kept regardless of arrival time, and versions are counted per
    day, so the upsert is idempotent and days can be applied in any order.
    """
    keyed_records = with_last_updated(records(lines)).withColumn(
        "resource_id", V.record_id()
    )
    versions = materialize(
        keyed_records.select(*RESOURCE_KEY, *_VERSION_COLUMNS, "landed_day")
    )
    days = versions.select("landed_day").distinct()
    daily_count = F.array(
        F.struct(F.col("landed_day").alias("day"), F.count("*").alias("versions"))
    )
    increments = (
        versions.where("resource_id IS NOT NULL")
        .groupBy(*RESOURCE_KEY, "landed_day")
        .agg(_latest_version(), daily_count.alias("daily_versions"))
        .select(*RESOURCE_KEY, "newest.*", "daily_versions")
    )
    run_concurrently(
        out.spark,
        lambda: out.current_resources.upsert(increments, _merge_increments),
        lambda: out.unidentified_records.replace(
            versions.where("resource_id IS NULL"), days
        ),
    )


def read_current_versions(
    out: Workspace, resource_keys: DataFrame | None = None
) -> DataFrame:
    """Read the current version of each resource, with its total ``version_count``.

    If ``resource_keys`` (tenant, type and id) is given, only the matching buckets are scanned.
    """
    table = out.current_resources
    stored = (
        table.read()
        if resource_keys is None
        else table.read_matching(resource_keys.select(*RESOURCE_KEY))
    )
    total = F.aggregate(
        "daily_versions.versions",
        F.lit(0).cast("bigint"),
        lambda acc, count: acc + count,
    )
    return stored.withColumn("version_count", total).drop("daily_versions")


def _latest_version() -> Column:
    return F.max_by(
        F.struct(*_VERSION_COLUMNS), F.struct("last_updated", "line_id")
    ).alias("newest")


def _merge_increments(rows: DataFrame) -> DataFrame:
    """Merge a resource's stored row with its increments, keeping the highest (and thus latest) count for each day."""
    daily_counts = F.sort_array(F.flatten(F.collect_list("daily_versions")))
    merged = rows.groupBy(*RESOURCE_KEY).agg(
        _latest_version(), daily_counts.alias("tallies")
    )
    latest_counts = F.filter(
        "tallies",
        lambda entry, i: ~entry["day"].eqNullSafe(F.get("tallies", i + 1)["day"]),
    )
    return merged.select(
        *RESOURCE_KEY, "newest.*", latest_counts.alias("daily_versions")
    )
