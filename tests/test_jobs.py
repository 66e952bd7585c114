"""Tests for job side outputs and idempotent reruns.

All messages, records and malformed lines are synthetic.
"""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from carelake.operators.audit_events import intake_totals
from carelake.operators.claims import STRICT_RULE
from carelake.operators.review import close_out_tasks
from carelake.plans import current_versions
from carelake.sources.inputs import read_table
from carelake.storage.workspace import Workspace
from tests.expected import QUERIES
from tests.support import FIXED_NOW, claim, lines, collect_sorted_rows, table

ONE_DAY = timedelta(days=1)


def test_register_rejects_database_owned_by_another_lake(spark, out, tmp_path):
    Workspace(spark, str(tmp_path / "other lake")).lake.register("taken")
    assert spark.table("taken.claim").isEmpty()
    with pytest.raises(ValueError, match="already belongs"):
        out.lake.register("taken")


def test_current_versions_resume_after_interruption_and_include_late_data(
    spark, out, monkeypatch
):
    def build_version(last_updated, days_ago):
        return {
            "body": {"id": "p", "meta": {"lastUpdated": last_updated}},
            "landed_at": FIXED_NOW - days_ago * ONE_DAY,
        }

    input_rows = [
        build_version("2026-02-01", 2),
        build_version("2026-01-01", 1),
        {"body": {}, "landed_at": FIXED_NOW - ONE_DAY},
    ]
    original_upsert = current_versions.upsert_days
    upsert_row_counts = []

    def fail_after_second_day(increment_df, workspace):
        original_upsert(increment_df, workspace)
        upsert_row_counts.append(increment_df.count())
        if len(upsert_row_counts) == 2:
            raise InterruptedError

    monkeypatch.setattr(current_versions, "upsert_days", fail_after_second_day)
    with pytest.raises(InterruptedError):
        current_versions.upsert_pending_days(lines(spark, input_rows), out)
    current_versions.upsert_pending_days(lines(spark, input_rows), out)
    current_versions.upsert_pending_days(
        lines(spark, [*input_rows, build_version(None, 2)]), out
    )
    assert upsert_row_counts == [1, 2, 2, 2]
    assert collect_sorted_rows(
        current_versions.read_current_versions(out), "line_id", "version_count"
    ) == [(1, 3)]
    assert collect_sorted_rows(out.unidentified_records.read(), "line_id") == [(3,)]
