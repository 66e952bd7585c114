"""Expected final contents of the streaming output tables."""

from __future__ import annotations

from carelake.queries.reviews_sql import SETTLED_REVIEWS
from tests.brute_force import hl7, quality
from tests.brute_force.values import (
    get_nested,
    batch,
    group_by,
    parse_json_object,
    malformed,
)
from tests.support import run_sql


def hl7_records(tables):
    for message in hl7.messages(tables):
        yield from (
            (message.id, position, record)
            for position, record in enumerate(message.records(), 1)
        )


def hl7_rejects(tables):
    return [(message.id,) for message in hl7.messages(tables) if message.rejected()]


def live_quality(tables):
    for key, lines in group_by(tables.lines, batch).items():
        yield *key, len(lines), sum(map(malformed, lines)), *quality.verdict(lines)


def run_progress(tables):
    def is_quality_stop(event):
        return (
            event.event_type == "QUALITY_NOTIFICATION_SENT"
            and get_nested(parse_json_object(event.detail), "proceed") is False
        )

    unique_events = {
        event.event_id: event
        for event in tables.audit_log
        if event.batch_id is not None
    }
    sorted_events = sorted(
        unique_events.values(), key=lambda event: (event.created_at, event.event_id)
    )
    for key, events in group_by(sorted_events, batch).items():
        event_types = {event.event_type for event in events}
        states = {
            "FINISHED": event_types
            & {
                "DASHBOARD_UPDATED",
                "APPROVED_ACTIONS_APPLIED",
                "REJECTIONS_LOGGED",
                "REVIEW_ESCALATED",
            },
            "FAILED": "EXTRACTION_FAILED" in event_types
            or any(map(is_quality_stop, events)),
            "IN_REVIEW": "RESULTS_ENQUEUED_FOR_REVIEW" in event_types,
        }
        state = next(filter(states.get, states), "UNFINISHED")
        yield *key, len(events), events[0].created_at, events[-1].created_at, events[
            -1
        ].event_type, state


def review_outcomes(tables):
    return run_sql(tables.folder, SETTLED_REVIEWS)
