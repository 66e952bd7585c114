"""Per-task state and timeout handling for the review stream.

Timestamps are microseconds since the Unix epoch. These functions run on the executors, one review task at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, field

import pandas as pd
from pyspark.sql.streaming.state import GroupState

from carelake.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

STATE_SCHEMA = """tenant_id string, batch_id string, priority string, enqueued bigint, deadline bigint,
    decisions array<array<bigint>>, reported array<bigint>, has_set_aside boolean"""
OUTPUT_SCHEMA = """task_id bigint, tenant_id string, batch_id string, priority string, is_correction boolean,
    read_up_to bigint, settled bigint, decision_id bigint, set_aside bigint, look_up_from bigint"""
_OUTPUT_COLUMNS = [column.split()[0] for column in OUTPUT_SCHEMA.split(",")]

# Maximum number of decisions buffered in state before their task arrives.
MAX_EARLY_DECISIONS = 16


@dataclass
class ReviewState:
    """A task's details, once known, and its candidate decisions as ``[received, decision_id]`` pairs.

    Before the task arrives, all decisions are buffered except those already spilled (see ``has_set_aside``).
    After it arrives, at most one is retained.
    """

    tenant_id: str | None = None
    batch_id: str | None = None
    priority: str | None = None
    enqueued: int | None = None
    deadline: int | None = None
    decisions: list[list[int]] = field(default_factory=list)
    reported: list[int | None] | None = None
    has_set_aside: bool = False

    def take(self, events: pd.DataFrame) -> list[int]:
        """Apply task and decision events to the state and return the new decisions' received timestamps."""
        decisions = []
        for row in events.to_dict("records"):
            if row["is_task"]:
                self.tenant_id, self.batch_id, self.priority = (
                    row["tenant_id"],
                    row["batch_id"],
                    row["priority"],
                )
                self.enqueued, self.deadline = row["moment"], row["deadline"]
            else:
                decisions.append([row["moment"], row["decision_id"]])
        self.decisions += decisions
        if self.deadline is not None:
            self.decisions = sorted(
                pair
                for pair in self.decisions
                if self.enqueued <= pair[0] <= self.deadline
            )[:1]
        return [received_us for received_us, _ in decisions]

    def set_aside(self) -> list[list[int]]:
        """Remove and return all buffered decisions for spilling if they exceed ``MAX_EARLY_DECISIONS``."""
        if len(self.decisions) <= MAX_EARLY_DECISIONS:
            return []
        spilled, self.decisions, self.has_set_aside = self.decisions, [], True
        return spilled

    @property
    def ending(self) -> list[int | None] | None:
        """The ``[settled, decision_id]`` outcome given the events so far, or None before the task arrives."""
        return (
            None
            if self.deadline is None
            else next(iter(self.decisions), [self.deadline, None])
        )


def update_review_state(
    key: tuple[int],
    pdf_iter: Iterable[pd.DataFrame],
    state: GroupState,
    clock_offset_us: int = 0,
) -> Iterator[pd.DataFrame]:
    """Apply any new events to a task's state and emit one status row matching ``OUTPUT_SCHEMA``.

    ``settled`` is set if the task has a new outcome that is not in the future. A future outcome sets a timeout
    instead. The current time is the micro-batch's processing time plus ``clock_offset_us``.

    Each spilled decision emits an extra row with its timestamp in ``set_aside``. Any of them may resolve the task
    earlier than the state indicates, so such a task's outcomes are emitted immediately, with ``look_up_from`` as
    the lower bound for looking up its spilled decisions.
    """
    review = ReviewState(*state.get) if state.exists else ReviewState()
    task_id, latest_received = int(key[0]), []
    for pdf in () if state.hasTimedOut else pdf_iter:
        latest_received = sorted(latest_received + review.take(pdf))[-1:]
        if spilled := review.set_aside():
            yield _to_output_frame(
                {
                    "task_id": task_id,
                    "set_aside": received_us,
                    "decision_id": decision_id,
                }
                for received_us, decision_id in spilled
            )

    is_correction = review.reported is not None
    outcome = [None, None]
    if review.ending != review.reported:
        delay_us = (
            review.ending[0]
            - 1000 * state.getCurrentProcessingTimeMs()
            - clock_offset_us
        )
        if delay_us > 0 and not review.has_set_aside:
            state.setTimeoutDuration(delay_us // 1000 + 1)
        else:
            review.reported = outcome = review.ending
    state.update(astuple(review))
    task_fields = (task_id, review.tenant_id, review.batch_id, review.priority)
    status_row = dict(
        zip(
            _OUTPUT_COLUMNS,
            (*task_fields, is_correction, max(latest_received, default=None), *outcome),
        )
    )
    yield _to_output_frame(
        [
            {
                **status_row,
                "look_up_from": review.enqueued if review.has_set_aside else None,
            }
        ]
    )


def _to_output_frame(rows: Iterable[dict]) -> pd.DataFrame:
    return pd.DataFrame(
        [list(map(row.get, _OUTPUT_COLUMNS)) for row in rows],
        columns=_OUTPUT_COLUMNS,
        dtype=object,
    )
