"""Ready-made queries: functions of a session and a folder of input tables that return one flat result.

Each wires operators or a job to the tables. A query that stores something does so in a new workspace below the
session's shared checkpoint folder; to keep outputs, call the job in ``carelake.plans`` with your own workspace.
"""

from datetime import UTC, datetime

# The clock of the queries, so that they give the same answer whenever they run.
AS_OF = datetime(2026, 7, 1, tzinfo=UTC)
