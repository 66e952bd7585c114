"""Helpers for running Spark actions concurrently and shipping Python code to executors."""

from __future__ import annotations

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps one job's final tasks and commit with the other jobs. The first failure is raised after
    all actions have finished.

    Each action gets its own copy of the thread's local properties. Spark stores a running query's id and settings
    there, so with a shared copy the first query to finish would clear them for the other queries' tasks.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
