"""Task size and compression settings for jobs that process full records.

Spark sizes tasks by compressed bytes, and health records compress by a factor of 10 to 20. With the default settings,
one task would sort a gigabyte or more, and a stage would have too few tasks to balance the load across cores.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from threading import Lock
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

SIZE_LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 256 << 10,
    # A row group is the smallest unit that a task can read.
    "parquet.block.size": 8 << 20,
}
_CODEC_CONF = "spark.sql.parquet.compression.codec"

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

# Per session: the number of active small_tasks jobs and the original values of the overridden settings.
_active_sessions: dict[SparkSession, tuple[int, dict[str, str | None]]] = {}
_active_sessions_lock = Lock()


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's settings at ``SIZE_LIMITS`` and use Zstandard if no Parquet codec is set.

    Overrides are reference-counted per session: the first concurrent job applies them and the last reverts them.
    """
    with _active_sessions_lock:
        ref_count, original = _active_sessions.get(spark) or (
            0,
            _override_settings(spark),
        )
        _active_sessions[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _active_sessions_lock:
            ref_count, original = _active_sessions.pop(spark)
            if ref_count > 1:
                _active_sessions[spark] = ref_count - 1, original
            else:
                _restore_settings(spark, original)


def in_small_tasks(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a job to run within :func:`small_tasks`, using the session of its first DataFrame argument."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with small_tasks(df.sparkSession):
            return job(*args, **kwargs)

    return wrapper


def _override_settings(spark: SparkSession) -> dict[str, str | None]:
    original = {key: spark.conf.get(key, None) for key in (*SIZE_LIMITS, _CODEC_CONF)}
    overrides = {
        key: str(limit)
        for key, limit in SIZE_LIMITS.items()
        if original[key] is None or _parse_bytes(original[key]) > limit
    }
    if original[_CODEC_CONF] is None:
        overrides[_CODEC_CONF] = "zstd"
    for key, value in overrides.items():
        spark.conf.set(key, value)
    return {key: original[key] for key in overrides}


def _restore_settings(spark: SparkSession, original: dict[str, str | None]) -> None:
    for key, value in original.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * ("", "k", "m", "g", "t", "p").index(unit)
