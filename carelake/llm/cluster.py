"""Cluster utilities for corpus jobs: checkpointing, file distribution to executors, and skew-tolerant joins."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from carelake.storage.scratch import materialize, create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Corpus jobs never change the configuration of a session that was started with these settings.
CORPUS_SETTINGS = {_SHUFFLE_CLEANUP_CONF: "true", _ARROW_BATCH_BYTES_CONF: "5m"}

_shipped_files: set[tuple[str, str]] = set()
# Per session: the number of checkpoints in progress and the original shuffle cleanup setting.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()


def saved(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back.

    Upstream shuffle files are released immediately. Otherwise a multi-step job would keep every step's shuffle files
    on disk until the next garbage collection.
    """
    with _shuffle_cleanup_enabled(frame.sparkSession):
        return materialize(frame)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. Reference-counted per session, so the last job out restores the setting."""
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(
            spark, (0, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, original_value = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def join_on_skewed_key(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on an integer key that may be heavily skewed in ``skewed_df``.

    Adaptive query execution splits a hot key only if no adjacent aggregate shares the join's partitioning. Joining on
    the key's bitwise complement ensures that, and unlike a struct key it still sorts as a plain number.
    """
    flipped_df = lookup_df.withColumn("_flipped", F.bitwise_not(key)).drop(key)
    return skewed_df.join(
        flipped_df, F.bitwise_not(key) == F.col("_flipped"), how
    ).drop("_flipped")


def ship_file(spark: SparkSession, content: bytes, extension: str) -> str:
    """Distribute a file to all current and future executors, and return its name for ``SparkFiles.get``.

    The file stays in the shared checkpoint directory until Python exits, so executors that join later can fetch it.
    A ``zip`` file is also added to the Python path.
    """
    sc = spark.sparkContext
    name = f"carelake-{xxh3_128_hexdigest(content)}.{extension}"
    if (sc.applicationId, name) not in _shipped_files:
        path = create_scratch_folder(spark, "file", lasting=True).write(name, content)
        (sc.addPyFile if extension == "zip" else sc.addFile)(path)
        _shipped_files.add((sc.applicationId, name))
    return name


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on Python workers, so they can cache compiled tables across tasks.

    Also sets a small Arrow batch size unless the session already configures one. Spark's default allows tens of
    megabytes of text per batch, which both the JVM and Python hold off-heap, with several copies per core.
    """
    ship_file(spark, _build_library_archive(), "zip")
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(
            _ARROW_BATCH_BYTES_CONF, CORPUS_SETTINGS[_ARROW_BATCH_BYTES_CONF]
        )


@cache
def _build_library_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("carelake"), "carelake"):
            archive.writestr(name, source.read_bytes())
    return buffer.getvalue()


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
