"""Intermediate tables stored in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from carelake.storage.folders import Folder, OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_process_folders: list[OwnedFolder] = []


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="carelake-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(
    spark: SparkSession, label: str, lasting: bool = False
) -> OwnedFolder:
    """Return a unique scratch folder under the checkpoint folder.

    It is deleted when the current :func:`scratch_scope` exits, or at interpreter exit if there is no active scope or
    ``lasting`` is true.
    """
    folder = get_checkpoint_folder(spark).new_child(f"carelake-{label}")
    scope_folders = _scoped_folders.get()
    (_process_folders if lasting or scope_folders is None else scope_folders).append(
        folder
    )
    return folder


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back in the given session, which defaults to its own.

    Like ``checkpoint()``, this truncates the lineage. Writing Parquet also computes the result only once, enables
    column pruning, and gives the planner accurate size statistics.
    """
    spark = spark or frame.sparkSession
    path = create_scratch_folder(spark, "step").path
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created in a block or decorated function when it exits.

    These tables may contain patient data. DataFrames that read them must not be used after the scope exits.
    """
    scope_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(scope_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            folder.remove()


@atexit.register
def _cleanup_process_folders() -> None:
    """Delete process-level scratch folders. This works after the session stops, but not after the JVM exits."""
    with suppress(Py4JError, ConnectionError):
        while _process_folders:
            _process_folders.pop().remove()
