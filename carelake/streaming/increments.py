"""Helpers for reading a landing folder as a stream and processing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carelake.sources.inputs import SCHEMAS
from carelake.storage.scratch import materialize, scratch_scope
from carelake.storage.workspace import Workspace

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, rate limit and state partitioning options for a stream.

    With an ``interval`` such as ``"1 minute"`` the stream keeps running. Without one it processes the available input
    and stops; the next run resumes from the checkpoint. ``state_partitions`` is fixed when a stream first starts, and
    defaults to the session's number of shuffle partitions.
    """

    files_per_increment: int = 1000
    interval: str | None = None
    state_partitions: int | None = None


class MicroBatch(NamedTuple):
    """Micro-batch metadata. ``repeated`` marks a replay, where an earlier attempt may already have written output."""

    number: int
    repeated: bool


def read_landing_stream(
    spark: SparkSession, path: str, table_name: str, pace: StreamOptions
) -> DataFrame:
    """Read a folder of Parquet files as a stream, using the schema of the given input table."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", pace.files_per_increment)
        .parquet(path)
    )


def run_micro_batches(
    stream_df: DataFrame,
    name: str,
    out: Workspace,
    pace: StreamOptions,
    *,
    store: Callable[[DataFrame, MicroBatch], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``store`` with the prepared rows of each micro-batch, checkpointing in the workspace under ``name``.

    After an interruption, Spark replays the last micro-batch with the same rows and number. Only then must ``store``
    check for existing output; otherwise it can just append. It may read its rows repeatedly: they are materialized once
    and passed in the workspace's session, because a stateful stream's own session disables adaptive query execution.
    """

    def process_micro_batch(df: DataFrame, epoch_id: int) -> None:
        last_started = out.stream_progress.read(f"{name}.begun")
        out.stream_progress.write(f"{name}.begun", str(epoch_id).encode())
        with scratch_scope():
            store(
                materialize(prepare(df), out.spark),
                MicroBatch(epoch_id, last_started not in (None, str(epoch_id - 1))),
            )

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_micro_batch)
    writer = (
        writer.trigger(processingTime=pace.interval)
        if pace.interval
        else writer.trigger(availableNow=True)
    )
    with _state_store_settings(stream_df.sparkSession, pace):
        query = writer.option(
            "checkpointLocation", (out.stream_progress / name).path
        ).start()
    if not pace.interval:
        query.awaitTermination()
    return query


@contextmanager
def _state_store_settings(spark: SparkSession, pace: StreamOptions) -> Iterator[None]:
    """Temporarily apply the settings that a query copies at startup, then restore the session's original values.

    Redeliveries must be deduplicated however late they arrive, so no watermark evicts seen ids. That state would outgrow
    the heap, so it goes to RocksDB unless the session configures a provider, and each micro-batch checkpoints only its
    changes. No-data micro-batches are disabled, since a stream with timers would trigger them indefinitely.
    """
    overrides = {
        _STATE_STORE_CONF: spark.conf.get(_STATE_STORE_CONF, _ROCKSDB_PROVIDER),
        _CHANGELOG_CHECKPOINTING_CONF: spark.conf.get(
            _CHANGELOG_CHECKPOINTING_CONF, "true"
        ),
        _NO_DATA_BATCHES_CONF: "false",
        _SHUFFLE_PARTITIONS_CONF: pace.state_partitions
        or spark.conf.get(_SHUFFLE_PARTITIONS_CONF),
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
