"""Keyed output tables on plain Parquet, updated with Spark's dynamic partition overwrite.

Partitioning by batch would create billions of tiny files, and partitioning only by tenant would make every rerun
rewrite the tenant's history. Rows are therefore stored in moderately sized ``load_id=`` folders under the table's
partitions, and an update overwrites only the folders that contain the affected keys.

Successive writes share a load, whose small files are compacted periodically, until it reaches a size threshold.
Folder and file counts therefore scale with data volume rather than with the number of writes.

Overwrites are not atomic, so the new content of the affected folders is staged first. If a job fails while
publishing it, the next write republishes it. A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.bloom import build_bloom_filter, with_bloom_flag
from carelake.functions.frames import (
    KeyBounds,
    drop_matching,
    join_lookup,
    keep_matching,
    create_null_row,
    union_all,
)
from carelake.functions.workers import run_concurrently
from carelake.keys import BATCH_KEY, TENANT
from carelake.storage.folders import Folder, OwnedFolder
from carelake.storage.scratch import materialize, scratch_scope
from carelake.storage.sizing import in_small_tasks

LayoutTransform = Callable[[DataFrame], DataFrame]

TARGET_FILE_BYTES = 128 << 20
# Number of writes between small-file compactions.
COMPACTION_INTERVAL = 16


class RunScope(NamedTuple):
    """The bounds of a run: a ``condition`` that all its batches satisfy, and its values for some ``partitions``."""

    condition: Column
    partitions: Mapping[str, list[str]]


class Table:
    """A Parquet table with a declared schema. Key and partition columns are never null.

    Rows are sorted by ``sort_by`` and then by key, so selective scans can skip most row groups. Rows with the same
    key must have the same ``sort_by`` values.
    """

    # The leaf partition column. Its folders are the unit of a rewrite.
    PART = "load_id"

    def __init__(
        self,
        folder: Folder,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        target_bytes: int = TARGET_FILE_BYTES,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.ddl = schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.target_bytes = target_bytes
        self._folder_columns = [*partition_by, self.PART]
        self._row_key = [name for name in key if name not in partition_by]
        self._order = [*sort_by, *self._row_key]
        self._locators = list(dict.fromkeys([*key, *sort_by]))
        self._reach: RunScope | None = None
        self._grouped: DataFrame | None = None

    def within(self, run_scope: RunScope | None) -> Self:
        """Return a copy of this table for a run bounded by ``run_scope`` whose DataFrames are cheap to re-read.

        The copy skips materializing scopes and computing their bounds, which would otherwise be repeated per table.
        """
        table = copy(self)
        table._reach = run_scope
        return table

    def given_grouped(self, df: DataFrame) -> Self:
        """Return a copy that appends this exact DataFrame, already clustered by partition, without a shuffle."""
        table = copy(self)
        table._grouped = df
        return table

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def read(self) -> DataFrame:
        """Return the stored rows, or an empty DataFrame if the table was never written."""
        return self._stored().drop(self.PART)

    def read_matching(self, scope: DataFrame) -> DataFrame:
        """Return the stored rows that match a row of ``scope`` on all its columns."""
        if not self.folder.exists():
            return self.read()
        return keep_matching(self._near(scope)[1], scope, scope.columns).drop(self.PART)

    def without_stored(self, df: DataFrame) -> DataFrame:
        """Return the input rows whose key is not in the table."""
        return drop_matching(df, self._near(df.select(*self._locators))[1], self.key)

    def files(self) -> DataFrame:
        """Return the partition values, ``file_path`` and ``file_size`` of each data file."""
        if not self.folder.exists():
            return self._stored().selectExpr(
                *self._folder_columns, "'' AS file_path", "0L AS file_size"
            )
        return self._files_in(self.folder)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self.recover()
        self._add(df, df)

    def insert_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not yet in the table."""
        self.recover()
        with scratch_scope():
            if self.folder.exists():
                self._add_new(self._pinned(df))
            else:
                self._add(df, df)

    def replace(self, df: DataFrame, scope: DataFrame | None = None) -> None:
        """Replace all stored rows within a scope with ``df``.

        ``scope`` lists values of some key columns, such as the batches of a run, including any that have no
        rows in this write. It defaults to the keys of ``df``.
        """
        self.recover()
        with scratch_scope():
            if not self.folder.exists():
                self._add(df, df if scope is None else scope)
            elif scope is None:
                materialized_df = materialize(df)
                self._exchange(
                    materialized_df.select(*self.key), lambda _: materialized_df
                )
            else:
                self._exchange(self._pinned(scope), lambda _: df)

    def upsert(self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert by key. ``merge_fn`` receives the new and matching stored rows and returns the rows to keep."""
        self.recover()
        with scratch_scope():
            if not self.folder.exists():
                self._add(merge_fn(self._conform(df)), df)
            else:
                new_df = materialize(self._conform(df))
                self._exchange(
                    new_df.select(*self.key),
                    lambda stored_df: merge_fn(stored_df.unionByName(new_df)),
                )

    def delete(self, condition: Column) -> None:
        """Delete the rows that match the condition."""
        self.recover()
        stored_df = self._stored()
        matched_df = stored_df.where(condition)
        partition_filter = self._in_folders_of(matched_df)
        if partition_filter is not None:
            self._rewrite(
                matched_df,
                stored_df.where(partition_filter & ~condition.eqNullSafe(True)),
            )

    @scratch_scope()
    def compact(self) -> None:
        """Compact each partition's small folders, across all loads, without changing the data."""
        self.recover()
        if self.folder.exists():
            self._merge(self.folder)

    def recover(self) -> None:
        """Finish any rewrite that was fully staged but not published."""
        for staging_folder in (self.folder / "_staging").children():
            if (staging_folder / "_READY").exists() and not (
                staging_folder / "_PUBLISHED"
            ).exists():
                self._publish(staging_folder, self._by_folder)

    def _exchange(
        self, scope: DataFrame, replace_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the stored rows in scope. New rows reuse the folders of the rows they replace, or are appended."""
        stored_df, pruned_df = self._near(scope)
        partition_filter = self._in_folders_of(
            keep_matching(pruned_df, scope, scope.columns)
        )
        if partition_filter is None:
            self._add(replace_fn(stored_df.drop(self.PART).limit(0)), scope)
            return
        stored_df = stored_df.where(partition_filter)
        is_large = self._is_large(stored_df)
        candidates_df, passthrough_df = (
            self._sifted(stored_df, scope)
            if is_large
            else (stored_df, stored_df.limit(0))
        )
        matched_df, unmatched_df = (
            fn(candidates_df, scope, scope.columns)
            for fn in (keep_matching, drop_matching)
        )
        join_keys = list(dict.fromkeys([*self.partition_by, *scope.columns]))
        targets_df = matched_df.groupBy(*join_keys).agg(
            F.max(self.PART).alias(self.PART)
        )
        incoming_df = join_lookup(
            self._conform(replace_fn(matched_df.drop(self.PART))),
            targets_df,
            join_keys,
            "left",
        )
        self._announce_takeover(targets_df)
        staging_folder = self._swap(
            stored_df, passthrough_df, union_all(unmatched_df, incoming_df), is_large
        )
        inserts_df = self._read_staged(staging_folder).where(F.isnull(self.PART))
        if not inserts_df.isEmpty():
            self._add(inserts_df, scope)
        staging_folder.remove()

    def _is_large(self, stored_df: DataFrame) -> bool:
        """Return whether a rewrite should avoid shuffling these rows, at the cost of more files."""
        return False

    def _sifted(
        self, stored_df: DataFrame, scope: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split stored rows into possible matches and definite non-matches using a Bloom filter of the scope."""
        key_hash = self._hash_of(scope.columns)
        flagged = with_bloom_flag(
            stored_df,
            materialize(build_bloom_filter(scope, key_hash)),
            key_hash,
            "_candidate",
        )
        return flagged.where("_candidate").drop("_candidate"), flagged.where(
            "NOT _candidate"
        ).drop("_candidate")

    def _hash_of(self, names: Sequence[str]) -> Column:
        return F.xxhash64(
            *(F.col(name).cast(self.schema[name].dataType) for name in names)
        )

    def _in_folders_of(self, df: DataFrame) -> Column | None:
        """Return a partition filter for the folders containing these stored rows, or None if there are no rows.

        Collects one hash per folder to the driver, which is smaller than Spark's own file listing of the table.
        """
        hash_expr = f"xxhash64({', '.join(self._folder_columns)})"
        folder_hashes = [
            str(row[0]) for row in df.selectExpr(hash_expr).distinct().collect()
        ]
        return (
            F.expr(f"{hash_expr} IN ({', '.join(folder_hashes)})")
            if folder_hashes
            else None
        )

    def _add_new(self, df: DataFrame) -> None:
        self._add(self.without_stored(df), df)

    @scratch_scope()
    def _add(self, df: DataFrame, scope: DataFrame) -> None:
        """Append to the open load, with one folder per task so that updating a large load rewrites only a small part.

        A marker file tracks the load ID and its write count. Losing the file only causes a new load to be opened.
        """
        load_id, write_count = (
            self.folder.read("_open_load") or f"{uuid.uuid4().hex[:16]} 0"
        ).split()
        self.folder.write("_open_load", f"{load_id} {int(write_count) + 1}".encode())
        self._announce(scope.withColumn(self.PART, F.lit(load_id)))
        task_folder = F.concat(
            F.lit(f"{load_id}."), F.spark_partition_id().cast("string")
        )
        clustered_df = (
            self._conform(df)
            if df is self._grouped
            else self._balanced(self._conform(df))
        )
        self._save(clustered_df.withColumn(self.PART, task_folder), "append")

        if (int(write_count) + 1) % COMPACTION_INTERVAL == 0:
            glob = self.folder / "/".join(
                [
                    *(f"{name}=*" for name in self.partition_by),
                    f"{self.PART}={load_id}.*",
                ]
            )
            if glob.matches_any() and self._merge(glob) >= self.target_bytes / 2:
                self.folder.mark("_open_load")

    def _balanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by)

    def _merge(self, folder: Folder) -> int:
        """Bin-pack each partition's small folders into fewer folders that stay below the target size.

        Returns the size in bytes of the largest partition before compaction.
        """
        files_by_folder = self._files_in(folder).groupBy(*self._folder_columns)
        sizes_df = materialize(
            files_by_folder.agg(
                F.count("*").alias("files"), F.sum("file_size").alias("size")
            )
        )
        byte_offset = F.sum("size").over(
            Window.partitionBy(*self.partition_by).orderBy(self.PART)
        ) - F.col("size")
        bin_bytes = self.target_bytes / 2
        bins_df = sizes_df.where(F.col("size") < bin_bytes).withColumn(
            "pack", F.floor(byte_offset / bin_bytes)
        )
        window = Window.partitionBy(*self.partition_by, "pack")
        plan_df = bins_df.withColumns(
            {
                "_home": F.min(self.PART).over(window),
                "files": F.sum("files").over(window),
            }
        )
        plan_df = materialize(
            plan_df.where("files > 1").select(*self._folder_columns, "_home")
        )
        partition_filter = self._in_folders_of(plan_df)
        if partition_filter is not None:
            source_df = join_lookup(
                self._read_folders([folder]).where(partition_filter),
                plan_df,
                self._folder_columns,
            )
            compacted_df = source_df.drop(self.PART).withColumnRenamed(
                "_home", self.PART
            )
            self._announce(compacted_df)
            self._rewrite(plan_df, compacted_df)
        return (
            sizes_df.groupBy(*self.partition_by)
            .agg(F.sum("size").alias("size"))
            .agg(F.max("size"))
            .first()[0]
            or 0
        )

    def _announce(self, assignments_df: DataFrame) -> None:
        """Hook called with keys and their target loads before any of their rows are written there."""

    def _announce_takeover(self, targets_df: DataFrame) -> None:
        """Hook called with scope values and their target folders before replacement rows are written there."""

    def _rewrite(
        self,
        old_df: DataFrame,
        content: DataFrame,
        layout_fn: LayoutTransform | None = None,
    ) -> None:
        """Overwrite the folders referenced by ``old_df`` with new content."""
        self._stage_and_publish(old_df, content, layout_fn or self._by_folder).remove()

    def _swap(
        self,
        old_df: DataFrame,
        passthrough_df: DataFrame,
        shuffle_df: DataFrame,
        is_large: bool,
    ) -> OwnedFolder:
        """Overwrite the folders of ``old_df`` with ``passthrough_df``, read directly from them, and ``shuffle_df``.

        A small rewrite shuffles each folder's rows into one file. A large rewrite never shuffles ``passthrough_df``,
        which is already clustered by folder, and writes ``shuffle_df`` to separate files.
        """
        if not is_large:
            return self._stage_and_publish(
                old_df, union_all(passthrough_df, shuffle_df), self._by_folder
            )
        clustered_df = self._by_folder(shuffle_df).sortWithinPartitions(
            *self._folder_columns
        )
        return self._stage_and_publish(
            old_df, union_all(passthrough_df, clustered_df), lambda df: df
        )

    def _stage_and_publish(
        self, old_df: DataFrame, content: DataFrame, layout_fn: LayoutTransform
    ) -> OwnedFolder:
        """Stage content plus a null-key row per affected folder, then publish. Rows with no folder are only staged."""
        staging_folder = (self.folder / "_staging").new_child("rewrite")
        union_all(
            content, old_df.select(*self._folder_columns).distinct()
        ).write.parquet(staging_folder.path)
        staging_folder.mark("_READY")
        self._publish(staging_folder, layout_fn)
        return staging_folder

    def _read_staged(self, staging_folder: Folder) -> DataFrame:
        return self.spark.read.schema(f"{self.ddl}, {self.PART} string").parquet(
            staging_folder.path
        )

    def _publish(self, staging_folder: Folder, layout_fn: LayoutTransform) -> None:
        """Publish staged rows. Spark only overwrites folders it writes to, so empty ones get a file readers ignore."""
        df = self._read_staged(staging_folder).where(F.isnotnull(self.PART))
        has_key = F.isnotnull(self._row_key[0])
        empty_folders_df = (
            df.groupBy(*self._folder_columns)
            .agg(F.bool_or(has_key).alias("filled"))
            .where("NOT filled")
        )
        writer = empty_folders_df.select(
            *self._folder_columns, F.lit("").alias("value")
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").option(
            "mapreduce.output.basename", "_EMPTIED"
        )
        run_concurrently(
            self.spark,
            lambda: self._save(layout_fn(df.where(has_key)), "overwrite"),
            lambda: writer.partitionBy(*self._folder_columns).text(self.folder.path),
        )
        staging_folder.mark("_PUBLISHED")

    def _by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance by folder, letting adaptive query execution split large partitions and coalesce small ones."""
        return df.hint("rebalance", *self._folder_columns)

    def _save(self, df: DataFrame, mode: str) -> None:
        self._save_to(self.folder, df, self._folder_columns, mode)

    @in_small_tasks
    def _save_to(
        self, folder: Folder, df: DataFrame, partition_cols: Sequence[str], mode: str
    ) -> None:
        writer = self._writer(df.sortWithinPartitions(*partition_cols, *self._order))
        # Use a fresh attempt ID, or an append would also commit files left behind by a killed job.
        writer.option("mapreduce.job.application.attempt.id", uuid.uuid4().int % 10**9)
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_cols
        ).mode(mode).save(folder.path)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)

    def _near(self, scope: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows in the scope's tenant partitions, and the subset that passes a cheap pruning filter."""
        bounds = self._bounds(scope)
        stored_df = self._stored(bounds.partitions)
        return stored_df, stored_df.where(bounds.condition & self._may_hold(scope))

    def _bounds(self, scope: DataFrame, column: str = TENANT) -> KeyBounds:
        """Reuse the run's bounds if ``scope`` has the batch key and no unknown partition column; else compute them."""
        run = self._reach
        has_column = column in scope.columns
        if (
            run is None
            or not set(BATCH_KEY) <= set(scope.columns)
            or (has_column and column not in run.partitions)
        ):
            return KeyBounds.of(scope, column)
        return KeyBounds(run.condition, run.partitions[column] if has_column else None)

    def _pinned(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._reach is None else df

    def _may_hold(self, scope: DataFrame) -> Column:
        return F.lit(True)

    def _stored(self, tenants: Collection[str] | None = None) -> DataFrame:
        """Read rows with their ``load_id``. If partitioned by tenant, ``tenants`` limits which folders are listed."""
        folders = [self.folder] if self.folder.exists() else []
        if tenants is not None and TENANT in self.partition_by:
            for column in self.partition_by[: self.partition_by.index(TENANT) + 1]:
                child_partitions = (
                    pair
                    for folder in folders
                    for pair in folder.partitions(column).items()
                )
                folders = [
                    folder
                    for value, folder in child_partitions
                    if column != TENANT or value in tenants
                ]
        return self._read_folders(folders)

    def _files_in(self, folder: Folder) -> DataFrame:
        metadata_df = self._read_folders(
            [folder], "_metadata.file_path", "_metadata.file_size"
        )
        return metadata_df.select(
            *self._folder_columns, "file_path", "file_size"
        ).distinct()

    def _read_folders(self, folders: Sequence[Folder], *metadata: str) -> DataFrame:
        if not folders:
            return (
                create_null_row(self.spark, self.schema)
                .withColumn(self.PART, F.lit(""))
                .limit(0)
            )
        reader = self.spark.read.schema(f"{self.ddl}, {self.PART} string").option(
            "basePath", self.folder.path
        )
        df = self._scan(reader, [folder.path for folder in folders]).select(
            *self.schema.names, self.PART, *metadata
        )
        # An empty partition value is read back as null.
        return df.fillna("", self.partition_by) if self.partition_by else df

    def _scan(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")


class AggregateTable(Table):
    """An unpartitioned aggregate table. Skips rebalancing, as the aggregation shuffle already sizes the partitions."""

    def _balanced(self, df: DataFrame) -> DataFrame:
        return df
