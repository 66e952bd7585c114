"""The analytics lake: one Parquet table per resource type, with SQL catalog registration."""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import join_lookup, create_literal_df
from carelake.functions.text import empty_to_null
from carelake.functions.workers import run_concurrently
from carelake.keys import BATCH_KEY, TENANT
from carelake.operators.flatten import COLUMN_TYPES, TYPE_COLUMNS, table_columns
from carelake.storage.folders import EMPTY_PARTITION, Folder
from carelake.storage.scratch import materialize, scratch_scope
from carelake.storage.tables import TARGET_FILE_BYTES, LayoutTransform, Table

# Table property that tracks how many manifests of new segments have been applied to a registered table.
_SEGMENT_LISTS_KEY = "carelake.segment_lists"

# An empty partition value is read back as null.
_TENANT_ID_EXPR = "coalesce(tenant_id, '') AS tenant_id"

# Above this row count, shuffling a rerun's unchanged rows costs more than writing one extra file per segment.
LARGE_REWRITE_ROWS = 2_000_000

# (table name, tenant ID)
PartitionKey = tuple[str, str]


class Lake(Table):
    """Flattened records partitioned as ``table_name=<type>/tenant_id=<tenant>/segment=<n>``.

    Each resource type's files contain only its own columns, so its folder is a plain Parquet table. Loads append to
    a tenant's last segment until it reaches ``segment_rows``, so the folder count scales with data volume rather than
    the number of loads. A rerun rewrites only the segments that contain its batches, including segments of resource
    types that those batches no longer have.

    :meth:`read` returns all types; :meth:`table` returns one type with its own schema. Each type is written by a
    separate job, so the input DataFrame should be cheap to recompute.
    """

    PART = "segment"

    def __init__(self, folder: Folder, segment_rows: int = 4_000_000):
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )
        super().__init__(folder, schema, BATCH_KEY, ["table_name", TENANT])
        self._segment_rows = segment_rows
        self._new_segments = folder / "_new_segments"
        self._prepared_counts: dict[PartitionKey, int] = {}

    @property
    def default_database(self) -> str:
        """The default database name, unique to this lake's location."""
        return (
            f"lake_{hashlib.sha256(self.folder.absolute().encode()).hexdigest()[:12]}"
        )

    def table(self, name: str) -> DataFrame:
        """Read the table for one resource type, given its lowercase name."""
        return (
            self.read().where(F.col("table_name") == name).select(*table_columns(name))
        )

    def lines(
        self, batches: DataFrame | None = None, resource_types: Sequence[str] = ()
    ) -> DataFrame:
        """Return records as JSON lines, optionally filtered by batch and resource type.

        Where ``_raw`` is empty, the body is rebuilt from the scalar columns.
        """
        df = (
            self.read()
            if batches is None
            else self.read_matching(batches.select(*BATCH_KEY))
        )
        if resource_types:
            df = df.where(
                F.col("table_name").isin([name.lower() for name in resource_types])
            )
        scalar_cols = df.drop(
            "line_id", "table_name", "resource_type", "resource_id", "_raw"
        ).columns
        rebuilt = F.to_json(F.struct(F.col("resource_id").alias("id"), *scalar_cols))
        return df.select(
            "line_id",
            *BATCH_KEY,
            "resource_type",
            F.coalesce(empty_to_null("_raw"), rebuilt).alias("body"),
        )

    def tenant_ids(self) -> list[str]:
        """Return the sorted IDs of tenants that have a partition in any table."""
        return sorted(
            {
                tenant
                for table in self.folder.children()
                for tenant in table.partitions(TENANT)
            }
        )

    def prepare(
        self, lines: DataFrame, to_rows: LayoutTransform
    ) -> tuple[Lake, DataFrame]:
        """Transform and materialize lines, returning a lake that writes the result without a shuffle, and the result.

        Lines are counted without reading their bodies, then shuffled once by target segment before parsing. This
        balances the tasks that run ``to_rows`` and avoids a shuffle for each write. Sorting by type also lets each
        type's write job skip the Parquet pages of the other types.

        The counts include lines that produce no row, so a new segment may stay empty.
        """
        keyed_lines = lines.withColumn("table_name", F.lower("resource_type"))
        row_counts = self._count(keyed_lines)
        segmented = self._dealt(
            keyed_lines,
            {key: (0, self._segments_for(count)) for key, count in row_counts.items()},
        )
        grouped = (
            self._by_folder(segmented)
            .sortWithinPartitions(*self._folder_columns)
            .drop("table_name", self.PART)
        )
        prepared = materialize(to_rows(grouped))
        lake = self.given_grouped(prepared)
        lake._prepared_counts = row_counts
        return lake, prepared

    @scratch_scope()
    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact each segment with multiple files under half the target size into as few files as that size allows.

        Merged rows compress better, so this repeats until no segment would benefit. Like any rewrite it is staged, and
        is safe to retry after an interruption. Tables registered in this session's catalog are refreshed.
        """
        self.recover()
        while True:
            segment_stats = (
                self.files()
                .groupBy(*self._folder_columns)
                .agg(
                    F.count("*").alias("files"),
                    F.count_if(F.col("file_size") < target_bytes / 2).alias(
                        "small_files"
                    ),
                    F.ceil(F.sum("file_size") / target_bytes).alias("wanted_files"),
                )
            )
            fragmented = materialize(
                segment_stats.where("small_files > 1 AND wanted_files < files")
            )
            partition_filter = self._in_folders_of(fragmented)
            if partition_filter is None:
                break
            self._rewrite(
                fragmented,
                self._stored().where(partition_filter),
                partial(self._into_files, fragmented),
            )
        for marker in (self.folder / "_registered").children():
            if self.spark.catalog.databaseExists(marker.name):
                self._register_segments(all_rows_table_name(marker.name))

    def register(
        self, database: str | None = None, tenant_ids: Sequence[str] = ()
    ) -> str:
        """Create or update a SQL database with one view per resource type, and return its name.

        Each given tenant also gets a database, named by :func:`tenant_database_name`, whose views expose only that
        tenant's rows. Only the first call for a database runs full partition discovery; later calls add just the
        segments created since.
        """
        database = database or self.default_database
        self._create_database(database)
        base_table = all_rows_table_name(database)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {base_table} ({self.ddl}, {self.PART} string) USING parquet "
            f"PARTITIONED BY ({', '.join(self._folder_columns)}) LOCATION {_sql_literal(self.folder.absolute())}"
        )
        location = dict(
            row[:2]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {base_table}").collect()
        )["Location"]
        if Folder(self.spark, unquote(location)).absolute() != self.folder.absolute():
            raise ValueError(
                f"The database {database} already belongs to the lake at {location}."
            )
        (self.folder / "_registered").mark(database)
        self._register_segments(base_table)
        table_names = sorted({*TYPE_COLUMNS, *self.folder.partitions("table_name")})

        def create_views(target_database: str, condition: str) -> None:
            self._create_database(target_database)
            for name in table_names:
                columns = (
                    _TENANT_ID_EXPR if column == TENANT else column
                    for column in table_columns(name)
                )
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW `{target_database}`.`{to_sql_identifier(name)}` AS SELECT {', '.join(columns)} "
                    f"FROM {base_table} WHERE table_name = {_sql_literal(name)} AND {condition}"
                )

        targets = {database: "true"}
        for tenant in tenant_ids:
            tenant_filter = (
                f"tenant_id = {_sql_literal(tenant)}" if tenant else "tenant_id IS NULL"
            )
            targets[tenant_database_name(database, tenant)] = tenant_filter
        run_concurrently(
            self.spark, *(partial(create_views, *target) for target in targets.items())
        )
        return database

    def _register_segments(self, table: str) -> None:
        """Sync a catalog table's partitions from the segment manifests written by loads in any session."""
        manifests = [entry.name for entry in self._new_segments.children()]
        num_applied = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
            _SEGMENT_LISTS_KEY
        )
        if num_applied is None:
            self.spark.catalog.recoverPartitions(table)
        else:
            for name in manifests[int(num_applied) :]:
                if segments := json.loads(self._new_segments.read(name) or "[]"):
                    self.spark.sql(
                        f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(map(self._partition, segments))}"
                    )
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_SEGMENT_LISTS_KEY}' = '{len(manifests)}')"
        )
        self.spark.catalog.refreshTable(table)

    def _partition(self, values: Sequence[str]) -> str:
        literals = (_sql_literal(value or EMPTY_PARTITION) for value in values)
        return f"PARTITION ({', '.join(map('{} = {}'.format, self._folder_columns, literals))})"

    def _add(self, df: DataFrame, scope: DataFrame) -> None:
        """Append to each partition's last segment if the rows fit, otherwise distribute batches across new segments.

        The plan has one entry per type and tenant in the load. The manifest of new segments is written before the data.
        """
        is_prepared = df is self._grouped
        df = self._conform(df)
        counts = self._prepared_counts if is_prepared else self._count(df)
        last_segments = self._last_segments({tenant for _, tenant in counts})
        plan, new_segments = {}, []
        for key, count in counts.items():
            last, last_rows = last_segments.get(key, (-1, self._segment_rows))
            plan[key] = first, num_segments = last + (
                last_rows + count > self._segment_rows
            ), self._segments_for(count)
            new_segments += [
                (*key, str(segment_id))
                for segment_id in range(last + 1, first + num_segments)
            ]
        if new_segments:
            self._new_segments.write(
                f"{len(self._new_segments.children()):09}",
                json.dumps(new_segments).encode(),
            )

        segmented = self._dealt(df, plan)
        self._save_types(
            segmented if is_prepared else self._by_folder(segmented),
            "append",
            {table for table, _ in counts},
        )

    def _is_large(self, existing: DataFrame) -> bool:
        return existing.count() > LARGE_REWRITE_ROWS

    def _count(self, df: DataFrame) -> dict[PartitionKey, int]:
        return {
            (table, tenant): count
            for table, tenant, count in df.groupBy(*self.partition_by).count().collect()
        }

    def _segments_for(self, row_count: int) -> int:
        return math.ceil(row_count / self._segment_rows)

    def _dealt(
        self, df: DataFrame, plan: Mapping[PartitionKey, tuple[int, int]]
    ) -> DataFrame:
        """Assign each row a segment by hashing its batch ID, given each partition's (first segment, segment count)."""
        overrides = [
            (*key, *segment_range)
            for key, segment_range in plan.items()
            if segment_range != (0, 1)
        ]
        plan_df = create_literal_df(
            self.spark,
            "table_name string, tenant_id string, low int, segments int",
            overrides,
        )
        segment_id = F.expr(
            "string(coalesce(low + pmod(xxhash64(batch_id), segments), 0))"
        )
        segmented = join_lookup(df, plan_df, self.partition_by, "left").withColumn(
            self.PART, segment_id
        )
        return segmented.drop("low", "segments")

    def _last_segments(
        self, tenants: Collection[str]
    ) -> dict[PartitionKey, tuple[int, int]]:
        """Return the ID and row count of the last segment in each table for each given tenant."""
        if not self.folder.exists():
            return {}
        segment_id = F.col(self.PART).try_cast("int").alias("number")
        segment_counts = (
            self._stored(tenants).groupBy(*self.partition_by, segment_id).count()
        )
        last_segments = segment_counts.groupBy(*self.partition_by).agg(
            F.max(F.struct("number", "count"))
        )
        return {
            (table, tenant): segment
            for table, tenant, segment in last_segments.collect()
        }

    def _save(self, df: DataFrame, mode: str) -> None:
        self._save_types(df, mode, {*TYPE_COLUMNS, ""})

    def _save_types(self, df: DataFrame, mode: str, table_names: set[str]) -> None:
        """Write each given type that has a dedicated schema in its own job, and all other types in one shared job."""
        table_col = F.col("table_name")

        def save_type(name: str) -> None:
            type_df = df.where(table_col == name).select(
                *table_columns(name), self.PART
            )
            self._save_to(
                self.folder / f"table_name={name}", type_df, [TENANT, self.PART], mode
            )

        def save_other_types() -> None:
            other_types_df = df.where(~table_col.isin(*TYPE_COLUMNS)).select(
                table_col, *table_columns(""), self.PART
            )
            self._save_to(self.folder, other_types_df, self._folder_columns, mode)

        write_jobs = [
            partial(save_type, name) for name in TYPE_COLUMNS if name in table_names
        ]
        if not write_jobs or len(write_jobs) < len(table_names):
            write_jobs.append(save_other_types)
        run_concurrently(self.spark, *write_jobs)

    def _into_files(self, segments: DataFrame, df: DataFrame) -> DataFrame:
        """Repartition each segment's rows evenly, using a different task for each target file."""
        joined = join_lookup(
            df,
            segments.select(*self._folder_columns, "wanted_files"),
            self._folder_columns,
        )
        num_tasks = max(
            segments.agg(F.max("wanted_files")).first()[0],
            self.spark.sparkContext.defaultParallelism,
        )
        task = F.pmod(
            F.hash(*self._folder_columns)
            + F.pmod(F.xxhash64("line_id"), "wanted_files"),
            F.lit(num_tasks),
        )
        return joined.repartitionById(num_tasks, task.cast("int")).drop("wanted_files")

    def _create_database(self, name: str) -> None:
        location = (self.folder / "_databases").absolute()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_sql_literal(location)}"
        )


def all_rows_table_name(database: str) -> str:
    """Return the qualified name of a registered lake's base table, which contains all resource types."""
    return f"`{database}`.stored_rows"


def tenant_database_name(database: str, tenant_id: str) -> str:
    """Return the name of a tenant's SQL database."""
    return f"{database}_{to_sql_identifier(tenant_id)}"


def to_sql_identifier(text: str) -> str:
    """Encode text as a catalog identifier. Distinct inputs get distinct names, even if they differ only in case."""
    return re.sub(
        r"[^a-z0-9]",
        lambda match: "__" if match[0] == "-" else f"_{ord(match[0]):x}_",
        text,
    )


def _sql_literal(text: str) -> str:
    return "'" + re.sub(r"([\\'])", r"\\\1", text) + "'"
