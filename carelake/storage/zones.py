"""Output tables that other systems read as plain NDJSON, including the raw and processed zones."""

from __future__ import annotations

from copy import copy

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from carelake.functions.frames import keep_matching
from carelake.functions.text import strip
from carelake.functions.variants import PARSER_LIMITS
from carelake.keys import BATCH_KEY
from carelake.storage.buckets import BucketedTable
from carelake.storage.folders import Folder
from carelake.storage.tables import Table

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class JsonTable(Table):
    """An NDJSON table whose key starts with the batch key.

    Text is expensive to scan, so a Parquet index maps each batch to the loads that may contain it. The index is written
    ahead of the rows, including when compaction moves them to another load, so it also covers interrupted writes.

    If the key includes ``source``, so does the index, and a write for one source never scans the rows of the others. An
    entry with a null source matches all sources.
    """

    @property
    def _index(self) -> Table:
        schema = "tenant_id string, batch_id string, load string, source string"
        return BucketedTable(
            self.folder / "_index" / "loads", schema, BATCH_KEY
        ).within(self._reach)

    @property
    def _load(self) -> Column:
        return F.substring_index(self.PART, ".", 1)

    def recover(self) -> None:
        self._index.recover()
        super().recover()

    def _announce(self, assignments_df: DataFrame) -> None:
        """Append index entries that map batches to their loads.

        A run's scope already lists each batch once, so it is not deduplicated. Duplicate entries would be harmless.
        """
        source = (
            F.col("source")
            if self._names_source(assignments_df)
            else F.lit(None).cast("string")
        )
        index_df = assignments_df.select(
            *BATCH_KEY, self._load.alias("load"), source.alias("source")
        )
        is_run_scope = self._reach is not None and set(assignments_df.columns) <= {
            *self.key,
            self.PART,
        }
        self._index.append(index_df if is_run_scope else index_df.distinct())

    def _announce_takeover(self, targets_df: DataFrame) -> None:
        """Index a whole-batch replacement for all sources, since the new rows may come from different ones."""
        if "source" in self.key and not self._names_source(targets_df):
            self._announce(targets_df)

    def _may_hold(self, scope: DataFrame) -> Column:
        index_df = self._index.read_matching(scope.select(*BATCH_KEY))
        if self._names_source(scope):
            index_df = index_df.where("source IS NULL").union(
                keep_matching(index_df, scope, [*BATCH_KEY, "source"])
            )
        return self._load.isin(
            [row.load for row in index_df.select("load").distinct().collect()]
        )

    def _names_source(self, keys_df: DataFrame) -> bool:
        return "source" in self.key and "source" in keys_df.columns

    def _scan(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.options(**PARSER_LIMITS).json(paths)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("json")


class Zone(JsonTable):
    """NDJSON records partitioned by tenant and resource type.

    Each line holds the record as its ``body``, along with its batch and lineage: the ``origin`` (a file
    name, page URL or message id) and its ``record_no`` within that origin.
    """

    SCHEMA = """tenant_id string, batch_id string, resource_type string, source string, origin string,
        record_no bigint, line_id bigint, body string"""
    BEFORE_BODY = ',"body":'
    _ENVELOPE = "batch_id string, source string, origin string, record_no bigint, line_id bigint"

    def __init__(self, folder: Folder):
        super().__init__(
            folder, self.SCHEMA, [*BATCH_KEY, "source"], ["tenant_id", "resource_type"]
        )
        self._compresses = False

    def compressed(self) -> Zone:
        """Return a copy for bulk loads. From its first write on, the zone's new and rewritten files are gzipped."""
        zone = copy(self)
        zone._compresses = True
        return zone

    def _scan(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        """Parse only the envelope and slice out the body, which preserves its exact text and keeps line counts cheap."""
        partition_fields = (f"{name} string" for name in self._folder_columns)
        text_df = reader.schema(", ".join(["value string", *partition_fields])).text(
            paths, lineSep="\n"
        )
        envelope = F.substring_index("value", self.BEFORE_BODY, 1)
        line_bytes = F.col("value").cast("binary")
        lineage = F.from_json(F.concat(envelope, F.lit("}")), self._ENVELOPE)
        body_offset = F.octet_length(envelope) + len(self.BEFORE_BODY)
        body = F.substr(
            line_bytes, body_offset + 1, F.octet_length("value") - body_offset - 1
        ).cast("string")
        parsed_df = text_df.where("value != ''").withColumns(
            {"lineage": lineage, "body": strip(body)}
        )
        return parsed_df.select("*", "lineage.*")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a text writer that embeds the body in the envelope without reserializing it.

        Replacing line breaks with spaces is safe because valid JSON allows them only between tokens.
        """
        envelope = F.to_json(
            F.struct("batch_id", "source", "origin", "record_no", "line_id")
        )
        body = F.replace(
            F.replace("body", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
        )
        line = F.concat(
            F.left(envelope, F.length(envelope) - 1),
            F.lit(self.BEFORE_BODY),
            body,
            F.lit("}"),
        )
        writer = df.select(*self._folder_columns, line).write.format("text")
        if self._compresses:
            self.folder.mark("_GZIP")
        return (
            writer.options(**_FAST_GZIP_OPTIONS)
            if (self.folder / "_GZIP").exists()
            else writer
        )
