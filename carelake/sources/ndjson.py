"""Parse, validate, read and export NDJSON lines.

A *line* has a ``line_id``, a batch key, a ``resource_type``, a ``source`` and a text ``body``. It is a *record* if
the body is a single JSON object, *blank* if it is only whitespace, and *malformed* otherwise. Leading byte-order
marks are stripped on read, from both tables and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.algorithms.ranking import with_row_number
from carelake.functions import variants as V
from carelake.functions.text import is_blank, strip_bom
from carelake.keys import BATCH_KEY, BATCH_TYPE_KEY
from carelake.sources.landing import read_landed_text
from carelake.storage.folders import Folder
from carelake.storage.zones import Zone

# Predicate for valid records in already validated or extracted lines, which have no parsed document.
IS_RECORD = "body IS NOT NULL AND reject_reason IS NULL"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return all lines, adding ``doc`` for valid records and ``reject_reason`` for malformed lines."""
    is_malformed = F.isnull("doc") & ~is_blank("body")
    reason = F.when(
        V.exceeds_parser_limits("body"), "too deep or too large to parse"
    ).otherwise("not a JSON object")
    return V.with_parsed_document(lines).withColumn(
        "reject_reason", F.when(is_malformed, reason)
    )


def drop_parsed_docs(parsed_lines: DataFrame) -> DataFrame:
    """Drop ``doc`` and set blank bodies to null, so lines can be stored and classified without reparsing."""
    is_blank_line = F.isnull("doc") & F.isnull("reject_reason")
    return parsed_lines.withColumn("body", F.when(~is_blank_line, F.col("body"))).drop(
        "doc"
    )


def records(lines: DataFrame, *resource_types: str) -> DataFrame:
    """Return valid records with their parsed ``doc``, optionally filtering by resource type before parsing."""
    filtered_lines = (
        lines.where(F.col("resource_type").isin(*resource_types))
        if resource_types
        else lines
    )
    return V.with_parsed_document(filtered_lines).where("doc IS NOT NULL")


def doc_for_type(resource_type: str) -> Column:
    """Return ``doc`` for this resource type and null for others, so all per-type rules can run in one pass."""
    return F.when(F.col("resource_type") == resource_type, F.col("doc"))


def distinct_batches(df: DataFrame) -> DataFrame:
    """Return the distinct batch keys."""
    return df.select(*BATCH_KEY).distinct()


def line_counts() -> list[Column]:
    """Return the ``record_count`` and ``malformed_count`` aggregate expressions for already validated lines."""
    return [
        F.count_if(F.expr(IS_RECORD)).alias("record_count"),
        F.count("reject_reason").alias("malformed_count"),
    ]


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under ``<path>/<tenant>/<batch>/``, or from a zone. The result is empty if there are no files.

    The resource type is the subfolder name if there is one, otherwise the file name up to its first dot, as in
    ``Patient.2.ndjson``. ``line_id`` is ordered by file name and position. In a zone written by this library, the
    second folder level is the resource type, and each line's envelope holds its batch ID and lineage.
    """
    text_df = read_landed_text(spark, path)
    third_part = F.get("place", 2)
    in_zone = (F.size("place") == 4) & third_part.startswith(f"{Zone.PART}=")
    envelope = F.substring_index("value", Zone.BEFORE_BODY, 1)
    lineage = F.from_json(
        F.concat(envelope, F.lit("}")),
        "batch_id string, source string, origin string, record_no long",
    )
    body_offset = F.length(envelope) + len(Zone.BEFORE_BODY)
    unwrapped_body = F.substr(
        "value", body_offset + 1, F.length("value") - body_offset - 1
    )
    type_from_path = F.when(F.size("place") > 3, third_part).otherwise(
        F.substring_index(third_part, ".", 1)
    )
    lines = text_df.withColumn("lineage", F.when(in_zone, lineage)).select(
        "tenant_id",
        F.coalesce("lineage.batch_id", "batch_id").alias("batch_id"),
        F.coalesce("lineage.source", F.lit("file")).alias("source"),
        F.when(in_zone, F.get("place", 1))
        .otherwise(type_from_path)
        .alias("resource_type"),
        F.coalesce("lineage.origin", "file_name").alias("origin"),
        "lineage.record_no",
        "landed_at",
        strip_bom(F.when(in_zone, unwrapped_body).otherwise(F.col("value"))).alias(
            "body"
        ),
        F.struct(
            "file_name", "block_start", F.monotonically_increasing_id().alias("row")
        ).alias("position"),
    )
    return with_row_number(
        lines, [], [*BATCH_KEY, "origin", "position"], "line_id"
    ).drop("position")


def export_folder(lines: DataFrame, path: str) -> None:
    """Write only the bodies to a new folder, partitioned by tenant, batch and resource type, for other FHIR tools.

    This writes a file for every batch and type. For many batches, use :func:`export_zone`.
    """
    sorted_lines = lines.hint("rebalance", *BATCH_TYPE_KEY).sortWithinPartitions(
        *BATCH_TYPE_KEY, "line_id"
    )
    sorted_lines.select(*BATCH_TYPE_KEY, _to_single_line("body")).write.partitionBy(
        *BATCH_TYPE_KEY
    ).text(path)


def export_zone(lines: DataFrame, path: str) -> None:
    """Write all lines to a new folder without validation, partitioned by tenant and type like the raw zone.

    Each line includes its batch ID, so batches share files and the file count depends only on data size.
    """
    Zone(Folder(lines.sparkSession, path)).compressed().append(
        lines.withColumn("body", _to_single_line("body"))
    )


def _to_single_line(body_col: str) -> Column:
    """Replace line breaks with tabs, which does not affect JSON validity. A null body becomes an empty string."""
    return F.replace(
        F.replace(F.coalesce(body_col, F.lit("")), F.lit("\n"), F.lit("\t")),
        F.lit("\r"),
        F.lit("\t"),
    )
