"""FHIR bulk exports: resolve export status from polls and match downloaded files to manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import variants as V
from carelake.functions.frames import keep_matching
from carelake.keys import BATCH_KEY, BATCH_TYPE_KEY

SOURCE = "bulk"
FILE_KEY = [*BATCH_TYPE_KEY, "origin"]

_RUNNING, _DONE = 202, 200


def resolve_exports(polls: DataFrame) -> DataFrame:
    """Return one row per export, with its status taken from the first terminal (non-202) poll.

    ``export_status`` is FINISHED (with the manifest in ``doc``), UNFINISHED, FAILED or BAD_MANIFEST.
    """
    terminal_sort_key = F.when(
        F.col("http_status") != _RUNNING, F.struct("polled_at", "poll_id")
    )
    first_terminal_polls = polls.groupBy(*BATCH_KEY).agg(
        F.min_by(F.struct("http_status", "body"), terminal_sort_key).alias("poll")
    )
    status = (
        F.when(F.isnull("http_status"), "UNFINISHED")
        .when(F.col("http_status") != _DONE, "FAILED")
        .when(F.isnull("doc"), "BAD_MANIFEST")
        .otherwise("FINISHED")
    )
    return (
        V.with_parsed_document(first_terminal_polls.select(*BATCH_KEY, "poll.*"))
        .withColumn("export_status", status)
        .drop("body")
    )


def get_manifest_files(exports: DataFrame) -> DataFrame:
    """Return the distinct files in the manifests of finished exports. ``origin`` is the file name from the URL."""
    manifest_entries = exports.where("export_status = 'FINISHED'").select(
        *BATCH_KEY,
        F.coalesce(V.text("doc", "$.transactionTime"), F.lit("")).alias(
            "transaction_time"
        ),
        F.inline(V.view("doc", "$.output", "array<struct<type:string,url:string>>")),
    )
    file_name = F.substring_index(F.substring_index("url", "?", 1), "/", -1)
    return (
        manifest_entries.dropna(subset=["type", "url"])
        .select(
            *BATCH_KEY,
            F.col("type").alias("resource_type"),
            file_name.alias("origin"),
            "transaction_time",
        )
        .distinct()
    )


def filter_manifest_lines(lines: DataFrame, manifest_files: DataFrame) -> DataFrame:
    """Return the bulk export lines that belong to a file in ``manifest_files``."""
    return keep_matching(
        lines.where(F.col("source") == SOURCE), manifest_files, FILE_KEY
    )
