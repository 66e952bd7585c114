"""Queries over HL7 v2 messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.keys import BATCH_KEY
from carelake.plans import extraction
from carelake.queries import AS_OF
from carelake.sources import hl7
from carelake.sources.inputs import read_table
from carelake.sources.ndjson import distinct_batches
from carelake.storage.workspace import Workspace


def hl7_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message segment. Messages without a header are quarantined."""
    messages = _load_messages(spark, data_dir)
    _quarantine_rejects(hl7.route(messages.where(~hl7.has_header())), messages)
    return hl7.segment_table(hl7.split_segments(messages))


def hl7_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's type and target resource type."""
    return hl7.route(_load_messages(spark, data_dir)).select(
        "message_id", *BATCH_KEY, "message_type", "target"
    )


def hl7_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the encounter from each admission message."""
    return hl7.encounters(hl7.route(_load_messages(spark, data_dir)))


def hl7_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the observations from each result message."""
    return hl7.observations(hl7.route(_load_messages(spark, data_dir)))


def hl7_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the charges from each billing message. Messages with an unparseable number are quarantined."""
    messages = _load_messages(spark, data_dir)
    bills = hl7.bills(hl7.route(messages))
    _quarantine_rejects(bills, messages)
    return hl7.claim_items(bills)


def hl7_feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records extracted from all messages and return a reconciliation of each batch's messages."""
    return extraction.extract_hl7_feed(
        read_table(spark, data_dir, "hl7_messages"), Workspace.temporary(spark), AS_OF
    )


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl7.distinct_messages(read_table(spark, data_dir, "hl7_messages"))


def _quarantine_rejects(checked_messages: DataFrame, messages: DataFrame) -> None:
    workspace = Workspace.temporary(messages.sparkSession)
    extraction.quarantine(
        hl7.rejects(checked_messages), distinct_batches(messages), hl7.SOURCE, workspace
    )
