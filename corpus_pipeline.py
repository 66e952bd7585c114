"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_TABLE [--work WORK_FOLDER]

The input folder contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the previous stage's output.
The result has one row per sequence, with its token ``ids`` and the ``offsets`` and ``doc_ids`` of its chunks.

Null and empty texts fail the quality rules, and long texts are never truncated. Near-duplicate removal keeps one copy
of repeated rows; a row without an ID is never treated as a duplicate. Extra columns are passed through until the
packing stage, and an empty corpus produces no rows.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import quality
from carelake.llm.cluster import CORPUS_SETTINGS
from carelake.llm.line_dedup import drop_duplicate_lines
from carelake.llm.near_dedup import drop_near_duplicates
from carelake.llm.queries import (
    packing_manifest,
    read_documents,
    read_trusted_ids,
    training_sequences,
)
from carelake.llm.secret_scan import redact_secrets
from carelake.session import build_session
from carelake.storage.folders import Folder
from carelake.storage.scratch import create_scratch_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled as high quality."""
    return quality.filter_by_quality(
        docs, quality.fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, then drop documents that fall below the minimum word count."""
    return drop_duplicate_lines(docs, min_words=quality.QualityConfig().min_words)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder without dropping the documents that contain them."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk to a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_dedup", dedup_documents),
    ("secret_scan", mask_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the packing manifest for the remaining documents."""
    return apply_stages(spark, sf_dir, STAGES)


def apply_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Stage]],
    work_dir: str | None = None,
) -> DataFrame:
    """Apply the given stages to the documents in order.

    Each stage writes its output as Parquet to the shared checkpoint folder, and its intermediate tables are deleted.
    If ``work_dir`` is set, outputs are persisted there instead, and a rerun with it skips completed stages.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in stages:
        stage_dir = Folder(spark, work_dir) / name if work_dir else None
        finished = (
            [
                attempt
                for attempt in stage_dir.children()
                if (attempt / "_FINISHED").exists()
            ]
            if stage_dir
            else []
        )
        if not finished:
            finished = [
                (
                    stage_dir.new_child("attempt")
                    if stage_dir
                    else create_scratch_folder(spark, name)
                )
            ]
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(finished[0].path)
            finished[0].mark("_FINISHED")
        docs = spark.read.parquet(finished[0].path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where to write the sequences; it must not exist yet"
    )
    parser.add_argument(
        "--work",
        help="a folder for this corpus's stage results, from which a stopped run goes on",
    )
    args = parser.parse_args(argv)
    with scratch_scope():
        clean_docs = apply_stages(
            build_session(settings=CORPUS_SETTINGS), args.input, STAGES[:-1], args.work
        )
        training_sequences(clean_docs).write.parquet(args.output)


if __name__ == "__main__":
    main()
