"""Quality scores that are updated incrementally as a batch's lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelake.functions import variants as V
from carelake.functions.frames import union_all
from carelake.keys import BATCH_TYPE_KEY
from carelake.operators import quality_scores
from carelake.operators.quality_checks import measure_lines
from carelake.sources.inputs import prepare_lines
from carelake.sources.ndjson import distinct_batches, parse_lines, records
from carelake.storage.scratch import materialize
from carelake.storage.workspace import Workspace
from carelake.streaming.increments import (
    MicroBatch,
    StreamOptions,
    read_landing_stream,
    run_micro_batches,
)


def follow_quality(
    landing: str, out: Workspace, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert the score and quality gate outcome of each batch that receives new lines.

    Each micro-batch writes additive partial counts. Record ids are deduplicated in the stream's keyed state, which emits
    each id only once, and counts and scores are bucketed by batch. The cost of a micro-batch therefore does not grow
    with the number of earlier lines or of other batches.
    """

    def aggregate_counts(df: DataFrame) -> DataFrame:
        df = materialize(df, out.spark)
        id_counts_df = df.groupBy(*BATCH_TYPE_KEY).agg(
            F.count("new_id").alias("distinct_ids")
        )
        metrics_df = measure_lines(parse_lines(df.where("new_id IS NULL")))
        return (
            metrics_df.groupBy(*BATCH_TYPE_KEY)
            .agg(*quality_scores.additive_tallies())
            .join(id_counts_df, BATCH_TYPE_KEY)
        )

    def update_scores(counts_df: DataFrame, micro_batch: MicroBatch) -> None:
        batches_df = distinct_batches(counts_df)
        write_counts = (
            out.quality_tallies.replace
            if micro_batch.repeated
            else out.quality_tallies.append
        )
        write_counts(counts_df.withColumn("increment", F.lit(micro_batch.number)))
        sum_exprs = (
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in BATCH_TYPE_KEY
        )
        totals_df = (
            out.quality_tallies.read_matching(batches_df)
            .groupBy(*BATCH_TYPE_KEY)
            .agg(*sum_exprs)
        )
        out.live_quality.replace(
            quality_scores.gate(quality_scores.type_scores(totals_df)), batches_df
        )

    lines_df = prepare_lines(
        read_landing_stream(out.spark, landing, "resource_lines", pace)
    )
    new_ids_df = (
        records(lines_df)
        .select(*BATCH_TYPE_KEY, V.record_id().alias("new_id"))
        .dropna()
        .dropDuplicates()
    )
    return run_micro_batches(
        union_all(lines_df, new_ids_df),
        "live_quality",
        out,
        pace,
        prepare=aggregate_counts,
        store=update_scores,
    )
