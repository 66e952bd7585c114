"""Distributed row numbering for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.storage.scratch import materialize


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties.

    A window would sort an entire group in one task. Instead, a single range sort splits the rows into balanced
    partitions regardless of group skew. A row's number is its position among its group's rows in the partition plus
    the group's row count in earlier partitions. Only those per-partition counts go through a window.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy(*group_cols, "_slice").agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = partition_stats.select(
        *group_cols, "_slice", (cumulative_count - F.col("last")).alias("_offset")
    )
    with_offsets = sorted_df.join(offsets, [*group_cols, "_slice"])
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(output_col)
    )
