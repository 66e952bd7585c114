"""DataFrame helpers that keep query plans efficient and resilient to data skew."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import starmap
from operator import and_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.keys import TENANT


def create_null_row(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a single-row DataFrame with null in every column."""
    return spark.range(0, 1, 1, 1).selectExpr(
        *(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def create_literal_df(
    spark: SparkSession, ddl: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small local relation via Arrow. A plain list would lack size statistics and need Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and prevent downstream filters from recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression. It does not
    do so for a generator, and exploding a single-element array leaves the rows unchanged.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def repartition_fixed(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition to a fixed partition count, for rows that are small but expensive to process.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce them into a few tasks.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *cols)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def full_outer_join_all(key_cols: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Full outer join any number of DataFrames in a single shuffle. Each must have at most one row per key."""
    unioned = union_all(*dfs)
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.columns
        if name not in key_cols
    )
    return unioned.groupBy(*key_cols).agg(*agg_exprs)


def with_aggregates(
    parent_df: DataFrame, child_df: DataFrame, key_cols: Sequence[str], **aggs: Column
) -> DataFrame:
    """Add aggregates over ``child_df`` to ``parent_df``, which has one row per key, in a single shuffle.

    Grouping and then joining would take two shuffles. Each parent row appears to the aggregates as an all-null
    child row, which they must ignore. Child rows without a parent are dropped.
    """
    aliases = {
        name: f"_own_{name}" for name in parent_df.columns if name not in key_cols
    }
    unioned = union_all(
        child_df,
        parent_df.withColumnsRenamed(aliases).withColumn("_owned", F.lit(True)),
    )
    grouped = unioned.groupBy(*key_cols).agg(
        F.bool_or("_owned").alias("_owned"),
        *(
            F.first(alias, ignorenulls=True).alias(name)
            for name, alias in aliases.items()
        ),
        *(expr.alias(name) for name, expr in aggs.items()),
    )
    return grouped.where("_owned").drop("_owned")


def collect_by_rank(value: Column, rank_col: str) -> Column:
    """Aggregate values with a non-null rank into an array sorted by rank. Each group must have few ranked rows."""
    return F.sort_array(
        F.collect_list(
            F.when(F.isnotnull(rank_col), F.struct(rank_col, value.alias("value")))
        )
    )["value"]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, ranked from 1.

    Spark also applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) before the
    shuffle, so even a very large group shuffles only ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def latest_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order_by``. Partial aggregation reduces groups before the shuffle."""
    payload = F.struct(*(name for name in df.columns if name not in group_cols))
    latest = df.groupBy(*group_cols).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(*group_cols, "_latest.*").select(*df.columns)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    AQE splits a skewed partition only if both sides read directly from a shuffle and no downstream operator
    relies on the join's partitioning. An aggregation on the same key before or after the join prevents
    this. Packing the join keys into a struct gives the join its own partitioning.
    Spark still broadcasts the lookup table if it is small at runtime. Null keys match each other.
    """
    keyed_lookup = lookup_df.withColumn("_key", F.struct(*on)).drop(*on)
    return rows.join(keyed_lookup, F.struct(*on) == F.col("_key"), how).drop("_key")


def keep_matching(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``keys`` (left semi join). A key containing a null never matches."""
    return _filter_by_keys(rows, keys, on, "left_semi")


def drop_matching(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``keys`` (left anti join)."""
    return _filter_by_keys(rows, keys, on, "left_anti")


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on both the key columns, for partition pruning, and their struct, for skew join optimization."""
    key_df = keys.select(
        *(F.col(name).alias(f"_{name}") for name in on), F.struct(*on).alias("_key")
    )
    return rows.join(
        key_df,
        [
            *(F.col(name) == F.col(f"_{name}") for name in on),
            F.struct(*on) == F.col("_key"),
        ],
        how,
    )


class KeyBounds(NamedTuple):
    """The bounds of a set of keys: a pushdown predicate (``condition``) and their partition values (``partitions``).

    The predicate prunes partitions and lets Parquet skip row groups whose ids are outside the key ranges. A
    single-value range becomes an equality filter, which also enables dictionary filtering of row groups.
    """

    condition: Column
    partitions: list[str] | None

    @classmethod
    def of(cls, keys: DataFrame, partition_col: str = TENANT) -> KeyBounds:
        return cls.of_each([keys], partition_col)[0]

    @classmethod
    def of_each(
        cls, key_dfs: Sequence[DataFrame], partition_col: str = TENANT
    ) -> list[KeyBounds]:
        """Compute the bounds of several key DataFrames in a single aggregation."""

        def summarize(key: Column, name: str) -> Column:
            bounds = F.struct(
                F.min(key[name]),
                F.max(key[name]),
                F.bool_or(key.isNotNull() & key[name].isNull()),
            )
            return (
                F.collect_set(key[name]) if name == partition_col else bounds
            ).alias(name)

        by_alias = {f"_{i}": df for i, df in enumerate(key_dfs)}
        unioned = union_all(
            *(df.select(F.struct("*").alias(alias)) for alias, df in by_alias.items())
        )
        aggs = (
            F.struct(*(summarize(F.col(alias), name) for name in df.columns))
            for alias, df in by_alias.items()
        )
        return [
            cls._from_summary(summary.asDict(), partition_col)
            for summary in unioned.agg(*aggs).first()
        ]

    @classmethod
    def _from_summary(
        cls, summary: dict[str, Sequence], partition_col: str
    ) -> KeyBounds:
        def build_predicate(name: str, values: Sequence) -> Column:
            if name == partition_col:
                return F.col(name).isin(values)
            low, high, has_null = values
            in_range = (
                F.col(name) == low if low == high else F.col(name).between(low, high)
            )
            return in_range | F.isnull(name) if has_null else in_range

        partitions = (
            list(map(str, summary[partition_col])) if partition_col in summary else None
        )
        return cls(reduce(and_, starmap(build_predicate, summary.items())), partitions)
