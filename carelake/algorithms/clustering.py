"""K-means with a separate model for each group, all trained in the same passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import (
    drop_matching,
    join_lookup,
    keep_matching,
    union_all,
)
from carelake.functions.vectors import DIMENSIONS, squared_distance
from carelake.storage.scratch import materialize


def kmeans_by_group(
    points: DataFrame,
    group_col: str,
    num_clusters: int,
    tolerance: float = 0.02,
    max_passes: int = 200,
) -> DataFrame:
    """Assign each ``(group_col, id, vector)`` row a 1-based ``cluster``, its ``size`` and the centroid ``distance``.

    Runs Lloyd's algorithm over all rows until the fraction of a group's rows that would be reassigned is at most
    ``tolerance``. Groups converge independently. Raises ``RuntimeError`` if any has not converged after ``max_passes``.
    """
    points = materialize(points)
    with_centroids = join_lookup(
        points, _init_centroids(points, group_col, num_clusters), [group_col]
    )
    assignments = materialize(
        with_centroids.select(
            group_col,
            "id",
            "vector",
            _nearest_cluster(_centroid_distances()).alias("cluster"),
        )
    )

    converged = []
    for _ in range(max_passes):
        with_stats = materialize(_with_cluster_stats(assignments, group_col))
        change_rates = with_stats.groupBy(group_col).agg(
            F.avg((F.col("nearest") != F.col("cluster")).cast("int")).alias("share")
        )
        unconverged = change_rates.where(F.col("share") > tolerance)
        if unconverged.isEmpty():
            return union_all(*converged, with_stats).select(
                group_col, "id", "cluster", "size", "distance"
            )
        converged.append(drop_matching(with_stats, unconverged, [group_col]))
        assignments = keep_matching(with_stats, unconverged, [group_col]).selectExpr(
            group_col, "id", "vector", "nearest AS cluster"
        )
    raise RuntimeError(f"The clusters have not settled after {max_passes} passes.")


def _init_centroids(points: DataFrame, group_col: str, num_clusters: int) -> DataFrame:
    """Initialize each group's centroids (``means``) with k-means++, using one full aggregation per centroid.

    Rows are sampled with probability proportional to their squared distance from the nearest existing centroid. Each
    row gets a hash-derived exponential variate with that rate, and the row with the smallest value is selected.
    """
    centroids = points.groupBy(group_col).agg(
        F.array(F.min_by("vector", F.xxhash64("id"))).alias("means")
    )
    for centroid_idx in range(1, num_clusters):
        uniform = (
            F.shiftrightunsigned(F.xxhash64("id", F.lit(centroid_idx)), 11) + 1
        ) / 2**53
        sampling_key = F.try_divide(-F.log(uniform), F.array_min(_centroid_distances()))
        updated_centroids = F.array_compact(
            F.array_append(F.any_value("means"), F.min_by("vector", "wait"))
        )
        candidates = join_lookup(points, centroids, [group_col]).withColumn(
            "wait", sampling_key
        )
        centroids = materialize(
            candidates.groupBy(group_col).agg(updated_centroids.alias("means"))
        )
    return centroids


def _with_cluster_stats(assignments: DataFrame, group_col: str) -> DataFrame:
    """Add each row's cluster ``size``, its ``distance`` to that cluster's centroid, and the ``nearest`` cluster.

    Clusters are renumbered consecutively. Centroids are rounded so that results do not depend on summation order.
    """
    centroid = F.array(
        *(F.round(F.avg(F.get("vector", dim)), 10) for dim in range(DIMENSIONS))
    )
    cluster_stats = assignments.groupBy(group_col, "cluster").agg(
        F.count("*").alias("size"), centroid.alias("mean")
    )
    models = (
        cluster_stats.groupBy(group_col)
        .agg(
            F.sort_array(F.collect_list(F.struct("cluster", "size", "mean"))).alias(
                "model"
            )
        )
        .selectExpr(
            group_col,
            "model.cluster AS labels",
            "model.size AS sizes",
            "model.mean AS means",
        )
    )
    with_distances = join_lookup(assignments, models, [group_col]).withColumns(
        {
            "distances": _centroid_distances(),
            "cluster": F.array_position("labels", F.col("cluster")).cast("int"),
        }
    )
    return with_distances.select(
        *assignments.columns,
        F.try_element_at("sizes", "cluster").alias("size"),
        F.sqrt(F.try_element_at("distances", "cluster")).alias("distance"),
        _nearest_cluster(F.col("distances")).alias("nearest"),
    )


def _centroid_distances() -> Column:
    return F.transform("means", lambda centroid: squared_distance("vector", centroid))


def _nearest_cluster(distances: Column) -> Column:
    indexed = F.transform(
        distances,
        lambda distance, idx: F.struct(distance.alias("gap"), idx.alias("place")),
    )
    return F.array_min(indexed)["place"] + 1
