"""Cluster near-duplicate embeddings using one HNSW graph per shard.

Exact duplicates are collapsed first. Each label's remaining vectors are hash-partitioned into shards of bounded size,
so a skewed label just gets more shards, and each shard's graph is built once. Every pair of shards within a label,
including self-pairs, is then a separate task that queries one shard's graph with the other's vectors. The task widens
the beam until it passes a recall check, then verifies candidates in batches, in double precision. It returns only
counts and a spanning forest, so a cluster of thousands of near-duplicates never expands to millions of rows.

Single-precision vectors are upcast only inside the tasks. Results are joined back to the input on a 128-bit digest,
without shuffling the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.algorithms.graphs import find_connected_components
from carelake.functions.frames import join_lookup, repartition_fixed
from carelake.llm.arrays import to_list_array, sizes_to_offsets, union_pairs
from carelake.llm.cluster import join_on_skewed_key, prepare_workers, saved
from carelake.llm.hnsw import SearchResults, HnswGraph

_VECTOR_SPACE_KEY = ["label", "dimensions"]

# The graph uses single precision, so search slightly below the threshold to allow for rounding error.
_MARGIN = 1e-4


@dataclass(frozen=True)
class EmbeddingDedupConfig:
    """Settings for embedding deduplication.

    A full shard holds about ``shard_size`` vectors, or fewer if they would exceed ``shard_values`` elements in total.
    Task memory grows linearly with shard size, while the number of shard pairs per label shrinks quadratically.

    The recall check requires ``min_recall`` both on the true matches of ``audit_size`` real queries and on synthetic
    queries generated right at the threshold.
    """

    threshold: float = 0.93
    shard_size: int = 65_536
    shard_values: int = 1 << 23
    degree: int = 16
    beam: int = 32
    min_recall: float = 0.99
    audit_size: int = 200


def cluster_duplicate_embeddings(
    embeddings: DataFrame, config: EmbeddingDedupConfig = EmbeddingDedupConfig()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding, label)`` row.

    Vectors with the same label and dimension are linked if their cosine similarity meets the threshold. ``n_links``
    counts direct links, ``component_id`` is the smallest id in the connected component, and that vector is ``kept``.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or non-finite element.
    Rows sharing an id are treated as one vector, represented by the valid row with the smallest hash. A row with a
    null id has no links and no component, and is kept. Other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(embeddings.sparkSession)
    embedding_type = (
        "array<float>"
        if ("embedding", "array<float>") in embeddings.dtypes
        else "array<double>"
    )
    typed_rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(embedding_type), "label"
    )
    valid_rows = typed_rows.where("""
        vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf'))""")
    hashed_rows = valid_rows.withColumn(
        "digest",
        F.expr("struct(xxhash64(label, embedding), xxhash64(1, embedding, label))"),
    )
    vectors = hashed_rows.groupBy("vec_id").agg(
        F.min("digest").alias("digest"),
        F.min_by(F.struct("label", "embedding"), "digest").alias("content"),
    )
    digest_groups = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("copies"),
        F.min_by("content", "vec_id").alias("content"),
    )
    unique_vectors = saved(
        digest_groups.select("digest", "node", "copies", "content.*")
    )

    matches = saved(
        _search_shards(
            saved(_build_shards(unique_vectors.drop("digest"), config)), config
        )
    )
    edges = matches.where("node != root").selectExpr(
        "greatest(node, root) AS high", "least(node, root) AS low"
    )
    roots = find_connected_components(edges, []).withColumnRenamed("high", "node")
    link_counts = unique_vectors.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    components = join_lookup(
        vectors, link_counts.join(roots, "node", "left"), ["digest"]
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(low, node) AS component_id",
    )
    result = join_on_skewed_key(
        typed_rows.select("vec_id"), components, "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return result.withColumn("kept", F.expr("vec_id <=> component_id"))


def _build_shards(unique_vectors: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """Shard and index the vectors, adding ``shard``, ``place`` (position in the shard) and per-layer ``neighbours``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("place", "ascending"), ("node", "ascending")]
        ).drop_columns("place")
        layers = HnswGraph.build(
            _unit_vectors(shard), config.degree, config.beam
        ).layers
        adjacency = pa.array(
            [row for layer in layers for row in layer], pa.list_(pa.int32())
        )
        node_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
        neighbours = to_list_array(
            adjacency.take(np.argsort(node_idx, kind="stable")),
            sizes_to_offsets(np.bincount(node_idx)),
        )
        return shard.append_column(
            "place", pa.array(np.arange(len(shard)))
        ).append_column("neighbours", neighbours)

    with_dimensions = unique_vectors.withColumn("dimensions", F.size("embedding"))
    shard_capacity = F.least(
        F.lit(config.shard_size), F.ceil(config.shard_values / F.col("dimensions"))
    )
    shard_counts = with_dimensions.groupBy(*_VECTOR_SPACE_KEY).agg(
        F.ceil(F.count("*") / shard_capacity).alias("shards")
    )
    sharded = join_lookup(with_dimensions, shard_counts, _VECTOR_SPACE_KEY).withColumn(
        "shard", F.pmod(F.xxhash64("node"), "shards")
    )
    with_sort_key = sharded.withColumn("place", F.xxhash64("node", "shard"))
    schema = with_sort_key.withColumn(
        "neighbours", F.lit(None).cast("array<array<int>>")
    ).schema.toNullable()
    return (
        repartition_fixed(with_sort_key, *_VECTOR_SPACE_KEY, "shard")
        .groupBy(*_VECTOR_SPACE_KEY, "shard")
        .applyInArrow(build_shard_graph, schema)
    )


def _search_shards(shards: DataFrame, config: EmbeddingDedupConfig) -> DataFrame:
    """Search each shard pair, returning every matched ``node`` with its ``links`` count and local component ``root``."""

    def search_shard_pair(shard_pair: pa.Table) -> pa.Table:
        shard_pair = shard_pair.sort_by(
            [("shard", "ascending"), ("place", "ascending")]
        )
        vectors = _unit_vectors(shard_pair)
        shard_ids = shard_pair["shard"].to_numpy()
        if (shard_ids[0], shard_ids[-1]) != (
            shard_pair["searched"][0].as_py(),
            shard_pair["asking"][0].as_py(),
        ):
            # Hash partitioning can leave a small shard empty. Skip the pair so the other isn't self-matched twice.
            return pa.table(
                dict.fromkeys(["node", "links", "root"], np.zeros(0, np.int64))
            )
        graph_size = np.count_nonzero(shard_ids == shard_ids[0])
        graph = HnswGraph(
            vectors[:graph_size].astype(np.float32),
            _unpack_layers(shard_pair["neighbours"][:graph_size].combine_chunks()),
        )
        query_offset = graph_size % len(vectors)

        copy_counts = shard_pair["copies"].to_numpy()
        link_counts = np.zeros(len(vectors), np.int64)
        roots = np.arange(len(vectors))
        for query_idx, node_idx in search_with_recall_check(
            graph, vectors[query_offset:], config
        ):
            left, right = _verified(
                vectors, query_offset + query_idx, node_idx, config.threshold
            )
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            union_pairs(roots, left, right)
        node_ids = shard_pair["node"].to_numpy()
        return pa.table(
            {"node": node_ids, "links": link_counts, "root": node_ids[roots]}
        ).filter(link_counts > 0)

    replicated = shards.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    shard_pairs = replicated.withColumns(
        {"searched": F.least("shard", "other"), "asking": F.greatest("shard", "other")}
    )
    shard_pairs = shard_pairs.withColumn(
        "neighbours", F.expr("if(shard = searched, neighbours, NULL)")
    )
    pair_key = [*_VECTOR_SPACE_KEY, "searched", "asking"]
    return (
        repartition_fixed(shard_pairs, *pair_key)
        .groupBy(*pair_key)
        .applyInArrow(search_shard_pair, "node long, links long, root long")
    )


def _verified(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> SearchResults:
    """Return the candidate pairs that meet the threshold, keeping only ``right < left`` to avoid double counting."""
    left, right = left[right < left], right[right < left]
    (unique_left, row_idx), (unique_right, col_idx) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    is_match = (vectors[unique_left] @ vectors[unique_right].T >= threshold)[
        row_idx, col_idx
    ]
    return left[is_match], right[is_match]


def search_with_recall_check(
    graph: HnswGraph, queries: np.ndarray, config: EmbeddingDedupConfig
) -> Iterator[SearchResults]:
    """Search with the beam width from :func:`calibrate_beam_width`, falling back to brute force if none passes."""
    min_similarity = config.threshold - _MARGIN
    beam_width = calibrate_beam_width(graph, queries, config)
    return (
        graph.scan(queries, min_similarity)
        if beam_width is None
        else graph.within(queries, min_similarity, beam_width)
    )


def calibrate_beam_width(
    graph: HnswGraph, queries: np.ndarray, config: EmbeddingDedupConfig
) -> int | None:
    """Return the first beam width, doubling from ``config.beam``, that reaches ``min_recall``, or None if none does.

    Recall is measured on a sample against brute force. Real queries rarely have a match, so synthetic queries are
    also generated at the threshold, where matches are hardest to find.
    """
    rng = np.random.default_rng(len(queries))
    anchors = graph.vectors[rng.integers(len(graph.vectors), size=config.audit_size)]
    orthogonal = rng.normal(size=anchors.shape)
    orthogonal -= anchors * np.vecdot(orthogonal, anchors)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    cosine = min(config.threshold + _MARGIN, 1.0)
    samples = [
        queries[-config.audit_size :],
        cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal,
    ]
    ground_truths = [sample @ graph.vectors.T >= config.threshold for sample in samples]

    beam_width = config.beam
    for sample, ground_truth in zip(samples, ground_truths):
        min_hits = config.min_recall * ground_truth.sum()
        while (
            sum(
                ground_truth[candidates].sum()
                for candidates in graph.within(
                    sample, config.threshold - _MARGIN, beam_width
                )
            )
            < min_hits
        ):
            if graph.covers(beam_width):
                return None
            beam_width *= 2
    return beam_width


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow when extreme values are squared.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _unpack_layers(neighbours: pa.ListArray) -> list[np.ndarray]:
    offsets = neighbours.offsets.to_numpy()
    layer_counts = np.diff(offsets)
    rows_by_layer = (
        offsets[:-1][layer_counts > level] + level for level in range(layer_counts[0])
    )
    return [
        neighbours.values.take(rows).flatten().to_numpy().reshape(len(rows), -1)
        for rows in rows_by_layer
    ]
