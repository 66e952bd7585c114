"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

Each positive of an anchor defines a score window, and these windows can overlap. Their upper bounds split the score
range into disjoint buckets (slots), so each row is evaluated once per anchor and assigned to one slot, however many
windows contain it. Each task computes a local top-k per slot, which Spark's partial top-k then reduces. A window's
negatives are the top rows from its own slot followed by the lower slots, down to its lower bound.

The search is exact. Anchors are scored against candidates in bounded-size tiles, each emitting only its top-k per slot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.frames import (
    join_lookup,
    repartition_fixed,
    top_n_per_group,
    union_all,
)
from carelake.llm.cluster import prepare_workers, saved

_LONG = np.iinfo(np.int64)
_MAX_SCORES_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    Each anchor gets up to ``positives`` positives, each with up to ``negatives`` negatives that score between
    ``low_percent`` and ``high_percent`` of the positive's score.

    Components are multiplied by ``scale`` and floored, so scores are integers and ties are exact. ``block_values`` is
    the approximate maximum number of components per side of a tile; it bounds memory without affecting results.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    block_values: int = 1 << 21

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError(
                "At least one positive and one negative must be asked for."
            )


def mine_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the selected anchors.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``. Rows are ranked by descending inner product with
    the anchor, with ties broken by lowest id. Positives are the top rows with the anchor's label, excluding the anchor.
    A positive with an empty score window, an anchor without positives, or an empty input produces no rows.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are deduplicated by id,
    keeping the minimum by label and vector. Only vectors of equal dimension are compared, and zero vectors score 0.
    Other columns are ignored. Vector norms large enough that a score could overflow 64 bits raise an error.
    """
    df = saved(_quantize_embeddings(embeddings, is_anchor, config.scale))
    anchors = df.where("is_anchor").drop("is_anchor")
    df = df.drop("is_anchor")
    tiling = _Tiling(
        df,
        df.count() // (2 * df.sparkSession.sparkContext.defaultParallelism) + 1,
        config,
    )

    unbounded = anchors.withColumn("edges", F.array(F.lit(_LONG.max), F.lit(_LONG.min)))
    windows = saved(
        _compute_score_windows(
            tiling.best_per_slot(unbounded, config.positives, same_label=True), config
        )
    )
    upper_bounds = F.sort_array(F.collect_set("highest"), asc=False)
    slots = windows.groupBy("anchor_id").agg(
        F.array_append(upper_bounds, F.min("lowest") - 1).alias("edges")
    )
    slotted = anchors.join(slots.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    return _select_window_negatives(
        windows,
        tiling.best_per_slot(saved(slotted), config.negatives, same_label=False),
        config,
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    quantized = F.transform(vector, lambda x: F.floor(x * scale))
    row = F.struct("label", quantized.alias("vector"), is_anchor.alias("is_anchor"))
    valid_rows = embeddings.where(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    )
    keyed_rows = valid_rows.select(F.col("vec_id").cast("long"), row.alias("row"))
    return (
        keyed_rows.groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def _compute_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Compute the ``lowest`` and ``highest`` integer score for each positive's negatives, dropping empty windows."""

    def percent_of_score(percent: int) -> Column:
        return F.col("score").cast("decimal(19, 0)") * percent / 100

    return positives.select(
        "anchor_id",
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.ceil(percent_of_score(config.low_percent)).cast("long").alias("lowest"),
        F.floor(percent_of_score(config.high_percent)).cast("long").alias("highest"),
    ).where("lowest <= highest")


def _select_window_negatives(
    windows: DataFrame, candidates: DataFrame, config: MiningConfig
) -> DataFrame:
    """Collect each anchor's candidates in descending score order and select the top negatives for each window.

    The collected arrays stay small because each anchor's slots contain few rows in total.
    """
    entry = F.struct("slot", -F.col("place"), "vec_id", "score")
    ranked = candidates.groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(entry), asc=False).alias("chain")
    )
    in_window = F.filter(
        "chain",
        lambda x: (x["slot"] <= F.col("highest")) & (x["score"] >= F.col("lowest")),
    )
    negatives = windows.join(ranked, "anchor_id").select(
        "*", F.posexplode(F.slice(in_window, 1, config.negatives))
    )
    return negatives.selectExpr(
        *("anchor_id", "positive_id", "pos + 1 AS rank", "col.vec_id AS negative_id"),
        *("positive_score", "col.score AS negative_score"),
    )


@dataclass(frozen=True)
class _Tiling:
    """Tiled search over ``rows``. Blocks are capped at ``task_rows`` rows to use every core even with few anchors."""

    rows: DataFrame
    task_rows: int
    rule: MiningConfig

    def best_per_slot(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per anchor and slot.

        Slots are the intervals between an anchor's descending ``edges``, identified by their upper bound. Both sides
        are hashed into blocks by id to avoid skew from a frequent label or many duplicate vectors.
        """
        prepare_workers(anchors.sparkSession)
        keys = ["width", "label"] if same_label else ["width"]
        combined = union_all(anchors, self.rows).withColumn("width", F.size("vector"))
        block_rows = F.ceil(self.rule.block_values / F.greatest("width", F.lit(64)))
        block_counts = combined.groupBy(*keys).agg(
            F.ceil(F.count("edges") / block_rows).alias("anchor_blocks"),
            F.ceil(
                F.count_if(F.isnull("edges"))
                / F.least(block_rows, F.lit(self.task_rows))
            ).alias("row_blocks"),
        )
        replicated = join_lookup(
            combined, block_counts.where("anchor_blocks > 0"), keys
        ).selectExpr(
            "*",
            "pmod(xxhash64(vec_id), if(edges IS NULL, row_blocks, anchor_blocks)) AS own",
            "explode(sequence(0, if(edges IS NULL, anchor_blocks, row_blocks) - 1)) AS other",
        )
        tile = "if(edges IS NULL, other * row_blocks + own, own * row_blocks + other) AS tile"
        tiles = repartition_fixed(
            replicated.selectExpr(*combined.columns, tile), *keys, "tile"
        ).groupBy(*keys, "tile")

        def search(table: pa.Table) -> pa.Table:
            return search_tile(table, k, same_label)

        local_top_k = tiles.applyInArrow(
            search, "anchor_id long, slot long, vec_id long, score long"
        )
        return top_n_per_group(
            local_top_k, ["anchor_id", "slot"], [F.desc("score"), "vec_id"], k, "place"
        )


def search_tile(tile: pa.Table, k: int, same_label: bool) -> pa.Table:
    """Return the top ``k`` rows per anchor and slot within one tile. Anchors are the rows with non-null ``edges``."""
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_anchor = tile["edges"].is_valid().to_numpy()
    labels = tile["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    vectors = (
        tile["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), len(tile["vector"][0]))
    )
    row_ids = ids[~is_anchor]
    row_labels = labels[~is_anchor]

    anchors = zip(
        ids[is_anchor], labels[is_anchor], tile["edges"].drop_null().to_pylist()
    )
    results = [np.zeros((4, 0), np.int64)]
    for (anchor_id, label, edges), scores in zip(
        anchors, _inner_products(vectors[is_anchor], vectors[~is_anchor])
    ):
        eligible = (
            (row_labels == label) & (row_ids != anchor_id)
            if same_label
            else row_labels != label
        )
        indices = np.flatnonzero(eligible & (scores <= edges[0]) & (scores > edges[-1]))
        scores = scores[indices]
        for upper, lower in pairwise(edges):
            in_slot = np.flatnonzero((scores <= upper) & (scores > lower))
            top_k = in_slot[_top_k_indices(scores[in_slot], k)]
            results.append(
                np.stack(
                    np.broadcast_arrays(
                        anchor_id, upper, row_ids[indices[top_k]], scores[top_k]
                    )
                )
            )
    return pa.table(list(np.hstack(results)), ["anchor_id", "slot", "vec_id", "score"])


def _inner_products(
    anchors: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each anchor's exact scores. Use float64, which is much faster than int64, when all sums fit in 53 bits."""
    score_bound = np.prod(
        [
            np.linalg.norm(matrix, axis=1).max(initial=0)
            for matrix in (anchors, candidates)
        ]
    )
    if score_bound >= 2.0**62:
        raise OverflowError(
            "The scores of these vectors may not fit into 64 bits; choose a smaller scale."
        )
    dtype = np.float64 if score_bound < 2.0**52 else np.int64
    candidates_t = candidates.astype(dtype).T
    chunk_size = _MAX_SCORES_PER_CHUNK // max(len(candidates), 1) + 1
    for start in range(0, len(anchors), chunk_size):
        yield from (
            anchors[start : start + chunk_size].astype(dtype) @ candidates_t
        ).astype(np.int64)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else _LONG.min
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
