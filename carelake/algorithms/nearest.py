"""Exact and approximate cosine nearest-neighbour search within groups.

Both inputs are DataFrames of ``(*group, id, vector)`` with unique ids. The result has ``query_id``, ``match_rank``,
``match_id`` and ``similarity``. The cross join is never materialized: pairs are scored by matrix multiplication on
bounded-size tiles, and only the top matches are emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.algorithms.matrices import search_tiles
from carelake.functions.frames import (
    join_lookup,
    repartition_fixed,
    top_n_per_group,
    union_all,
)
from carelake.storage.scratch import materialize

# Corpus rows per tile. A tile gets a quarter as many queries, so it finishes in seconds even if nothing is pruned.
BLOCK_ROWS = 1 << 17


def exact_matches(
    queries: DataFrame,
    corpus: DataFrame,
    group: Sequence[str],
    limit: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``limit`` most similar corpus rows within its group, breaking ties by lowest id.

    Rows are shuffled into tiles once, and nothing is materialized. Each task builds a pivot tree over its tile and
    prunes locally, so cells that a query can skip never produce rows.
    """
    return _rank_matches(
        _find_tile_matches(queries, corpus, group, limit, block_rows), limit
    )


def approximate_matches(
    queries: DataFrame,
    corpus: DataFrame,
    group: Sequence[str],
    limit: int,
    probes: int = 16,
    homes: int = 3,
) -> DataFrame:
    """Approximate :func:`exact_matches` with about sqrt(n) comparisons per query for a group of n corpus rows.

    About sqrt(n) rows per group are sampled by hash as pivots. Each corpus row is assigned to its ``homes`` nearest
    pivots, and each query searches the cells of its ``probes`` nearest pivots. Returned similarities are always exact.
    """
    corpus = materialize(_drop_excess_duplicates(corpus, group, limit))
    group_sizes = corpus.groupBy(*group).agg(
        F.count("*").alias("size"), F.min("id").alias("first_id")
    )
    is_pivot = F.expr("id = first_id OR pmod(xxhash64(id, 'pivot'), size) < sqrt(size)")
    pivots = materialize(join_lookup(corpus, group_sizes, group).where(is_pivot))

    def assign_cells(df: DataFrame, num_cells: int) -> DataFrame:
        nearest_pivots = _rank_matches(
            _find_tile_matches(df, pivots, group, num_cells, BLOCK_ROWS), num_cells
        )
        return df.join(
            nearest_pivots.selectExpr("query_id AS id", "match_id AS cell"), "id"
        )

    matches = _find_tile_matches(
        materialize(assign_cells(queries, probes)),
        materialize(assign_cells(corpus, homes)),
        [*group, "cell"],
        limit,
        BLOCK_ROWS,
    )
    return _rank_matches(
        matches.groupBy("query_id", "match_id").agg(
            F.max("similarity").alias("similarity")
        ),
        limit,
    )


def _drop_excess_duplicates(
    corpus: DataFrame, group: Sequence[str], limit: int
) -> DataFrame:
    """Keep the ``limit`` lowest ids among duplicate vectors. The rest are never returned, so results stay exact."""
    return top_n_per_group(corpus, [*group, "vector"], ["id"], limit).drop("rank")


def _find_tile_matches(
    queries: DataFrame,
    corpus: DataFrame,
    group: Sequence[str],
    limit: int,
    block_rows: int,
) -> DataFrame:
    """Hash each group's queries and corpus into blocks and search every block pair (tile), batching small tiles."""
    combined = union_all(
        queries.select(*group, "id", "vector", F.lit(True).alias("is_query")),
        corpus.select(*group, "id", "vector", F.lit(False).alias("is_query")),
    )
    block_counts = combined.groupBy(*group).agg(
        F.ceil(4 * F.count_if("is_query") / block_rows).alias("query_blocks"),
        F.ceil(F.count_if(~F.col("is_query")) / block_rows).alias("corpus_blocks"),
    )
    replicated = join_lookup(
        combined, block_counts.where("query_blocks > 0 AND corpus_blocks > 0"), group
    ).selectExpr(
        "*",
        "pmod(xxhash64(id), if(is_query, query_blocks, corpus_blocks)) AS own",
        "explode(sequence(0, if(is_query, corpus_blocks, query_blocks) - 1)) AS other",
    )
    tiles = replicated.selectExpr(
        *combined.columns,
        "if(is_query, own, other) * corpus_blocks + if(is_query, other, own) AS tile",
    )
    keyed_tiles = tiles.select(
        F.to_json(F.struct(*group, "tile")).alias("tile"), "is_query", "id", "vector"
    )
    return (
        repartition_fixed(keyed_tiles, "tile")
        .sortWithinPartitions("tile", "id")
        .mapInArrow(
            lambda batches: search_tiles(batches, limit),
            "query_id bigint, match_id bigint, similarity double",
        )
    )


def _rank_matches(matches: DataFrame, limit: int) -> DataFrame:
    return top_n_per_group(
        matches, ["query_id"], [F.desc("similarity"), "match_id"], limit, "match_rank"
    )
