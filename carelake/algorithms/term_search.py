"""Exact top-k search over an inverted index, ranking items by the total weight of the query terms they contain.

Each group's items are hashed into shards and queries are routed to shards, which avoids joining queries to individual
postings. A query first probes its home shard, where its rarest term is most frequent. The k-th best weight there
becomes the pruning threshold (``floor``) for the other shards, as in Turtle and Flood's MaxScore: terms whose combined
weight is below the threshold generate no candidate shards, and shards whose terms cannot reach it are skipped. Within a
shard, ``block_max`` raises the threshold further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.algorithms.block_max import search_shard
from carelake.functions.frames import (
    join_lookup,
    keep_matching,
    repartition_fixed,
    top_n_per_group,
)
from carelake.storage.scratch import materialize

SHARD_ITEMS = 1 << 15

# A shard that receives more queries than this is searched by multiple tasks.
_VISITS_PER_TASK = 50_000


def search_top_items(
    query_terms: DataFrame,
    postings: DataFrame,
    group_sizes: DataFrame,
    group_col: str,
    item_cols: Sequence[str],
    limit: int,
    items_per_shard: int = SHARD_ITEMS,
) -> DataFrame:
    """Return each query's top ``limit`` items as ``(query, match_rank, *item_cols, score)``.

    ``query_terms`` has distinct ``(group_col, query, term)`` rows, where ``query`` is a string unique across groups.
    ``postings`` has distinct ``(group_col, term, *item_cols)`` rows, and ``group_sizes`` has each group's item count
    in ``items``. Terms and item keys are integers. Ties are broken by lowest item key.

    A term that occurs in n of a group's N items has IDF weight ln(1 + N/n); unseen terms use n = 1. The score is the
    fraction of the query's total weight that an item matches. Items that match no terms are not returned.
    """
    term_keys = [group_col, "term"]
    shard_keys = [group_col, "shard"]
    matched_postings = join_lookup(
        keep_matching(postings, query_terms.select(*term_keys).distinct(), term_keys),
        group_sizes,
        [group_col],
    )
    shard_id = F.pmod(F.xxhash64(*item_cols), F.ceil(F.col("items") / items_per_shard))
    postings = materialize(
        matched_postings.select(*term_keys, *item_cols, shard_id.alias("shard"))
    )
    shard_term_counts = postings.groupBy(*term_keys, "shard").count()
    terms = materialize(
        _weight_query_terms(
            query_terms, shard_term_counts, group_sizes, group_col, limit
        )
    )
    queries = terms.groupBy(group_col, "query", "total").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("weights"),
        F.max_by("home", F.struct("weight", "term")).alias("home"),
        F.max("assured").alias("floor"),
    )
    queries = materialize(queries)
    initial_matches = materialize(
        _visit(
            queries.withColumnRenamed("home", "shard"),
            postings,
            shard_keys,
            item_cols,
            limit,
        )
    )

    kth_weights = initial_matches.groupBy("query").agg(
        F.when(F.count("*") == limit, F.min("weight")).alias("last")
    )
    updated_queries = queries.join(kth_weights, "query", "left").withColumn(
        "floor", F.greatest("floor", "last")
    )
    remaining_probes = materialize(
        _find_candidate_shards(
            terms, updated_queries, shard_term_counts, group_col
        ).join(updated_queries.drop(group_col), "query")
    )
    matches = initial_matches.union(
        _visit(remaining_probes, postings, shard_keys, item_cols, limit)
    )

    top_matches = top_n_per_group(
        matches, ["query"], [F.desc("weight"), *item_cols], limit, "match_rank"
    )
    return top_matches.join(queries, "query").selectExpr(
        "query", "match_rank", *item_cols, "weight / total AS score"
    )


def _weight_query_terms(
    query_terms: DataFrame,
    shard_term_counts: DataFrame,
    group_sizes: DataFrame,
    group_col: str,
    limit: int,
) -> DataFrame:
    """Return the query terms found in the index, with their ``weight``, ``home`` shard and the query's ``total``.

    ``assured`` is an initial pruning threshold: a term that occurs in at least ``limit`` items guarantees that many
    matches of at least its own weight.
    """
    term_keys = [group_col, "term"]
    term_stats = shard_term_counts.groupBy(*term_keys).agg(
        F.sum("count").alias("holders"),
        F.max_by("shard", F.struct("count", "shard")).alias("home"),
    )
    with_stats = join_lookup(
        join_lookup(query_terms, term_stats, term_keys, "left"),
        group_sizes,
        [group_col],
    )
    # Scale weights to integers so that sums are order-independent and ties are exact.
    weighted = with_stats.withColumn(
        "weight", F.expr("bigint(1e6 * ln(1 + items / coalesce(holders, 1)))")
    )
    return (
        weighted.withColumn("total", F.sum("weight").over(Window.partitionBy("query")))
        .where("holders IS NOT NULL")
        .selectExpr(
            *term_keys,
            "query",
            "weight",
            "total",
            "home",
            f"if(holders >= {limit}, weight, 1) AS assured",
        )
    )


def _find_candidate_shards(
    terms: DataFrame, queries: DataFrame, shard_term_counts: DataFrame, group_col: str
) -> DataFrame:
    """Return ``(group_col, query, shard)`` for each non-home shard where an item could reach the query's threshold."""
    query_window = Window.partitionBy("query")
    is_essential = F.sum("weight").over(
        query_window.orderBy("weight", "term")
    ) >= F.col("floor")
    flagged_terms = (
        terms.drop("home")
        .join(queries.select("query", "home", "floor"), "query")
        .withColumn("is_essential", is_essential)
        .withColumn(
            "needed",
            F.col("floor")
            - F.sum(F.expr("if(is_essential, 0, weight)")).over(query_window),
        )
    )
    candidates = join_lookup(
        flagged_terms.where("is_essential"), shard_term_counts, [group_col, "term"]
    ).where("shard != home")
    bounds = candidates.groupBy("query", "shard", "needed").agg(
        F.sum("weight").alias("bound")
    )
    return (
        bounds.where("bound >= needed")
        .join(queries.select("query", group_col), "query")
        .select(group_col, "query", "shard")
    )


def _visit(
    probes: DataFrame,
    postings: DataFrame,
    shard_keys: Sequence[str],
    item_cols: Sequence[str],
    limit: int,
) -> DataFrame:
    """Return up to ``limit`` rows of ``(query, *item_cols, weight)`` per probe. Unprobed shards are not shuffled."""
    salt_counts = probes.groupBy(*shard_keys).agg(
        F.ceil(F.count("*") / _VISITS_PER_TASK).alias("lanes")
    )
    probes_with_counts = join_lookup(
        probes.select(*shard_keys, "query", "weights", "floor"), salt_counts, shard_keys
    )
    salted_dfs = (
        probes_with_counts.withColumn("lane", F.expr("pmod(xxhash64(query), lanes)")),
        join_lookup(postings, salt_counts, shard_keys).withColumn(
            "lane", F.expr("explode(sequence(0, lanes - 1))")
        ),
    )
    grouped_probes, grouped_postings = (
        repartition_fixed(df.drop("lanes"), *shard_keys, "lane").groupBy(
            *shard_keys, "lane"
        )
        for df in salted_dfs
    )
    schema = postings.selectExpr(
        "string(NULL) AS query", *item_cols, "bigint(NULL) AS weight"
    ).schema
    return grouped_probes.cogroup(grouped_postings).applyInArrow(
        lambda left, right: search_shard(left, right, [*item_cols], limit), schema
    )
