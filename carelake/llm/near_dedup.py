"""Near-duplicate document clustering with BagMinHash LSH and exact verification of shingle overlap.

Documents that share a band are candidates, and candidates that reach the similarity threshold are connected. No
connection between candidates is lost, although a bucket is never expanded into all pairs:

1. Documents with identical shingle bags are reduced to one representative.
2. Each document is compared with the bucket leader it shares the most bands with. This resolves a group of
   near-duplicates with one comparison per member.
3. In buckets that still span multiple clusters, a member is pruned if too few of its shingles occur in other clusters
   to reach the threshold. This eliminates documents that only share a passage.
4. The remaining candidates are close to the threshold. Buckets with the same largest cluster are pooled, and documents
   outside that cluster are compared with the pool's members in bounded blocks, emitting only a spanning forest of the
   clusters. In a large pool they are first compared with a few blocks, where most find a match; steps 3 and 4 then
   repeat for the rest, with more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.algorithms.graphs import find_connected_components
from carelake.functions.frames import join_lookup
from carelake.llm.arrays import to_list_array, mix64, row_sums, union_pairs
from carelake.llm.bag_minhash import (
    band_keys,
    shingles,
    compute_signatures,
    jaccard_similarities,
    similarity_matrix,
)
from carelake.llm.blocks import filled, map_texts, row_blocks, iter_and_release_memory
from carelake.llm.cluster import join_on_skewed_key, saved

# Two sums of shingle hashes and the shingle count, which together identify a bag.
_BAG_FINGERPRINT = ["sum", "mixed_sum", "size"]

# Number of shingles that count as one document when sizing blocks.
_SHINGLES_PER_DOCUMENT = 400


@dataclass(frozen=True)
class NearDedupConfig:
    """Near-duplicate detection settings.

    With the default bands, the false negative rate is 1 in 17,000 at similarity 0.8 and 1 in 3.7 million at 0.85.
    ``block_documents`` bounds memory per task; a long document counts as several.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_slots: int = 6
    block_documents: int = 1000


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its cluster) and ``kept`` (whether they are equal).

    Similarity is the weighted Jaccard similarity of the bags of lowercased word shingles. A text with fewer words
    than a shingle matches only texts with the same words, so null and blank texts form one cluster.

    Rows with the same id count as one document, represented by the text with the smallest hash. Rows with a null id
    have no cluster and are kept. Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    clusters = _assign_clusters(docs, rule).select("doc_id", "class_id")
    rows = join_on_skewed_key(docs.select("doc_id"), clusters, "doc_id", "left")
    return rows.withColumn("kept", F.expr("doc_id <=> class_id"))


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row with the minimum id per cluster (see :func:`cluster_near_duplicates`) and all rows with a null id."""
    representatives = saved(
        _assign_clusters(docs, rule)
        .where("doc_id = class_id")
        .select("doc_id", "text_hash", "n_rows")
    )
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    rows_with_id = rows.where("doc_id IS NOT NULL")
    unique_id_rows = join_on_skewed_key(
        rows_with_id,
        representatives.where("n_rows = 1").select("doc_id"),
        "doc_id",
        "left_semi",
    )
    deduplicated = unique_id_rows.select("row").union(
        rows.where("doc_id IS NULL").select("row")
    )
    duplicate_ids = representatives.where("n_rows > 1")
    if not duplicate_ids.isEmpty():
        duplicate_id_rows = join_lookup(
            rows_with_id, duplicate_ids, ["doc_id", "text_hash"]
        )
        deduplicated = deduplicated.union(
            duplicate_id_rows.groupBy("doc_id")
            .agg(F.min_by("row", F.to_json("row")))
            .drop("doc_id")
        )
    return deduplicated.select("row.*")


def _assign_clusters(docs: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return ``(doc_id, text_hash, n_rows, class_id)`` for each distinct id."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where(
        "doc_id IS NOT NULL"
    )
    sketches = saved(_compute_sketches(texts, rule))
    representatives = saved(
        sketches.groupBy(*_BAG_FINGERPRINT).agg(F.min("doc_id").alias("original"))
    )

    distinct_sketches = sketches.join(
        representatives.selectExpr("original AS doc_id"), "doc_id", "left_semi"
    )
    postings = distinct_sketches.select("doc_id", F.explode("bands").alias("bucket"))
    shared_buckets = (
        postings.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    members = saved(join_on_skewed_key(postings, shared_buckets, "bucket"))

    candidates = sketches.join(members, "doc_id", "left_semi").select(
        "doc_id", "text_hash"
    )
    candidate_texts = join_lookup(
        texts, candidates, ["doc_id", "text_hash"], "left_semi"
    ).select("doc_id", "text")
    components = _find_duplicate_components(
        members, saved(candidate_texts.dropDuplicates(["doc_id"])), rule
    )

    with_representative = join_lookup(
        sketches.drop("bands"), representatives, _BAG_FINGERPRINT
    )
    with_component = join_on_skewed_key(
        with_representative,
        components.withColumnRenamed("high", "original"),
        "original",
        "left",
    )
    return with_component.select(
        "doc_id", "text_hash", "n_rows", F.coalesce("low", "original").alias("class_id")
    )


def _compute_sketches(texts: DataFrame, rule: NearDedupConfig) -> DataFrame:
    def sketch_block(block: pa.StringArray) -> list:
        hashes, offsets = shingles(block, rule.shingle_words)
        keys = band_keys(
            compute_signatures(hashes, offsets, rule.bands * rule.band_slots),
            rule.bands,
        )
        hash_sums = [
            row_sums(values, offsets).view(np.int64)
            for values in (hashes, mix64(hashes))
        ]
        return [
            *hash_sums,
            np.diff(offsets),
            to_list_array(keys.ravel(), np.arange(len(block) + 1) * rule.bands),
        ]

    sketch_col = map_texts(
        texts, sketch_block, "sum long, mixed_sum long, size long, bands array<long>"
    )
    sketches = texts.select("doc_id", "text_hash", sketch_col.alias("sketch"))
    sketches_by_id = sketches.groupBy("doc_id").agg(
        F.min("text_hash").alias("text_hash"),
        F.count("*").alias("n_rows"),
        F.min_by("sketch", "text_hash").alias("one"),
    )
    return sketches_by_id.select("doc_id", "text_hash", "n_rows", "one.*")


def _find_duplicate_components(
    members: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Map each non-root document (``high``) to the minimum id in its connected component (``low``)."""
    components = find_connected_components(
        _verified(_pair_with_bucket_leaders(members), texts, rule), []
    )
    fanout = 8
    while not (
        members := saved(_find_multi_cluster_buckets(members, components))
    ).isEmpty():
        members = saved(_with_pool(_prune_by_overlap_bound(members, texts, rule)))
        pool_members = members.drop("bucket").distinct()
        block_counts = saved(_block_counts(pool_members, rule))
        if block_counts.isEmpty():
            break
        edges = saved(
            _find_cross_cluster_edges(
                _assign_block_pairs(pool_members, block_counts, fanout), texts, rule
            )
        )
        if not edges.isEmpty():
            components = find_connected_components(components.unionByName(edges), [])
        pending_pools = block_counts.where(
            F.greatest("inner_blocks", "outer_blocks") > fanout
        )
        if pending_pools.isEmpty():
            break
        members = join_on_skewed_key(members, pending_pools, "pool", "left_semi")
        fanout = 8 * fanout
    return components


def _pair_with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Pair each document with the most frequent leader of its buckets, excluding itself.

    A bucket's leader is the member whose buckets have the largest total size.
    """
    centrality = members.groupBy("doc_id").agg(F.sum("crowd").alias("centrality"))
    with_centrality = members.join(centrality, "doc_id")
    leaders = with_centrality.groupBy("bucket").agg(
        F.expr("min_by(doc_id, struct(-centrality, doc_id))").alias("other")
    )
    pair_counts = (
        join_on_skewed_key(members, leaders, "bucket")
        .where("doc_id != other")
        .groupBy("doc_id", "other")
        .count()
    )
    return pair_counts.groupBy("doc_id").agg(
        F.expr("min_by(other, struct(-count, other))").alias("other")
    )


def _find_multi_cluster_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, class_id)`` for buckets that span more than one cluster."""
    with_component = members.join(
        components.withColumnRenamed("high", "doc_id"), "doc_id", "left"
    )
    clustered = with_component.select(
        "bucket", "doc_id", F.coalesce("low", "doc_id").alias("class_id")
    )
    return _filter_multi_cluster_keys(clustered, "bucket")


def _filter_multi_cluster_keys(df: DataFrame, key: str) -> DataFrame:
    multi_cluster_keys = (
        df.groupBy(key)
        .agg(F.expr("min(class_id) != max(class_id)").alias("mixed"))
        .where("mixed")
    )
    return join_on_skewed_key(df, multi_cluster_keys, key, "left_semi")


def _prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Keep members that could match another cluster, adding their total (``size``) and ``shared`` shingle counts.

    The intersection with another document is at most the shared shingles. The union contains this document's unshared
    shingles and all of the other document, which is no smaller than the bucket's smallest member and has unshared
    shingles of its own. Together these give an upper bound on the Jaccard similarity.
    """

    def compute_shingle_bags(block: pa.StringArray) -> list:
        hashes, offsets = shingles(block, rule.shingle_words)
        return [np.diff(offsets), to_list_array(hashes.view(np.int64), offsets)]

    member_texts = texts.join(members.select("doc_id", "class_id").distinct(), "doc_id")
    bags = member_texts.select(
        "doc_id",
        "class_id",
        map_texts(texts, compute_shingle_bags, "size long, shingles array<long>").alias(
            "bag"
        ),
    )
    occurrences = bags.select(
        "doc_id", "class_id", "bag.size", F.explode("bag.shingles").alias("shingle")
    )
    overlap_counts = (
        _filter_multi_cluster_keys(occurrences, "shingle")
        .groupBy("doc_id", "size")
        .agg(F.count("*").alias("shared"))
    )

    candidates = members.join(
        saved(overlap_counts.where(F.col("shared") / F.col("size") >= rule.threshold)),
        "doc_id",
    )
    bucket_minimums = candidates.groupBy("bucket").agg(
        F.min("size").alias("least_size"), F.expr("min(size - shared) AS least_private")
    )
    upper_bound = F.expr(
        "shared / (size - shared + greatest(least_size, shared + least_private))"
    )
    return (
        join_on_skewed_key(candidates, bucket_minimums, "bucket")
        .where(upper_bound >= rule.threshold)
        .select(*candidates.columns)
    )


def _with_pool(members: DataFrame) -> DataFrame:
    """Keep members of multi-cluster buckets and set ``pool`` to the id of the bucket's largest cluster."""
    with_cluster_size = join_on_skewed_key(
        members, members.groupBy("class_id").count(), "class_id"
    )
    bucket_pools = with_cluster_size.groupBy("bucket").agg(
        F.expr("min_by(class_id, struct(-count, class_id)) AS pool"),
        F.expr("min(class_id) != max(class_id) AS mixed"),
    )
    pool_members = join_on_skewed_key(members, bucket_pools.where("mixed"), "bucket")
    return pool_members.select("pool", "bucket", "doc_id", "class_id", "size")


def _block_counts(pool_members: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Count the blocks each pool needs for its largest cluster (``inner_blocks``) and the rest (``outer_blocks``)."""

    def count_blocks(condition: Column) -> Column:
        weighted_doc_count = F.sum(
            F.when(condition, F.ceil(F.col("size") / _SHINGLES_PER_DOCUMENT))
        )
        return F.least(
            F.ceil(weighted_doc_count / rule.block_documents), F.count_if(condition)
        )

    is_inner = F.col("class_id") == F.col("pool")
    return pool_members.groupBy("pool").agg(
        count_blocks(is_inner).alias("inner_blocks"),
        count_blocks(~is_inner).alias("outer_blocks"),
    )


def _assign_block_pairs(
    pool_members: DataFrame, block_counts: DataFrame, fanout: int
) -> DataFrame:
    """Replicate each document to every block pair (``meeting``) that includes its block.

    Each outer block generates pairs with up to ``fanout`` inner blocks and ``fanout`` outer blocks.
    """
    block_offsets = block_counts.withColumn(
        "one", F.expr("explode(sequence(0, outer_blocks - 1))")
    ).withColumn(
        "turn",
        F.expr(
            f"explode(sequence(1, least({fanout}, greatest(inner_blocks, outer_blocks))))"
        ),
    )
    other_block = F.expr(
        "explode(array((one + turn) % outer_blocks, outer_blocks + (one + turn) % inner_blocks))"
    )
    directed_pairs = block_offsets.withColumn("other", other_block).where(
        "one != other"
    )
    block_pairs = directed_pairs.select(
        "pool", F.sort_array(F.array("one", "other")).alias("meeting")
    ).distinct()

    block_id = F.expr(
        "if(class_id = pool, outer_blocks + pmod(hash(doc_id), inner_blocks), pmod(hash(doc_id), outer_blocks))"
    )
    with_block = join_on_skewed_key(pool_members, block_counts, "pool").withColumn(
        "block", block_id
    )
    assignments = join_lookup(
        with_block,
        block_pairs.withColumn("block", F.explode("meeting")),
        ["pool", "block"],
    )
    return assignments.select("pool", "meeting", "doc_id", "class_id")


def _find_cross_cluster_edges(
    assignments: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return spanning forest edges ``(high, low)`` over the clusters linked by similar documents in each block pair."""

    def build_spanning_forest(block_pair: pa.Table) -> pa.Table:
        cluster_ids, cluster_indices = np.unique(
            block_pair["class_id"].to_numpy(), return_inverse=True
        )
        is_similar = (
            similarity_matrix(
                filled(block_pair["text"].combine_chunks()), rule.shingle_words
            )
            >= rule.threshold
        )
        left, right = np.nonzero(
            is_similar & (cluster_indices[:, None] > cluster_indices)
        )
        roots = np.arange(len(cluster_ids))
        union_pairs(roots, cluster_indices[left], cluster_indices[right])
        return pa.table({"high": cluster_ids, "low": cluster_ids[roots]}).filter(
            roots != np.arange(len(cluster_ids))
        )

    schema = assignments.selectExpr("class_id AS high", "class_id AS low").schema
    return (
        join_on_skewed_key(assignments, texts, "doc_id")
        .groupBy("pool", "meeting")
        .applyInArrow(build_spanning_forest, schema)
    )


def _verified(pairs: DataFrame, texts: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return edges ``(high, low)`` for the candidate pairs ``(doc_id, other)`` that reach the similarity threshold."""

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_and_release_memory(batches):
            for row_slice in row_blocks(batch["text"], batch["other_text"]):
                block = batch[row_slice]
                similarity = jaccard_similarities(
                    filled(block["text"]),
                    filled(block["other_text"]),
                    rule.shingle_words,
                )
                yield block.select(["high", "low"]).filter(similarity >= rule.threshold)

    with_other_text = join_on_skewed_key(
        pairs, texts.toDF("other", "other_text"), "other"
    )
    text_pairs = join_on_skewed_key(with_other_text, texts, "doc_id").selectExpr(
        "greatest(doc_id, other) AS high",
        "least(doc_id, other) AS low",
        "text",
        "other_text",
    )
    return text_pairs.mapInArrow(
        filter_similar_pairs, text_pairs.select("high", "low").schema
    )
