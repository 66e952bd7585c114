"""Measure vocabulary divergence between the sources of a language, and find each source's distinctive terms.

A term's smoothed share in a source depends only on its count there, and most terms have one of a few small counts, so
each source stores one bitmap of term ids per count. ANDing bitmaps from two sources gives the terms with that pair of
counts; the popcount times the absolute share difference is their contribution to the L1 distance. Terms missing from a
source are never materialized as rows: they are the complement of its other bitmaps.

Term ids are assigned by descending frequency and split into blocks, so terms with similar counts share bitmaps. Each
UDF call compares two panels (hash buckets of sources) on one block, regardless of vocabulary size or source count.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.algorithms.ranking import with_row_number
from carelake.functions.frames import join_lookup, repartition_fixed, top_n_per_group
from carelake.llm import words
from carelake.llm.arrays import offsets_to_row_ids
from carelake.llm.blocks import filled, row_blocks, iter_and_release_memory
from carelake.llm.cluster import prepare_workers, saved

GROUP_KEY = ["lang", "source"]

# Every non-letter ASCII character is a term delimiter.
_LETTER_CLASSES = words.byte_classes(
    bytes(byte for byte in range(128) if chr(byte) not in string.ascii_letters)
)
_BLOCK_WORDS = 8
_BLOCK_TERMS = 64 * _BLOCK_WORDS


@dataclass(frozen=True)
class DivergenceConfig:
    """Audit settings. A language's vocabulary is the V terms found in at least ``min_documents`` of its documents.

    Given N total occurrences of vocabulary terms, a term that occurs c times has the integer share
    ``1 + floor(scale * (c + smoothing) / (N + smoothing * V))``. Up to ``top_terms`` terms are reported per source.
    ``panel_sources`` bounds task memory and does not affect the results.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50
    panel_sources: int = 32


def audit_sources(
    docs: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return ``(lang, source, part, item, value, rank)`` report rows for each language and source in the input.

    In ``pair`` rows, the item is another source of the same language, and the value is the L1 distance between their
    shares over the vocabulary. In ``term`` rows, the item is a term overrepresented in the source, and the value is
    its share in the source minus its share in the language. Ranks start at 1, ordered by descending value, then item.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A null text, language or source
    is treated as empty. Sources without terms are still compared, and an empty vocabulary gives distances of 0.
    Duplicate rows each count, texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    term_counts = saved(_count_terms(docs))
    vocabulary = saved(_vocabulary(term_counts, config))
    vocab_counts = saved(
        join_lookup(term_counts.drop("documents"), vocabulary, ["lang", "term"])
    )
    group_totals = saved(_compute_group_totals(docs, vocab_counts, vocabulary))

    order_by = [F.desc("value"), "item"]
    distances = _compute_source_distances(
        _build_count_bitmaps(vocab_counts, group_totals, config), config
    )
    distances = distances.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*GROUP_KEY).orderBy(*order_by))
    )

    excess_share = _term_share("count", "total", config) - _term_share(
        "lang_count", "lang_total", config
    )
    terms = join_lookup(vocab_counts, group_totals, GROUP_KEY).select(
        *GROUP_KEY, F.col("term").alias("item"), excess_share.alias("value")
    )
    terms = top_n_per_group(
        terms.where("value > 0"), GROUP_KEY, order_by, config.top_terms
    )
    report = distances.withColumn("part", F.lit("pair")).unionByName(
        terms.withColumn("part", F.lit("term"))
    )
    return report.select(*GROUP_KEY, "part", "item", "value", "rank")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in (*GROUP_KEY, "text")
        )
    )


def _count_terms(docs: DataFrame) -> DataFrame:
    """Compute term frequency (``count``) and document frequency (``documents``) per language and source."""
    prepare_workers(docs.sparkSession)
    partial_counts = _texts(docs).mapInArrow(
        _count_batch_terms,
        "lang string, source string, term string, count long, documents long",
    )
    return partial_counts.groupBy(*GROUP_KEY, "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )


def _count_batch_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_and_release_memory(batches):
        for row_slice in row_blocks(batch["text"]):
            yield _count_block_terms(
                batch[row_slice].sort_by([(name, "ascending") for name in GROUP_KEY])
            )


def _count_block_terms(block: pa.RecordBatch) -> pa.RecordBatch:
    """Count terms per group. Input must be sorted by group, so that groups stay contiguous within each term."""
    tokenized = words.split(pc.ascii_lower(filled(block["text"])), _LETTER_CLASSES)
    term_doc_keys, counts = np.unique(
        tokenized.codes * len(block) + offsets_to_row_ids(tokenized.offsets),
        return_counts=True,
    )
    term_idx, doc_idx = np.divmod(term_doc_keys, len(block))
    lang_idx, source_idx = (
        block[name].dictionary_encode().indices.to_numpy()[doc_idx]
        for name in GROUP_KEY
    )
    starts = np.flatnonzero(
        np.diff([term_idx, lang_idx, source_idx], prepend=-1).any(axis=0)
    )
    return pa.record_batch(
        {
            **{name: block[name].take(doc_idx[starts]) for name in GROUP_KEY},
            "term": tokenized.vocabulary.take(term_idx[starts]),
            "count": np.add.reduceat(counts, starts),
            "documents": np.diff(starts, append=len(term_doc_keys)),
        }
    )


def _vocabulary(term_counts: DataFrame, config: DivergenceConfig) -> DataFrame:
    """Return each language's terms that meet ``min_documents``, with ``lang_count`` and a zero-based ``term_id``."""
    totals = term_counts.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("documents").alias("holders")
    )
    frequent_terms = saved(
        totals.where(F.col("holders") >= config.min_documents).drop("holders")
    )
    ranked_terms = with_row_number(
        frequent_terms, ["lang"], [F.desc("lang_count"), "term"], "term_id"
    )
    return ranked_terms.withColumn("term_id", F.col("term_id") - 1)


def _compute_group_totals(
    docs: DataFrame, vocab_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Compute each group's in-vocabulary ``total`` and its language's ``lang_total``, ``sources`` and ``terms``."""
    padded_counts = vocab_counts.select(*GROUP_KEY, "count").union(
        _texts(docs).select(*GROUP_KEY, F.lit(0))
    )
    totals = padded_counts.groupBy(*GROUP_KEY).agg(F.sum("count").alias("total"))
    lang_totals = totals.groupBy("lang").agg(
        F.count("*").alias("sources"), F.sum("total").alias("lang_total")
    )
    lang_stats = lang_totals.join(
        vocabulary.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left"
    )
    return join_lookup(totals, lang_stats.fillna(0), ["lang"])


def _term_share(count_col: str, total_col: str, config: DivergenceConfig) -> Column:
    """Compute a term's smoothed share. Uses decimals, as the product overflows 64 bits by ten billion occurrences."""
    numerator = (
        f"CAST({count_col} + {config.smoothing} AS decimal(19, 0)) * {config.scale}"
    )
    return F.expr(
        f"1 + {numerator} DIV greatest({total_col} + {config.smoothing} * terms, 1)"
    )


def _build_count_bitmaps(
    vocab_counts: DataFrame, group_totals: DataFrame, config: DivergenceConfig
) -> DataFrame:
    """Build ``bits`` and ``share`` per group, block and count. Every block gets an empty placeholder for count 0."""
    word_idx = F.expr(f"term_id DIV 64 % {_BLOCK_WORDS}")
    bit_mask = F.expr("shiftleft(1L, int(term_id % 64))")
    bitmap = F.array(
        *(
            F.bit_or(F.when(word_idx == i, bit_mask).otherwise(0))
            for i in range(_BLOCK_WORDS)
        )
    )
    count_bitmaps = vocab_counts.groupBy(
        *GROUP_KEY, F.expr(f"term_id DIV {_BLOCK_TERMS}").alias("block"), "count"
    ).agg(bitmap.alias("bits"))
    zero_count_bitmaps = group_totals.selectExpr(
        *GROUP_KEY,
        f"explode(sequence(0, (terms - 1) DIV {_BLOCK_TERMS})) AS block",
        "0L AS count",
        f"array_repeat(0L, {_BLOCK_WORDS}) AS bits",
    )
    return join_lookup(
        count_bitmaps.union(zero_count_bitmaps), group_totals, GROUP_KEY
    ).withColumn("share", _term_share("count", "total", config))


def _compute_source_distances(levels: DataFrame, config: DivergenceConfig) -> DataFrame:
    """Return ``(lang, source, item, value)`` per ordered source pair, comparing each panel pair once per block."""
    num_panels = F.ceil(F.col("sources") / config.panel_sources)
    bucketed = levels.withColumn("panel", F.pmod(F.xxhash64("source"), num_panels))
    replicated = bucketed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_panels - 1))
    ).selectExpr(
        *(
            "lang",
            "block",
            "least(panel, other) AS low",
            "greatest(panel, other) AS high",
        ),
        *("panel", "source", "count", "share", "bits"),
        f"least(terms - block * {_BLOCK_TERMS}, {_BLOCK_TERMS}) AS block_terms",
    )
    pair_key = ["lang", "block", "low", "high"]
    panel_pairs = repartition_fixed(replicated, *pair_key).groupBy(*pair_key)
    partial_distances = panel_pairs.applyInArrow(
        _compare_panels, "lang string, one string, other string, value long"
    )
    distances = partial_distances.groupBy("lang", "one", "other").agg(
        F.sum("value").alias("value")
    )
    symmetric_pairs_expr = "inline(array(struct(one AS source, other AS item), struct(other AS source, one AS item)))"
    return distances.selectExpr("lang", symmetric_pairs_expr, "value")


def _compare_panels(levels: pa.Table) -> pa.Table:
    """Compute one term block's partial distances between the low and high panels' sources, once per source pair."""
    levels = levels.sort_by(
        [("panel", "ascending"), ("source", "ascending"), ("count", "ascending")]
    )
    bitmaps = (
        levels["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.uint64)
        .reshape(-1, _BLOCK_WORDS)
    )
    shares = levels["share"].to_numpy()
    starts = np.flatnonzero(levels["count"].to_numpy() == 0)
    block_mask = np.packbits(
        np.arange(_BLOCK_TERMS) < levels["block_terms"][0].as_py(), bitorder="little"
    ).view("<u8")
    bitmaps[starts] = block_mask & ~np.bitwise_or.reduceat(bitmaps, starts)

    panels = levels["panel"].to_numpy()[starts]
    ends = np.append(starts[1:], len(levels))
    in_low, in_high = (panels == levels[name][0].as_py() for name in ("low", "high"))
    pair_mask = np.triu(np.outer(in_low, in_high), 1)
    distances = np.zeros(pair_mask.shape, np.int64)
    bitmap_words = np.ascontiguousarray(bitmaps.T)
    for source_idx in np.flatnonzero(pair_mask.any(axis=1)):
        first_right = pair_mask[source_idx].argmax()
        left, right = slice(starts[source_idx], ends[source_idx]), slice(
            starts[first_right], None
        )
        overlap_counts = sum(
            np.bitwise_count(word[left, None] & word[right]).astype(np.int16)
            for word in bitmap_words
        )
        weighted_diffs = (
            overlap_counts * np.abs(shares[left, None] - shares[right])
        ).sum(axis=0)
        distances[source_idx, first_right:] = np.add.reduceat(
            weighted_diffs, starts[first_right:] - starts[first_right]
        )

    left_rows, right_rows = (starts[indices] for indices in np.nonzero(pair_mask))
    sources = levels["source"]
    columns = [
        levels["lang"].take(left_rows),
        sources.take(left_rows),
        sources.take(right_rows),
        distances[pair_mask],
    ]
    return pa.table(columns, ["lang", "one", "other", "value"])
