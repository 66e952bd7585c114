"""A pretrained byte-level PPM (prediction by partial matching) model, with its context trie stored as DataFrames.

Each byte is coded in the longest context in which it was observed. Every longer observed context costs an escape,
estimated with method C, and the bytes that context would have predicted are excluded from the shorter contexts
(Moffat, "Implementing the PPM Data Compression Scheme", 1990).

An n-gram is a context plus the next byte. Both are packed into integers: a leading 1 bit, then the bytes in text order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.arrays import sizes_to_offsets, concat_ranges
from carelake.llm.blocks import count_terms
from carelake.llm.cluster import join_on_skewed_key, saved
from carelake.llm.words import to_utf8_bytes

MAX_ORDER = 6
ALPHABET_SIZE = 256

# Used as both start-of-text padding and the end-of-text symbol. This byte never occurs in valid UTF-8.
BOUNDARY = b"\xff"

_GRAMS_AT_ONCE = 4 << 20


@dataclass(frozen=True)
class ContextTrie:
    """PPM context trie stored as edge and node tables.

    ``edges(term, count)`` holds every observed n-gram, with contexts of 0 to ``order`` bytes.

    ``nodes(context, total, kinds, shadow)`` holds the total and distinct counts of the bytes that followed a context.
    Those bytes also followed the next shorter context, and ``shadow`` is the count that excluding them removes from it.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int) -> ContextTrie:
        """Build the trie by counting the byte n-grams of every document."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")

        def count_ngrams(texts: pa.StringArray) -> Iterator[list[pa.Array]]:
            return (
                pc.value_counts(ngrams).flatten()
                for ngrams, _ in iter_ngrams(texts, order)
            )

        full_ngrams = count_terms(docs, count_ngrams, "long")
        suffixes = F.explode(
            F.array(*(_ngram_suffix("term", str(size)) for size in range(1, order + 2)))
        )
        edges = saved(
            full_ngrams.withColumn("term", suffixes)
            .groupBy("term")
            .agg(F.sum("count").alias("count"))
        )

        with_suffix = edges.withColumn(
            "shorter", _ngram_suffix("term", "length(bin(term)) DIV 8 - 1")
        )
        with_suffix_counts = join_on_skewed_key(
            with_suffix, edges.toDF("shorter", "shorter_count"), "shorter", "left"
        )
        nodes = with_suffix_counts.groupBy(_ngram_context("term").alias("context")).agg(
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
            F.sum("shorter_count").alias("shadow"),
        )
        return cls(order, edges, saved(nodes))

    def seen_grams(self) -> DataFrame:
        """Return ``(term, count, log10p)`` for the full-length n-grams seen in training, which need no escape."""
        full_ngrams = self.edges.where(
            F.col("term") >= 1 << 8 * (self.order + 1)
        ).withColumn("context", _ngram_context("term"))
        with_context_stats = full_ngrams.join(self.nodes, "context")
        return with_context_stats.selectExpr(
            "term", "count", "log10(count / (total + kinds)) AS log10p"
        )

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return ``(term, log10p)`` for the last byte of each of the distinct, full-length ``ngrams(term)``."""
        direct_probs = saved(
            ngrams.join(self.seen_grams().drop("count"), "term", "left")
        )
        unseen = direct_probs.where("log10p IS NULL").select("term")

        backoffs = unseen.withColumn(
            "depth", F.explode(F.sequence(F.lit(self.order), F.lit(0)))
        )
        backoffs = backoffs.withColumn(
            "gram", _ngram_suffix("term", "depth + 1")
        ).withColumn("context", _ngram_context("gram"))
        backoffs = join_on_skewed_key(backoffs, self.nodes, "context", "left")
        backoffs = join_on_skewed_key(
            backoffs, self.edges.toDF("gram", "count"), "gram", "left"
        ).fillna(0)

        def get_higher_order_value(col_name: str) -> Column:
            return F.lag(col_name, default=0).over(
                Window.partitionBy("term").orderBy(F.desc("depth"))
            )

        escape_count = F.col("kinds") - get_higher_order_value("kinds")
        denominator = F.col("total") - get_higher_order_value("shadow") + escape_count
        step_prob = (
            F.when((get_higher_order_value("count") > 0) | (escape_count == 0), 1.0)
            .when(F.col("count") > 0, F.col("count") / denominator)
            .otherwise(escape_count / denominator)
        )
        uniform_fallback = F.expr(
            f"if(depth = 0 AND count = 0, 1 / ({ALPHABET_SIZE} - kinds), 1)"
        )
        step_log_probs = backoffs.select(
            "term", F.log10(step_prob * uniform_fallback).alias("log10p")
        )
        return direct_probs.where("log10p IS NOT NULL").union(
            step_log_probs.groupBy("term").agg(F.sum("log10p"))
        )


def iter_ngrams(
    texts: pa.StringArray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one n-gram per byte and end-of-text symbol, ASCII-lowercased, in ragged arrays of bounded size."""
    # Prefix each text with eight boundary bytes so that any n-gram can be read from a single 64-bit integer.
    padded = pc.binary_join_element_wise(
        BOUNDARY * 8, pc.ascii_lower(texts).view(pa.binary()), BOUNDARY, b""
    )
    data, starts = to_utf8_bytes(padded)
    int64_view = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    offsets = sizes_to_offsets(np.diff(starts) - 8)
    sentinel_bit = 1 << 8 * (order + 1)
    for batch_start in range(0, offsets[-1], _GRAMS_AT_ONCE):
        batch_offsets = np.clip(offsets, batch_start, batch_start + _GRAMS_AT_ONCE)
        windows = int64_view[
            concat_ranges(
                (starts + 1 + batch_offsets - offsets)[:-1], np.diff(batch_offsets)
            )
        ].astype(np.int64)
        yield windows & (sentinel_bit - 1) | sentinel_bit, batch_offsets - batch_start


def _ngram_context(ngram_col: str) -> Column:
    return F.shiftright(ngram_col, 8)


def _ngram_suffix(ngram_col: str, size: str) -> Column:
    """Return the last ``size`` bytes of an n-gram."""
    sentinel_bit = f"shiftleft(1L, int(8 * ({size})))"
    return F.expr(f"({ngram_col} & ({sentinel_bit} - 1)) | {sentinel_bit}")
