"""Document scoring with a byte-level PPM model and a word unigram baseline.

Both models are stored as unpruned tables that grow with the corpus. A document's score is a sum over its n-grams or
words. A bounded number of the most frequent terms are broadcast and summed map-side. Only the rare terms are joined
to the model tables, which keeps the shuffle small and avoids hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import to_list_array, sizes_to_offsets, row_sums
from carelake.llm.blocks import (
    count_words,
    most_frequent,
    map_texts,
    select_doc_results,
)
from carelake.llm.cluster import join_on_skewed_key, saved
from carelake.llm.ppm import ContextTrie, iter_ngrams
from carelake.llm.words import TokenizedTexts, split

_PARTIAL_SCORES_SCHEMA = """n_words long, n_frequent long, log_counts double, rare_words array<string>,
    n_symbols long, log10p double, rare_grams array<long>"""


@dataclass(frozen=True)
class LanguageModel:
    """PPM trie and unigram table ``words(term, count)``. ``n_tokens`` and ``n_kinds`` include the end-of-text token."""

    trie: ContextTrie
    words: DataFrame
    n_texts: int
    n_tokens: int
    n_kinds: int


def train(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train both models on all rows, including duplicates, with PPM contexts of up to ``order`` bytes."""
    word_counts = saved(count_words(docs, _words))
    n_words, vocab_size = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    n_texts = docs.count()
    return LanguageModel(
        ContextTrie.train(docs, order),
        word_counts,
        n_texts,
        n_words + n_texts,
        vocab_size + (n_texts > 0),
    )


def score(
    docs: DataFrame, model: LanguageModel, max_broadcast_terms: int = 300_000
) -> DataFrame:
    """Score each row, including duplicates and null ids. ``max_broadcast_terms`` does not affect the scores.

    ASCII letters are lowercased. Texts are tokenized on ASCII whitespace and followed by an end-of-text token, which
    is the only token of a null or empty text.

    * ``n_tokens``, ``n_known``: the number of tokens, and how many of them were seen in training.
    * ``base_score``: the log10 probability of the tokens under the unigram model with add-one smoothing.
    * ``score``: the log10 probability of the bytes and the end-of-text symbol under the PPM model.
    * ``bits_per_byte``: the PPM code length per symbol, including end-of-text; comparable across text lengths.

    A model trained on an empty corpus assigns probability 1 to each token and 1/256 to each byte.
    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    frequent_words = most_frequent(model.words, max_broadcast_terms).where(
        F.octet_length("term") <= 64
    )
    frequent_ngrams = most_frequent(
        saved(model.trie.seen_grams()), max_broadcast_terms
    ).drop("count")
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        [df.toArrow().combine_chunks() for df in (frequent_words, frequent_ngrams)]
    )
    order = model.trie.order

    def score_frequent_terms(texts: pa.StringArray) -> list:
        return [
            *_score_frequent_words(texts, broadcast_tables.value[0]),
            *_score_frequent_ngrams(texts, broadcast_tables.value[1], order),
        ]

    frequent_scores = select_doc_results(
        docs, map_texts(docs, score_frequent_terms, _PARTIAL_SCORES_SCHEMA)
    )
    partial_scores = saved(
        frequent_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_words = partial_scores.select(
        "row", F.explode("rare_words").alias("term")
    ).join(model.words, "term")
    word_scores = rare_words.selectExpr(
        "row", "1 AS n_known", "log10(count + 1) AS log_counts"
    )
    rare_ngrams = partial_scores.select("row", F.explode("rare_grams").alias("term"))
    ngram_scores = join_on_skewed_key(
        rare_ngrams,
        model.trie.log_probabilities(rare_ngrams.select("term").distinct()),
        "term",
    )
    rare_scores = word_scores.unionByName(
        ngram_scores.drop("term"), allowMissingColumns=True
    ).groupBy("row")
    rare_scores = rare_scores.agg(
        *(
            F.sum(name).alias(f"rare_{name}")
            for name in ("n_known", "log_counts", "log10p")
        )
    )

    totals = partial_scores.join(rare_scores, "row", "left").fillna(
        0, rare_scores.columns
    )
    n_tokens = F.col("n_words") + 1
    log_counts = (
        F.col("log_counts") + F.col("rare_log_counts") + math.log10(model.n_texts + 1)
    )
    log10p = F.col("log10p") + F.col("rare_log10p")
    return totals.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_frequent") + F.col("rare_n_known") + int(model.n_texts > 0)).alias(
            "n_known"
        ),
        (log_counts - n_tokens * math.log10(model.n_tokens + model.n_kinds + 1)).alias(
            "base_score"
        ),
        log10p.alias("score"),
        (-log10p / math.log10(2) / F.col("n_symbols")).alias("bits_per_byte"),
    )


def _words(texts: pa.StringArray) -> TokenizedTexts:
    return split(pc.ascii_lower(texts))


def _score_frequent_words(texts: pa.StringArray, frequent_words: pa.Table) -> list:
    """Return, per text, the word count, the frequent words' count and sum of log10(count + 1), and the rare words."""
    words = _words(texts)
    counts = _lookup_terms(words.vocabulary, frequent_words)
    rare_indices = np.flatnonzero(counts[words.codes] == 0)
    rare_words = to_list_array(
        words.vocabulary.take(words.codes[rare_indices]),
        np.searchsorted(rare_indices, words.offsets),
    )
    return [
        words.sizes,
        words.total(counts > 0),
        words.total(np.log10(counts + 1)),
        rare_words,
    ]


def _score_frequent_ngrams(
    texts: pa.StringArray, frequent_ngrams: pa.Table, order: int
) -> list:
    """Return, per text, the n-gram count, the log10 probability of the frequent n-grams, and the rare n-grams."""
    log10p_sums = np.zeros(len(texts))
    n_rare = np.zeros(len(texts), np.int64)
    rare_ngrams = []
    for ngrams, offsets in iter_ngrams(texts, order):
        log10p = _lookup_terms(pa.array(ngrams), frequent_ngrams)
        # Every context reserves some escape probability, so a log probability of 0 can only be a lookup miss.
        rare_indices = np.flatnonzero(log10p == 0)
        log10p_sums += row_sums(log10p, offsets)
        n_rare += np.diff(np.searchsorted(rare_indices, offsets))
        rare_ngrams.append(ngrams[rare_indices])
    return [
        pc.add(pc.binary_length(texts), 1),
        log10p_sums,
        to_list_array(np.concatenate(rare_ngrams), sizes_to_offsets(n_rare)),
    ]


def _lookup_terms(terms: pa.Array, table: pa.Table) -> np.ndarray:
    """Return each term's value from the table's second column, or 0 if the term is missing."""
    return table[1].take(pc.index_in(terms, table["term"])).fill_null(0).to_numpy()
