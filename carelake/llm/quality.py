"""Quality filtering based on a document's likelihood ratio between trusted text and the raw corpus.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on the full corpus. A
document's score is their mean log ratio over its n-grams, as in Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023). Documents are filtered with a fixed threshold instead of being resampled.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    first_occurrence_indices,
    mix64,
    sizes_to_offsets,
    offsets_to_row_ids,
    row_sums,
)
from carelake.llm.blocks import (
    map_texts,
    select_doc_results,
    iter_text_blocks,
    iter_and_release_memory,
)
from carelake.llm.cluster import prepare_workers
from carelake.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    byte_classes,
    classify_bytes,
    hash_words,
    split,
    to_utf8_bytes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# Punctuation runs are separate tokens, since most low-quality text consists of markup and decoration.
_TOKEN_CLASSES = byte_classes(WHITE_SPACE, string.punctuation.encode())

_ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double"""


@dataclass(frozen=True)
class QualityConfig:
    """Quality filter thresholds.

    ``min_log_ratio`` is in nats per n-gram: at -0.4, the typical n-gram is a third less frequent in trusted text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.4


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = 1 << 14,
    prior: float = 5.0,
    max_trusted: int = 500_000,
) -> np.ndarray:
    """Compute ``log(p_trusted / p_raw)`` for each hash bucket in a single pass, without shuffling any text.

    The raw multinomial is fitted on all documents and the trusted one on those in ``trusted_ids(doc_id)``. The ids are
    capped at the ``max_trusted`` with the smallest hashes so that they can be broadcast.

    Both get the same proportion of additive smoothing: ``prior`` pseudocounts per bucket of the trusted multinomial.
    Sparse buckets therefore have a ratio near 1, and all ratios are 1 if there is no trusted text.
    """
    distinct_ids = trusted_ids.select("doc_id").dropna().distinct()
    sampled_ids = (
        distinct_ids.orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
        .withColumn("trusted", F.lit(True))
    )
    flagged_docs = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_ids), "doc_id", "left"
    )

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trusted, untrusted = np.zeros((2, buckets), np.int64)
        for batch in iter_and_release_memory(batches):
            for counts, mask in (
                (trusted, batch["trusted"].is_valid()),
                (untrusted, batch["trusted"].is_null()),
            ):
                for texts in iter_text_blocks(batch["text"].filter(mask)):
                    counts += np.bincount(
                        _ngram_buckets(texts, buckets)[0], minlength=buckets
                    )
        nonzero = np.flatnonzero(trusted + untrusted)
        yield pa.record_batch(
            {
                "bucket": nonzero,
                "trusted": trusted[nonzero],
                "raw": (trusted + untrusted)[nonzero],
            }
        )

    prepare_workers(docs.sparkSession)
    partial_counts = flagged_docs.select("text", "trusted").mapInArrow(
        count_buckets, "bucket long, trusted long, raw long"
    )
    trusted, raw = np.zeros((2, buckets))
    for bucket, trusted_count, raw_count in (
        partial_counts.groupBy("bucket").sum("trusted", "raw").collect()
    ):
        trusted[bucket], raw[bucket] = trusted_count, raw_count
    expected = raw * trusted.sum() / max(raw.sum(), 1)
    return np.log((trusted + prior) / (expected + prior))


def assess(
    docs: DataFrame, log_ratios: np.ndarray, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return quality metrics and the filter decision for each row, including duplicate rows and null ids.

    Words are delimited by ASCII whitespace.

    * ``n_words``, ``word_chars``: number of words and their total length in code points.
    * ``n_symbols``: number of characters that are in ``SYMBOLS``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line of the text.
    * ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text.
    * ``base_failed``: the text has too few words or too many repeated words.
    * ``log_ratio``: mean log ratio over the text's n-grams, or 0 if it has none.
    * ``kept``: not ``base_failed``, and ``log_ratio`` is at or above the threshold.

    A null or empty text has zero counts and is not kept. Texts are not truncated, other columns are ignored, and
    empty input returns no rows.
    """
    return select_doc_results(docs, _compute_quality_metrics(docs, log_ratios, config))


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that ``assess`` marks as ``kept``, with all their columns."""
    return docs.where(_compute_quality_metrics(docs, log_ratios, config)["kept"])


def _compute_quality_metrics(
    docs: DataFrame, log_ratios: np.ndarray, config: QualityConfig
) -> Column:
    def compute_metrics(texts: pa.StringArray) -> list[np.ndarray]:
        words = split(texts)
        is_symbol = classify_bytes(words.vocabulary, byte_classes(SYMBOLS)) == 0
        n_symbols = words.total(row_sums(is_symbol, to_utf8_bytes(words.vocabulary)[1]))
        word_chars = words.total(pc.utf8_length(words.vocabulary).to_numpy())
        n_repeated = _count_repeated_words(words)
        base_failed = (words.sizes < config.min_words) | (
            100 * n_repeated > config.max_repeat_percent * words.sizes
        )

        bucket_ids, offsets = _ngram_buckets(texts, len(log_ratios))
        score = row_sums(log_ratios[bucket_ids], offsets) / np.maximum(
            np.diff(offsets), 1
        )
        passed = ~base_failed & (score >= config.min_log_ratio)
        return [
            words.sizes,
            word_chars,
            n_symbols,
            _count_duplicate_lines(texts),
            n_repeated,
            base_failed,
            passed,
            score,
        ]

    return map_texts(docs, compute_metrics, _ASSESSMENT_SCHEMA)


def _ngram_buckets(
    texts: pa.StringArray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each text's unigrams and bigrams as a ragged array."""
    tokens = split(texts, _TOKEN_CLASSES)
    unigrams = hash_words(tokens.vocabulary)[tokens.codes]
    ngrams = np.column_stack(
        [unigrams, mix64(unigrams * GOLDEN_GAMMA + np.roll(unigrams, -1))]
    ).ravel()
    boundary_indices = 2 * tokens.offsets[1:][tokens.sizes > 0] - 1
    valid_ngrams = np.delete(ngrams, boundary_indices)
    return ((valid_ngrams >> 32) * buckets >> 32).view(np.int64), sizes_to_offsets(
        np.maximum(2 * tokens.sizes - 1, 0)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    row_ids = offsets_to_row_ids(words.offsets)
    max_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(row_ids[:-max_offset] == row_ids[max_offset:])
    # Extend the windows one word at a time, pruning those that no longer repeat within their text.
    window_ids = row_ids[starts]
    for offset in range(REPEAT_WINDOW):
        window_ids = factorize(
            window_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
    is_covered = np.zeros(len(row_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return row_sums(is_covered, words.offsets)


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    lines = split(texts, byte_classes(b"\n"))
    is_duplicate = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    is_duplicate[
        first_occurrence_indices(
            factorize(
                offsets_to_row_ids(lines.offsets) * len(lines.vocabulary) + lines.codes
            )
        )
    ] = False
    return row_sums(is_duplicate, lines.offsets)
