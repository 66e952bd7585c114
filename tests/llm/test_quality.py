"""Test quality metrics against a pure-Python reference and filter decisions against held-out labels."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import numpy as np

from carelake.llm import quality
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    prose,
    load_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def ids(spark, doc_ids):
    return frame(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def test_metrics_match_reference(spark, samples):
    distinct_words = " ".join(map(str, range(50)))
    edge_cases = [
        distinct_words,
        distinct_words[2:],
        f"{distinct_words} {'a ' * 50}",
        f"{distinct_words} {'a ' * 51}",
        "a b c",
        "a b c",
        "a b",
        "c",
    ]
    rows = build_edge_case_rows(
        *edge_cases, *(text for _, text in load_sample_rows(samples))
    )
    assessed_df = quality.assess(documents(spark, rows), np.zeros(8))
    assert_same_rows(
        assessed_df.select(*METRIC_COLUMNS),
        [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows],
    )


def test_predictions_match_held_out_labels(spark, samples):
    docs_df, labels_df = (
        spark.read.parquet(str(samples / "sf0.01" / f"{name}.parquet"))
        for name in ("documents", "labels")
    )
    log_ratios = quality.fit_log_ratios(
        docs_df, labels_df.where("quality = 1 AND doc_id % 2 = 0")
    )
    held_out_df = (
        quality.assess(docs_df, log_ratios)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
    )
    assert set(collect_sorted_rows(held_out_df, "quality", "kept")) == {
        (0, False),
        (1, True),
    }


def test_filter_drops_symbol_heavy_text_and_preserves_valid_rows(spark):
    rows = [
        (seed, prose(seed) if seed < 40 else prose(seed).replace(" ", "### "))
        for seed in range(45)
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, prose(99)), (50, None)])
    filtered_df = quality.filter_by_quality(
        docs_df,
        quality.fit_log_ratios(
            docs_df, ids(spark, [*range(20), 0, None, 777]), max_trusted=15
        ),
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.where("doc_id < 40 OR doc_id IS NULL")
    )


def test_log_ratios_match_smoothed_multinomials(spark):
    docs_df = documents(spark, [(1, "a a"), (2, "b")])
    log_ratios = quality.fit_log_ratios(docs_df, ids(spark, [1]), prior=1.0)
    log_ratio_a, log_ratio_a_a, log_ratio_b = np.log(
        [(2 + 1) / (2 * 0.75 + 1), (1 + 1) / (0.75 + 1), 1 / (0.75 + 1)]
    )
    expected = [(1, (2 * log_ratio_a + log_ratio_a_a) / 3), (2, log_ratio_b)]
    assert_same_rows(
        quality.assess(docs_df, log_ratios).select("doc_id", "log_ratio"), expected
    )


def extract_ngrams(text: str | None) -> list:
    punctuation = re.escape(string.punctuation)
    tokens = re.findall(rf"[{punctuation}]+|[^{punctuation}\x20\x09-\x0D]+", text or "")
    return [*tokens, *zip(tokens, tokens[1:])]


def test_scores_match_ngram_reference_and_threshold_is_inclusive(spark):
    rows = [
        row
        for row in build_edge_case_rows(prose(1, 55), prose(2, 55), "a, b; a, b")
        if len(row[1] or "") < 10_000
    ]
    raw_counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    trusted_counts = Counter(
        ngram
        for doc_id, text in rows
        if doc_id in (0, 2, 7)
        for ngram in extract_ngrams(text)
    )
    expected_log_ratios = {
        ngram: math.log(
            (trusted_counts[ngram] + 5)
            / (n * trusted_counts.total() / raw_counts.total() + 5)
        )
        for ngram, n in raw_counts.items()
    }
    expected = [
        (
            doc_id,
            sum(map(expected_log_ratios.get, extract_ngrams(text)))
            / max(len(extract_ngrams(text)), 1.0),
        )
        for doc_id, text in rows
    ]

    docs_df = documents(spark, rows)
    log_ratios = quality.fit_log_ratios(docs_df, ids(spark, [0, 2, 7]), buckets=1 << 21)
    scores = collect_sorted_rows(
        quality.assess(docs_df, log_ratios), "doc_id", "log_ratio"
    )
    assert_same_rows(scores, expected)
    for threshold, expected_ids in (
        (dict(scores)[1], [(0,), (1,)]),
        (math.nextafter(dict(scores)[1], 1), [(0,)]),
    ):
        config = quality.QualityConfig(min_log_ratio=threshold)
        assert (
            collect_sorted_rows(
                quality.filter_by_quality(docs_df, log_ratios, config), "doc_id"
            )
            == expected_ids
        )


def test_handles_empty_trusted_set_and_empty_corpus(spark):
    assert not quality.fit_log_ratios(
        documents(spark, [(1, prose(1))]), ids(spark, [])
    ).any()
    empty_df = documents(spark, [])
    assert quality.assess(
        empty_df, quality.fit_log_ratios(empty_df, ids(spark, [1]))
    ).isEmpty()
