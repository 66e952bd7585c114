"""Tests for the unigram and PPM language models against symbol-by-symbol reference implementations."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest

from carelake.llm import lm_scoring, ppm, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    build_edge_case_rows,
    prose,
    load_sample_rows,
    split_words,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows


def get_context_byte_pairs(text: str | None, order: int) -> list[tuple[bytes, int]]:
    data = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def brute_force(train_texts: list[str | None], rows: list[tuple], order: int):
    token_counts = Counter(
        token
        for text in train_texts
        for token in [*split_words(ascii_lower(text)), None]
    )
    trie = defaultdict(Counter)
    for (context, byte), count in Counter(
        pair for text in train_texts for pair in get_context_byte_pairs(text, order)
    ).items():
        for backoff in range(order + 1):
            trie[context[backoff:]][byte] += count

    @cache
    def probability(context: bytes, byte: int) -> float:
        excluded, escape_prob = set(), 1.0
        for backoff in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in trie[context[backoff:]].items()
                if symbol not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    denominator = token_counts.total() + len(token_counts) + 1
    for doc_id, text in rows:
        counts = [
            token_counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        unigram_score = sum(math.log10((count + 1) / denominator) for count in counts)
        ppm_score = sum(
            math.log10(probability(*pair))
            for pair in get_context_byte_pairs(text, order)
        )
        yield doc_id, len(counts), sum(map(bool, counts)), unigram_score, ppm_score


@pytest.mark.parametrize(("order", "broadcast_terms"), [(4, 200), (6, 10**6), (0, 0)])
def test_scores_match_brute_force(spark, order, broadcast_terms):
    train_texts = [prose(1, 2000), prose(2), prose(2), *EDGE_CASE_TEXTS[:5]]
    model = lm_scoring.train(documents(spark, list(enumerate(train_texts))), order)
    rows = build_edge_case_rows(prose(2), prose(3).upper())
    scored_df = lm_scoring.score(documents(spark, rows), model, broadcast_terms)
    assert_same_rows(
        scored_df.drop("bits_per_byte"), brute_force(train_texts, rows, order)
    )


def test_next_byte_probabilities_sum_to_one_per_context(spark):
    trie = ppm.ContextTrie.train(documents(spark, [(1, "abracadabra cadabra")]), 2)
    contexts = [int.from_bytes(b"\1" + context) for context in (b"ra", b"xa", b"xy")]
    terms_df = frame(
        spark,
        "term bigint",
        [(context << 8 | byte,) for context in contexts for byte in range(256)],
    )
    probs_by_context = (
        trie.log_probabilities(terms_df)
        .selectExpr("term DIV 256 AS context", "pow(10, log10p) AS p")
        .groupBy("context")
    )
    assert_same_rows(
        probs_by_context.sum("p"), [(context, 1.0) for context in contexts]
    )


def test_long_text_is_batched_without_losing_ngrams(monkeypatch):
    monkeypatch.setattr(ppm, "_GRAMS_AT_ONCE", 7)
    texts = ["", prose(1, 10), "Ab"]
    actual = [[] for _ in texts]
    for values, offsets in ppm.iter_ngrams(pa.array(texts), 3):
        for ngrams, start, end in zip(actual, offsets, offsets[1:]):
            ngrams += values[start:end].tolist()
    assert actual == [
        [
            int.from_bytes(b"\1" + context) << 8 | byte
            for context, byte in get_context_byte_pairs(text, 3)
        ]
        for text in texts
    ]


def test_query_excludes_held_out_documents_from_training(spark, samples):
    rows = load_sample_rows(samples)
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    train_texts = [text for doc_id, text in rows if not held_out[doc_id]]
    total_tokens = sum(len(split_words(text)) + 1 for text in train_texts)
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, str(samples / "sf0.001"))
    )
    expected = [
        (row[0], held_out[row[0]], *row[1:3], total_tokens, *row[3:])
        for row in brute_force(train_texts, rows, 4)
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    held_out_scores = sorted(row[-1] for row in actual if row[1])
    assert held_out_scores[len(held_out_scores) // 2] < 3


def test_handles_empty_training_and_scoring_inputs(spark):
    empty_df = documents(spark, [])
    rows = [(1, "a b"), (2, None)]
    model = lm_scoring.train(empty_df)
    assert_same_rows(
        lm_scoring.score(documents(spark, rows), model),
        [(*row, 8.0) for row in brute_force([], rows, 4)],
    )
    assert lm_scoring.score(empty_df, model).isEmpty()
