"""Tests for the source divergence audit against SQL and a brute-force reference implementation."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carelake.llm import divergence, queries
from carelake.llm.divergence import DivergenceConfig, audit_sources
from carelake.llm.queries_sql import SOURCE_DIVERGENCE
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    ascii_lower,
    build_edge_case_rows,
    prose,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows, run_sql


def build_corpus(spark, rows: list[tuple]):
    docs = frame(spark, "lang string, source string, text string", rows).repartition(3)
    return docs.withColumns(
        {
            name: F.lit(name)
            for name in (*CONFLICTING_COLUMN_NAMES, "item", "value", "rank")
        }
    )


def compute_expected_divergence(rows: list[tuple], config: DivergenceConfig):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_term_shares(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(term_counts[term] + config.smoothing for term in vocab)
        return {
            term: 1 + config.scale * (term_counts[term] + config.smoothing) // total
            for term in vocab
        }

    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= config.min_documents
        ]
        lang_shares = compute_term_shares(sum(sources.values(), Counter()), vocab)
        source_shares = {
            source: compute_term_shares(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, p in source_shares.items():
            distances = {
                other: sum(abs(p[term] - q[term]) for term in vocab)
                for other, q in source_shares.items()
                if other != source
            }
            terms = {
                term: p[term] - q
                for term, q in lang_shares.items()
                if sources[source][term] and p[term] > q
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, config.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )
                yield from (
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked[:limit], 1)
                )


def test_query_matches_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(
        queries.source_divergence(spark, data_dir), run_sql(data_dir, SOURCE_DIVERGENCE)
    )


@pytest.mark.parametrize("panel_sources", [32, 3])
def test_bitset_divergence_matches_brute_force(spark, panel_sources):
    langs = ["en", "en", None, ""]
    sources = ["a", "a", "a", "B", "é", "😀", "￿", "", None]
    texts = [
        text for _, text in build_edge_case_rows(*(prose(seed) for seed in range(200)))
    ]
    rows = [(langs[i % 4], sources[i % 9], text) for i, text in enumerate(texts)]
    rows += [
        rows[0],
        ("en", "wordless", "1 2 3"),
        ("en", "twin", None),
        ("en", "rare", "zzz"),
    ]
    rows += [
        ("nothing kept", "a", "one"),
        ("nothing kept", "b", "two"),
        *[("alone", "a", "Word word")] * 2,
    ]
    config = DivergenceConfig(min_documents=2, top_terms=7, panel_sources=panel_sources)
    assert_same_rows(
        audit_sources(build_corpus(spark, rows), config),
        compute_expected_divergence(rows, config),
    )


def test_term_share_is_exact_beyond_64_bits(spark):
    count = 3 * 10**12 + 1
    total = 7 * 10**13
    terms = 10**7
    large_counts_df = frame(
        spark, "count bigint, total bigint, terms bigint", [(count, total, terms)]
    )
    expected = 1 + 10**9 * (count + 5) // (total + 5 * terms)
    assert collect_sorted_rows(
        large_counts_df.select(
            divergence._term_share("count", "total", DivergenceConfig())
        )
    ) == [(expected,)]


def test_handles_texts_without_terms_and_empty_input(spark):
    no_terms_df = build_corpus(spark, [("en", "a", None), ("en", "b", "")])
    assert collect_sorted_rows(audit_sources(no_terms_df)) == [
        ("en", "a", "pair", "b", 0, 1),
        ("en", "b", "pair", "a", 0, 1),
    ]
    assert audit_sources(build_corpus(spark, [])).isEmpty()
