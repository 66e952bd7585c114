"""Tests for the rare-word license index against brute-force template matching on synthetically corrupted notices."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

from carelake.llm.license_templates import TEMPLATES, LicenseTemplate
from carelake.llm.licenses import MatchConfig, fit_word_weights, scan_licenses
from tests.llm.corpus import ascii_lower, documents, prose

NOTICE_TEMPLATES = [template for template in TEMPLATES if not template.spdx_id]
MATCH_RULE = MatchConfig()


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_match_scores(
    words: list[str], template: LicenseTemplate, weights: dict[str, float]
) -> Iterator[float]:
    def occurs_near(phrase: list[str], position: int) -> bool:
        starts = range(
            max(position - MATCH_RULE.slack, 0), position + MATCH_RULE.slack + 1
        )
        return any(words[start : start + len(phrase)] == phrase for start in starts)

    template_words = tokenize_words(template.text)
    phrases = [
        tokenize_words(phrase) for phrase in template.key_phrases or [template.text]
    ]
    offsets = [
        next(
            n
            for n in range(len(template_words))
            if template_words[n : n + len(phrase)] == phrase
        )
        for phrase in phrases
    ]
    for origin in range(-len(template_words), len(words)):
        if all(
            occurs_near(phrase, origin + offset)
            for phrase, offset in zip(phrases, offsets)
        ):
            matched_weight = sum(
                weights[word]
                for offset, word in enumerate(template_words)
                if occurs_near([word], origin + offset)
            )
            if (
                coverage := matched_weight / sum(map(weights.get, template_words))
            ) >= MATCH_RULE.min_coverage:
                yield template.certainty * coverage


def damaged(notice: str, seed: int) -> str:
    """Embed the notice in prose, applying random word deletions, substitutions and insertions at a rate of up to 20%."""
    rng = random.Random(seed)
    edit_prob = seed % 5 / 60
    weights = [1 - 3 * edit_prob, edit_prob, edit_prob, edit_prob]
    edited = (
        rng.choices([word, "", "zzz", f"{word} zzz"], weights)[0]
        for word in notice.split()
    )
    return " ".join([prose(seed, seed % 7), *edited, prose(-seed, 5)])


def test_index_has_high_recall_against_brute_force(spark):
    rows = [
        (seed, damaged(NOTICE_TEMPLATES[seed // 5].text, seed))
        for seed in range(5 * len(NOTICE_TEMPLATES))
    ]
    docs = documents(spark, rows)
    weights = fit_word_weights(docs, NOTICE_TEMPLATES)
    best_scores = {
        (doc_id, template_id): max(scores)
        for doc_id, text in rows
        for template_id, template in enumerate(NOTICE_TEMPLATES)
        if (
            scores := list(
                brute_force_match_scores(tokenize_words(text), template, weights)
            )
        )
    }
    actual = [
        (row.doc_id, match)
        for row in scan_licenses(docs, weights, NOTICE_TEMPLATES).collect()
        for match in row.matches
    ]
    assert all(
        match.score <= best_scores[doc_id, match.template] + 1e-9
        for doc_id, match in actual
    )
    assert (
        len({(doc_id, match.template) for doc_id, match in actual})
        >= 0.98 * len(best_scores)
        > len(NOTICE_TEMPLATES)
    )
