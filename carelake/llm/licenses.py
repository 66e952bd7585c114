"""Detect licence notices using a positional index of their rarest words.

Each template is indexed by enough of its highest inverse document frequency (IDF) words that every match contains at
least one. Each occurrence of such a word gives a candidate start position, which is verified against the postings of
the template's other words at their relative offsets. A match must cover most of the template's weight and contain all
its key phrases. Documents without a rare licence word incur only the cost of tokenization.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import (
    to_list_array,
    factorize,
    first_occurrence_indices,
    offsets_to_row_ids,
)
from carelake.llm.blocks import count_terms, map_texts, select_doc_results
from carelake.llm.license_templates import TEMPLATES, LicenseTemplate
from carelake.llm.words import TokenizedTexts, byte_classes, split

_WORD_CLASSES = byte_classes(
    bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
)
_SCAN_SCHEMA = "n_words long, matches array<struct<start: long, template: int, label: string, score: double>>"

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Match an SPDX tag's licence expression, and each identifier in it without its "-only", "-or-later" or "+" suffix.
_SPDX_TAG = re.compile(
    r"\bspdx-license-identifier:?[ \t(]*([\w.+-]+(?:[ )]+(?:and|or|with)[ (]+[\w.+-]+)*)"
)
_SPDX_ID = re.compile(r"(\w[\w.-]*?)(?:-only|-or-later)?[.+-]*+(?![\w.+-])")

# A posting is encoded as (text index within the block << _TEXT_SHIFT) + word position within the text.
_TEXT_SHIFT = 40


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for template matching.

    A match must cover at least ``min_coverage`` of the template's weight. A word counts if it occurs within ``slack``
    words of its expected position.
    """

    min_coverage: float = 0.7
    slack: int = 3


def fit_word_weights(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word across all documents."""
    vocabulary = _words(
        pa.array([template.text for template in templates], pa.string())
    ).vocabulary

    def count_doc_frequencies(
        texts: pa.StringArray,
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        word_ids, postings = _build_postings(_words(texts), vocabulary)
        first_indices = first_occurrence_indices(
            factorize((postings >> _TEXT_SHIFT) * len(vocabulary) + word_ids)
        )
        yield vocabulary, np.bincount(
            word_ids[first_indices], minlength=len(vocabulary)
        )

    frequencies = dict(count_terms(docs, count_doc_frequencies, "string").collect())
    n_docs = docs.count()
    return {
        word: 1 + math.log((n_docs + 1) / (frequencies.get(word, 0) + 1))
        for word in vocabulary.to_pylist()
    }


def scan_licenses(
    docs: DataFrame,
    weights: Mapping[str, float],
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Detect licence notices in every row, including duplicates and rows with null ids, without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.

    * ``n_words``: the number of words in the text. Word positions are zero-based.
    * ``matches``: the matches, sorted by position. Each has the ``start`` position of the template's first key phrase,
      the ``template`` index, its ``label``, and a ``score`` (certainty times the fraction of template weight matched).
    * ``labels``, ``score``: the sorted distinct labels and the maximum score.

    A null or empty text has no words, matches or labels, and scores 0. Matches at the same position are sorted by
    template index. Texts are scanned in full, other columns are ignored, and an empty input produces no rows.
    """
    index = _TemplateIndex(templates, weights, config)
    return select_doc_results(
        docs, map_texts(docs, index.scan, _SCAN_SCHEMA)
    ).withColumns(
        {
            "labels": F.array_sort(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
        }
    )


class _TemplateIndex:
    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        weights: Mapping[str, float],
        config: MatchConfig,
    ) -> None:
        self._templates, self._rule = templates, config
        words = _words(pa.array([template.text for template in templates], pa.string()))
        self._vocabulary = words.vocabulary
        self._weights = np.array(
            [weights[word] for word in words.vocabulary.to_pylist()]
        )
        self._words = np.split(words.codes, words.offsets[1:-1])
        self._phrases = [_key_phrase_slices(template) for template in templates]

        self._rare_words: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._by_spdx_id = {
            template.spdx_id.lower(): i
            for i, template in enumerate(templates)
            if template.spdx_id
        }
        for template_id, word_ids in enumerate(self._words):
            if templates[template_id].spdx_id:
                continue
            idf = self._weights[word_ids]
            by_rarity = np.argsort(-idf, kind="stable")
            n_indexed = (
                np.searchsorted(
                    np.cumsum(idf[by_rarity]),
                    (1 - config.min_coverage) * idf.sum(),
                    "right",
                )
                + 1
            )
            for pos in by_rarity[:n_indexed]:
                self._rare_words[word_ids[pos]].append((template_id, pos))

    def scan(self, texts: pa.StringArray) -> list:
        words = _words(texts)
        word_ids, flat_postings = _build_postings(words, self._vocabulary)
        ends = np.cumsum(np.bincount(word_ids, minlength=len(self._vocabulary)))
        postings = np.split(
            flat_postings[np.argsort(word_ids, kind="stable")], ends[:-1]
        )

        alignments = defaultdict(list)
        for rare_word, entries in self._rare_words.items():
            for template_id, pos in entries if len(postings[rare_word]) else ():
                alignments[template_id].append(postings[rare_word] - pos)

        spdx_matches = np.array(
            list(self._read_tags(texts, postings)), np.int64
        ).reshape(-1, 2)
        certainties = np.array([template.certainty for template in self._templates])
        results = [
            (
                spdx_matches[:, 0],
                spdx_matches[:, 1].astype(np.int32),
                certainties[spdx_matches[:, 1]],
            )
        ]
        for template_id, candidates in alignments.items():
            starts, scores = self._verify(
                template_id, np.unique(np.concatenate(candidates)), postings
            )
            results.append(
                (starts, np.full(len(starts), template_id, np.int32), scores)
            )
        starts, template_ids, scores = map(np.concatenate, zip(*results))
        labels = pa.array(
            [template.label for template in self._templates], pa.string()
        ).take(template_ids)
        columns = [starts & (1 << _TEXT_SHIFT) - 1, template_ids, labels, scores]
        order = np.lexsort([template_ids, starts])
        matches = pa.StructArray.from_arrays(
            columns, ["start", "template", "label", "score"]
        ).take(order)
        offsets = np.searchsorted(
            starts[order], np.arange(len(texts) + 1) << _TEXT_SHIFT
        )
        return [words.sizes, to_list_array(matches, offsets)]

    def _read_tags(
        self, texts: pa.StringArray, postings: list[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(posting, template_id)`` for each known identifier in each SPDX tag.

        Tags are parsed from the raw text because tokenization drops the punctuation that marks identifier boundaries.
        """
        tags = (
            postings[self._vocabulary.index("spdx").as_py()]
            if self._by_spdx_id
            else np.zeros(0, np.int64)
        )
        for text_id in np.unique(tags >> _TEXT_SHIFT):
            text, posting, char_offset = (
                pc.ascii_lower(texts[text_id]).as_py(),
                text_id << _TEXT_SHIFT,
                0,
            )
            for tag in _SPDX_TAG.finditer(text):
                posting, char_offset = (
                    posting + len(_WORD.findall(text, char_offset, tag.start())),
                    tag.start(),
                )
                spdx_ids = self._by_spdx_id.keys() & _SPDX_ID.findall(tag[1])
                yield from (
                    (posting, self._by_spdx_id[spdx_id]) for spdx_id in spdx_ids
                )

    def _verify(
        self, template_id: int, candidates: np.ndarray, postings: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify a template's candidate start positions and return the start and score of each match."""
        word_ids = self._words[template_id]
        slack = self._rule.slack
        missing_weight = np.zeros(len(candidates))
        for pos, word_id in enumerate(word_ids):
            missing_weight += self._weights[word_id] * (
                _find_nearest_postings(postings[word_id], candidates + pos, slack) < 0
            )
        coverage = 1 - missing_weight / self._weights[word_ids].sum()

        phrase_starts = []
        for phrase in self._phrases[template_id]:
            occurrences = postings[word_ids[phrase.start]]
            for offset, word_id in enumerate(word_ids[phrase]):
                occurrences = occurrences[
                    _find_nearest_postings(postings[word_id], occurrences + offset, 0)
                    >= 0
                ]
            phrase_starts.append(
                _find_nearest_postings(occurrences, candidates + phrase.start, slack)
            )

        verified = np.flatnonzero(
            (coverage >= self._rule.min_coverage) & (np.min(phrase_starts, axis=0) >= 0)
        )
        by_coverage = verified[np.argsort(-coverage[verified], kind="stable")]
        starts, first_indices = np.unique(
            phrase_starts[0][by_coverage], return_index=True
        )
        return (
            starts,
            self._templates[template_id].certainty
            * coverage[by_coverage[first_indices]],
        )


def _words(texts: pa.StringArray) -> TokenizedTexts:
    return split(pc.ascii_lower(texts), _WORD_CLASSES)


def _build_postings(
    words: TokenizedTexts, vocabulary: pa.StringArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and posting for every occurrence of a vocabulary word in the texts."""
    word_ids = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )
    hits = np.flatnonzero(word_ids >= 0)
    text_ids = offsets_to_row_ids(np.searchsorted(hits, words.offsets))
    return word_ids[hits], (text_ids << _TEXT_SHIFT) + hits - words.offsets[text_ids]


def _find_nearest_postings(
    postings: np.ndarray, targets: np.ndarray, slack: int
) -> np.ndarray:
    """Return the posting nearest to each target position, or -1 if none is within ``slack`` positions."""
    if len(postings) == 0:
        return np.full(len(targets), -1)
    next_indices = np.searchsorted(postings, targets)
    before = postings.take(next_indices - 1, mode="clip")
    after = postings.take(next_indices, mode="clip")
    nearest = np.where(
        np.abs(before - targets) < np.abs(after - targets), before, after
    )
    return np.where(np.abs(nearest - targets) <= slack, nearest, -1)


def _key_phrase_slices(template: LicenseTemplate) -> list[slice]:
    """Return the slice of the template's words that each key phrase spans."""
    words = _words(
        pa.array([template.text, *(template.key_phrases or [template.text])])
    )
    word_ids, *phrases = (
        codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])
    )
    spans = []
    for phrase in phrases:
        start = next(
            (
                i
                for i in range(len(word_ids))
                if phrase and word_ids[i : i + len(phrase)] == phrase
            ),
            None,
        )
        if start is None:
            raise ValueError(
                f"A key phrase of a {template.label} template is not in its text."
            )
        spans.append(slice(start, start + len(phrase)))
    return spans
