"""Test novelty detection against a reference implementation. All credentials are fake and randomly generated."""

from __future__ import annotations

import string
from itertools import chain, product

import pyarrow as pa
import zstandard

from carelake.llm.secret_scan import IDENTIFIER_WORDS, NoveltyConfig, SecretScanner
from tests.llm.corpus import prose
from tests.llm.test_scans import (
    NON_SECRET_VALUES,
    SECRET_CONTEXT_TEMPLATES,
    generate_random_string,
    generate_fake_secret,
    find_novel_values,
)

ALPHABET = string.ascii_lowercase + string.digits


def compute_reference_novelty(
    value: str, left_context: str, right_context: str
) -> float:
    """Compute the novelty score using a per-value zstd dictionary and the highest standard compression level."""
    dictionary_text = (
        "".join(f"_{word}_" for word in IDENTIFIER_WORDS)
        + string.digits
        + left_context[-1000:]
        + " "
        + right_context[:1000]
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_text.encode(), zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(level=19, dict_data=dictionary)
    value_size, random_size, baseline_size = (
        len(compressor.compress(f"{' ' * 64}{text}{' ' * 64}".encode()))
        for text in (value, generate_random_string(10**6, len(value), ALPHABET), "\n")
    )
    return (value_size - baseline_size) / (random_size - baseline_size)


def test_shared_dictionary_flags_same_values_as_per_value_dictionaries():
    text, spans = "", []
    for i in range(90):
        random_value = f"q7{generate_random_string(i, 14 + i % 30, ALPHABET)}"
        placeholder = f"{IDENTIFIER_WORDS[i]}_placeholder_{IDENTIFIER_WORDS[-i]}_{i}"
        value = (random_value, placeholder, f"wharfinger_tollhouse_{i}")[i % 3]
        text += f"# the wharfinger_tollhouse_ setting {i}\nsalt = '"
        spans.append((len(text), len(text) + len(value)))
        text += f"{value}'\n"
    threshold = NoveltyConfig().min_novelty
    expected = [
        text[start:end]
        for start, end in spans
        if compute_reference_novelty(text[start:end], text[:start], text[end:])
        >= threshold
    ]
    assert (
        find_novel_values(text)
        == expected
        == [text[start:end] for start, end in spans[::3]]
    )


def test_block_prefilter_preserves_all_spans():
    values = [
        *NON_SECRET_VALUES,
        *(generate_fake_secret(seed, 8 + 3 * seed) for seed in range(25)),
    ]
    texts = [
        template.format(value)
        for template, value in product(
            chain(*SECRET_CONTEXT_TEMPLATES.values(), ["{}"]), values
        )
    ]
    texts += ["", *map(prose, range(20))]
    scanner = SecretScanner(NoveltyConfig())
    assert [spans for _, spans in scanner.scan_block(pa.array(texts))] == list(
        map(scanner.scan, texts)
    )
