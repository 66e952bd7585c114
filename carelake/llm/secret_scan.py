"""Secret detection using three fixed regex patterns and a compression-based novelty score.

Any value in a position where a credential is expected is a candidate. Identifiers, paths and placeholders consist of
words that also occur in the surrounding text or are common in code, so they compress well with a zstandard dictionary
built from both. A randomly generated secret has no such redundancy and costs its full entropy.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, filterfalse, groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.blocks import map_texts, select_doc_results, replace_text

KINDS = ("assign", "access", "hex", "novel")

# Maps each kind to (regex, capture group holding the secret, minimum length of that group).
_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

# Sensitive keywords match as the suffix of any word; short keywords must be a whole segment of an identifier.
_SENSITIVE_KEYWORDS = "password|passwd|passphrase|secret|token|credential|(?:api|access|secret|private|signing)key"
_SHORT_KEYWORDS = "pass|pwd|key|auth|signature|session|cookie|salt"
_CAMEL_CASE_BOUNDARY = "(?<=[a-z])(?=[A-Z])"
_SENSITIVE_NAME = f"(?:(?i:{_SENSITIVE_KEYWORDS})|(?:(?<![A-Za-z])|{_CAMEL_CASE_BOUNDARY})(?i:{_SHORT_KEYWORDS}))[sS]?"
_ASSIGNMENT = r"""\\?["']?\]?(?:[ \t]*(?::=|=>|[:=])[ \t]*| is )"""
_HEADER = "(?i:bearer |authorization: basic )"
_URL_USER = r"://[\w.-]*:"

# A value ends at its closing quote, at the host of a URL, or otherwise at whitespace, a bracket or a list separator.
_VALUE_PATTERNS = [
    r"""\\"([^"\\\n]*)\\["]""",
    r'"((?:[^"\\\n]|\\.)*)"',
    r"'([^'\n]*)'",
    r"""["']?([^\s"'`\\,;()<>\[\]{}]+)""",
]
# A candidate follows an assignment to a sensitive name, a command-line option, an authorization header,
# or the username in a URL.
_CANDIDATE = re.compile(
    rf"(?:{_SENSITIVE_NAME}(?:(?:[\d_.-]|{_CAMEL_CASE_BOUNDARY})\w{{0,40}})?{_ASSIGNMENT}|--[a-z-]{{0,40}}?{_SENSITIVE_NAME} |{_HEADER})"
    rf"(?:{'|'.join(_VALUE_PATTERNS)})|{_URL_USER}([^\s/]+)@",
    re.ASCII,
)
# A key body is base64 in lines of 64 or 70 characters, separated by literal or escaped newlines and any indentation.
# Line deduplication may have removed its header. A single-line body must start with a DER private key prefix.
_BASE64 = "[A-Za-z0-9+/]"
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_KEY_BODY = re.compile(
    rf"(?:(?<![\w+/\\])|(?<=\\n))(?:(?:{_BASE64}{{64}}(?:{_BASE64}{{6}})?{_BREAK})+"
    rf"""(?:{_BASE64}{{64,}}=*|(?:{_BASE64}{{2}})+(?:{_BASE64}=|==)?(?=[\r\n\\"']|\Z))|M[C-H].CAQ{_BASE64}{{58,}}=*)""",
    re.ASCII,
)
_PUBLIC_HEADER = re.compile(rf"(?:CERTIFICATE|PUBLIC KEY)-----{_BREAK}\Z")

# Prefilters that match every text containing a candidate or a key body. They avoid lookbehind, which Arrow lacks.
_CANDIDATE_PREFILTER = rf"(?i:{_SENSITIVE_KEYWORDS}|{_SHORT_KEYWORDS})[\w.-]*{_ASSIGNMENT}|--[a-z-]*[A-Za-z]+ |{_HEADER}|{_URL_USER}"
_KEY_PREFILTER = f"{_BASE64}{{64}}"
_COMBINED_PREFILTER = "|".join(
    [_CANDIDATE_PREFILTER, *(pattern for pattern, _, _ in _PATTERNS.values())]
)

# Matches snake_case, camelCase, dotted and UPPER_CASE identifiers.
_IDENTIFIER_PATTERN = re.compile(
    r"[a-z]+(?:[_.][a-z]+|[A-Z][a-z]{2,})+|[A-Z]+(?:_[A-Z]+)+"
)
_NUMBER_OR_TIME = re.compile(r"[\d\s.:+/TZ-]+")
# Features that are rare in natural words: a digit, a single lowercase letter between capitals, two capitals between
# lowercase letters, or a long run of consonants.
_NON_WORD_PATTERN = re.compile(
    r"\d|[A-Z][a-z][A-Z][^a-z]|[a-z][A-Z]{2}[a-z]|(?i:[b-df-hj-np-tv-xz]{5})"
)
_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/!#$%&*?@",
)
# The cheapest settings at which zstandard still finds three-byte matches, with tables sized for a few kilobytes.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_BTOPT,
    "min_match": 3,
    "hash_log": 12,
    "chain_log": 14,
    "search_log": 3,
}

# Words commonly used in identifiers and placeholders.
IDENTIFIER_WORDS = """
    access account admin api application argument auth authentication authorization base bearer cache certificate
    change changeme client config configuration connection context cookie credential credentials current data database
    default development dummy empty encrypted encryption environ environment example false file from generate get getenv
    hash header here hidden identifier insert input key load local manager master name none null optional options
    parameter password path placeholder primary private process production properties provider public read redacted
    refresh replace request required response sample secret secrets self server service session settings signature
    signing storage store string test this token true undefined user username value variable with your
    access_key access_token api_key auth_token client_secret private_key refresh_token secret_key
""".split()

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, value_start: long>>"
)


@dataclass(frozen=True)
class NoveltyConfig:
    """Settings for compression-based secret detection.

    A value of at least ``min_chars`` characters is a secret if its compression cost is at least ``min_novelty`` times
    that of a comparable random string.

    The compression dictionary holds the ``identifiers`` and at least ``context_chars`` on either side of the value. It
    cannot cover every word of every language, so values that look like words, numbers or timestamps are never novel.
    """

    min_chars: int = 8
    min_novelty: float = 0.8
    context_chars: int = 1000
    identifiers: tuple[str, ...] = tuple(IDENTIFIER_WORDS)


class Span(NamedTuple):
    """A finding, as code point offsets with an exclusive end. The secret runs from ``value_start`` to ``end``."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(docs: DataFrame, config: NoveltyConfig = NoveltyConfig()) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row, including duplicate rows and null ids.

    Spans are sorted by start, then in ``KINDS`` order. Each fixed pattern yields its leftmost non-overlapping matches,
    excluding those below its minimum length; spans of different kinds may overlap. The output never contains a
    secret's text. A null or empty text has no spans. Texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    scanner = SecretScanner(config)
    return select_doc_results(
        docs,
        map_texts(
            docs,
            lambda texts: [[spans for _, spans in scanner.scan_block(texts)]],
            _SPANS_SCHEMA,
        ),
    )


def redact_secrets(
    docs: DataFrame,
    config: NoveltyConfig = NoveltyConfig(),
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret that ``find_secrets`` reports with ``placeholder``. Other rows pass through unchanged."""
    scanner = SecretScanner(config)

    def redact(texts: pa.StringArray) -> list:
        return [
            [
                _replace(text, spans, placeholder) if spans else None
                for text, spans in scanner.scan_block(texts)
            ]
        ]

    return replace_text(
        docs, F.coalesce(map_texts(docs, redact, "text string")["text"], "text")
    )


class SecretScanner:
    def __init__(self, config: NoveltyConfig) -> None:
        self._rule = config
        variants = (
            f"_{word}_{word.upper()}_-{word}-.{word}.{word.title().replace('_', '')}"
            for word in config.identifiers
        )
        self._identifiers = "".join(
            [*variants, string.digits * 2, string.ascii_letters]
        )

    def scan_block(self, texts: pa.StringArray) -> Iterator[tuple[str, list[Span]]]:
        """Yield ``(text, spans)`` per text. A vectorized prefilter turns texts that cannot match into empty strings."""
        may_match = pc.or_(
            *(
                pc.match_substring_regex(texts, pattern)
                for pattern in (_COMBINED_PREFILTER, _KEY_PREFILTER)
            )
        )
        return (
            (text, self.scan(text) if text else [])
            for text in pc.if_else(may_match, texts, "").to_pylist()
        )

    def scan(self, text: str) -> list[Span]:
        """Return the secret spans in a text.

        If the ``assign`` pattern matches only a prefix of a value, the whole value is reported regardless of novelty.
        """
        spans = [
            Span(kind, *match.span(), match.start(group))
            for kind, (pattern, group, min_chars) in _PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[group]) >= min_chars
        ]
        assignment_ends = {
            span.value_start: span.end for span in spans if span.kind == "assign"
        }
        for _, (*nearby_ranges,) in groupby(
            self.candidates(text),
            lambda bounds: bounds[0] // (4 * self._rule.context_chars),
        ):
            for (start, end), novelty in zip(
                nearby_ranges, self.novelties(text, nearby_ranges)
            ):
                if (
                    novelty >= self._rule.min_novelty
                    or assignment_ends.get(start, end) < end
                ):
                    spans.append(Span("novel", start, end, start))
        return sorted(spans, key=lambda span: span.start)

    def candidates(self, text: str) -> list[tuple[int, int]]:
        """Return the sorted ``(start, end)`` offsets of all candidate credential values."""
        ranges = set()
        for match in _CANDIDATE.finditer(text):
            start, end = match.span(match.lastindex)
            ranges.add(
                (
                    start,
                    (
                        end
                        if end < match.end()
                        else start + len(text[start:end].rstrip("."))
                    ),
                )
            )
        for key_match in _KEY_BODY.finditer(text):
            if not _PUBLIC_HEADER.search(
                text, max(key_match.start() - 100, 0), key_match.start()
            ):
                ranges.add(key_match.span())
        return sorted(
            (start, end) for start, end in ranges if end - start >= self._rule.min_chars
        )

    def novelties(self, text: str, ranges: Sequence[tuple[int, int]]) -> list[float]:
        """Return each value's compression cost divided by that of a comparable random string.

        The values are close together and share one dictionary, which holds the surrounding text but not the values.
        """
        values = [text[start:end] for start, end in ranges]
        context_chars = self._rule.context_chars
        values_to_score = {
            value
            for value in values
            if _NON_WORD_PATTERN.search(value) and not _NUMBER_OR_TIME.fullmatch(value)
        }
        if not values_to_score:
            return [0.0] * len(values)
        boundaries = [
            max(ranges[0][0] - context_chars, 0),
            *chain(*ranges),
            ranges[-1][1] + context_chars,
        ]
        context = " ".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        # Other uses of an identifier should lower its score, but a repeated secret must not compress against itself.
        for value in filterfalse(
            _IDENTIFIER_PATTERN.fullmatch, sorted(values_to_score)
        ):
            context = context.replace(value, " ")
        cost_fn = _make_compression_cost_fn(self._identifiers + context)
        return [
            (
                cost_fn(value) / _random_baseline_cost(value)
                if value in values_to_score
                else 0.0
            )
            for value in values
        ]


def _make_compression_cost_fn(dictionary_text: str) -> Callable[[str], int]:
    """Return a function that computes a value's cost in compressed bytes, given ``dictionary_text``."""
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_text.encode(), zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )

    def get_compressed_size(value: str) -> int:
        # Pad the value so that every measurement includes the fixed overhead of a compressed block.
        return len(compressor.compress(value.center(len(value) + 128).encode()))

    overhead = get_compressed_size("\n")
    return lambda value: get_compressed_size(value) - overhead


def _random_baseline_cost(value: str) -> int:
    """Return the deterministic compression cost of a random string with the same length and character classes."""
    if re.fullmatch(r"[0-9a-fA-F-]+", value):
        return _random_string_cost("0123456789abcdef", len(value))
    chars = set(value)
    return _random_string_cost(
        "".join(alphabet for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)),
        len(value),
    )


@lru_cache(maxsize=4096)
def _random_string_cost(alphabet: str, length: int) -> int:
    return max(
        _make_compression_cost_fn(" " * 8)(
            "".join(random.Random(length).choices(alphabet or string.digits, k=length))
        ),
        1,
    )


def _replace(text: str, spans: list[Span], placeholder: str) -> str:
    """Replace each secret with ``placeholder``, merging overlapping secrets into one."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.value_start):
        if span.value_start >= cursor:
            parts += text[cursor : span.value_start], placeholder
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
