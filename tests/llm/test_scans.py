"""Test license and secret scanning. All credentials are fake, and most are randomly generated."""

from __future__ import annotations

import math
import random
import re
import string
from hashlib import sha256
from itertools import cycle

import pytest

from carelake.llm import queries
from carelake.llm.license_templates import TEMPLATES, LicenseTemplate
from carelake.llm.licenses import fit_word_weights, scan_licenses
from carelake.llm.secret_scan import (
    NoveltyConfig,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    ascii_lower,
    documents,
    build_edge_case_rows,
    prose,
    load_sample_rows,
)
from tests.support import assert_same_rows, collect_sorted_rows

LICENSE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
SECRET_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def write_documents_dir(spark, tmp_path, rows) -> str:
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def find_license_mentions(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    mentions = [
        (start, label)
        for name, label in LICENSE_LABELS.items()
        for start in range(len(words))
        if words[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in mentions]
    labels = sorted({label for _, label in mentions})
    return (
        len(words),
        len(mentions),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def find_pattern_spans(text: str | None) -> list[str]:
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
        for order, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def generate_random_string(
    seed: int, length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_finds_all_license_mentions(spark, samples, tmp_path):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "Apache",
        "general",
        "public",
        "é",
        "x",
    ]
    random_texts = [
        "".join(rng.choice(fragments) + rng.choice(" -\n_ ") for _ in range(40))
        for _ in range(100)
    ]
    texts = [
        "mit",
        "license",
        "mit license " * 5000,
        "émit license MİT License",
        *random_texts,
    ]
    rows = build_edge_case_rows(
        *texts, *(text for _, text in load_sample_rows(samples))
    )
    actual = collect_sorted_rows(
        queries.license_scan(spark, write_documents_dir(spark, tmp_path, rows))
    )
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *find_license_mentions(text)) for doc_id, text in rows],
    )
    for *_, base_labels, labels, score in actual:
        assert set(filter(None, base_labels.split(","))) <= set(labels.split(",")) and (
            0 < score <= 1
        ) == bool(labels)


def test_matches_each_template_embedded_in_text(spark):
    rows = [
        (doc_id, f"{prose(doc_id)} {template.text.upper()}\n{prose(0)}")
        for doc_id, template in enumerate(TEMPLATES)
    ]
    docs_df = documents(spark, rows)
    for doc_id, matches in collect_sorted_rows(
        scan_licenses(docs_df, fit_word_weights(docs_df)), "doc_id", "matches"
    ):
        assert [match["score"] for match in matches if match["template"] == doc_id] == [
            TEMPLATES[doc_id].certainty
        ]


def test_fuzzy_license_match_requires_key_phrases(spark):
    grant = "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    expected_labels_by_text = {
        grant.replace("and use", "and use of this program")
        + " that these conditions are met": ["bsd"],
        grant.replace("are permitted", "are not permitted")
        + " that the following conditions are met": [],
        "source and binary forms, one two three modification are permitted": [],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "under the GNU Lesser General Public License, version 2.1": [
            "gpl",
            "lgpl",
            "lgpl-2.1",
        ],
        "under the GNU General Public License, version 2": ["gpl", "gpl-2"],
    }
    docs_df = documents(spark, list(enumerate(expected_labels_by_text)))
    actual = collect_sorted_rows(
        scan_licenses(docs_df, fit_word_weights(docs_df)), "doc_id", "labels", "score"
    )
    assert [labels for _, labels, _ in actual] == list(
        expected_labels_by_text.values()
    ) and 0.7 < actual[0][2] < 1


def test_finds_all_spdx_identifiers_without_partial_matches(spark):
    expected_labels_by_expression = {
        "MIT AND GPL-3.0-only": ["gpl-3", "mit"],
        "(MIT OR Apache-2.0) AND (GPL-2.0+ WITH Linux-syscall-note) -->": [
            "apache-2.0",
            "gpl-2",
            "mit",
        ],
        "MIT-0": ["mit-0"],
        "MIT-CMU\nor ISC": [],
        "LGPL-2.1-or-later. ISC is another": ["lgpl-2.1"],
    }
    docs_df = documents(
        spark,
        list(
            enumerate(
                f"é x: SPDX-License-Identifier: {text}"
                for text in expected_labels_by_expression
            )
        ),
    )
    actual = collect_sorted_rows(
        scan_licenses(docs_df, fit_word_weights(docs_df)),
        "doc_id",
        "labels",
        "matches.start",
    )
    assert [row[1:] for row in actual] == [
        (labels, [2] * len(labels)) for labels in expected_labels_by_expression.values()
    ]


def test_word_weights_use_document_frequency(spark):
    docs_df = documents(spark, [(1, "house house rules"), (2, "House"), (3, None)])
    weights = fit_word_weights(docs_df, [LicenseTemplate("house", "house rules apply")])
    assert weights == pytest.approx(
        {
            "house": 1 + math.log(4 / 3),
            "rules": 1 + math.log(2),
            "apply": 1 + math.log(4),
        }
    )
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            docs_df,
            weights,
            [LicenseTemplate("house", "house rules apply", ("house apply",))],
        )


def test_fixed_patterns_match_leftmost_with_code_point_offsets(
    spark, samples, tmp_path
):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "paſſword",
        "toKen",
        " ",
        "=",
        ": ",
        '"',
        "AKIA",
        "😀",
        "ab12cd34",
        "ABCDEF",
    ]
    random_texts = [
        "".join(rng.choices(fragments + ["0123456789abcdef"] * 3, k=40))
        for _ in range(300)
    ]
    edge_cases = ["token=1234567", "token=12345678", "token=token: 12345678"]
    edge_cases += ["a" * 31, "a" * 32, "AKIA" + "B" * 11, "AKIA" + "B" * 12]
    rows = build_edge_case_rows(
        *edge_cases, *random_texts, *(text for _, text in load_sample_rows(samples))
    )
    expected = []
    for doc_id, text in rows:
        spans = find_pattern_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), set(spans))
        )
    assert_same_rows(
        queries.secret_scan(spark, write_documents_dir(spark, tmp_path, rows)), expected
    )


@pytest.mark.parametrize(
    "setting",
    [
        "signing_key = '{}'",
        "Authorization: Bearer {}",
        "db://admin:{}@host",
        "run --client-secret {}",
        "é The pwd is {}.",
    ],
)
def test_flags_random_values_in_sensitive_contexts_as_novel(setting):
    scanner = SecretScanner(NoveltyConfig())
    for seed in range(60):
        value = generate_random_string(
            seed,
            12 + 3 * seed,
            [string.ascii_letters + string.digits, "0123456789ABCDEF"][seed % 2],
        )
        text = f"{prose(seed)}\n{setting.format(value)}\nagain {value}"
        assert [
            text[span.start : span.end]
            for span in scanner.scan(text)
            if span.kind == "novel"
        ] == [value]


@pytest.mark.parametrize(
    "text",
    [
        "auth_key = your_api_key_here",
        "auth_key = settings.DATABASE_PASSWORD",
        "auth_key = getAccessTokenFromCache()",
        "auth_key: xxxxxxxxxxxxxxxxxxxx",
        "def connect(zvorqualix_handle):\n    session = zvorqualix_handle",
        f"checksum = {generate_random_string(1, 30)}",
        "Turkey is approximately that large",
        "The key is communication",
        "Session: Bioinformatics",
        f"monkey = {generate_random_string(2, 30)}\nAUTHOR: {generate_random_string(3, 30)}",
        f"-----BEGIN CERTIFICATE-----\n{generate_random_string(4, 64)}\n{generate_random_string(5, 64)}\n-----END CERTIFICATE-----",
    ],
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(text):
    assert SecretScanner(NoveltyConfig()).scan(text) == []


def find_novel_values(text: str) -> list[str]:
    return [
        text[span.start : span.end]
        for span in SecretScanner(NoveltyConfig()).scan(text)
        if span.kind == "novel"
    ]


@pytest.mark.parametrize(
    "value",
    [
        "Xk9@vQ2mLp7Rt5Zw81",
        "Xk9vQ2mL@p7Rt5Zw81",
        "correcthorse battery",
        "a,b(7) Zq;9x",
    ],
)
@pytest.mark.parametrize("setting", ['password = "{}"', "{{'password': '{}'}}"])
def test_quoted_value_span_ends_at_closing_quote(setting, value):
    assert find_novel_values(f"{setting.format(value)} and more") == [value]


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n", "\n    "])
@pytest.mark.parametrize(
    "header", ["-----BEGIN RSA PRIVATE KEY-----", "its header has gone"]
)
def test_detects_escaped_indented_or_headerless_private_key(header, line_break):
    for lines in (
        [generate_random_string(n, 64) for n in range(5)] + ["Zm9vYg=="],
        [generate_random_string(n, 70) for n in range(3)],
    ):
        body = line_break.join(lines)
        assert find_novel_values(
            line_break.join([header, body, "More text follows."])
        ) == [body]


# Contexts where secrets appear in prose, JSON, YAML and code, and non-secret values seen in the same contexts.
SECRET_CONTEXT_TEMPLATES = {
    "prose": [
        "The key is {}.",
        "My pwd is {} for now",
        "Session: {}",
        "send Authorization: Bearer {} along",
    ],
    "json": [
        '{{"apiKey": "{}"}}',
        '{{"auth": {{"tokenValue":"{}"}}}}',
        '"{{\\"signing_key\\": \\"{}\\"}}"',
    ],
    "yaml": [
        "db:\n  pass: {}\n",
        "  ACCESS_KEY_ID: '{}'",
        "cookie-secret-value: {}  # rotate",
    ],
    "code": [
        'tokenValue = "{}";',
        "config['salt'] = '{}'",
        'sessionKey := "{}"',
        "export DB_PWD={}",
    ],
}
NON_SECRET_VALUES = """
    approximately Bioinformatics understanding Schlüsselwort responsabilidad self.access_token process.env.SECRET_KEY
    request.headers your-api-key-here REPLACE_WITH_YOUR_TOKEN $DATABASE_PASSWORD /etc/ssl/private/server.key
    https://example.com/oauth2/token getSessionCookie userPreferences Content-Type 2026-01-01T00:00:00Z 86400000
    ************ xxxxxxxxxxxxxxxx placeholder_1 test_token_123 example-secret-2 oauth2_client_secret HMAC-SHA256
""".split()


def generate_fake_secret(seed: int, length: int) -> str:
    alphanumeric = string.ascii_letters + string.digits
    alphabets = [
        alphanumeric,
        f"{alphanumeric}+/",
        f"{alphanumeric}!@#$%^&*",
        "0123456789ABCDEF",
        alphanumeric[26:],
    ]
    return generate_random_string(seed, length, alphabets[seed % len(alphabets)])


@pytest.mark.parametrize("kind", SECRET_CONTEXT_TEMPLATES)
def test_novelty_detection_precision_and_recall(spark, kind):
    secrets = [
        generate_fake_secret(seed, 8 + seed % 41)
        for seed in range(len(NON_SECRET_VALUES) * 4)
    ]
    cases = list(
        enumerate(
            zip(cycle(SECRET_CONTEXT_TEMPLATES[kind]), secrets + NON_SECRET_VALUES * 4)
        )
    )
    texts = [
        f"{prose(doc_id)}\n{template.format(value)}\n{prose(-doc_id)}"
        for doc_id, (template, value) in cases
    ]
    novel_spans_expr = "filter(spans, span -> span.kind = 'novel')"
    actual = collect_sorted_rows(
        find_secrets(documents(spark, list(enumerate(texts)))).selectExpr(
            "doc_id", novel_spans_expr
        )
    )
    detected_values = [
        {texts[doc_id][span["start"] : span["end"]] for span in spans}
        for doc_id, spans in actual
    ]
    true_positives = sum(
        secret in values for secret, values in zip(secrets, detected_values)
    )
    assert true_positives >= 0.9 * len(secrets) and true_positives >= 0.9 * sum(
        map(bool, detected_values)
    )


def test_redaction_replaces_only_secrets(spark):
    private_key = "\n".join(generate_random_string(seed, 64) for seed in range(5))
    token = generate_random_string(1, 40, "0123456789abcdef")
    access_key = "AKIA" + generate_random_string(2, 16, "ABC123")
    expected_by_text = {
        f'😀 token = "{token}" and {access_key}.': '😀 token = "[SECRET]" and [SECRET].',
        f"-----BEGIN PRIVATE KEY-----\n{private_key}\n-----END": "-----BEGIN PRIVATE KEY-----\n[SECRET]\n-----END",
    }
    redacted_df = redact_secrets(
        documents(spark, build_edge_case_rows(*expected_by_text))
    )
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        documents(spark, build_edge_case_rows(*expected_by_text.values()))
    )
    assert find_secrets(redacted_df).where("size(spans) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        scan_licenses(empty_df, fit_word_weights(empty_df)).isEmpty()
        and find_secrets(empty_df).isEmpty()
    )
