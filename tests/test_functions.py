"""Fuzz tests comparing the parsing helpers with Python's own parsers on randomly corrupted strings."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.functions import variants as V
from carelake.functions.numbers import parse_decimal, round_money, round_ratio
from carelake.functions.times import parse_iso
from carelake.operators.normalize import normalize
from carelake.sources.ndjson import records
from tests.brute_force.values import decimal_number, iso_time, parse_json_object
from tests.support import FIXED_NOW, assert_same_rows, frame, lines, collect_sorted_rows


def generate_corrupted_texts(
    seed_texts: list[str], alphabet: str, count: int = 4000
) -> list[tuple[int, str]]:
    rng, texts = random.Random(alphabet), []
    for row_id in range(count):
        chars = list(rng.choice(seed_texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", *alphabet])
        texts.append((row_id, "".join(chars)))
    return texts


def test_document_parser_accepts_only_a_single_strict_json_object(spark):
    texts = generate_corrupted_texts(
        ['{"first": [1, {"b": null}, "x\\"é😀"], "second": {"d": 1.5}}'],
        "{}[]\",:' \\0\n",
    )
    parsed_df = V.with_parsed_document(
        frame(spark, "id int, body string", texts)
    ).select("id", F.to_json("doc"))
    assert_same_rows(
        parsed_df, [(row_id, parse_json_object(text)) for row_id, text in texts]
    )


def test_parse_iso_accepts_only_valid_timestamps(spark):
    texts = generate_corrupted_texts(
        [
            "2024-02-29",
            "2026-03-08T02:30:59.25",
            "2026-12-31T23:59:00-20:30",
            "2026-01-01T00:00:00Z",
        ],
        "0269:-+TZ .",
    )
    parsed_df = frame(spark, "id int, text string", texts).select(
        "id", parse_iso(F.col("text"))
    )
    assert_same_rows(parsed_df, [(row_id, iso_time(text)) for row_id, text in texts])


def test_parse_decimal_accepts_only_plain_finite_numbers(spark):
    texts = generate_corrupted_texts(["-12.5e30", ".5", "7"], "+-.e9d, \n")
    parsed_df = frame(spark, "id int, text string", texts).select(
        "id", parse_decimal(F.col("text"))
    )
    assert_same_rows(
        parsed_df, [(row_id, decimal_number(text)) for row_id, text in texts]
    )


def test_rounds_half_up_despite_floating_point_error(spark):
    rounded_df = spark.range(1).select(
        round_ratio(F.lit(1001) / 2000),
        round_money(F.lit(1.005)),
        round_money(F.lit(0.7) * 0.35),
    )
    assert collect_sorted_rows(rounded_df) == [(0.501, 1.01, 0.25)]


def test_normalize_preserves_numbers_exceeding_double_and_decimal_limits(spark):
    numbers = [
        "1e999",
        "-1E-400",
        "1234567890" * 5,
        "0." + "3" * 60,
        "1.2345678901234567890123e5",
        "1.5",
    ]
    body = f'{{"name": 1e999, "text": "\\": 1e999,", "ok": true, "values": [{", ".join(numbers)}]}}'
    normalized_doc = json.loads(
        normalize(records(lines(spark, [{"body": body}])), FIXED_NOW).first().body,
        parse_float=Decimal,
    )
    assert (
        normalized_doc.items()
        >= {**json.loads(body, parse_float=Decimal), "extension": []}.items()
    )
