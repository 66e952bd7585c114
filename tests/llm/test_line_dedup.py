"""Tests for line deduplication against brute-force pairwise comparison, using synthetic lines with random edits."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from carelake.llm import line_dedup, queries
from carelake.llm.line_dedup import (
    LineDedupConfig,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, load_sample_rows
from tests.support import assert_same_rows, collect_sorted_rows


def matches(left: str, right: str, config: LineDedupConfig) -> bool:
    if (
        left == right
        or not config.max_edits
        or min(len(left), len(right)) < config.min_chars
    ):
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return (
        left[prefix_len + 1 :] in (right[prefix_len + 1 :], right[prefix_len:])
        or left[prefix_len:] == right[prefix_len + 1 :]
    )


def brute_force(rows: list[tuple], config: LineDedupConfig):
    seen_lines, results = [], {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(line.strip(" \t\n\v\f\r") for line in lines):
            if line and any(matches(line, other, config) for other in seen_lines):
                removed.append(index)
            seen_lines.append(line)
        results[doc_id, text] = (
            "\n".join(line for index, line in enumerate(lines) if index not in removed),
            removed,
        )
    for doc_id, text in rows:
        deduped_text, removed = results.get((doc_id, text), (text, []))
        yield doc_id, deduped_text, removed, len(removed)


def damaged(line: str, rng: random.Random) -> str:
    for _ in range(rng.choice([0, 1, 1, 2, 3])):
        position = rng.choice(
            [0, len(line) // 2, len(line) - 1, rng.randrange(len(line) + 1)]
        )
        line = (
            line[:position]
            + rng.choice(["", "a", "é", "😀", " "])
            + line[position + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize(
    "rule",
    [LineDedupConfig(), LineDedupConfig(min_chars=1), LineDedupConfig(max_edits=0)],
)
def test_removes_exactly_the_lines_matching_an_earlier_line(spark, rule):
    rng = random.Random(1)
    lengths = [1, 2, 3, 15, 16, 17, 19, 20, 21, 31, 32, 33, 47, 48, 100, 700]
    originals = [
        *(prose(length, 200, 200)[:length] for length in lengths),
        "a" * 32,
        "ab" * 24,
        "é😀" * 16,
    ]
    texts = [
        "\n".join(damaged(line, rng) for line in rng.choices(originals, k=6))
        for _ in range(90)
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -5))
    rows += [rows[7], (None, texts[0])]
    assert_same_rows(
        find_duplicate_lines(documents(spark, rows), rule), brute_force(rows, rule)
    )


def test_query_matches_brute_force_on_sample_data(spark, samples):
    result_df = queries.line_dedup(spark, str(samples / "sf0.001"))
    assert_same_rows(
        result_df, brute_force(load_sample_rows(samples), LineDedupConfig())
    )


def test_handles_very_long_and_high_frequency_lines(spark):
    long_line = prose(1, 100_000, 100_000)
    frequent_line = "Subscribe to our newsletter for more."
    rows = [
        (1, long_line),
        (2, f"{long_line[:400_000]}#{long_line[400_000:]}"),
        (3, f"#{long_line}#"),
        (4, "\n".join([frequent_line] * 50_000)),
    ]
    result_df = find_duplicate_lines(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_removed") == [
        (1, long_line, 0),
        (2, "", 1),
        (3, f"#{long_line}#", 0),
        (4, frequent_line, 49_999),
    ]


def test_drop_duplicate_lines_preserves_schema_and_uses_no_python_udfs(
    spark, monkeypatch
):
    captured_dfs = []
    original_saved = line_dedup.saved
    monkeypatch.setattr(
        line_dedup, "saved", lambda df: captured_dfs.append(df) or original_saved(df)
    )
    rows = [
        (1, "menu\nfirst"),
        (2, "menu\n\nsecond"),
        (3, "first\n \nsecond"),
        (4, None),
        (5, " "),
        (6, "a"),
        (6, "a\nb"),
    ]
    deduped_df = drop_duplicate_lines(documents(spark, rows))
    expected_df = documents(
        spark, [(1, "menu\nfirst"), (2, "\nsecond"), (4, None), (5, " ")]
    )
    assert deduped_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        deduped_df.where("doc_id < 6")
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(deduped_df.where("doc_id = 6"), "text") in (
        [("a",), ("b",)],
        [("a\nb",)],
    )
    physical_plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*captured_dfs, deduped_df]
    )
    assert "Python" not in physical_plans and "InArrow" not in physical_plans


def test_empty_input_returns_no_rows_and_invalid_max_edits_raises(spark):
    assert find_duplicate_lines(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_edits"):
        LineDedupConfig(max_edits=2)
