"""Tests for sequence packing plans and for round-tripping documents through packed sequences."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from carelake.llm import packing, queries
from carelake.llm.bpe import TokenizerFile
from carelake.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.brute_force.values import group_by
from tests.llm.corpus import (
    documents,
    load_reference_tokenizer,
    build_edge_case_rows,
    load_sample_rows,
)
from tests.support import assert_same_rows, frame, collect_sorted_rows


def validate_and_count_sequences(plan, length_counts: Counter, capacity: int) -> int:
    """Assert that the plan uses each chunk exactly once and respects capacity, then return its sequence count."""
    packed_counts = Counter()
    for lengths, num_sequences in plan:
        assert 0 < sum(lengths) <= capacity and num_sequences > 0
        packed_counts += {
            length: count * num_sequences for length, count in Counter(lengths).items()
        }
    assert packed_counts == length_counts
    return sum(pattern.sequences for pattern in plan)


def count_greedy_sequences(length_counts: Counter, capacity: int) -> int:
    gaps = []
    for length in sorted(length_counts.elements(), reverse=True):
        if (
            gap := min((gap for gap in gaps if gap >= length), default=capacity)
        ) < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def compute_expected_chunks(rows: list[tuple], capacity: int):
    tokenizer = load_reference_tokenizer(queries.BYTE_TOKENIZER)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def test_plans_are_valid_and_use_fewer_sequences_overall_than_best_fit():
    rng = random.Random(0)
    planned_total = 0
    best_fit_total = 0
    for _ in range(300):
        capacity = rng.choice([1, 2, 10, 100, 333])
        low, high = sorted(rng.randint(1, capacity) for _ in range(2))
        length_counts = Counter(
            rng.randint(math.ceil(low / 3), high) for _ in range(rng.randrange(80))
        )
        assert validate_and_count_sequences(
            best_fit_decreasing(length_counts, capacity), length_counts, capacity
        ) == count_greedy_sequences(length_counts, capacity)
        planned_total += validate_and_count_sequences(
            plan_sequences(length_counts, capacity), length_counts, capacity
        )
        best_fit_total += count_greedy_sequences(length_counts, capacity)
    assert planned_total < best_fit_total


def count_optimal_sequences(lengths: list[int], capacity: int) -> int:
    """Return the optimal sequence count using bitmask DP, minimizing (sequence count, last sequence fill) per subset."""

    def add_chunk(num_sequences: int, filled: int, length: int) -> tuple[int, int]:
        return (
            (num_sequences, filled + length)
            if filled + length <= capacity
            else (num_sequences + 1, length)
        )

    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        best.append(
            min(
                add_chunk(*best[subset ^ 1 << n], size)
                for n, size in enumerate(lengths)
                if subset >> n & 1
            )
        )
    return best[-1][0]


def test_small_plans_are_nearly_always_optimal():
    rng, excess_counts = random.Random(1), Counter()
    for _ in range(300):
        lengths = [rng.randint(10, 60) for _ in range(10)]
        length_counts = Counter(lengths)
        excess_counts[
            validate_and_count_sequences(
                plan_sequences(length_counts, 100), length_counts, 100
            )
            - count_optimal_sequences(lengths, 100)
        ] += 1
    assert set(excess_counts) <= {0, 1} and excess_counts[0] >= 0.95 * 300


def test_pairs_and_triples_fill_gaps_left_by_best_fit():
    length_counts = Counter({44: 600, 24: 600, 32: 600, 40: 600, 21: 1200, 18: 600})
    assert (
        validate_and_count_sequences(
            plan_sequences(length_counts, 100), length_counts, 100
        )
        == 1200
        < count_greedy_sequences(length_counts, 100)
    )


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 300_000).astype(int) % 2048 + 1
    length_counts = Counter(
        {
            length: count * 10_007 + length
            for length, count in Counter(lengths.tolist()).items()
        }
    )
    plan = plan_sequences(length_counts, 2048)
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert (
        validate_and_count_sequences(plan, length_counts, 2048)
        < 1.0005 * total_tokens / 2048
        and len(plan) < 3 * 2048
    )


def test_chunks_round_trip_through_packed_sequences(spark):
    rows = build_edge_case_rows(
        " a" * 63, " a" * 64, " a" * 127, *(" word" * count for count in range(50))
    )
    chunks_df = packing.chunk_documents(
        documents(spark, rows), TokenizerFile.ship(spark, queries.BYTE_TOKENIZER), 64, 0
    )
    packed_df = packing.pack(chunks_df, 64)
    sequences = dict(
        collect_sorted_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    actual = [
        (*chunk, sequences[sequence_id][4 * offset : 4 * (offset + chunk[3])])
        for *chunk, sequence_id, offset in placements
    ]
    assert_same_rows(actual, compute_expected_chunks(rows, 64))
    assert (
        list(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4 * 64
    )


def test_query_packs_all_documents_without_gaps(spark, samples):
    actual = collect_sorted_rows(
        queries.sequence_packing(spark, str(samples / "sf0.01"))
    )
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in compute_expected_chunks(
            load_sample_rows(samples, "sf0.01"), 2048
        )
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    sequences = group_by(
        sorted(actual, key=lambda row: row[6]), lambda row: row[5]
    ).values()
    for chunks in sequences:
        *offsets, end = np.cumsum([0, *(chunk[3] for chunk in chunks)])
        assert [chunk[6] for chunk in chunks] == offsets and end <= 2048
    assert len(sequences) <= sum(row[3] for row in actual) / 2048 + 2


def test_empty_input_returns_no_sequences_and_oversized_chunks_raise(spark):
    assert queries.packing_manifest(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack(
            frame(spark, "doc_id bigint, piece int, length bigint", [(1, 0, 9)]), 8
        )


def test_packing_duplicate_ids_is_order_independent_and_preserves_extra_columns(spark):
    schema = "doc_id bigint, piece int, length bigint, ids binary, row int, rank int, content int, first_rank int"
    rows = [
        (doc_id, 0, 2, bytes([n] * 8), n, n, n, n)
        for n, doc_id in enumerate([None, 7] * 6)
    ]
    forward_result, reversed_result = (
        collect_sorted_rows(packing.pack(frame(spark, schema, input_rows), 4))
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result and len(
        {row[-2:] for row in forward_result}
    ) == len(rows)
    assert_same_rows([row[:-2] for row in forward_result], rows)
