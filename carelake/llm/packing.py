"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

The whole corpus is treated as one bin packing problem. Only a histogram of chunk lengths is collected to the driver;
the plan built from it maps the n-th chunk of each length to a sequence.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.algorithms.ranking import with_row_number
from carelake.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from carelake.llm.blocks import map_texts, select_doc_results
from carelake.llm.bpe import TokenizerFile, pack_ids
from carelake.llm.cluster import saved
from carelake.llm.packing_plan import PackingPattern, plan_sequences

_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "last_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row into chunks ``(doc_id, piece, start, length, ids)``, including duplicates and null ids.

    ``eos_id`` is appended to every document and is the only token of a null or empty text. All chunks after the first
    have ``capacity`` tokens. ``start`` is the chunk's token offset, and ``ids`` holds its token ids as little-endian
    unsigned 32-bit integers. Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """

    def tokenize_and_chunk(texts: pa.StringArray) -> list[pa.Array]:
        encoded = tokenizer.load().encode(texts)
        offsets = encoded.offsets.to_numpy()
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
        doc_lengths = np.diff(offsets).astype(np.int64) + 1
        n_chunks = -(-doc_lengths // capacity)
        chunk_indices = concat_ranges(0, n_chunks)
        ends = (
            np.repeat(doc_lengths - (n_chunks - 1) * capacity, n_chunks)
            + chunk_indices * capacity
        )
        lengths = np.minimum(ends, capacity)
        columns = [
            chunk_indices.astype(np.int32),
            ends - lengths,
            lengths,
            pack_ids(to_list_array(token_ids, sizes_to_offsets(lengths))),
        ]
        return [
            to_list_array(
                pa.StructArray.from_arrays(
                    columns, ["piece", "start", "length", "ids"]
                ),
                sizes_to_offsets(n_chunks),
            )
        ]

    return select_doc_results(
        docs, map_texts(docs, tokenize_and_chunk, _PIECES_SCHEMA)
    ).select("doc_id", F.inline_outer("pieces"))


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a 0-based ``sequence_id`` and an ``offset``, with no gaps, aiming for the fewest sequences.

    Chunks need ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are passed through.
    Chunks of equal length are assigned in ``(doc_id, piece)`` order, nulls first, with ties broken by a hash of
    ``ids`` or ``ids_crc32``, so the result is independent of row order. Empty input returns no rows.
    """
    content_hash = F.hash(
        "piece", *(name for name in ("ids", "ids_crc32") if name in chunks.columns)
    ).alias("content")
    materialized = saved(
        chunks.select(
            "length", "doc_id", "piece", content_hash, F.struct("*").alias("row")
        )
    )
    length_counts = dict(
        materialized.groupBy("length")
        .count()
        .orderBy("length")
        .limit(capacity + 1)
        .collect()
    )
    if not all(
        length is not None and 1 <= length <= capacity for length in length_counts
    ):
        raise ValueError(f"The length of a piece must be between 1 and {capacity}.")

    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(length_counts, capacity))
    )
    ranked = with_row_number(
        materialized, ["length"], ["doc_id", "piece", "content"], "rank"
    )
    # Safe to broadcast: nearly every pattern exhausts a length, so there are a few rows per length at any corpus size.
    assigned = ranked.join(F.broadcast(slots), "length").where(
        "rank BETWEEN first_rank AND last_rank"
    )
    row = F.col("row").withField(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    row = row.withField(
        "offset", F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, ids, offsets, doc_ids)``. Offsets mark attention boundaries."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, part) -> concat(joined, part)) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and chunk length, with its rank range and the first chunk's sequence and offset."""
    slots, first_sequence = [], 0
    n_assigned: Counter[int] = Counter()
    for lengths, n_sequences in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            slots.append(
                (
                    length,
                    n_assigned[length] + 1,
                    n_assigned[length] + per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            n_assigned[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
