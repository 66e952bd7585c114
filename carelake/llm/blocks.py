"""Vectorized corpus processing in blocks of a few megabytes, to bound Python worker memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.llm.cluster import prepare_workers
from carelake.llm.words import TokenizedTexts

BLOCK_BYTES = 3 << 20

# Per-row overhead added to the text size, so that blocks of very short texts are also bounded.
_ROW_BYTES = 1 << 10


def row_blocks(*columns: pa.Array) -> Iterator[slice]:
    """Return row slices of about ``BLOCK_BYTES`` of text each. A text is never split, regardless of its length."""
    sizes = _ROW_BYTES + sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def iter_and_release_memory(batches: Iterable[Any]) -> Iterator[Any]:
    """Yield a task's batches, then release unused Arrow memory so the worker does not hold it while idle."""
    yield from batches
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def filled(texts: pa.Array) -> pa.StringArray:
    """Cast to a string array, replacing nulls with empty strings."""
    return texts.cast(pa.string()).fill_null("")


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.StringArray]:
    return (filled(texts[rows]) for rows in row_blocks(texts))


def map_texts(
    docs: DataFrame, func: Callable[[pa.StringArray], Sequence[Any]], schema: str
) -> Column:
    """Compute a struct from each ``text``. ``func`` takes a block of texts and returns one array per field."""
    prepare_workers(docs.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    @F.arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_and_release_memory(batches):
            for texts in iter_text_blocks(batch):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(func(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return map_batches(F.col("text").cast("string"))


def select_doc_results(docs: DataFrame, result: Column) -> DataFrame:
    """Select ``doc_id`` and the fields of the ``result`` struct."""
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated
    return updated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def count_terms(
    docs: DataFrame,
    func: Callable[[pa.StringArray], Iterable[tuple[Any, Any]]],
    kind: str,
) -> DataFrame:
    """Return corpus-wide ``(term, count)`` rows. ``func`` yields a block's terms (SQL type ``kind``) and counts."""
    prepare_workers(docs.sparkSession)

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_and_release_memory(batches):
            for texts in iter_text_blocks(batch["text"]):
                for terms, counts in func(texts):
                    yield pa.record_batch({"term": terms, "count": counts})

    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        count_per_block, f"term {kind}, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def count_words(
    docs: DataFrame, tokenize: Callable[[pa.StringArray], TokenizedTexts]
) -> DataFrame:
    """Return word frequencies across the corpus as ``(term, count)`` rows."""

    def count_block_words(
        texts: pa.StringArray,
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        words = tokenize(texts)
        yield words.vocabulary, np.bincount(words.codes)

    return count_terms(docs, count_block_words, "string")


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``. Tied rows that straddle the limit are all excluded.

    The cutoff is derived from a histogram of the counts, because a top-k sort would shuffle k rows from every
    partition into a single partition.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("terms"))
        .orderBy(F.desc("count"))
        .limit(limit + 1)
    )
    remaining = limit
    for count, num_terms in histogram.collect():
        remaining -= num_terms
        if remaining < 0:
            return counts.where(F.col("count") > count)
    return counts
