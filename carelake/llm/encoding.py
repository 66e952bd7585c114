"""BPE encoding and decoding, with a compiled lexicon of frequent words to speed up encoding.

A few words make up most of a corpus. Their token ids are precomputed and compiled into a transducer that every
executor memory-maps. Other words fall back to BPE merges, so the lexicon affects only speed, never the output.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.blocks import (
    count_words,
    most_frequent,
    map_texts,
    select_doc_results,
    row_blocks,
    iter_and_release_memory,
)
from carelake.llm.bpe import TokenizerFile, interleave, pack_ids, unpack_ids
from carelake.llm.cluster import prepare_workers, saved, ship_file
from carelake.llm.lexicon import MAX_WORD_BYTES, Transducer


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer and its frequent-word transducer file, both distributed to the executors. Can encode any corpus."""

    tokenizer: TokenizerFile
    file_name: str

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        bpe = self.tokenizer.load()
        words = bpe.words(texts)
        in_lexicon, ids = Transducer.from_file(SparkFiles.get(self.file_name)).look_up(
            words.vocabulary
        )
        return words.concatenate(
            interleave(
                in_lexicon, ids, bpe.encode_words(words.vocabulary.filter(~in_lexicon))
            )
        )


def compile_lexicon(
    docs: DataFrame, tokenizer: TokenizerFile, max_words: int = 100_000
) -> Lexicon:
    """Compile a lexicon of the ``max_words`` most frequent words that occur at least twice in the corpus."""
    word_counts = count_words(docs, lambda texts: tokenizer.load().words(texts))
    repeated_words = saved(
        word_counts.where(
            (F.col("count") > 1) & (F.octet_length("term") <= MAX_WORD_BYTES)
        )
    )
    top_words = most_frequent(repeated_words, max_words).select(
        F.col("term").alias("text")
    )
    encoded = map_texts(
        top_words,
        lambda block: [tokenizer.load().encode_words(block)],
        "ids array<int>",
    )
    entries = (
        top_words.select("text", encoded["ids"].alias("ids")).toArrow().to_pydict()
    )
    transducer = Transducer.compile(dict(zip(entries["text"], entries["ids"])))
    return Lexicon(
        tokenizer, ship_file(docs.sparkSession, transducer.to_bytes(), "lexicon")
    )


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each row as ``(doc_id, ids)``, including duplicate rows and rows with a null ``doc_id``.

    Null or empty text has no ids. Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return select_doc_results(
        docs,
        map_texts(docs, lambda texts: [pack_ids(lexicon.encode(texts))], "ids binary"),
    )


def decode(encoded_docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row to ``(doc_id, text)``. Special tokens are kept; null ids give empty text."""

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_and_release_memory(batches):
            for row_slice in row_blocks(batch):
                yield tokenizer.load().decode(
                    unpack_ids(batch[row_slice].cast(pa.binary()).fill_null(b""))
                )

    prepare_workers(encoded_docs.sparkSession)
    return encoded_docs.select("doc_id", decode_ids("ids").alias("text"))


def round_trip(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode and decode in one pass. Return ``(doc_id, ids, decoded)``, where ``decoded`` is the text a model sees."""

    def encode_and_decode(texts: pa.StringArray) -> list[pa.Array]:
        ids = lexicon.encode(texts)
        return [pack_ids(ids), lexicon.tokenizer.load().decode(ids)]

    return select_doc_results(
        docs, map_texts(docs, encode_and_decode, "ids binary, decoded string")
    )
