"""Small test corpora. All texts are synthetic, including those that are corrupted or contain credentials."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "It's 2026, isn't it? I'LL say 'tis 3.14 — or ½… ''s",
    "İstanbul ΟΔΟΣ Straße ǅ é ́ ﬁ 東京 😀👨‍👩‍👧 K \x00\x1c\x7f Привет, МИР!",
    "a  b \n\nc\u0085 \n d　\t\te  \n\n\nf ",
    "x\n\n<|endoftext|>y<|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "n" + "o" * 3000 + " " + "!" * 700 + "ha" * 500,
    "same line\nsame line\n \n \nsame line\r\n\nsame line\r\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row result key line place kept text_hash gone removed class_id length size count term _key".split()


def prose(seed: int, words: int = 120, per_line: int = 15) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    syllables = "an ber co di en fa go hi ka lo mu né or pi qua re st tu ü ve".split()
    generated_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(generated_words[start : start + per_line]) + "."
        for start in range(0, words, per_line)
    )


def build_edge_case_rows(*texts: str | None) -> list[tuple[int | None, str | None]]:
    """Build rows from ``texts``, followed by edge-case texts, a very long text, a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, prose(-1, 30_000)]))
    return [*rows, rows[len(texts) + 4], (None, "A text without an id.")]


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows, with extra columns that operators must tolerate."""
    docs_df = frame(spark, "doc_id bigint, text string", rows).repartition(3)
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES} | {
        "odd.name": F.lit(None).cast("string")
    }
    return docs_df.withColumns(
        {"n_chars": F.length("text").cast("bigint"), **extra_columns}
    )


def load_sample_rows(samples: Path, scale: str = "sf0.001") -> list[tuple[int, str]]:
    return list(
        zip(
            *pq.read_table(
                samples / scale / "documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
