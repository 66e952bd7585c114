"""Vectorized encoding and decoding for byte-level BPE tokenizers in the ``tokenizers`` file format.

Each text is split into words that are tokenized independently. A word is normalized and pre-tokenized into pieces,
and the bytes of each piece are merged into tokens. Token ids always match the library's output with
``add_special_tokens=False``; as in the library, a special token's string inside a text is encoded as that token.
"""

from __future__ import annotations

import json
import os
import re
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from carelake.llm.arrays import IntMap, to_list_array, sizes_to_offsets, concat_ranges
from carelake.llm.cluster import ship_file
from carelake.llm.words import (
    WHITE_SPACE_CLASSES,
    TokenizedTexts,
    byte_classes,
    classify_bytes,
    split_at_boundaries,
    split,
    to_utf8_bytes,
)

# A symbol is a byte value, with this offset added for the last byte of a piece.
END_OF_WORD = 256
NO_MERGE = np.iinfo(np.int32).max

# Byte-level vocabularies map printable bytes to themselves and the rest to characters starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CHAR = {
    byte: chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
}
_CHAR_TO_BYTE = {ord(character): byte for byte, character in _BYTE_TO_CHAR.items()}

# Split pattern for tokenizers that drop whitespace; those that keep it use the library's built-in pattern.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Words that both patterns simply split into runs of letters and runs of punctuation.
_PLAIN_WORD = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿА-я!-&(-/:;=?@|]+$"
_PLAIN_CLASSES = byte_classes(b" ", b"\n", string.punctuation.encode())

# The library uses hundreds of bytes per character, so encoded blobs are chunked where a digit follows a letter.
_CHUNK_PATTERN = re.compile(r".{4096}.*?[A-Za-z](?=[0-9])|.+", re.DOTALL)

# Vectorized merging is quadratic in piece length, so longer pieces are merged individually.
_MAX_VECTORIZED_LENGTH = 32


class Bpe:
    """A BPE tokenizer's lookup tables. ``left[r]`` and ``right[r]`` merge into ``merged[r]`` at rank ``r``."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        self.keeps_spaces, self.lowers = _parse_text_options(spec)
        self._library = tokenizers.Tokenizer.from_str(tokenizer_json)
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        model = spec["model"]
        vocab = model["vocab"] | self.special_ids
        suffixes = ("", model["end_of_word_suffix"] or "")
        self.symbol_ids = np.array(
            [
                vocab[_BYTE_TO_CHAR[byte] + suffix]
                for suffix in suffixes
                for byte in range(256)
            ],
            np.int32,
        )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        self.left, self.right, self.merged = (
            np.array(merge_rules, np.int64).reshape(-1, 3).T
        )
        self._ranks = IntMap()
        self._ranks.add(self.left << 32 | self.right, np.arange(len(merge_rules)))

        id_to_token = dict(zip(vocab.values(), vocab))
        self.size = max(id_to_token) + 1
        self._joins_bytes = spec["decoder"] is not None
        to_bytes = _token_to_bytes if self._joins_bytes else str.encode
        self._tokens = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(self.size)
            ],
            pa.binary(),
        )

    def words(self, texts: pa.StringArray) -> TokenizedTexts:
        """Split texts on whitespace. If the tokenizer keeps whitespace, it is attached to the following word."""
        if not self.keeps_spaces:
            return split(texts)
        data = to_utf8_bytes(texts)[0]
        is_space = classify_bytes(texts, WHITE_SPACE_CLASSES) == 0
        is_boundary = is_space[1:] & ~is_space[:-1]
        # Never split a run of whitespace. These are the UTF-8 lead bytes of the non-ASCII spaces.
        is_boundary[1:] &= data[:-2] != 0xC2
        is_boundary[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        return split_at_boundaries(texts, is_boundary)

    def pieces(self, words: pa.StringArray) -> TokenizedTexts:
        """Normalize and pre-tokenize words. Plain words take a fast path; the rest use the library's Unicode tables."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = (
            pc.utf8_lower(words.filter(is_plain))
            if self.lowers
            else words.filter(is_plain)
        )
        classes = classify_bytes(plain_words, _PLAIN_CLASSES)
        runs = split_at_boundaries(
            plain_words, (classes[1:] != classes[:-1]) & (classes[:-1] != 0)
        )
        fallback_pieces = pa.array(
            map(self._split_word, words.filter(~is_plain).to_pylist()),
            pa.list_(pa.string()),
        )
        pieces = interleave(
            is_plain,
            to_list_array(runs.vocabulary.take(runs.codes), runs.offsets),
            fallback_pieces,
        )
        return TokenizedTexts.of(pieces.values, pieces.offsets.to_numpy())

    def is_special(self, pieces: pa.StringArray) -> np.ndarray:
        return pc.is_in(pieces, pa.array(list(self.special_ids), pa.string())).to_numpy(
            zero_copy_only=False
        )

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word, applying merges in rank order."""
        pieces = self.pieces(words)
        unique_pieces = pieces.vocabulary
        can_vectorize = (
            pc.binary_length(unique_pieces).to_numpy() <= _MAX_VECTORIZED_LENGTH
        ) & ~self.is_special(unique_pieces)
        fallback_ids = pa.array(
            map(self._merge_piece, unique_pieces.filter(~can_vectorize).to_pylist()),
            pa.list_(pa.int32()),
        )
        return pieces.concatenate(
            interleave(
                can_vectorize,
                self._merge_in_step(unique_pieces.filter(can_vectorize)),
                fallback_ids,
            )
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        words = self.words(texts)
        return words.concatenate(self.encode_words(words.vocabulary))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text. If the tokenizer has no decoder, tokens are joined with spaces."""
        tokens = to_list_array(self._tokens.take(ids.values), ids.offsets.to_numpy())
        if not self._joins_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )

    def _split_word(self, word: str) -> list[str]:
        pieces = []
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        for part in self._special.split(word):
            if part in self.special_ids:
                pieces.append(part)
                continue
            for chunk in _CHUNK_PATTERN.findall(part):
                normalized = (
                    normalizer.normalize_str(chunk) if normalizer is not None else chunk
                )
                pieces += [
                    _token_to_bytes(piece).decode()
                    for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pieces

    def _merge_piece(self, piece: str) -> list[int]:
        if piece in self.special_ids:
            return [self.special_ids[piece]]
        byte_level_piece = piece.encode().decode("latin-1").translate(_BYTE_TO_CHAR)
        return [token.id for token in self._library.model.tokenize(byte_level_piece)]

    def _merge_in_step(self, pieces: pa.StringArray) -> pa.ListArray:
        """Apply vectorized merges. Pieces with equal token counts form a matrix; each step merges one pair per row."""
        symbols, offsets = to_symbols(pieces)
        tokens = self.symbol_ids[symbols]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        initial_ranks = np.where(
            symbols >= END_OF_WORD, NO_MERGE, self._rank(tokens, np.roll(tokens, -1))
        )
        token_counts = np.zeros_like(lengths)

        max_length = lengths.max(initial=0)
        piece_idx, ids, ranks = (
            np.zeros(0, np.int64),
            np.zeros((0, max_length), np.int32),
            np.zeros((0, max_length), np.int32),
        )
        for width in range(max_length, 0, -1):
            new_piece_idx = np.flatnonzero(lengths == width)
            token_idx = starts[new_piece_idx, None] + np.arange(width)
            piece_idx = np.append(piece_idx, new_piece_idx)
            ids, ranks = np.vstack([ids, tokens[token_idx]]), np.vstack(
                [ranks, initial_ranks[token_idx]]
            )

            merge_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            done = best_rank == NO_MERGE
            (
                tokens[starts[piece_idx[done], None] + np.arange(width)],
                token_counts[piece_idx[done]],
            ) = (ids[done], width)
            piece_idx, ids, ranks, merge_pos, best_rank = (
                np.compress(~done, arr, axis=0)
                for arr in (piece_idx, ids, ranks, merge_pos, best_rank)
            )

            shift_left = np.arange(width - 1) >= merge_pos[:, None]
            ids, ranks = np.where(shift_left, ids[:, 1:], ids[:, :-1]), np.where(
                shift_left, ranks[:, 1:], ranks[:, :-1]
            )
            flat_ids = ids.ravel()
            flat_ranks = ranks.ravel()
            flat_pos = np.arange(len(merge_pos)) * (width - 1) + merge_pos
            flat_ids[flat_pos] = self.merged[best_rank]
            changed_pairs = np.append(
                flat_pos[merge_pos > 0] - 1, flat_pos[merge_pos < width - 2]
            )
            flat_ranks[changed_pairs] = self._rank(
                flat_ids[changed_pairs], flat_ids[changed_pairs + 1]
            )
        return to_list_array(
            tokens[concat_ranges(starts, token_counts)], sizes_to_offsets(token_counts)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks.get(left.astype(np.int64) << 32 | right, NO_MERGE)


@dataclass(frozen=True)
class TokenizerFile:
    """Handle to a tokenizer file that has been distributed to the executors."""

    name: str

    @classmethod
    def ship(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Validate and distribute a tokenizer file. Relative paths resolve against ``$TOKENIZER_DIR``, if set."""
        content = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
        _parse_text_options(json.loads(content))
        return cls(ship_file(spark, content, "json"))

    def load(self) -> Bpe:
        """Load the tokenizer. Its lookup tables are cached per process."""
        return _load(self.name)


@lru_cache(maxsize=1)
def _load(name: str) -> Bpe:
    return Bpe(Path(SparkFiles.get(name)).read_text(encoding="utf-8"))


def to_symbols(pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert pieces to a ragged array of ``(symbols, offsets)``. All pieces must be non-empty."""
    data, offsets = to_utf8_bytes(pieces)
    data = data.astype(np.int16)
    data[offsets[1:] - 1] += END_OF_WORD
    return data, offsets


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine two arrays that were split by a boolean mask, restoring the original row order."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def pack_ids(ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each list of ids as little-endian uint32, the format that training code memory-maps from disk."""
    offsets = pc.multiply_checked(ids.offsets, pa.scalar(4, pa.int32())).to_numpy()
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(ids.values.to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    data, offsets = to_utf8_bytes(packed)
    return to_list_array(data.view("<u4").astype(np.int32), offsets // 4)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _parse_text_options(spec: dict) -> tuple[bool, bool]:
    """Return whether the tokenizer keeps whitespace and whether it lowercases. Raise ``ValueError`` if unsupported."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    normalizer = spec["normalizer"]
    pre_tokenizer_steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizer_steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]

    keeps_spaces = len(pre_tokenizer_steps) == 1
    if not keeps_spaces:
        supported_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    word_split_step = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    byte_level_step = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": keeps_spaces,
    }
    is_supported = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and pre_tokenizer_steps[:-1] in ([], [word_split_step])
        and byte_level_step.items() <= pre_tokenizer_steps[-1].items()
        and all(step in supported_normalizers for step in normalizer_steps)
        and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
        and all(_is_plain_special_token(token) for token in spec["added_tokens"])
    )
    if not is_supported:
        raise ValueError(
            "Only byte-level BPE tokenizers with the GPT-2 or the CLIP split pattern are supported."
        )
    return keeps_spaces, {"type": "Lowercase"} in normalizer_steps


def _is_plain_special_token(token: dict) -> bool:
    """Return whether an added token looks like ``<name>`` and is matched verbatim."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return bool(re.fullmatch(r"<[!-~]*[A-Za-z][!-~]*", token["content"])) and not any(
        map(token.get, options)
    )
