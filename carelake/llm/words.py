"""Split a block of texts into dictionary-encoded words, so each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from carelake.llm.arrays import to_list_array, row_sums

WHITE_SPACE = b" \t\n\v\f\r"


def byte_classes(*groups: bytes) -> bytes:
    """Build a lookup table from each byte to its group index. Ungrouped bytes map to ``len(groups)``."""
    class_by_byte = {
        byte: class_id for class_id, group in enumerate(groups) for byte in group
    }
    return bytes(class_by_byte.get(byte, len(groups)) for byte in range(256))


WHITE_SPACE_CLASSES = byte_classes(WHITE_SPACE)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> TokenizedTexts:
        encoded = pc.dictionary_encode(words)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per vocabulary entry) over the words of each text."""
        return row_sums(values[self.codes], self.offsets)

    def concatenate(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate ``lists`` (one per vocabulary entry) over the words of each text."""
        per_word_lists = lists.take(self.codes)
        return to_list_array(
            per_word_lists.values, per_word_lists.offsets.to_numpy()[self.offsets]
        )


def to_utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes and the offsets of each text. ``texts`` must not contain nulls."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def classify_bytes(texts: pa.StringArray, classes: bytes) -> np.ndarray:
    """Return the class of each byte in the texts."""
    return np.frombuffer(to_utf8_bytes(texts)[0].tobytes().translate(classes), np.uint8)


def split_at_boundaries(
    texts: pa.StringArray, split_mask: np.ndarray, keep_mask: np.ndarray | None = None
) -> TokenizedTexts:
    """Split between adjacent bytes where ``split_mask`` is set, keeping parts that start where ``keep_mask`` is set."""
    data, offsets = to_utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    parts = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)
    )
    if keep_mask is not None:
        part_mask = keep_mask[starts].astype(bool)
        parts = parts.filter(part_mask)
        starts = starts[part_mask]
    return TokenizedTexts.of(parts, np.searchsorted(starts, offsets))


def split(
    texts: pa.StringArray, classes: bytes = WHITE_SPACE_CLASSES
) -> TokenizedTexts:
    """Split texts into runs of same-class bytes, dropping class 0. Splits on whitespace by default."""
    class_ids = classify_bytes(texts, classes)
    return split_at_boundaries(texts, class_ids[1:] != class_ids[:-1], class_ids)


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.view(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))
