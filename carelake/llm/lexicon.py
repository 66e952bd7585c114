"""A memory-mappable, minimal acyclic finite-state transducer (FST) that maps UTF-8 words to their token ids.

Words share states for common prefixes and suffixes. Ids are emitted on the earliest arc where they are common to all
words using that arc, and equivalent states are then merged. This makes the transducer minimal (Mihov and Maurel,
"Direct Construction of Minimal Acyclic Subsequential Transducers", 2000).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, fields
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from carelake.llm.arrays import to_list_array, sizes_to_offsets, concat_ranges
from carelake.llm.words import to_utf8_bytes

MAX_WORD_BYTES = 64

# End-of-word label. This byte never occurs in valid UTF-8.
_END = 0xFF
_FINAL_STATE = 0

_Ids = tuple[int, ...]
_Arc = tuple[int, int, _Ids]


@dataclass(frozen=True)
class Transducer:
    """An FST stored as flat int64 arrays. Arcs are sorted by state and label, and the last state is the start state.

    Each state has a bitmap of four ``labels`` cells, with one bit per outgoing byte. A byte's arc index is its cell's
    ``first_arcs`` value plus the number of lower bits set in that cell. Arc ``i`` leads to ``targets[i]`` and emits
    ``outputs[output_offsets[i] : output_offsets[i + 1]]``.
    """

    labels: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[str, Sequence[int]]) -> Transducer:
        """Build a transducer from a mapping of words to token ids. Words must not exceed ``MAX_WORD_BYTES``."""
        state_ids: dict[tuple[_Arc, ...], int] = {(): _FINAL_STATE}

        def build_arcs(words: list[tuple[bytes, _Ids]], depth: int) -> list[_Arc]:
            """Build the arcs following a shared prefix. Each emits the longest common prefix of its words' ids."""
            arcs = []
            for label, group in groupby(words, lambda entry: entry[0][depth]):
                if label == _END:
                    arcs.append((label, _FINAL_STATE, next(group)[1]))
                    continue
                child_arcs = build_arcs(list(group), depth + 1)
                prefix = (
                    child_arcs[0][2]
                    if len(child_arcs) == 1
                    else commonprefix([ids for _, _, ids in child_arcs])
                )
                state = tuple(
                    [
                        (byte, target, ids[len(prefix) :])
                        for byte, target, ids in child_arcs
                    ]
                )
                arcs.append(
                    (label, state_ids.setdefault(state, len(state_ids)), prefix)
                )
            return arcs

        start = build_arcs(
            sorted(
                (word.encode() + bytes([_END]), tuple(ids))
                for word, ids in entries.items()
            ),
            0,
        )
        states = [*state_ids, start]
        arcs = list(chain.from_iterable(states))
        source = np.repeat(np.arange(len(states)), [len(state) for state in states])
        label, targets, output_sizes = (
            np.array([(*arc[:2], len(arc[2])) for arc in arcs], np.int64)
            .reshape(-1, 3)
            .T
        )
        labels = np.zeros(4 * len(states), np.int64)
        np.bitwise_or.at(labels, 4 * source + (label >> 6), 1 << (label & 63))
        outputs = np.fromiter(chain.from_iterable(ids for _, _, ids in arcs), np.int64)
        return cls(
            labels,
            sizes_to_offsets(_popcount(labels)),
            targets,
            sizes_to_offsets(output_sizes),
            outputs,
        )

    @classmethod
    def from_file(cls, path: str) -> Transducer:
        """Memory-map a file serialized with ``to_bytes``, so that all processes on a machine share one copy."""
        content = np.asarray(np.memmap(path, "<i8", "r"))
        sizes, arrays = np.split(content, [len(fields(cls))])
        return cls(*np.split(arrays, np.cumsum(sizes)[:-1]))

    def to_bytes(self) -> bytes:
        arrays = astuple(self)
        return (
            np.concatenate([[len(array) for array in arrays], *arrays])
            .astype("<i8")
            .tobytes()
        )

    @property
    def n_states(self) -> int:
        return len(self.labels) // 4

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the known words and their token ids. The traversal is vectorized across all words."""
        data, offsets = to_utf8_bytes(words)
        symbols = np.insert(data, offsets[1:], _END).astype(np.int64)
        starts = offsets[:-1] + np.arange(len(words))
        lengths = np.diff(offsets) + 1

        matched_arcs = np.full(len(symbols), -1)
        pos = starts
        state = np.full(len(words), self.n_states - 1)
        while len(pos):
            cell = 4 * state + (symbols[pos] >> 6)
            bit = 1 << (symbols[pos] & 63)
            bitmap = self.labels[cell]
            matched = np.flatnonzero(bitmap & bit)
            pos = pos[matched]
            arc = (self.first_arcs[cell] + _popcount(bitmap & (bit - 1)))[matched]
            matched_arcs[pos] = arc
            state = self.targets[arc]
            active = np.flatnonzero(state != _FINAL_STATE)
            pos, state = pos[active] + 1, state[active]

        is_known = matched_arcs[starts + lengths - 1] >= 0
        arcs = matched_arcs[concat_ranges(starts[is_known], lengths[is_known])]
        output_starts = self.output_offsets[arcs]
        output_sizes = self.output_offsets[arcs + 1] - output_starts
        ids = self.outputs[concat_ranges(output_starts, output_sizes)].astype(np.int32)
        return is_known, to_list_array(
            ids, sizes_to_offsets(output_sizes)[sizes_to_offsets(lengths[is_known])]
        )


def _popcount(cells: np.ndarray) -> np.ndarray:
    return np.bitwise_count(cells.view(np.uint64)).astype(np.int64)
