"""Count BPE tokens with a deterministic finite-state transducer that reads bytes and emits token counts.

A token sequence is the BPE encoding of its bytes if and only if no merge would have applied across the boundary of
two adjacent tokens. A finite automaton can therefore track an encoding from left to right without performing merges
(Berglund et al., "Constructing a BPE Tokenization DFA", 2024). The full automaton is far too large and real text
visits few of its states, so each worker compiles transitions lazily from the merge table.

The input is split into chunks that are processed in parallel. Each chunk yields a mapping from entry state to exit
state and token count, and a parallel prefix scan composes these mappings.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carelake.llm.arrays import IntMap, sizes_to_offsets, concat_ranges
from carelake.llm.blocks import map_texts, select_doc_results
from carelake.llm.bpe import END_OF_WORD, NO_MERGE, Bpe, TokenizerFile, to_symbols

# A state lists the candidate start positions of the current token. Each candidate is a triple: the trie node for the
# bytes read since that position, the previous token, and the number of tokens before that position not yet emitted.
_ROOT = 0
_NO_TOKEN = -1
_START = 0
_START_CANDIDATES = array("i", [_ROOT, _NO_TOKEN, 0]).tobytes()

_SYMBOL_BITS = 9
_COUNT_BITS = 8


def count_tokens(docs_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per row, including duplicates and null ids. Null text has zero counts.

    Requires no shuffle, and each distinct word is processed only once per block of texts.
    Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """

    def count_bytes_and_tokens(texts: pa.StringArray) -> list:
        bpe = tokenizer.load()
        words = bpe.words(texts)
        pieces = bpe.pieces(words.vocabulary)
        counts = np.where(
            bpe.is_special(pieces.vocabulary),
            1,
            _load_transducer(tokenizer).count(pieces.vocabulary),
        )
        return [pc.binary_length(texts), words.total(pieces.total(counts))]

    return select_doc_results(
        docs_df,
        map_texts(docs_df, count_bytes_and_tokens, "n_bytes long, n_tokens long"),
    )


@lru_cache(maxsize=1)
def _load_transducer(tokenizer: TokenizerFile) -> CountingTransducer:
    return CountingTransducer(tokenizer.load())


class CountingTransducer:
    """Counts BPE tokens per piece. The transition cache is reset once the number of states exceeds ``max_states``."""

    def __init__(
        self, bpe: Bpe, chunk_symbols: int = 128, max_states: int = 600_000
    ) -> None:
        self._chunk_symbols = chunk_symbols
        self._max_states = max_states
        self._symbol_ids = bpe.symbol_ids.tolist()
        self._ranks: dict[int, int] = {}
        self._origins = {token: (-1, token, token) for token in self._symbol_ids}

        token_symbols = {token: (token,) for token in self._symbol_ids}
        for rank, (left, right, token) in enumerate(
            zip(bpe.left.tolist(), bpe.right.tolist(), bpe.merged.tolist())
        ):
            if (
                token in self._origins
                or left not in self._origins
                or right not in self._origins
            ):
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones."
                )
            if (
                left in token_symbols
                and right in token_symbols
                and self._may_follow(left, right)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
            self._origins[token], self._ranks[left << 32 | right] = (
                rank,
                left,
                right,
            ), rank

        self._children: dict[int, dict[int, int]] = {
            symbol_id: {} for symbol_id in self._symbol_ids
        }
        self._tokens = array("i", [_NO_TOKEN])
        self._is_inner = bytearray(1)
        for token, symbol_ids in token_symbols.items():
            self._add_to_trie(token, symbol_ids)
        self._forget()

    def count(self, pieces: pa.StringArray) -> np.ndarray:
        """Return the number of tokens in each piece."""
        if len(self._states) > self._max_states:
            self._forget()
        symbols, offsets = to_symbols(pieces)
        padding = self._chunk_symbols - len(symbols) % self._chunk_symbols
        chunks = np.pad(symbols, (0, padding), constant_values=END_OF_WORD).reshape(
            -1, self._chunk_symbols
        )
        return np.diff(self._running_totals(chunks)[offsets[1:] - 1], prepend=0)

    def _running_totals(self, chunks: np.ndarray) -> np.ndarray:
        """Return the cumulative number of tokens emitted at each symbol."""
        runs, next_runs, emitted = self._possible_runs(chunks)
        chunk_ids = runs >> 32
        runs_per_chunk = np.bincount(runs >> 32)
        entries = concat_ranges(0, runs_per_chunk)
        exits, totals = np.zeros((2, len(chunks), runs_per_chunk.max()), np.int64)
        exits[chunk_ids, entries], totals[chunk_ids, entries] = entries[
            np.searchsorted(runs, next_runs)
        ], emitted.sum(axis=1)
        exits, totals = parallel_prefix_scan(exits, totals)

        actual_runs = sizes_to_offsets(runs_per_chunk)[:-1] + np.append(
            _START, exits[:-1, _START]
        )
        prefix_totals = np.append(0, totals[:-1, _START])
        return (
            prefix_totals[:, None]
            + np.cumsum(emitted[actual_runs], axis=1, dtype=np.int64)
        ).ravel()

    def _possible_runs(
        self, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted runs that define the chunk mappings, with each run's successor and emitted counts.

        A run is packed into one integer: the chunk index in the high 32 bits and the entry state in the low 32 bits.
        A chunk's mapping only needs to cover the possible exit states of the previous chunk, so all chunks are run from
        the start state and then from each newly discovered state. Most runs converge within a word. Long repeated
        sequences do not, but their chunks are identical, so a new state is propagated to all identical chunks at once.
        """
        contents = [chunk.tobytes() for chunk in chunks]
        ids_by_content = defaultdict(list)
        for chunk_id, content in enumerate(contents):
            ids_by_content[content].append(chunk_id)

        results, seen, frontier = (
            [],
            set(),
            {chunk_id << 32 | _START for chunk_id in range(len(chunks))},
        )
        while frontier:
            seen |= frontier
            pending = np.fromiter(frontier, np.int64)
            chunk_ids, states = np.divmod(pending, 1 << 32)
            exits, counts = self._run(chunks[chunk_ids], states)
            successors = np.where(
                chunk_ids + 1 < len(chunks), (chunk_ids + 1) << 32 | exits, 0
            )
            results.append((pending, successors, counts))
            unseen = {
                (contents[run >> 32], run & 0xFFFFFFFF)
                for run in set(successors.tolist()) - seen
            }
            frontier = {
                chunk_id << 32 | entry
                for content, entry in unseen
                for chunk_id in ids_by_content[content]
            } - seen
        runs, next_runs, emitted = map(np.concatenate, zip(*results))
        order = np.argsort(runs)
        return runs[order], next_runs[order], emitted[order]

    def _run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each chunk from its entry state and return the exit states and the token count emitted per symbol."""
        emitted = np.zeros(chunks.shape, np.uint8)
        for step, symbols in enumerate(chunks.T):
            keys = states << _SYMBOL_BITS | symbols
            transitions = self._transitions.get(keys)
            cache_misses = np.flatnonzero(transitions < 0)
            if len(cache_misses):
                new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
                compiled = np.array(
                    [
                        self._compile(*divmod(key, 1 << _SYMBOL_BITS))
                        for key in new_keys.tolist()
                    ],
                    "i",
                )
                self._transitions.add(new_keys, compiled)
                transitions[cache_misses] = compiled[inverse]
            states, emitted[:, step] = np.divmod(
                transitions.astype(np.int64), 1 << _COUNT_BITS
            )
        return states, emitted

    def _compile(self, state: int, symbol: int) -> int:
        """Compile a transition, packing the next state with the token count that later input cannot change."""
        children = self._children[self._symbol_ids[symbol]]
        fields = iter(array("i", self._states[state]))
        candidates, boundary_candidate = [], None
        for node, prev_token, pending in zip(fields, fields, fields):
            node = children.get(node)
            if node is None:
                continue
            if self._is_inner[node]:
                candidates += node, prev_token, pending
            # The bytes read so far have a unique encoding, so exactly one candidate ends in a valid next token.
            token = self._tokens[node]
            if (
                not boundary_candidate
                and token != _NO_TOKEN
                and (prev_token == _NO_TOKEN or self._may_follow(prev_token, token))
            ):
                boundary_candidate = _ROOT, token, pending + 1
        if symbol >= END_OF_WORD:
            return _START << _COUNT_BITS | boundary_candidate[2]

        candidates += boundary_candidate
        emit_count = min(candidates[2::3])
        if emit_count:
            candidates[2::3] = [pending - emit_count for pending in candidates[2::3]]
        packed = array("i", candidates).tobytes()
        next_state = self._numbers.setdefault(packed, len(self._states))
        if next_state == len(self._states):
            self._states.append(packed)
        return next_state << _COUNT_BITS | emit_count

    def _may_follow(self, left: int, right: int) -> bool:
        """Check that no merge applies across the boundary of two tokens, by undoing their merges in reverse order."""
        rank_limit = NO_MERGE
        while self._ranks.get(left << 32 | right, NO_MERGE) >= rank_limit:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                # Merges of equal rank apply left to right, so the cross-boundary merge takes precedence.
                rank_limit, right = right_rank + 1, right_start
            else:
                return True
        return False

    def _add_to_trie(self, token: int, symbol_ids: tuple[int, ...]) -> None:
        node = _ROOT
        for symbol_id in symbol_ids:
            self._is_inner[node] = True
            node = self._children[symbol_id].setdefault(node, len(self._tokens))
            if node == len(self._tokens):
                self._tokens.append(_NO_TOKEN)
                self._is_inner.append(False)
        self._tokens[node] = token

    def _forget(self) -> None:
        self._states, self._numbers = [_START_CANDIDATES], {_START_CANDIDATES: _START}
        self._transitions = IntMap()


def parallel_prefix_scan(
    exits: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each chunk's mapping with those of all preceding chunks in O(log n) steps.

    Given entry ``e``, chunk ``i`` emits ``totals[i, e]`` tokens and the next chunk's entry is ``exits[i, e]``.
    """
    exits, totals = exits.copy(), totals.copy()
    stride = 1
    while stride < len(exits):
        prev_exits = exits[:-stride]
        totals[stride:] = totals[:-stride] + np.take_along_axis(
            totals[stride:], prev_exits, axis=1
        )
        exits[stride:] = np.take_along_axis(exits[stride:], prev_exits, axis=1)
        stride *= 2
    return exits, totals
