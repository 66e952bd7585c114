"""Test encoding, decoding and token counts against the tokenizers library."""

from __future__ import annotations

import base64
import json
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm import blocks, encoding, queries
from carelake.llm.bpe import Bpe, TokenizerFile
from carelake.llm.lexicon import Transducer
from carelake.llm.token_counts import (
    CountingTransducer,
    parallel_prefix_scan,
    count_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    build_edge_case_rows,
    prose,
    load_sample_rows,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, frame

TOKENIZERS = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]


def generate_random_texts(count: int) -> list[str]:
    """Generate random strings from edge-case fragments and arbitrary code points."""
    rng = random.Random(0)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[2:7]),
        *map(chr, range(0x250)),
        *[" ", "\n", "the", "'s", "<|endoftext|>", "aaa"] * 40,
    ]

    def sample_fragment() -> str:
        return (
            rng.choice(fragments) if rng.random() < 0.9 else chr(rng.randrange(0xD800))
        )

    return [
        "".join(sample_fragment() for _ in range(rng.randrange(30)))
        for _ in range(count)
    ]


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[list[int]]:
    encodings = load_reference_tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoded.ids for encoded in encodings]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module", params=TOKENIZERS)
def name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def bpe(name) -> Bpe:
    return Bpe(get_tokenizer_path(name).read_text("utf-8"))


def test_bpe_encode_and_decode_match_reference_tokenizer(name, bpe):
    texts = [
        *generate_random_texts(5000),
        *EDGE_CASE_TEXTS[1:],
        *(f"x{chr(code_point)}y {chr(code_point)}" for code_point in range(0x500)),
    ]
    ids = bpe.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_reference_tokenizer(name, texts)
    truncated_ids = [token_ids[:-1] for token_ids in ids.to_pylist()]
    decoded = bpe.decode(pa.array(truncated_ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == load_reference_tokenizer(name).decode_batch(
        truncated_ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("chunk_symbols", [7, 128])
def test_transducer_counts_match_bpe_encoding(bpe, chunk_symbols):
    transducer = CountingTransducer(bpe, chunk_symbols, max_states=100)
    for texts in (
        generate_random_texts(1500),
        [*EDGE_CASE_TEXTS[1:], prose(1, 3000).replace(" ", "")],
        [""],
    ):
        words = bpe.words(pa.array(texts)).vocabulary
        pieces = bpe.pieces(words)
        counts = np.where(
            bpe.is_special(pieces.vocabulary), 1, transducer.count(pieces.vocabulary)
        )
        assert (
            pieces.total(counts).tolist()
            == bpe.encode_words(words).value_lengths().to_pylist()
        )


def test_counts_long_repetitions_and_blobs_in_few_passes(name, bpe, monkeypatch):
    transducer = CountingTransducer(bpe)
    run_calls = []
    original_run = transducer._run
    monkeypatch.setattr(
        transducer, "_run", lambda *args: run_calls.append(1) or original_run(*args)
    )
    words = [
        "b" + "a" * 100_000,
        "x" + "lol" * 30_000,
        base64.b64encode(random.Random(0).randbytes(30_000)).decode(),
    ]
    pieces = bpe.pieces(pa.array(words))
    assert pieces.total(transducer.count(pieces.vocabulary)).tolist() == list(
        map(len, encode_with_reference_tokenizer(name, words))
    )
    assert len(run_calls) < 20


def test_parallel_prefix_scan_matches_sequential_scan():
    exit_states, totals = np.random.default_rng(0).integers(5, size=(2, 37, 5))
    state, total = np.arange(5), 0
    for chunk_exit_states, chunk_totals, scanned_exit_states, scanned_totals in zip(
        exit_states, totals, *parallel_prefix_scan(exit_states, totals)
    ):
        state, total = chunk_exit_states[state], total + chunk_totals[state]
        assert (scanned_exit_states == state).all() and (scanned_totals == total).all()


def test_lexicon_shares_suffixes_and_rejects_unknown_words(tmp_path):
    entries = {
        stem + suffix: [stem_id, *ids]
        for stem_id, stem in enumerate("wtç")
        for suffix, ids in (("alk", []), ("alks", [9]))
    }
    (tmp_path / "lexicon").write_bytes(Transducer.compile(entries).to_bytes())
    lexicon = Transducer.from_file(str(tmp_path / "lexicon"))
    in_lexicon, ids = lexicon.look_up(pa.array([*entries, "wal", "walkss", "alk", ""]))
    assert in_lexicon.tolist() == [True] * 6 + [False] * 4 and ids.to_pylist() == list(
        entries.values()
    )
    # One start state, one inside the two-byte character, five suffix states shared by all stems, and one end state.
    assert lexicon.n_states == 8


@pytest.mark.parametrize("max_words", [0, 300])
def test_encoding_is_independent_of_lexicon_size(spark, name, max_words):
    rows = build_edge_case_rows(*generate_random_texts(200))
    docs_df = documents(spark, rows)
    tokenizer = TokenizerFile.ship(spark, name)
    reference_tokenizer = load_reference_tokenizer(name)
    expected = [
        (doc_id, ids)
        for (doc_id, _), ids in zip(
            rows, encode_with_reference_tokenizer(name, [text for _, text in rows])
        )
    ]
    encoded_df = encoding.encode(
        docs_df, encoding.compile_lexicon(docs_df, tokenizer, max_words)
    )
    assert_same_rows(
        encoded_df, [(doc_id, pack_token_ids(ids)) for doc_id, ids in expected]
    )
    with_null_df = encoded_df.union(
        frame(spark, "doc_id bigint, ids binary", [(-1, None)])
    )
    expected_texts = [
        (doc_id, reference_tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in [*expected, (-1, [])]
    ]
    assert_same_rows(encoding.decode(with_null_df, tokenizer), expected_texts)


def test_token_counts_match_reference_tokenizer(spark, name):
    rows = build_edge_case_rows(*generate_random_texts(200))
    reference_ids = encode_with_reference_tokenizer(name, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, reference_ids)
    ]
    assert_same_rows(
        count_tokens(documents(spark, rows), TokenizerFile.ship(spark, name)), expected
    )


def test_queries_return_digests_and_counts_for_all_documents(spark, samples):
    rows = load_sample_rows(samples)
    data_dir = str(samples / "sf0.001")
    reference_tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    expected_digests, expected_counts = [], []
    for (doc_id, text), ids in zip(
        rows,
        encode_with_reference_tokenizer(
            queries.WORD_TOKENIZER, [text for _, text in rows]
        ),
    ):
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected_digests.append(
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected_digests)
    assert_same_rows(queries.token_counts(spark, data_dir), expected_counts)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    tokenizer = TokenizerFile.ship(spark, queries.WORD_TOKENIZER)
    assert encoding.round_trip(
        empty_df, encoding.compile_lexicon(empty_df, tokenizer)
    ).isEmpty()
    assert count_tokens(empty_df, tokenizer).isEmpty()


def test_rejects_unsupported_tokenizer(name):
    spec = json.loads(get_tokenizer_path(name).read_text("utf-8")) | {
        "normalizer": {"type": "NFKD"}
    }
    with pytest.raises(ValueError, match="supported"):
        Bpe(json.dumps(spec))


def test_blocks_are_bounded_and_do_not_split_texts(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10_000)
    texts = [None, "x" * 50_000, *["y" * 900] * 30]
    text_blocks = [
        block.to_pylist() for block in blocks.iter_text_blocks(pa.array(texts))
    ]
    assert sum(text_blocks, []) == ["", *texts[1:]] and max(map(len, text_blocks)) <= 7
