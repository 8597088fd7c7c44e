"""Test piecewise tokenization, the range coder and token file I/O."""

import zlib
from functools import cache
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, pre_tokenizers

from rxlantern.llm import queries, range_coder, token_files, tokenizing
from rxlantern.llm.shard_files import CorruptDataError
from rxlantern.llm.tables import read_vocabulary
from rxlantern.llm.tokenizing import ID_TYPE, PieceEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    prose,
    read_texts_by_id,
)

TOKENIZERS = (queries.STREAM_TOKENIZER[0], queries.PACKING_TOKENIZER[0])
FRAGMENTS = [*"aZ7 \n\t\r.,!:'-é́  　\x85\x1c\x00Σ東🙂", "'s", "  ", "<|endoftext|>"]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_vocabulary(name, 0).definition)


@cache
def encoder(name: str) -> PieceEncoder:
    return PieceEncoder(library(name))


def reference_token_ids(text: str | None, name: str = TOKENIZERS[0]) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(encoded: pa.Array) -> list[list[int]]:
    return [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded.to_pylist()]


@pytest.mark.parametrize("name", TOKENIZERS)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
@settings(max_examples=400, deadline=None)
def test_piece_encoder_matches_full_text_tokenization(name, texts):
    assert unpack_token_ids(encoder(name).encode(pa.array(texts))) == [
        reference_token_ids(t, name) for t in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 100)
    for text in map(prose, range(3)):
        assert unpack_token_ids(encoder(TOKENIZERS[0]).encode(pa.array([text]))) == [
            reference_token_ids(text)
        ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_text_without_spaces_is_tokenized_line_by_line(name):
    tokenizer_spy = Mock(wraps=library(name))
    text = "東京の空。\n\n大阪の海。\n" * 1000
    piece_encoder = PieceEncoder(tokenizer_spy)
    tokenizer_spy.reset_mock()
    assert unpack_token_ids(piece_encoder.encode(pa.array([text]))) == [
        reference_token_ids(text, name)
    ]
    (call,) = tokenizer_spy.encode_batch_fast.call_args_list
    assert max(map(len, call.args[0])) < 10


def test_incompatible_pre_tokenizer_falls_back_to_full_texts():
    tokenizer = Tokenizer.from_str(library(TOKENIZERS[1]).to_str())
    fixed_width_split = pre_tokenizers.Split(Regex(".{5}"), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [fixed_width_split, tokenizer.pre_tokenizer]
    )
    actual = unpack_token_ids(PieceEncoder(tokenizer).encode(pa.array([prose(1)])))
    assert actual == [tokenizer.encode(prose(1), add_special_tokens=False).ids]


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 30_000])
@pytest.mark.parametrize("alphabet", [1, 2, 300, range_coder.MAX_ID + 1])
def test_range_coder_round_trip(count, alphabet):
    ids = np.random.default_rng(count).integers(0, alphabet, count).astype(ID_TYPE)
    assert range_coder.decode(range_coder.encode(ids)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    count = 100_000
    order1_transitions = rng.permutation(64)
    order2_transitions = rng.integers(0, 64, (64, 64))
    uniform = rng.integers(0, 64, count)
    order1_ids = uniform.copy()
    order2_ids = uniform.copy()
    for i in np.flatnonzero(rng.random(count) < 0.9):
        order1_ids[i] = order1_transitions[order1_ids[i - 1]]
        order2_ids[i] = order2_transitions[order2_ids[i - 2], order2_ids[i - 1]]
    skewed = np.minimum(rng.geometric(0.5, count), 63)

    def bits_per_token(ids: np.ndarray) -> float:
        encoded = range_coder.encode(ids)
        assert (range_coder.decode(encoded) == ids).all()
        return 8 * len(encoded) / count

    assert 6 < bits_per_token(uniform) < 6.2
    assert (
        bits_per_token(skewed) < 2.4
        and bits_per_token(order1_ids) < 1.4
        and bits_per_token(order2_ids) < 1.8
    )


def test_range_coder_rejects_ids_above_max():
    with pytest.raises(ValueError, match="must not exceed"):
        range_coder.encode(np.array([range_coder.MAX_ID + 1]))


def test_unpack_block_detects_corruption_at_any_byte():
    documents = [(5, np.arange(9, dtype=ID_TYPE).tobytes()), (None, bytes(4))]
    block = token_files.pack_block(documents)
    assert token_files.unpack_block(block) == documents
    # Simulate corruption: flip one bit of each byte in turn, and truncate at every offset.
    for offset in range(len(block)):
        for corrupted in (
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptDataError):
                token_files.unpack_block(corrupted)


def test_token_stream_contains_all_documents_in_order(spark, small):
    expected, start = [], 0
    for doc_id, text in sorted(read_texts_by_id(small).items()):
        ids = np.array([*reference_token_ids(text), 2], ID_TYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_sorted_tuples(queries.token_stream(spark, small).collect()) == expected


def test_edge_case_rows_round_trip_across_files_and_blocks(
    spark, odd_docs, tmp_path, uncoalesced
):
    output_dir = f"{tmp_path}/a folder"
    vocabulary = read_vocabulary(*queries.STREAM_TOKENIZER)
    index = token_files.write_token_files(
        odd_docs, output_dir, vocabulary, block_tokens=200
    ).collect()
    assert len(index) > len({entry.file for entry in index}) > 1
    # An orphaned file from a failed task is not in the index and must not be read.
    (tmp_path / "a folder" / "part-00000000-lost.tokens").write_bytes(b"half a block")
    stored_rows = (
        token_files.read_token_files(spark, output_dir).orderBy("start").collect()
    )
    actual = [
        (row.doc_id, np.frombuffer(row.ids, ID_TYPE).tolist()) for row in stored_rows
    ]
    expected = to_sorted_tuples(
        (doc_id, [*reference_token_ids(text), 2]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert to_sorted_tuples(actual) == expected
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]


def test_range_read_skips_blocks_outside_token_range(spark, tmp_path):
    output_dir = str(tmp_path)
    vocabulary = read_vocabulary(*queries.STREAM_TOKENIZER)
    rows = [(key, prose(key, 30)) for key in range(20)]
    starts = list(
        accumulate([0, *(len(reference_token_ids(text)) + 1 for _, text in rows)])
    )
    index_df = token_files.write_token_files(
        make_documents_df(spark, rows), output_dir, vocabulary, starts[3]
    )
    # Corrupt the first block so that reading it would fail.
    with (tmp_path / index_df.filter("first_doc_id = 0").first().file).open(
        "r+b"
    ) as file:
        file.write(b"oops")

    def read_offsets(*token_range: int) -> list[tuple]:
        tokens_df = token_files.read_token_files(spark, output_dir, *token_range)
        return to_sorted_tuples(tokens_df.select("doc_id", "start").collect())

    assert read_offsets(starts[5] - 1, starts[11]) == [
        (key, starts[key]) for key in range(4, 11)
    ]
    assert read_offsets(starts[19]) == [(19, starts[19])]
    assert read_offsets(5, 5) == []


def test_empty_input_writes_no_token_files(spark, no_docs, tmp_path):
    vocabulary = read_vocabulary(*queries.STREAM_TOKENIZER)
    assert (
        token_files.write_token_files(no_docs, str(tmp_path), vocabulary).count() == 0
    )
    assert token_files.read_token_files(spark, str(tmp_path)).count() == 0
    assert not list(tmp_path.glob("*.tokens"))


def test_reading_corrupt_file_raises_with_file_name_and_offset(spark, tmp_path):
    vocabulary = read_vocabulary(*queries.STREAM_TOKENIZER)
    token_files.write_token_files(
        make_documents_df(spark, [(1, prose(1))]), str(tmp_path), vocabulary
    )
    (file,) = tmp_path.glob("*.tokens")
    # Simulate corruption by overwriting the last four bytes.
    file.write_bytes(file.read_bytes()[:-4] + b"oops")
    with pytest.raises(Exception, match=f"{file.name} at byte 0"):
        token_files.read_token_files(spark, str(tmp_path)).collect()
