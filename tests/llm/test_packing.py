"""Tests for multiway Karmarkar-Karp partitioning and packing each token exactly once."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxlantern.llm import packing, queries
from rxlantern.llm.packing import (
    SequencePacker,
    pack_balanced_bins,
    karmarkar_karp_partition,
)
from rxlantern.llm.tables import read_vocabulary
from rxlantern.llm.tokenizing import ID_TYPE
from rxlantern.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, read_texts_by_id
from tests.llm.test_token_files import reference_token_ids


def encode_with_separator(text: str | None) -> np.ndarray:
    return np.array(
        [*reference_token_ids(text, queries.PACKING_TOKENIZER[0]), 0], ID_TYPE
    )


def reference_differencing_loads(sizes: list[int], num_bins: int) -> list[int]:
    partitions = [[0] * (num_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        widest, second_widest = partitions.pop(), partitions.pop()
        partitions.append(
            sorted(a + b for a, b in zip(widest, reversed(second_widest), strict=True))
        )
    return partitions[0]


def check_sequence_lengths(pieces) -> list[int]:
    """Assert that each sequence's pieces are contiguous, and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


def test_karmarkar_karp_matches_textbook_example():
    assert sorted(load for load, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 20, 60])
def test_karmarkar_karp_matches_reference_implementation(count):
    sizes = np.random.default_rng(count).integers(1, 10**9, 50).tolist()
    loads = sorted(load for load, _ in karmarkar_karp_partition(sizes, count))
    assert loads == [
        load for load in reference_differencing_loads(sizes, count) if load
    ]


def test_bin_count_increases_until_no_bin_exceeds_capacity():
    assert len(pack_balanced_bins([8, 7, 6, 5, 4], capacity=16)) == 2
    assert len(pack_balanced_bins([8, 7, 6, 5, 4], capacity=15)) == 3
    assert len(pack_balanced_bins([6] * 10, capacity=10)) == 10
    assert pack_balanced_bins([], capacity=10) == []
    with pytest.raises(ValueError):
        pack_balanced_bins([11], capacity=10)


@given(st.lists(st.integers(1, 150), max_size=60), st.sampled_from([1, 8, 64]))
@settings(deadline=None)
def test_every_token_is_packed_exactly_once(lengths, min_gap):
    docs = [
        (i, np.arange(size, dtype=ID_TYPE).tobytes()) for i, size in enumerate(lengths)
    ]
    sequences = list(SequencePacker(64, min_gap, pool_size=25).sequences(docs))
    assert all(0 < sum(piece.length for piece in pieces) <= 64 for pieces in sequences)
    pieces = sorted(piece for sequence in sequences for piece in sequence)
    for doc_id, ids in docs:
        assert b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id) == ids
    assert all(np.frombuffer(piece.ids, ID_TYPE)[0] == piece.start for piece in pieces)
    if min_gap == 64:
        assert len(pieces) == sum(-(-size // 64) for size in lengths)


def test_packs_entire_corpus_with_low_padding(spark, small):
    pieces = queries.packed_sequences(spark, small).orderBy("start").collect()
    ids_by_doc = {
        doc_id: encode_with_separator(text)
        for doc_id, text in read_texts_by_id(small).items()
    }
    packed_counts = defaultdict(int)
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = check_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.985 * 1024


def test_packs_and_assembles_edge_case_rows(odd_docs, no_docs):
    vocabulary = read_vocabulary(*queries.PACKING_TOKENIZER)
    pieces_df = packing.pack(odd_docs, vocabulary)
    assert max(check_sequence_lengths(pieces_df.drop("ids").collect())) <= 1024
    sequences = packing.assemble_sequences(pieces_df).collect()
    actual = np.concatenate(
        [np.frombuffer(row.ids, ID_TYPE, row.n_tokens) for row in sequences]
    )
    expected = np.concatenate(
        [encode_with_separator(text) for _, text in EDGE_CASE_ROWS]
    )
    assert np.array_equal(np.sort(actual), np.sort(expected))
    assert all(sequence.offsets[0] == 0 for sequence in sequences)
    assert packing.pack(no_docs, vocabulary).count() == 0


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    placements = [(1, 2, [7]), (1, 0, [5, 6]), (2, 0, [1, 2, 3, 4])]
    rows = [
        (seq_id, offset, len(ids), np.array(ids, ID_TYPE).tobytes())
        for seq_id, offset, ids in placements
    ]
    pieces_df = create_local_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = sorted(
        packing.assemble_sequences(pieces_df, capacity=8, pad_id=9).collect()
    )
    actual = [
        (np.frombuffer(row.ids, ID_TYPE).tolist(), row.offsets) for row in sequences
    ]
    assert actual == [([5, 6, 7, 9, 9, 9, 9, 9], [0, 2]), ([1, 2, 3, 4], [0])]
