"""Tokenize texts with the ``tokenizers`` library, caching the token ids of repeated words.

Texts are pre-tokenized into pieces at boundaries where the tokenizer would split anyway. Each
distinct piece is tokenized once and cached, and the ids are reassembled with Arrow. Token ids are
serialized as little-endian uint32 binary values; decode with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rxlantern.llm.workers import chunk_bounds

ID_TYPE = np.dtype("<u4")

# A worker process clears its cache when the cached pieces and their ids exceed this size.
MAX_REMEMBERED_BYTES = 48 << 20

_CHUNK_BYTES = 6 << 20
_CALL_BYTES = 1 << 16

# Byte classes for finding split points. _SOLID bytes start a guaranteed non-whitespace character.
_SPACE, _SOLID, _ALPHANUMERIC, _STOP = 1, 2, 4, 8
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_CLASS_FLAGS = bytes(
    _SPACE * (byte in b" \n")
    + _SOLID * (0x20 < byte != 0x7F and byte not in _UNICODE_SPACE_LEAD_BYTES)
    + _ALPHANUMERIC * bytes([byte]).isalnum()
    + _STOP * (byte in b".,!?;:\n")
    for byte in range(256)
)

# Covers every kind of split point, to check whether a tokenizer is compatible with them.
_PROBE_TEXT = (
    "In the end,  it's 1,000.50 of the U.S. total;\nnot\n\n  \t so: 'é ́x'!? Yes...\r\n"
    "a.\n\nb:\nhttp://example.com/x?y    z \n 中文 ΟΔΟΣ. "
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition to ship to executors, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, bytes]]:
        """Yield each row's ``doc_id`` and token ids, ending in ``end_id``. Texts cannot be null."""
        encoder = _get_encoder(self.definition)
        end_token = np.array([self.end_id], ID_TYPE).tobytes()
        for batch in batches:
            for start, stop in chunk_bounds(batch["text"], _CHUNK_BYTES):
                encoded = encoder.encode(batch["text"][start:stop])
                for doc_id, ids in zip(
                    batch["doc_id"][start:stop], encoded, strict=True
                ):
                    yield doc_id.as_py(), ids.as_py() + end_token
            # Arrow's memory pool would otherwise retain the buffers freed as the cache grows.
            pa.default_memory_pool().release_unused()


class PieceEncoder:
    """Cached, batched equivalent of ``tokenizer.encode(text, add_special_tokens=False).ids``.

    Falls back to tokenizing whole texts if a probe shows that tokens can span the split points.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._forget()
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [_PROBE_TEXT, *(f"a  {token} b{token}." for token in added_tokens)]
        )
        self._can_cut = self._by_pieces(probes).equals(self._tokenize(probes))

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        texts = texts.cast(pa.string())
        return self._by_pieces(texts) if self._can_cut else self._tokenize(texts)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def _by_pieces(self, texts: pa.StringArray) -> pa.BinaryArray:
        pieces, piece_offsets = _pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        offsets, data = _to_buffers(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return _from_buffers(pa.binary(), offsets[piece_offsets], data)

    def _look_up(self, distinct_pieces: pa.StringArray) -> pa.BinaryArray:
        if self._pieces.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = distinct_pieces.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._tokenize(new_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return self._ids.take(cache_indices)

    def _tokenize(self, texts: pa.StringArray) -> pa.BinaryArray:
        chunks = []
        for start, end in chunk_bounds(texts, _CALL_BYTES):
            strings = texts[start:end].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            offsets = np.cumsum([0, *map(len, ids)]) * ID_TYPE.itemsize
            data = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            chunks.append(_from_buffers(pa.binary(), offsets, data))
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> PieceEncoder:
    """Return this worker's encoder, single-threaded by default as Spark runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(Tokenizer.from_str(definition))


def _pretokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into pieces. Return the pieces and each text's offset into them, plus the total.

    Splits occur before a space or newline followed by a ``_SOLID`` byte, and before a ``_STOP``
    byte (punctuation or newline) that follows a letter or digit. Scripts written without spaces
    are therefore split into lines.
    """
    offsets, data = _to_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_FLAGS), np.uint8)
    pair_flags = (byte_classes[:-1] << 1) & byte_classes[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (pair_flags & _SOLID) != 0
    # Ignore the lookahead from a text's last byte, since it reads into the next text.
    is_split[offsets - 1] = False
    is_split[1:-1] |= (pair_flags & _STOP) != 0
    is_split[offsets] = True
    split_points = np.flatnonzero(is_split)
    return _from_buffers(pa.string(), split_points, data), np.searchsorted(
        split_points, offsets
    )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data buffer of a string or binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _from_buffers(kind: pa.DataType, offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)
