"""Case-folded character arrays for vectorised hashing of words and n-grams."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_CHARS = 1 << 16

_MULTIPLIER = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64

# All letters, digits and marks used in words are in the first four Unicode planes.
_WORD_PLANES_END = 4 << 16


@cache
def _case_fold_table() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters, digits and marks, otherwise zero."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[:_WORD_PLANES_END] = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LNM" else 0
        for char in map(chr, range(_WORD_PLANES_END))
    ]
    return table


class NormalizedTexts:
    """A batch of texts, concatenated and lowercased, with non-word characters mapped to zero.

    A zero separator precedes each text and follows the last; ``bounds`` holds their offsets.
    """

    def __init__(self, texts: pa.StringArray):
        strings = texts.to_pylist()
        self._joined = "\n".join(["", *strings, ""])
        self.bounds = np.cumsum([0, *(len(text) + 1 for text in strings)])

    def parts(self, lookahead: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(start offset, chunk)`` pairs, with chunks sized to fit the CPU cache.

        Each chunk has ``CHUNK_CHARS`` characters, regardless of word boundaries, plus ``lookahead``
        characters of overlap with the next chunk.
        """
        for start in range(0, len(self._joined) - 1, CHUNK_CHARS):
            encoded = self._joined[start : start + CHUNK_CHARS + lookahead].encode(
                "utf-32-le"
            )
            yield start, _case_fold_table().take(np.frombuffer(encoded, "<u4"))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each position."""
        return self.bounds.searchsorted(positions, "right") - 1


class WordBatch(NamedTuple):
    """Parallel arrays of each word's hash, row index and character offsets within its text."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hashed_words(texts: pa.StringArray) -> WordBatch:
    """Hash all words in a batch using differences of polynomial hash prefix sums."""
    normalized, chunks = NormalizedTexts(texts), []
    for offsets, prefix_sums, scales in _iter_word_boundaries(normalized):
        hashes = mix64((prefix_sums[1::2] - prefix_sums[::2]) * scales[::2])
        chunks.append(
            (hashes, offsets[::2].astype(np.int64), offsets[1::2].astype(np.int64))
        )
    hashes, starts, ends = map(np.concatenate, zip(*chunks, strict=True))
    rows = np.repeat(
        np.arange(len(texts)), np.diff(starts.searchsorted(normalized.bounds))
    )
    return WordBatch(
        hashes, rows, starts - normalized.bounds[rows], ends - normalized.bounds[rows]
    )


def _iter_word_boundaries(normalized: NormalizedTexts) -> Iterator[np.ndarray]:
    """Yield one array per chunk with the boundaries of the words that end in that chunk.

    Each word has two columns: one just before its start and one at its end. The rows are the
    offset, the prefix sum at that offset, and the factor that makes the hash position-independent.
    """
    powers, inverse_powers = _hash_powers()
    total, carry = 0, np.empty((3, 0), np.uint64)
    for offset, chars in normalized.parts(lookahead=1):
        idx = np.flatnonzero(np.diff(chars != 0))
        prefix_sums = np.cumsum(chars[:-1] * powers[: len(chars) - 1])
        shift = pow(_MULTIPLIER, offset, _MODULUS)
        inv_shift = pow(_MULTIPLIER, -offset, _MODULUS)
        current = (
            offset + idx.view(np.uint64),
            total + shift * prefix_sums[idx],
            inv_shift * inverse_powers[idx],
        )
        boundaries = np.hstack([carry, current])
        complete, carry = np.hsplit(boundaries, [boundaries.shape[1] // 2 * 2])
        total = (total + shift * int(prefix_sums[-1])) % _MODULUS
        yield complete


@cache
def _hash_powers() -> list[np.ndarray]:
    """Return the first ``CHUNK_CHARS`` powers of the multiplier and of its modular inverse."""
    bases = _MULTIPLIER, pow(_MULTIPLIER, -1, _MODULUS)
    return [np.cumprod(np.full(CHUNK_CHARS, base, np.uint64)) for base in bases]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function to each value."""
    mixed = values.astype(np.uint64)
    for shift in (32, 29):
        mixed = (mixed ^ mixed >> shift) * _MULTIPLIER
    return mixed ^ mixed >> 32
