"""Word shingle hashing."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

from rxlantern.llm.workers import CHUNK_BYTES

# Matches the seed of Spark's xxhash64, so the same hashes can be computed in SQL.
SEED = 42

_WHITE_SPACE = re.compile(rb"\s")


def iter_text_chunks(text: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Yield chunks that end on word boundaries, so long texts can be processed incrementally."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + chunk_bytes):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def shingle_hashes(
    text: bytes, shingle_words: int, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all space-joined ``shingle_words``-word shingles, chunk by chunk.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words produces a single shingle, and one with no words produces none.
    Shingles that span a chunk boundary are included.
    """
    words, has_full_shingle = [], False
    for chunk in iter_text_chunks(text, chunk_bytes):
        words += chunk.lower().split()
        if (num_shingles := len(words) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", num_shingles
            )
            words, has_full_shingle = words[num_shingles:], True
    if words and not has_full_shingle:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], "<u8")
