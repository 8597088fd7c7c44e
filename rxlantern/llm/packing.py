"""Pack documents into training sequences using Karmarkar-Karp multiway differencing."""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from rxlantern.llm.documents import doc_id, text_or_empty
from rxlantern.llm.tokenizing import ID_TYPE, Vocabulary
from rxlantern.llm.workers import to_record_batch, map_batches

_TOKENS_PER_BATCH = 1 << 20
_SEQUENCE_BITS = 32

_PIECE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# A bin's load (total size) and the indices of its items.
Bin = tuple[int, list[int]]


def karmarkar_karp_partition(sizes: Sequence[int], n_bins: int) -> list[Bin]:
    """Balance items across ``n_bins`` bins using the largest differencing method.

    Each item starts as its own partition. The two partitions with the largest difference between
    their heaviest and lightest bins are merged, pairing heavy bins with light ones, until one
    remains. A partition is a heap of its non-empty bins, so merge cost scales with the smaller side.
    """
    queue = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tiebreak, max_load, larger = heapq.heappop(queue)
        _, _, other_max_load, smaller = heapq.heappop(queue)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort()
        # Each side's heaviest bins pair with empty bins; the rest are paired in reverse load order.
        for i in reversed(range(len(larger) + len(smaller) - n_bins)):
            load, items = heapq.heappop(larger)
            smaller[i] = (load + smaller[i][0], items + smaller[i][1])
        for bin_ in smaller:
            heapq.heappush(larger, bin_)
        max_load = max(max_load, other_max_load, max(smaller)[0])
        min_load = larger[0][0] if len(larger) == n_bins else 0
        heapq.heappush(queue, (min_load - max_load, tiebreak, max_load, larger))
    return queue[0][3] if queue else []


def pack_balanced_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items into balanced bins, growing from the minimum bin count until none overflows."""
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError(f"Sizes must lie between 1 and {capacity}")
    n_bins = math.ceil(sum(sizes) / capacity)
    while True:
        bins = karmarkar_karp_partition(sizes, n_bins)
        overflow = sum(max(0, load - capacity) for load, _ in bins)
        if not overflow:
            return bins
        n_bins += max(math.ceil(overflow / capacity), n_bins // 100)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        """Return a slice of up to ``length`` tokens starting at ``offset``."""
        ids = self.ids[offset * ID_TYPE.itemsize : (offset + length) * ID_TYPE.itemsize]
        n_tokens = len(ids) // ID_TYPE.itemsize
        return Piece(self.doc_id, self.doc_tokens, self.start + offset, n_tokens, ids)


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents into sequences of up to ``capacity`` tokens.

    Long documents are first split into as many full sequences as possible. The remainders are
    pooled, ``pool_size`` at a time, and bin-packed without splitting. Balanced bins are all slightly
    underfilled, so the lightest few are then split to fill gaps of at least ``min_gap`` in the
    others. If ``min_gap`` equals ``capacity``, a document that fits in one sequence is never split.
    """

    capacity: int = 1024
    min_gap: int = 32
    pool_size: int = 2048

    def sequences(
        self, documents: Iterable[tuple[int | None, bytes]]
    ) -> Iterator[list[Piece]]:
        pool = []
        for document_id, ids in documents:
            n_tokens = len(ids) // ID_TYPE.itemsize
            document = Piece(document_id, n_tokens, 0, n_tokens, ids)
            for offset in range(0, n_tokens, self.capacity):
                piece = document.part(offset, self.capacity)
                if piece.length == self.capacity:
                    yield [piece]
                else:
                    pool.append(piece)
            if len(pool) >= self.pool_size:
                yield from self._balance(pool)
                pool = []
        yield from self._balance(pool)

    def _balance(self, pool: list[Piece]) -> list[list[Piece]]:
        bins = sorted(
            pack_balanced_bins([piece.length for piece in pool], self.capacity)
        )
        gaps = [
            self.capacity - load
            for load, _ in bins
            if self.capacity - load >= self.min_gap
        ]
        # Splitting a bin removes its gap and moves its load into other gaps: ``capacity`` in total.
        n_split_bins = sum(gaps) // self.capacity
        fillers = [pool[item] for _, items in bins[:n_split_bins] for item in items]
        sequences = [[pool[item] for item in items] for _, items in bins[n_split_bins:]]
        for pieces, gap in zip(sequences, gaps[n_split_bins:], strict=False):
            while gap and fillers:
                piece = fillers.pop()
                if piece.length > gap:
                    fillers.append(piece.part(gap, piece.length))
                pieces.append(piece.part(0, gap))
                gap -= pieces[-1].length
        return sequences


def pack(
    docs: DataFrame, vocabulary: Vocabulary, packer: SequencePacker = SequencePacker()
) -> DataFrame:
    """Tokenize and pack all texts into pieces, one per row, covering every token exactly once.

    Each piece is placed at ``offset`` in ``sequence_id``. Its ``ids`` hold ``length`` tokens from
    position ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens in total. Partitions
    are sorted by id and text hash and packed independently, so there is no shuffle and task retries
    are deterministic. Sequence ids are unique but not consecutive.

    Null or empty text yields only the end-of-document token. Every row is packed, including
    duplicate rows and rows with a null id. Other columns are ignored; empty input returns no rows.
    """
    df = docs.select(doc_id(), text_or_empty()).sortWithinPartitions(
        "doc_id", xxhash64("text")
    )
    return map_batches(df, partial(_pack_partition, vocabulary, packer), _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one training row per sequence, with ``ids``, ``n_tokens`` and piece ``offsets``.

    The ids are padded to ``capacity`` unless ``n_tokens`` is a power of two, which batches well.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    length = expr(
        f"int(if(bit_count(n_tokens) = 1, n_tokens, greatest(n_tokens, {capacity})))"
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    padded_ids = rpad(concatenated_ids, length * ID_TYPE.itemsize, padding).alias("ids")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id", padded_ids, "n_tokens", col("pieces.offset").alias("offsets")
        )
    )


def _pack_partition(
    vocabulary: Vocabulary, packer: SequencePacker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    rows = _iter_piece_rows(
        packer.sequences(vocabulary.encode(batches)), first_sequence_id
    )
    while batch := list(islice(rows, math.ceil(_TOKENS_PER_BATCH / packer.capacity))):
        yield to_record_batch(batch, _PIECE_SCHEMA)


def _iter_piece_rows(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in pieces:
            yield sequence_id, offset, *piece
            offset += piece.length
