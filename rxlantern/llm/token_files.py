"""Store a corpus as a single stream of token ids in range-coded binary files.

A folder contains ``.tokens`` files, whose names sort in stream order, and an index of their blocks.
Each file is a sequence of blocks. A block holds complete documents and can be validated and decoded
independently:

    magic "RXT1" | documents u32 | table bytes u32 | body CRC-32 u32 | token ids CRC-32 u32
    table: zlib-compressed document id deltas, null-id flags and token counts, as i64
    encoded token ids: see ``range_coder``

All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr, greatest, least, lit, xxhash64

from rxlantern.llm import range_coder, shard_files
from rxlantern.llm.documents import doc_id, text_or_empty
from rxlantern.llm.shard_files import CorruptDataError
from rxlantern.llm.tokenizing import ID_TYPE, Vocabulary
from rxlantern.llm.workers import to_record_batch, map_batches
from rxlantern.operators.ranking import with_rank
from rxlantern.sources import files

BLOCK_TOKENS = 1 << 21

_MAGIC = b"RXT1"
_HEADER = struct.Struct("<4sIIII")
_BYTES_PER_READER = 16 << 20

_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "first_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)

Document = tuple[int | None, bytes]


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize texts, write the ids to a new folder in ``doc_id`` order, and return the index.

    A block is flushed once it reaches ``block_tokens``; documents are never split, however long.
    A null or empty text produces only the end-of-document token. Every row is written, including
    duplicates. Rows with the same id are ordered by text hash, and null ids sort last. Other
    columns are ignored. Empty input produces an empty index and no token files.
    """
    folder = shard_files.prepare_folder(docs.sparkSession, folder)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    partitioned_df = docs.select(doc_id(), text_or_empty()).repartitionByRange(
        *sort_keys
    )
    write_partition = partial(_write_file, folder, vocabulary, block_tokens)
    index_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys), write_partition, _INDEX_SCHEMA
    )
    return shard_files.commit_index(index_df, folder)


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (offset in the stream), ``n_tokens`` and ``ids``.

    If ``start`` or ``stop`` is given, return the complete documents that overlap the token range
    ``[start, stop)`` and read only their blocks. This lets training resume mid-stream. A checksum
    mismatch fails the job with ``CorruptDataError``.
    """
    end = least(expr("start + n_tokens"), lit(stop))
    in_range = greatest("start", lit(start)) < end
    index_df = shard_files.read_index(spark, folder)
    blocks_df = (
        with_rank(index_df, ["file", "offset"], accumulate="n_tokens")
        .withColumn("start", expr("running_total - n_tokens"))
        .filter(in_range)
        .select("file", "offset", "length", "start")
    )
    read_partition = partial(_read_blocks, files.qualify_path(spark, folder))
    partitioned_df = shard_files.partition_for_reading(blocks_df, _BYTES_PER_READER)
    return map_batches(partitioned_df, read_partition, _DOCUMENT_SCHEMA).filter(
        in_range
    )


def _write_file(
    folder: str,
    vocabulary: Vocabulary,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = shard_files.new_shard_name(".tokens")
    entries = []
    documents = vocabulary.encode(chain([first_batch], batches))
    with shard_files.create(folder, file_name) as file:
        for block_docs, num_tokens in _group_into_blocks(documents, block_tokens):
            block = pack_block(block_docs)
            entries.append(
                (
                    file_name,
                    file.tell(),
                    len(block),
                    block_docs[0][0],
                    len(block_docs),
                    num_tokens,
                )
            )
            file.write(block)
    yield to_record_batch(entries, _INDEX_SCHEMA)


def _group_into_blocks(
    documents: Iterable[Document], block_tokens: int
) -> Iterator[tuple[list[Document], int]]:
    block_docs, num_tokens = [], 0
    for document in documents:
        block_docs.append(document)
        num_tokens += len(document[1]) // ID_TYPE.itemsize
        if num_tokens >= block_tokens:
            yield block_docs, num_tokens
            block_docs, num_tokens = [], 0
    if block_docs:
        yield block_docs, num_tokens


def _read_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with shard_files.open_random_access(folder, entry["file"]) as file:
            block = file.read_at(entry["length"], entry["offset"])
        try:
            documents = unpack_block(block)
        except CorruptDataError as error:
            raise CorruptDataError(
                f"{entry['file']} at byte {entry['offset']}: {error}"
            ) from None
        doc_ids, token_ids = map(list, zip(*documents, strict=True))
        token_counts = np.fromiter(map(len, token_ids), np.int64) // ID_TYPE.itemsize
        starts = entry["start"] + np.cumsum(token_counts) - token_counts
        yield pa.record_batch(
            [doc_ids, starts, token_counts, token_ids], schema=_DOCUMENT_SCHEMA
        )


def pack_block(documents: list[Document]) -> bytes:
    token_ids = b"".join(tokens for _, tokens in documents)
    rows = [
        (key or 0, key is None, len(tokens) // ID_TYPE.itemsize)
        for key, tokens in documents
    ]
    columns = np.array(rows, "<i8").T
    columns[0] = np.diff(columns[0], prepend=0)
    table = zlib.compress(columns.tobytes())
    body = table + range_coder.encode(np.frombuffer(token_ids, ID_TYPE))
    checksums = zlib.crc32(body), zlib.crc32(token_ids)
    return _HEADER.pack(_MAGIC, len(documents), len(table), *checksums) + body


def unpack_block(block: bytes) -> list[Document]:
    if len(block) < _HEADER.size or not block.startswith(_MAGIC):
        raise CorruptDataError("no block of tokens starts here")
    _, num_docs, table_size, body_checksum, ids_checksum = _HEADER.unpack_from(block)
    body = block[_HEADER.size :]
    if zlib.crc32(body) != body_checksum:
        raise CorruptDataError("the stored bytes fail their checksum")
    decompressor = zlib.decompressobj()
    table = np.frombuffer(decompressor.decompress(body[:table_size]), np.uint8)
    if (
        not decompressor.eof
        or decompressor.unused_data
        or len(table) != 3 * 8 * num_docs
    ):
        raise CorruptDataError("the header does not fit the table of documents")
    id_deltas, null_flags, token_counts = table.view("<i8").reshape(3, num_docs)
    token_ids = range_coder.decode(body[table_size:])
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptDataError("the decoded ids fail their checksum")
    doc_ids = np.where(null_flags, None, np.cumsum(id_deltas)).tolist()
    tokens_per_doc = np.split(token_ids, np.cumsum(token_counts)[:-1])
    return list(zip(doc_ids, map(np.ndarray.tobytes, tokens_per_doc), strict=True))
