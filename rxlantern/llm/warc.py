"""Indexed web archives (WARC 1.1) that support reading selected records by byte range.

Each record is stored as a separate gzip member, as is conventional, so it can be read on its own.
The index is a table of each record's file, offset, length, URL and digest. It is built during the
write, or in a single pass over archives written by another tool. To read, filter the index and pass
the result to ``read_records`` or ``read_pages``, neither of which scans a full archive.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substr,
    unhex,
    when,
)

from rxlantern.llm import shard_files, warc_format
from rxlantern.llm.shard_files import CorruptDataError
from rxlantern.llm.warc_format import Record
from rxlantern.llm.workers import to_record_batch, chunk_bounds, map_batches
from rxlantern.operators.skew import skew_aware_join
from rxlantern.runtime import materialize
from rxlantern.sources import files

# Broadcast the table of duplicate payloads up to this size to avoid shuffling the pages.
MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_READER = 32 << 20
_ENTRIES_PER_BATCH = 10_000
_SUFFIX = ".warc.gz"

_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveOptions:
    """Options for writing archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. The writer rolls over to a new file
    after the record that brings the current one to at least ``file_bytes``. Records are timestamped
    with ``captured_at``, which defaults to the job's start time.
    """

    min_revisit_bytes: int = 0
    file_bytes: int = 1 << 30
    compression_level: int = 3
    captured_at: datetime | None = None


class Extent(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def write_archives(
    pages_df: DataFrame, folder: str, options: ArchiveOptions = ArchiveOptions()
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder; return the index.

    Among pages with identical payloads, the one with the largest id is written as the ``response``
    and the others as ``revisit`` records that refer to it. Rows tied for the largest id are all
    responses, and null ids sort lowest. Null html is written as an empty payload. A null or empty
    URL is written as ``about:blank``, and characters not allowed in a header are percent-encoded.
    Other columns are ignored. Empty input produces an empty index and no archive files.
    """
    folder = shard_files.prepare_folder(pages_df.sparkSession, folder)
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    url = make_valid_utf8("url").alias("url")
    rows = pages_df.select(col("page_id").cast("long"), url, payload)
    capture_time = (options.captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write_files, folder, options, capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index_df = map_batches(
        _with_revisit_targets(rows, options.min_revisit_bytes),
        write_partition,
        _INDEX_SCHEMA,
    )
    return shard_files.commit_index(index_df, folder)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively index the ``.warc.gz`` files in a folder, such as a crawl, without modifying it.

    Files are distributed across the executors and streamed. All record types are indexed, with
    nulls for missing fields. A folder with no archives produces an empty index. A file that is
    corrupt, truncated or not compressed per record fails the job with ``CorruptDataError``.
    """
    folder = files.qualify_path(spark, folder)
    listing_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    paths_df = listing_df.select(
        substr("path", lit(len(folder.rstrip("/")) + 2)).alias("file")
    )
    partitioned_df = paths_df.repartition(max(paths_df.count(), 1))
    return materialize(
        map_batches(partitioned_df, partial(_scan_files, folder), _INDEX_SCHEMA)
    )


def read_records(
    selected_df: DataFrame,
    folder: str,
    max_gap: int = 64 << 10,
    max_read: int = 4 << 20,
) -> DataFrame:
    """Read the record for each index row in ``selected_df``, batching I/O with ``coalesce_reads``.

    The output columns are read from the archives: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload``. A revisit has the digest
    and size of the full payload but a null ``payload``; use ``read_pages`` to resolve it. A corrupt
    record or a digest mismatch fails the job with ``CorruptDataError``.
    """
    extents_df = shard_files.partition_for_reading(
        selected_df.select(*Extent._fields), _BYTES_PER_READER
    )
    folder = files.qualify_path(selected_df.sparkSession, folder)
    return map_batches(
        extents_df, partial(_read_extents, folder, max_gap, max_read), _RECORD_SCHEMA
    )


def read_pages(selected_df: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Read ``selected_df`` like ``read_records``, and also resolve the payloads of revisits.

    Each payload comes from a response with the same digest anywhere in ``index``, selected or not,
    and stays null if there is none. That response is read once for all of its revisits.
    """
    is_revisit = col("record_type") == "revisit"
    digest_col = "payload_digest"
    revisit_counts_df = materialize(
        selected_df.filter(is_revisit).groupBy(digest_col).count()
    )
    responses_df = materialize(
        index.filter("record_type = 'response'")
        .groupBy(digest_col)
        .agg(F.min(struct(*Extent._fields)).alias("extent"))
        .join(revisit_counts_df, digest_col, "left_semi")
        .select("extent.*")
    )
    payloads_df = read_records(responses_df, folder).select(digest_col, "payload")
    revisits_df = read_records(selected_df.filter(is_revisit), folder).drop("payload")
    resolved_df = skew_aware_join(
        revisits_df,
        payloads_df,
        [digest_col],
        struct("page_id", "url"),
        "left",
        revisit_counts_df,
    )
    return read_records(selected_df.filter(~is_revisit), folder).unionByName(
        resolved_df
    )


def coalesce_reads(
    extents: Iterable[Extent], max_gap: int, max_read: int
) -> Iterator[list[Extent]]:
    """Group the sorted extents of one file into range reads.

    A read spans gaps of up to ``max_gap`` bytes and exceeds ``max_read`` bytes only when a single
    record does.
    """
    group: list[Extent] = []
    read_size = 0
    for extent in extents:
        gap = max(extent.offset - group[-1].end, 0) if group else 0
        if group and (gap > max_gap or read_size + gap + extent.length > max_read):
            yield group
            group, read_size, gap = [], 0, 0
        group.append(extent)
        read_size += gap + extent.length
    if group:
        yield group


def _with_revisit_targets(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column with the id and URL of the page each row revisits, or null."""
    hashed_df = rows.withColumn("content", unhex(sha2("payload", 256)))
    duplicates_df = materialize(
        hashed_df.filter(F.length("payload") >= min_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("count")
        )
        .filter("count > 1")
    )
    estimated_bytes = duplicates_df.agg(
        expr("sum(100 + coalesce(octet_length(original.url), 0))")
    ).first()[0]
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        joined_df = hashed_df.join(broadcast(duplicates_df), "content", "left")
    else:
        joined_df = skew_aware_join(
            hashed_df,
            duplicates_df,
            ["content"],
            "page_id",
            "left",
            sizes=duplicates_df,
        )
    is_revisit = expr("original.page_id IS DISTINCT FROM page_id")
    return joined_df.select(
        *rows.columns, when(is_revisit, col("original")).alias("original")
    )


def _to_index_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield to_record_batch(batch, _INDEX_SCHEMA)


def _index_entry(extent: Extent, record: Record) -> tuple:
    return (
        *extent,
        record.url,
        record.payload_digest,
        record.record_type,
        record.page_id,
    )


def _write_files(
    folder: str, options: ArchiveOptions, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def write_file(file_name: str, pages: Iterable[dict]) -> Iterator[tuple]:
        with shard_files.create(folder, file_name) as file:
            for page in pages:
                record, member = warc_format.pack(page, date, options.compression_level)
                extent = Extent(file_name, file.tell(), len(member))
                file.write(member)
                yield _index_entry(extent, record)
                if extent.end >= options.file_bytes:
                    break

    pending_pages = (
        page
        for batch in batches
        for start, end in chunk_bounds(batch["payload"])
        for page in batch[start:end].to_pylist()
    )
    for first_page in pending_pages:
        yield from _to_index_batches(
            write_file(
                shard_files.new_shard_name(_SUFFIX), chain([first_page], pending_pages)
            )
        )


def _scan_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def scan_file(file_name: str) -> Iterator[tuple]:
        offset = 0
        with shard_files.open_sequential(folder, file_name) as file:
            try:
                for record, length in warc_format.scan(file):
                    yield _index_entry(Extent(file_name, offset, length), record)
                    offset += length
            except warc_format.PARSE_ERRORS as error:
                raise CorruptDataError(
                    f"{file_name} at byte {offset}: {error}"
                ) from error

    for file_name in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        yield from _to_index_batches(scan_file(file_name))


def _read_extents(
    folder: str, max_gap: int, max_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    extents = (Extent(**row) for batch in batches for row in batch.to_pylist())
    for file_name, file_extents in groupby(extents, attrgetter("file")):
        with shard_files.open_random_access(folder, file_name) as file:
            for group in coalesce_reads(file_extents, max_gap, max_read):
                start = group[0].offset
                data = file.read_at(group[-1].end - start, start)
                records = [
                    _unpack_record(
                        data[extent.offset - start : extent.end - start], extent
                    )
                    for extent in group
                ]
                yield to_record_batch(records, _RECORD_SCHEMA)


def _unpack_record(member: bytes, extent: Extent) -> Record:
    try:
        return warc_format.unpack(member)
    except warc_format.PARSE_ERRORS as error:
        raise CorruptDataError(
            f"{extent.file} at byte {extent.offset}: {error}"
        ) from error
