"""Test the WARC format, indexing and byte-range reads using synthetic pages."""

import base64
import gzip
import hashlib
import io
from email.parser import BytesHeaderParser
from itertools import accumulate
from pathlib import Path

import pytest

from rxlantern.llm import queries, warc
from rxlantern.llm.tables import read_table
from rxlantern.llm.warc import ArchiveOptions, Extent, coalesce_reads
from rxlantern.runtime import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    to_sorted_tuples,
    prose,
    with_conflicting_columns,
)

RECORD_LIKE_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (5, "http://a.example/5", "<p>same</p>"),
    (5, "http://a.example/5", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://a.example/é \r\nWARC-Type: revisit", RECORD_LIKE_TEXT),
    (6, "http://a.example/long", LONG_TEXT),
    (None, "http://a.example/alone", "<p>alone</p>"),
]


def make_pages_df(spark, rows, partitions: int = 2):
    return create_local_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(partitions)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_external_record(record_type: str, block: bytes, *fields: str) -> bytes:
    """Build a gzipped record as a third-party tool might: WARC 1.0 with lowercase header names."""
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type:{record_type}",
            f"content-length: {len(block)}",
            *fields,
        ]
    )
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


URL = "http://b.example/"
HTTP_WARC_HEADERS = "content-type: application/http", f"warc-target-uri: {URL}"
PAYLOAD_DIGEST_HEADER = f"warc-payload-digest: sha1:{digest('hi').lower()}"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_BODY = b"2\r\nhi\r\n0\r\n\r\n"

# Gzipped records, each paired with its expected URL, type, digest, size and payload.
CRAWL_CASES = [
    (
        make_external_record("warcinfo", b"a: b"),
        (None, "warcinfo", digest("a: b"), 4, b"a: b"),
    ),
    (
        make_external_record("request", b"GET / HTTP/1.1\r\n\r\n", *HTTP_WARC_HEADERS),
        (URL, "request", digest(""), 0, b""),
    ),
    (
        make_external_record(
            "response",
            b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\nno colon\r\n\r\nhi",
            *HTTP_WARC_HEADERS,
        ),
        (URL, "response", digest("hi"), 2, b"hi"),
    ),
    (
        make_external_record(
            "response",
            CHUNKED_HEADERS + CHUNKED_BODY,
            *HTTP_WARC_HEADERS,
            PAYLOAD_DIGEST_HEADER,
        ),
        (URL, "response", digest("hi"), len(CHUNKED_BODY), CHUNKED_BODY),
    ),
    (
        make_external_record("revisit", b"", *HTTP_WARC_HEADERS, PAYLOAD_DIGEST_HEADER),
        (URL, "revisit", digest("hi"), None, None),
    ),
]


def read_warc_sequentially(path: Path):
    """Yield each record's headers and block without the index, as a standard WARC reader would."""
    stream = io.BytesIO(gzip.decompress(path.read_bytes()))
    while version := stream.readline():
        assert version == b"WARC/1.1\r\n"
        headers = BytesHeaderParser().parsebytes(
            b"".join(iter(stream.readline, b"\r\n"))
        )
        yield headers, stream.read(int(headers["Content-Length"]))
        assert stream.read(4) == b"\r\n\r\n"


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(warc, "MAX_BROADCAST_BYTES", broadcast_bytes)
    index_df = warc.write_archives(
        with_conflicting_columns(make_pages_df(spark, EDGE_CASE_PAGES)), str(tmp_path)
    )
    records = warc.read_records(index_df, str(tmp_path)).drop("url").collect()
    expected = []
    for (page_id, _, html), original_id in zip(
        EDGE_CASE_PAGES, [5, 0, 0, 5, 3, 0, 0, 0, 0], strict=True
    ):
        payload = (html or "").encode()
        type_and_ref = ("revisit", original_id) if original_id else ("response", None)
        expected.append(
            (
                page_id,
                *type_and_ref,
                digest(html),
                len(payload),
                None if original_id else payload,
            )
        )
    assert to_sorted_tuples(records) == to_sorted_tuples(expected)


def test_archives_are_valid_warc_and_revisits_reference_original_response(
    spark, tmp_path
):
    index = warc.write_archives(
        make_pages_df(spark, EDGE_CASE_PAGES), str(tmp_path)
    ).collect()
    records = [
        record
        for file in tmp_path.glob("*.warc.gz")
        for record in read_warc_sequentially(file)
    ]
    assert len(records) == len(index) == len(EDGE_CASE_PAGES)
    responses = {
        h["WARC-Record-ID"]: h for h, _ in records if h["WARC-Type"] == "response"
    }
    for headers, block in records:
        assert len(headers.get_all("WARC-Type")) == 1 and block.startswith(
            b"HTTP/1.1 200 OK\r\n"
        )
        if headers["WARC-Type"] == "revisit":
            original = responses[headers["WARC-Refers-To"]]
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == headers["WARC-Refers-To-Target-URI"]
    for entry in index:
        compressed = (tmp_path / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        record = gzip.decompress(compressed).decode()
        assert (
            f"URI: {entry.url}\r\n" in record
            and f"sha1:{entry.payload_digest}\r\n" in record
        )


def test_options_control_revisit_threshold_and_file_rollover(spark, tmp_path):
    options = ArchiveOptions(min_revisit_bytes=1, file_bytes=1)
    index_df = warc.write_archives(
        make_pages_df(spark, EDGE_CASE_PAGES), str(tmp_path), options
    )
    assert {
        row.page_id for row in index_df.filter("record_type = 'revisit'").collect()
    } == {1, None}
    assert len(list(tmp_path.glob("*.warc.gz"))) == len(EDGE_CASE_PAGES)


def test_coalesce_reads_respects_max_gap_and_max_read():
    spans = [
        (0, 10),
        (10, 10),
        (25, 10),
        (100, 10),
        (110, 45),
        (155, 500),
        (655, 1),
        (655, 1),
    ]
    batches = coalesce_reads(
        [Extent("file", *span) for span in spans], max_gap=5, max_read=50
    )
    offsets = [[extent.offset for extent in batch] for batch in batches]
    assert offsets == [[0, 10, 25], [100], [110], [155], [655, 655]]


def test_read_records_parses_only_selected_records_and_detects_corruption(
    spark, tmp_path
):
    rows = [(key, f"http://a.example/{key}", prose(key)) for key in range(60)]
    index_df = warc.write_archives(make_pages_df(spark, rows, 1), str(tmp_path))
    corrupt_entry = index_df.filter("page_id = 31").first()
    # Simulate corruption in the middle of one record.
    with (tmp_path / corrupt_entry.file).open("r+b") as file:
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(b"oops")
    actual = warc.read_records(
        index_df.filter("page_id % 3 = 0"), str(tmp_path)
    ).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in actual)
        == rows[::3]
    )
    with pytest.raises(Exception, match=f"at byte {corrupt_entry.offset}"):
        warc.read_records(index_df, str(tmp_path)).collect()


def test_index_archives_rebuilds_written_index(spark, tmp_path):
    output_dir = f"{tmp_path}/a folder"
    options = ArchiveOptions(file_bytes=1000)
    written_index = warc.write_archives(
        make_pages_df(spark, EDGE_CASE_PAGES), output_dir, options
    ).collect()
    assert to_sorted_tuples(
        warc.index_archives(spark, output_dir).collect()
    ) == to_sorted_tuples(written_index)


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    members = [member for member, _ in CRAWL_CASES]
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "100%.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "notes.txt").write_text("no archive")
    index_df = warc.index_archives(spark, f"{tmp_path}/")
    lengths = list(map(len, members))
    extents = zip(accumulate([0, *lengths]), lengths, strict=False)
    indexed_extents = to_sorted_tuples(index_df.select(*Extent._fields).collect())
    assert indexed_extents == [("day 1/100%.warc.gz", *extent) for extent in extents]
    records = (
        warc.read_records(index_df, str(tmp_path))
        .drop("page_id", "refers_to")
        .collect()
    )
    assert to_sorted_tuples(records) == to_sorted_tuples(
        record for _, record in CRAWL_CASES
    )


# Each case is a deliberately corrupted record and its expected error message.
@pytest.mark.parametrize(
    ("stored", "complaint"),
    [
        (CRAWL_CASES[1][0][:-5], "ends within a record"),
        (gzip.compress(gzip.decompress(CRAWL_CASES[1][0] * 2)), "not one whole record"),
        (
            make_external_record(
                "resource", b"other", f"warc-payload-digest: sha1:{digest('hi')}"
            ),
            "its digest",
        ),
    ],
    ids=["cut short", "compressed as a whole", "wrong digest"],
)
def test_index_archives_reports_file_and_offset_of_corruption(
    spark, tmp_path, stored, complaint
):
    (tmp_path / "crawl.warc.gz").write_bytes(CRAWL_CASES[0][0] + stored)
    with pytest.raises(
        Exception,
        match=f"crawl.warc.gz at byte {len(CRAWL_CASES[0][0])}: .*{complaint}",
    ):
        warc.index_archives(spark, str(tmp_path))


def test_read_pages_resolves_revisit_payloads_from_unselected_responses(
    spark, tmp_path
):
    rows = EDGE_CASE_PAGES + [
        (key, f"http://a.example/{key}", "<p>hot</p>") for key in range(10, 600)
    ]
    index_df = warc.write_archives(make_pages_df(spark, rows), str(tmp_path))
    selected_df = index_df.filter("page_id IS NULL OR page_id NOT IN (3, 599)")
    actual = (
        warc.read_pages(selected_df, index_df, str(tmp_path))
        .select("page_id", "payload")
        .collect()
    )
    expected = [
        (key, (html or "").encode()) for key, _, html in rows if key not in (3, 599)
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    orphan_df = index_df.filter("page_id = 1")
    (unresolved,) = warc.read_pages(orphan_df, orphan_df, str(tmp_path)).collect()
    assert unresolved.payload is None


def test_corpus_pages_round_trip(spark, small):
    rows = read_table(spark, small, "pages").collect()
    expected = [
        (r.page_id, len(r.html.encode()), digest(r.html), "response", None)
        for r in rows
    ]
    assert to_sorted_tuples(
        queries.archived_pages(spark, small).drop("url").collect()
    ) == sorted(expected)


def test_empty_input_writes_no_archives(spark, tmp_path):
    index_df = warc.write_archives(make_pages_df(spark, []), str(tmp_path))
    assert warc.read_records(index_df, str(tmp_path)).count() == 0
    assert not list(tmp_path.glob("*.warc.gz"))
    assert warc.index_archives(spark, str(tmp_path)).count() == 0
