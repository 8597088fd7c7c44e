"""Serialization and parsing of WARC records, each stored as a separate gzip member."""

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 15
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LABELLED_SHA1 = re.compile("SHA-?1:([A-Z2-7]{32})")

# Exceptions raised when decompressing or parsing a malformed record.
PARSE_ERRORS = (zlib.error, KeyError, ValueError)


class Record(NamedTuple):
    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def pack(page: dict, date: str, compression_level: int) -> tuple[Record, bytes]:
    """Return a page's record and compressed bytes. A page with an ``original`` is a revisit."""
    payload = page["payload"]
    original = page["original"]
    record = Record(
        page_id=page["page_id"],
        url=_target_uri(page["url"]),
        record_type="revisit" if original else "response",
        refers_to=original["page_id"] if original else None,
        payload_digest=_payload_digest(payload),
        payload_bytes=len(payload),
        payload=None if original else payload,
    )
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(page, record.payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "Page-ID": record.page_id,
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, record.payload_digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": record.refers_to,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return (
        record,
        compressor.compress(
            _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE
        )
        + compressor.flush(),
    )


def unpack(member: bytes) -> Record:
    """Decompress and parse the record in a single gzip member."""
    return _parse_record(zlib.decompress(member, _GZIP_WBITS))


def scan(file: BinaryIO) -> Iterator[tuple[Record, int]]:
    """Yield each record in an archive with its compressed length, loading one record at a time."""
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise ValueError("the file ends within a record")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield _parse_record(b"".join(chunks)), length


def _parse_record(content: bytes) -> Record:
    """Parse a record. The payload is the raw HTTP body, or the whole block for non-HTTP content."""
    warc_headers, body = _parse_headers(content)
    record_type = warc_headers["warc-type"]
    length = int(warc_headers["content-length"])
    if len(body) < length or body[length:].strip():
        raise ValueError("the gzip member is not one whole record")
    is_http = warc_headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _parse_headers(body[:length]) if is_http else ({}, body[:length])
    )
    digest_match = _LABELLED_SHA1.fullmatch(
        warc_headers.get("warc-payload-digest", "").upper()
    )
    if record_type == "revisit":
        digest = digest_match and digest_match[1]
        size = _get_int_header(http_headers, "content-length")
        payload = None
    else:
        digest = digest_match[1] if digest_match else _payload_digest(payload)
        size = len(payload)
        # Skip validation for chunked bodies: crawlers differ on whether the digest covers framing.
        if (
            digest_match
            and "transfer-encoding" not in http_headers
            and _payload_digest(payload) != digest
        ):
            raise ValueError("the payload does not match its digest")
    page_id = _get_int_header(warc_headers, "page-id")
    refers_to = _get_int_header(warc_headers, "refers-to-page-id")
    return Record(
        page_id,
        warc_headers.get("warc-target-uri"),
        record_type,
        refers_to,
        digest,
        size,
        payload,
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic id, so a task writing a revisit can derive its response's id."""
    name = repr((page["page_id"], page["url"], digest, date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    header_bytes, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _get_int_header(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name, "")
    return int(value) if value.removeprefix("-").isdecimal() else None
