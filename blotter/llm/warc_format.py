"""Serialization and parsing of WARC 1.1 records (ISO 28500)."""

from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Custom header field that stores the page id.
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when the next WARC record in a stream is malformed or truncated."""


def format_page(page: Mapping, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit record without a payload if ``refers_to`` is set."""
    block = _HTTP_HEADER % len(page["payload"]) + (
        b"" if page["refers_to"] else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": "sha1:"
        + b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": page["refers_to"] and _REVISIT_PROFILE,
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its parsed fields with lowercase names, or None at end of stream."""
    while (line := stream.readline(_CHUNK_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
    lines, fields, name = [line], {}, None
    while (line := stream.readline()).strip():
        lines.append(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if not line or not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record's header is cut off or has no length")
    return b"".join([*lines, line]), fields


def read_block(stream: BinaryIO, fields: Mapping[str, str]) -> Iterator[bytes]:
    """Yield the block after a header in chunks, reading exactly Content-Length bytes regardless of content."""
    remaining_bytes = int(fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise CorruptArchiveError("a record's block is cut off")
        remaining_bytes -= len(chunk)
        yield chunk


def read_whole_record(
    stream: BinaryIO, header: bytes, fields: Mapping[str, str]
) -> Iterator[bytes]:
    """Yield the complete record whose header was just read, in chunks."""
    yield header
    yield from read_block(stream, fields)
    yield _RECORD_END


def extract_payload(block: bytes, fields: Mapping[str, str]) -> bytes:
    """Return a record's block with the HTTP header, if any, removed."""
    return (
        block.partition(b"\r\n\r\n")[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
