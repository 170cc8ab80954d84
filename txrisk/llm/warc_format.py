"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_LINE_BYTES = 2**24
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP message cannot be parsed."""


def record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        "".join(lines).encode(),
        len(block),
        block,
    )


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers, keyed by lowercase name, and the content block of each record in ``stream``."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("a record does not begin with its version")
        headers, name = {}, None
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        content_length = number(headers.get("content-length"))
        if (
            content_length is None
            or content_length < 0
            or len(block := _read(stream, content_length)) < content_length
        ):
            raise MalformedRecordError("a record is cut off")
        yield headers, block


def number(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it is missing or invalid."""
    is_int64 = (
        value is not None
        and re.fullmatch("-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    )
    return int(value) if is_int64 else None


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body, decoding chunked transfer encoding. Chunk extensions and trailers are ignored."""
    header_end = _HEADER_END_PATTERN.search(message)
    if not header_end:
        raise MalformedRecordError("the HTTP header does not end")
    if not _CHUNKED_ENCODING_PATTERN.search(message, 0, header_end.start()):
        return message[header_end.end() :]
    chunks, delimiter_match = [], header_end
    while delimiter_match and (
        size_match := _CHUNK_SIZE_PATTERN.match(message, delimiter_match.end())
    ):
        if not (chunk_size := min(int(size_match[1], 16), len(message))):
            return b"".join(chunks)
        chunks.append(message[size_match.end() : size_match.end() + chunk_size])
        delimiter_match = _LINE_END_PATTERN.match(
            message, size_match.end() + chunk_size
        )
    raise MalformedRecordError("the chunked framing is broken")


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so memory use is bounded by the file size even if ``length`` is wrong."""
    chunks = []
    while length and (chunk := stream.read(min(length, _MAX_LINE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
