"""Parse ARC (versions 1 and 2) and parse or serialise WARC 1.1 (ISO 28500), one file or record at a time."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import datetime
from hashlib import sha1
from typing import BinaryIO, NamedTuple

# ARC header line fields by version. URLs and content types from legacy crawlers may contain spaces.
_COMMON_FIELDS = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<content_type>\S.*?) "
)
_VERSION_2_FIELDS = rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<filename>\S+) "
_LENGTH_FIELD = rb"(?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}

_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
_GZIP_MAGIC = b"\x1f\x8b"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class ArcRecord(NamedTuple):
    """An ARC record with its ``offset`` in the uncompressed file and the corresponding WARC record type."""

    offset: int
    record_type: str
    fields: Mapping[str, str]
    block: bytes

    @property
    def date(self) -> str:
        """The capture timestamp in WARC format, or the Unix epoch if it is missing or invalid."""
        digits = self.fields.get("date", "").ljust(14, "0")
        try:
            return (
                f"{datetime.fromisoformat(f'{digits[:8]}T{digits[8:]}').isoformat()}Z"
            )
        except ValueError:
            return _UNKNOWN_DATE

    @property
    def is_truncated(self) -> bool:
        return len(self.block) < int(self.fields.get("length", 0))


def parse_arc_records(content: bytes) -> Iterator[ArcRecord]:
    """Yield the records of a plain or gzipped ARC file, using their declared lengths as boundaries.

    A ``filedesc`` record sets the version of subsequent header lines, which defaults to 1. Unparseable data between
    records and gzip decompression errors are emitted as ``metadata`` records.
    """
    decompressed, error_message = _decompress(content)
    stream = io.BytesIO(decompressed)
    version = 1
    unparsed = bytearray()
    while line := stream.readline():
        offset = stream.tell() - len(line)
        is_filedesc = line.startswith(b"filedesc:")
        header = is_filedesc and _HEADER_PATTERNS[2].fullmatch(line)
        if not (
            header := header
            or _HEADER_PATTERNS[1 if is_filedesc else version].fullmatch(line)
        ):
            unparsed += line if unparsed or line.strip() else b""
            continue
        if unparsed:
            yield ArcRecord(offset - len(unparsed), "metadata", {}, bytes(unparsed))
            unparsed.clear()
        fields = {
            name: value.decode(errors="replace")
            for name, value in header.groupdict().items()
            if value != b"-"
        }
        block = stream.read(int(fields["length"]))
        if is_filedesc:
            version = 2 if block.startswith(b"2 ") else 1
        record_type = (
            "warcinfo"
            if is_filedesc
            else "response" if block.startswith(b"HTTP/") else "resource"
        )
        yield ArcRecord(offset, record_type, fields, block)
    if unparsed:
        yield ArcRecord(
            len(decompressed) - len(unparsed), "metadata", {}, bytes(unparsed)
        )
    if error_message:
        yield ArcRecord(len(decompressed), "metadata", {}, error_message.encode())


def parse_warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields (keyed by lowercase name) and block of each record in a plain or gzipped WARC file."""
    stream = _open_stream(content)
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            fields = {}
            while header_line := stream.readline().rstrip():
                name, _, value = header_line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip()
            yield fields, stream.read(int(fields.get("content-length", 0)))


def warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty header fields and adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
        if value
    )
    return "\r\n".join(("WARC/1.1", *lines, "", "")).encode() + block + b"\r\n\r\n"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (status line and headers) and payload. Non-HTTP blocks are all payload."""
    header_end = match.end() if (match := _HTTP_HEADER_PATTERN.match(block)) else 0
    return block[:header_end], block[header_end:]


def sha1_digest(data: bytes) -> str:
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def _open_stream(content: bytes) -> BinaryIO:
    stream = io.BytesIO(content)
    return gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream


def _decompress(content: bytes) -> tuple[bytes, str]:
    """Decompress as much of a file as possible, returning the bytes and an error message (empty on success)."""
    stream = _open_stream(content)
    chunks = []
    error_message = ""
    try:
        while chunk := stream.read1():
            chunks.append(chunk)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        error_message = f"the rest of the file cannot be decompressed: {error}"
    return b"".join(chunks), error_message
