"""Serialize and parse WARC 1.1 (ISO 28500) records, with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

READ_BYTES = 1 << 16

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Reject a member with no blank line within this many bytes, to avoid unbounded decompression.
_MAX_HEADER_BYTES = 64 << 20


@dataclass
class WarcRecord:
    """A record at ``offset`` in the compressed file. Field names are lowercase.

    If ``error`` is set, the other attributes hold whatever could be parsed.
    """

    offset: int
    length: int = 0
    fields: dict[str, str] = field(default_factory=dict)
    http_fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


class _MalformedRecordError(Exception):
    """Raised when a gzip member decompresses but is not a valid WARC record."""


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Pack a record as a gzip member, adding its length and block digest and omitting nulls."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def read_records(
    stream: BinaryIO, read_bytes: int = READ_BYTES
) -> Iterator[WarcRecord]:
    """Stream all records from a file, keeping one in memory at a time.

    Corrupt data yields a record with ``error`` set, and reading resumes at the next gzip member.
    """
    source = _PushbackReader(stream, read_bytes)
    while source.has_more():
        record = WarcRecord(source.offset)
        member = _GzipMemberReader(source)
        try:
            try:
                _parse_record(member, record)
            except _MalformedRecordError as exc:
                record.error = str(exc)
                member.skip()
        except EOFError:
            record.error = "truncated"
        except zlib.error:
            record.error = "bad_gzip"
        if record.error in ("truncated", "bad_gzip"):
            source.resume_after(member.compressed)
        record.length = source.offset - record.offset
        yield record


class _PushbackReader:
    """A reader of compressed bytes that supports pushing back the most recently read data."""

    def __init__(self, stream: BinaryIO, read_bytes: int) -> None:
        self._stream = stream
        self._read_bytes = read_bytes
        self._waiting = b""
        self.offset = 0

    def has_more(self) -> bool:
        self._waiting = self._waiting or self._stream.read(self._read_bytes)
        return bool(self._waiting)

    def take(self) -> bytes:
        self.has_more()
        data, self._waiting = self._waiting, b""
        self.offset += len(data)
        return data

    def give_back(self, data: bytes) -> None:
        self._waiting = data + self._waiting
        self.offset -= len(data)

    def resume_after(self, corrupt_chunks: list[bytes]) -> None:
        """Resync to the next gzip header, which may have been consumed with the corrupt member."""
        data = b"".join(corrupt_chunks)[1:]
        while _GZIP_MAGIC not in data:
            if not self.has_more():
                return
            data = data[-len(_GZIP_MAGIC) :] + self.take()
        self.give_back(data[data.index(_GZIP_MAGIC) :])


class _GzipMemberReader:
    """A reader that lazily decompresses a single gzip member."""

    def __init__(self, source: _PushbackReader) -> None:
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._ready = bytearray()
        self.compressed: list[bytes] = []

    def read(self, size: int) -> bytes:
        while len(self._ready) < size and self._inflate():
            pass
        data = bytes(self._ready[:size])
        del self._ready[:size]
        return data

    def read_header(self) -> bytes:
        search_start = 0
        while (end := self._ready.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(0, len(self._ready) - len(_BLANK_LINE))
            if search_start > _MAX_HEADER_BYTES or not self._inflate():
                raise _MalformedRecordError("bad_header")
        return self.read(end + len(_BLANK_LINE))

    def skip(self) -> None:
        while self.read(READ_BYTES):
            pass

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        data = self._inflater.unconsumed_tail
        if not data:
            self.compressed.append(data := self._source.take())
        decompressed = self._inflater.decompress(data, READ_BYTES)
        if self._inflater.eof:
            self._source.give_back(self._inflater.unused_data)
        elif not data and not decompressed:
            raise EOFError
        self._ready += decompressed
        return True


def _parse_record(member: _GzipMemberReader, record: WarcRecord) -> None:
    header = member.read_header()
    record.fields = fields = _parse_header_fields(header)
    length = parse_int64(fields.get("content-length"))
    if not header.startswith(b"WARC/") or length is None or length < 0:
        raise _MalformedRecordError("bad_header")
    block = member.read(length)
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise _MalformedRecordError("bad_length")

    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
        record.http_fields = _parse_header_fields(http_header)
    if not _digest_matches(fields.get("warc-block-digest"), block):
        raise _MalformedRecordError("bad_block_digest")
    # Revisits and intentionally truncated records lack the full payload that their digest covers.
    has_full_payload = (
        fields.get("warc-type") != "revisit" and "warc-truncated" not in fields
    )
    if has_full_payload and not _digest_matches(
        fields.get("warc-payload-digest"), payload
    ):
        raise _MalformedRecordError("bad_payload_digest")
    record.payload = payload


def parse_int64(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, returning None if it isn't one."""
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n\t", " ").replace("\r\n ", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _digest_matches(digest_header: str | None, data: bytes) -> bool:
    """Verify a base32 or base16 digest. A missing digest or unknown algorithm always passes."""
    algorithm, _, expected = (
        (digest_header or "").upper().replace("-", "").partition(":")
    )
    if algorithm.lower() not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm.lower(), data).digest()
    encoded_digests = (base64.b32encode(digest).rstrip(b"="), base64.b16encode(digest))
    return expected.rstrip("=").encode() in encoded_digests
