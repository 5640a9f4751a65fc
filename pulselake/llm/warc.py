"""Split a WARC file (ISO 28500) into records by byte offset, resuming after any corrupt data.

A file is either uncompressed or has one gzip member per record. It is read in chunks, so memory use is independent of
file size.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

CHUNK_BYTES = 1 << 14
# Maximum size of a record header.
HEADER_BYTES = 1 << 20
BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + re.escape(WARC_MAGIC))


class Extent(NamedTuple):
    """A stored byte range ``[start, end)`` and its SHA-256: one record if ``readable``, otherwise corrupt data."""

    start: int
    end: int
    digest: bytes
    readable: bool
    target_uri: str | None


def scan_extents(file: BinaryIO) -> Iterator[Extent]:
    """Yield extents in order, covering every byte of a seekable file exactly once.

    A record is readable if its framing is valid and its gzip checksum and ``WARC-Block-Digest``, where present, match.
    """

    def build_extent(
        start: int, end: int, readable: bool, target_uri: str | None = None
    ) -> Extent:
        digest = hashlib.sha256()
        for chunk in _read_chunks(file, start, end):
            digest.update(chunk)
        return Extent(start, end, digest.digest(), readable, target_uri)

    size = file.seek(0, 2)
    last_end = start = 0
    while start < size:
        try:
            end, target_uri = _read_record(file, start, size)
        except (ValueError, zlib.error):
            start = _find_next_record_start(file, start + 1, size)
            continue
        if last_end < start:
            yield build_extent(last_end, start, False)
        yield build_extent(start, end, True, target_uri)
        last_end = start = end
    if last_end < size:
        yield build_extent(last_end, size, False)


def _read_chunks(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    file.seek(start)
    return (
        file.read(min(CHUNK_BYTES, end - offset))
        for offset in range(start, end, CHUNK_BYTES)
    )


def _find_next_record_start(file: BinaryIO, start: int, size: int) -> int:
    for offset in range(start, size, CHUNK_BYTES):
        file.seek(offset)
        if match := RECORD_START.search(file.read(CHUNK_BYTES + len(WARC_MAGIC))):
            return offset + match.start()
    return size


def _read_record(file: BinaryIO, start: int, size: int) -> tuple[int, str | None]:
    """Return the end offset and target URI of the record at ``start``. Raise if no valid record starts there."""
    file.seek(start)
    if file.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
        length, target_uri = _validate_record(_read_chunks(file, start, size))
        return start + length, target_uri

    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def decompress_chunks() -> Iterator[bytes]:
        for chunk in _read_chunks(file, start, size):
            while chunk:
                yield decompressor.decompress(chunk, CHUNK_BYTES)
                if decompressor.eof:
                    return
                chunk = decompressor.unconsumed_tail
        raise ValueError("the member is cut short")

    _, target_uri = _validate_record(content := decompress_chunks())
    for _ in content:
        pass
    return file.tell() - len(decompressor.unused_data), target_uri


def _validate_record(chunks: Iterable[bytes]) -> tuple[int, str | None]:
    """Validate the uncompressed record at the start of ``chunks`` and return its length and target URI."""
    chunks, buffer = iter(chunks), b""
    while (
        BLANK_LINE not in buffer
        and len(buffer) < HEADER_BYTES
        and (chunk := next(chunks, None)) is not None
    ):
        buffer += chunk
    header, rest = buffer.split(BLANK_LINE, 1)
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in lines}
    remaining = length = int(fields.get("content-length", -1))
    if length < 0 or not header.startswith(WARC_MAGIC):
        raise ValueError("this is no record header")

    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    has_supported_digest = algorithm in ("md5", "sha1", "sha256", "sha512")
    digest = hashlib.new(algorithm if has_supported_digest else "sha1")
    trailer = b""
    for chunk in chain([rest], chunks):
        digest.update(chunk[:remaining])
        trailer = trailer + chunk[remaining : remaining + len(BLANK_LINE)]
        remaining = max(0, remaining - len(chunk))
        if len(trailer) >= len(BLANK_LINE):
            break
    if not trailer.startswith(BLANK_LINE):
        raise ValueError("the record does not end where its header says")
    encoded_digests = digest.hexdigest(), base64.b32encode(
        digest.digest()
    ).decode().lower().rstrip("=")
    if has_supported_digest and expected_digest.rstrip("=") not in encoded_digests:
        raise ValueError("the block does not match its digest")
    return len(header) + length + 2 * len(BLANK_LINE), fields.get("warc-target-uri")
