"""Read versions 1 and 2 of ARC, the web archive format that preceded WARC.

Each record is a header line followed by content of the declared length. The first record, the
version block, determines the header fields. The reader never scans content for the next header.
"""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple

import pyarrow as pa

VERSION_BLOCK = "filedesc:"

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the date field.
_LEADING_FIELDS = (
    r"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}|\d{8})\d{0,3} (?P<type>.*)"
)
_VERSION_2_FIELDS = (
    r" (?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) [\d-]+ \S+"
)
_HEADER_PATTERNS = {
    1: re.compile(_LEADING_FIELDS + r" \d+"),
    2: re.compile(_LEADING_FIELDS + _VERSION_2_FIELDS + r" \d+"),
}
_BUFFER_BYTES = 1 << 20
_READ_BYTES = 1 << 24
_GZIP_MAGIC = b"\x1f\x8b"


class ArchiveError(ValueError):
    """Raised when an archive is malformed."""


class ArcRecord(NamedTuple):
    """An ARC record. ``offset`` is the byte offset of its header line in the uncompressed file."""

    offset: int
    version: int
    url: str
    ip_address: str
    date: datetime
    content_type: str
    content: bytes


def open_decompressed(file: pa.NativeFile) -> BinaryIO:
    """Open an archive as a buffered stream, decompressing single- or multi-member gzip if found."""
    buffered = io.BufferedReader(file, _BUFFER_BYTES)
    if buffered.peek().startswith(_GZIP_MAGIC):
        return io.BufferedReader(_MultiMemberGzipReader(buffered), _BUFFER_BYTES)
    return buffered


def read_exact(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so a corrupt length can't force a huge allocation."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _READ_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise ArchiveError(
            f"a record declares {length} bytes but has {length - remaining}"
        )
    return b"".join(chunks)


def read_arc(
    stream: BinaryIO, on_error: Callable[[ArchiveError], None] | None = None
) -> Iterator[ArcRecord]:
    """Yield the records of one or more concatenated ARC files, including version blocks.

    A malformed header that still declares a length invalidates only its own record. If ``on_error``
    is provided, it receives the error and reading continues; otherwise the error is raised.
    """
    position, version = 0, None
    while raw_line := stream.readline():
        offset = position
        position = position + len(raw_line)
        if not (line := raw_line.strip().decode("latin-1")):
            continue
        length = line.rpartition(" ")[2]
        if not length.isdecimal():
            raise ArchiveError(f"the line at offset {offset} declares no length")
        content = read_exact(stream, int(length))
        position += len(content)
        if line.startswith(VERSION_BLOCK):
            version = {b"1": 1, b"2": 2}.get(content.partition(b" ")[0])
        if not version:
            raise ArchiveError(
                f"no version block of version 1 or 2 comes before offset {position}"
            )
        try:
            if not (fields := _HEADER_PATTERNS[version].fullmatch(line)):
                raise ArchiveError(
                    f"the line at offset {offset} is no version {version} header"
                )
            metadata = (
                fields["url"],
                fields["ip"],
                _parse_date(fields["date"]),
                fields["type"],
            )
        except ArchiveError as error:
            if not on_error:
                raise
            on_error(error)
        else:
            yield ArcRecord(offset, version, *metadata, content)


class _MultiMemberGzipReader(io.RawIOBase):
    """Gzip reader tuned for many small members; separates corruption from retryable I/O errors."""

    def __init__(self, stream: BinaryIO):
        self._stored = stream
        self._pending = b""
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            compressed := self._pending or self._stored.read(1 << 13)
        ) or self._member:
            decompressor = self._member or zlib.decompressobj(zlib.MAX_WBITS | 16)
            try:
                data = decompressor.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise ArchiveError(f"a gzip member is damaged: {error}") from error
            if not (compressed or data or decompressor.eof):
                raise ArchiveError("the last gzip member is cut short")
            self._pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._member = None if decompressor.eof else decompressor
            if data:
                buffer[: len(data)] = data
                return len(data)
        return 0


def _parse_date(digits: str) -> datetime:
    digits = digits.ljust(14, "0")
    parts = [digits[:4], *(digits[i : i + 2] for i in range(4, 14, 2))]
    try:
        return datetime(*map(int, parts), tzinfo=timezone.utc)
    except ValueError as error:
        raise ArchiveError(f"{digits} is no date") from error
