"""Serialise and parse WARC 1.1 records, and convert ARC records to WARC."""

import re
import string
import uuid
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from zoneplan.llm.arc import VERSION_BLOCK, ArchiveError, ArcRecord, read_exact

HTTP_RESPONSE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n|\Z")
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
# Base32 alphabet for digests. Lookup tables are several times faster than the standard library here.
_BASE32 = string.ascii_uppercase + "234567"
_BASE32_PAIRS = [first + second for first in _BASE32 for second in _BASE32]
_BASE32_AS_DIGITS = str.maketrans(
    _BASE32, (string.digits + string.ascii_lowercase)[:32]
)
# Placeholders that ARC files use for an unknown IP address or content type.
_UNKNOWN_VALUES = ("", "-", "0", "0.0.0.0", "no-type")


class WarcRecord(NamedTuple):
    """WARC header fields and a block of HTTP headers and payload. Non-HTTP blocks are all payload."""

    fields: dict[str, str]
    http_headers: bytes
    payload: bytes

    def to_bytes(self) -> bytes:
        """Serialise the record, adding its block digest and content length."""
        block = self.http_headers + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": _compute_digest(block),
            "Content-Length": len(block),
        }
        header_lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)

    def revisiting(self, original: Mapping[str, str]) -> "WarcRecord":
        """Return a revisit with no payload that refers to ``original`` (record_id, url, date)."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
        return WarcRecord(self.fields | revisit_fields, self.http_headers, b"")


def convert_arc_record(record: ArcRecord, file_name: str) -> WarcRecord:
    """Convert a version block to warcinfo, an HTTP capture to a response, and others to a resource.

    The record id is derived from the file name, offset, date and URL, so it is stable across runs.
    """
    date = f"{record.date.replace(tzinfo=None).isoformat()}Z"
    record_key = f"arc:{file_name}#{record.offset} {date} {record.url}"
    http_headers, payload = _split_http_message(record.content)
    fields = {
        "WARC-Type": "response" if http_headers else "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": date,
    }
    if record.url.startswith(VERSION_BLOCK):
        origin = " ".join(
            record.content.decode("latin-1").partition("\n")[0].split()[2:]
        )
        description = f"converted from {file_name}, ARC version {record.version}"
        info = f"format: WARC File Format 1.1\r\ndescription: {description}\r\noperator: {origin}\r\n"
        fields |= {"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}
        return WarcRecord(fields, b"", info.encode())

    fields["WARC-Target-URI"] = quote(record.url, _URI_CHARACTERS, encoding="latin-1")
    fields["WARC-Payload-Digest"] = _compute_digest(payload)
    optional_fields = {
        "WARC-IP-Address": record.ip_address,
        "Content-Type": record.content_type,
    }
    fields |= {
        name: value
        for name, value in optional_fields.items()
        if value not in _UNKNOWN_VALUES
    }
    if http_headers:
        fields["Content-Type"] = HTTP_RESPONSE
    return WarcRecord(fields, http_headers, payload)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield a WARC stream's records, lowercasing field names and verifying SHA-1 block digests."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"a WARC record cannot start with {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        if not fields.get("content-length", "").isdecimal():
            raise ArchiveError(f"{fields.get('warc-record-id')} declares no length")
        block = read_exact(stream, int(fields["content-length"]))
        if sha1_hex(fields.get("warc-block-digest")) not in (
            None,
            sha1(block).hexdigest(),
        ):
            raise ArchiveError(
                f"{fields.get('warc-record-id')} does not match its digest"
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        yield WarcRecord(
            fields, *(_split_http_message(block) if is_http else (b"", block))
        )


def sha1_hex(digest: str | None) -> str | None:
    """Return a digest field's value as hex, or ``None`` if it is not a SHA-1 digest."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    if len(value) == 40:
        return value.lower()
    return f"{int(value.upper().translate(_BASE32_AS_DIGITS), 32):040x}"


def _compute_digest(data: bytes) -> str:
    bits = int.from_bytes(sha1(data).digest(), "big")
    return "sha1:" + "".join(
        [_BASE32_PAIRS[bits >> shift & 1023] for shift in range(150, -1, -10)]
    )


def _split_http_message(content: bytes) -> tuple[bytes, bytes]:
    header_end = (
        _END_OF_HTTP_HEADERS.search(content).end()
        if content.startswith(b"HTTP/")
        else 0
    )
    return content[:header_end], content[header_end:]
