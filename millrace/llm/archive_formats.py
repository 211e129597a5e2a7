"""Web archive record formats: read ARC 1 and 2, and read and write WARC 1.1."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

from millrace.llm.files import open_file

_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ARC record header patterns, by version. Old crawlers left spaces in URLs and media types.
_ARC_START = rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<media_type>.*?) "
_ARC_END = rb"(?P<length>\d{1,18})\r?\n"
_ARC_HEADERS = {
    b"1": re.compile(_ARC_START + _ARC_END),
    # Version 2 adds the result code, checksum, location, offset and file name.
    b"2": re.compile(_ARC_START + rb"(?:\d+|-) \S+ \S+ (?:\d+|-) \S+ " + _ARC_END),
}
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]"


@contextmanager
def open_archive(location: str) -> Iterator[BinaryIO]:
    """Open an uncompressed or multi-member gzip archive as a binary stream."""
    with io.BufferedReader(open_file(location), _READ_BYTES) as stream:
        yield gzip.GzipFile(fileobj=stream, mode="rb") if _is_gzip(stream) else stream


def _is_gzip(stream: io.BufferedReader) -> bool:
    return stream.peek(2).startswith(_GZIP_MAGIC)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Non-HTTP content is treated as payload."""
    header_end = match.end() if (match := _HTTP_HEAD.match(block)) else 0
    return block[:header_end], block[header_end:]


def parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse headers after the first line, keyed by lowercase name. The last duplicate is kept."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_as_hex(digest: str) -> str | None:
    """Convert a :func:`labelled_digest` value to hex. Return None for any other digest format."""
    match = re.fullmatch("(?i)sha1:([a-z2-7]{32})", digest)
    return match and base64.b32decode(match[1], casefold=True).hex()


@dataclass(frozen=True)
class Capture:
    """An ARC record with its equivalent WARC metadata."""

    offset: int
    record_id: str
    record_type: str
    url: str
    ip: str | None
    date: datetime
    media_type: str
    head: bytes
    payload: bytes
    truncated: bool


class ArcReader:
    """Iterates over the records of an ARC file using their declared lengths.

    The latest ``filedesc`` record sets the format version, so concatenated files are supported.
    Unparseable lines are skipped until the next valid header, and incomplete records are marked
    as truncated. Invalid dates default to the Unix epoch.

    Attributes:
        damaged: whether any corrupt or truncated data has been encountered so far.
    """

    def __init__(self, location: str):
        self._location = location
        self.damaged = False

    def __iter__(self) -> Iterator[Capture]:
        with open_archive(self._location) as stream:
            try:
                yield from self._captures(stream)
            except (EOFError, gzip.BadGzipFile, zlib.error):
                self.damaged = True

    def _captures(self, stream: BinaryIO) -> Iterator[Capture]:
        header_pattern, offset = _ARC_HEADERS[b"1"], 0
        while line := stream.readline(_MAX_LINE_BYTES):
            is_filedesc = line.startswith(b"filedesc:")
            header = (_ARC_HEADERS[b"1"] if is_filedesc else header_pattern).fullmatch(
                line
            )
            block = _read_up_to(stream, int(header["length"])) if header else b""
            if header:
                if is_filedesc:
                    header_pattern = _ARC_HEADERS.get(block[:1], header_pattern)
                capture = self._capture(offset, header, block, is_filedesc)
                self.damaged |= capture.truncated
                yield capture
            elif line.strip():
                self.damaged = True
            offset += len(line) + len(block)

    def _capture(
        self, offset: int, header: re.Match, block: bytes, is_filedesc: bool
    ) -> Capture:
        http_headers, payload = split_http(block)
        ip = header["ip"].decode(errors="replace")
        return Capture(
            offset=offset,
            record_id=uuid.uuid5(uuid.NAMESPACE_URL, f"{self._location}#{offset}").urn,
            record_type=(
                "warcinfo"
                if is_filedesc
                else "response" if http_headers else "resource"
            ),
            url=quote(header["url"], _URI_CHARACTERS),
            ip=None if ip in ("-", "0", "0.0.0.0") else ip,
            date=_parse_arc_date(header["date"].decode()),
            media_type=" ".join(header["media_type"].decode(errors="replace").split()),
            head=http_headers,
            payload=payload,
            truncated=len(block) < int(header["length"]),
        )


def build_warc_record(capture: Capture, original: Mapping | None = None) -> bytes:
    """Serialize an ARC capture as a WARC record.

    If ``original`` provides the ``record_id``, ``url`` and ``date`` of a record with the same
    payload, return a revisit record that references it and contains only the HTTP headers.
    """
    fields = {
        "WARC-Type": "revisit" if original else capture.record_type,
        "WARC-Record-ID": f"<{capture.record_id}>",
        "WARC-Date": _format_warc_date(capture.date),
    }
    block = capture.head if original else capture.head + capture.payload
    if capture.record_type == "warcinfo":
        fields["Content-Type"] = "text/plain"
    else:
        http_content_type = "application/http; msgtype=response"
        fields |= {
            "WARC-Target-URI": capture.url,
            "WARC-IP-Address": capture.ip,
            "WARC-Payload-Digest": labelled_digest(capture.payload),
            "WARC-Truncated": "unspecified" if capture.truncated else None,
            "Content-Type": http_content_type if capture.head else capture.media_type,
        }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": _format_warc_date(original["date"]),
        }
    fields |= {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def iter_warc_records(location: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block. Raise ValueError on corrupt records."""
    with open_archive(location) as stream:
        while raw_headers := stream.readline(_MAX_LINE_BYTES):
            if not raw_headers.strip():
                continue
            if not raw_headers.startswith(b"WARC/"):
                raise ValueError(f"{location} holds something that is no WARC record")
            while (line := stream.readline()).strip():
                raw_headers += line
            fields = parse_header_fields(raw_headers)
            length = int(fields.get("content-length", "-1"))
            block = _read_up_to(stream, length)
            expected_sha1 = digest_as_hex(fields.get("warc-block-digest", ""))
            if len(block) != length or expected_sha1 not in (
                None,
                hashlib.sha1(block).hexdigest(),
            ):
                raise ValueError(
                    f"{fields.get('warc-record-id')} in {location} is damaged"
                )
            yield fields, block


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length can't over-allocate memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_arc_date(digits: str) -> datetime:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}Z")
    except ValueError:
        return _EPOCH


def _format_warc_date(date: datetime) -> str:
    return date.astimezone(UTC).isoformat(timespec="seconds").replace("+00:00", "Z")
