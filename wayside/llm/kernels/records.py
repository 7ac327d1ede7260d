"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member to allow random access."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
END_OF_HEADERS = b"\r\n\r\n"
GZIP_WBITS = 31
READ_BUFFER_BYTES = 1 << 16
UNSAFE_URL_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


class WarcRecord(NamedTuple):
    """A record's WARC headers, keyed by lowercase name, and its HTTP body."""

    headers: dict[str, str]
    payload: bytes

    def number(self, header: str) -> int | None:
        return int(self.headers[header]) if header in self.headers else None

    @property
    def digest(self) -> str:
        return self.headers.get("warc-payload-digest", "").rpartition(":")[
            2
        ] or payload_digest(self.payload)


class RecordLocation(NamedTuple):
    file: str
    offset: int
    length: int

    @property
    def end(self) -> int:
        return self.offset + self.length


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def pack_record(
    page: dict,
    payload: bytes,
    digest: str,
    original: dict | None,
    date: str,
    compression_level: int,
) -> bytes:
    """Serialise a page (`page_id`, `url`) as a gzipped response record.

    If `original` is given, return a revisit record that refers to it and omits the duplicate payload.
    """
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + END_OF_HEADERS + (b"" if original else payload)
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target(original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + END_OF_HEADERS + block + END_OF_HEADERS,
        compression_level,
        GZIP_WBITS,
    )


def unpack_record(member: bytes) -> WarcRecord:
    return parse_record(zlib.decompress(member, GZIP_WBITS))


def parse_record(content: bytes) -> WarcRecord:
    header_bytes, _, body = content.partition(END_OF_HEADERS)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or int(headers.get("content-length", -1)) != len(
        body
    ) - len(END_OF_HEADERS):
        raise ValueError("A gzip member does not hold exactly one WARC record.")
    return WarcRecord(
        headers, body[: -len(END_OF_HEADERS)].partition(END_OF_HEADERS)[2]
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each member of a gzip file."""
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_BUFFER_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError("An archive ends in the middle of a record.")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else stream.read(READ_BUFFER_BYTES)
            )
        yield offset, length, b"".join(chunks)
        offset += length


def coalesce_ranges(
    locations: Iterable[RecordLocation], max_gap: int, max_bytes: int
) -> list[list[RecordLocation]]:
    """Deduplicate, sort and group locations into single-file range reads, subject to `max_gap` and `max_bytes`."""
    reads: list[list[RecordLocation]] = []
    for location in sorted(set(locations)):
        first, last = (reads[-1][0], reads[-1][-1]) if reads else (None, None)
        is_within_gap = (
            last
            and last.file == location.file
            and location.offset - last.end <= max_gap
        )
        if is_within_gap and location.end - first.offset <= max_bytes:
            reads[-1].append(location)
        else:
            reads.append([location])
    return reads


def _target(page: dict) -> str:
    return UNSAFE_URL_CHAR_PATTERN.sub(
        lambda match: quote(match[0]), page["url"] or PLACEHOLDER_URL
    )


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['page_id']} {page['url']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
