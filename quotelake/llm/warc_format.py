"""Serialize and parse WARC 1.1 records (ISO 28500).

Each record is a single gzip member, framed by Content-Length and verified against its digests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

GZIP_WBITS = 16 + zlib.MAX_WBITS
GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Deflate's maximum compression ratio is about 1000:1, so one chunk decompresses to at most about 8 MiB.
READ_CHUNK_BYTES = 8 * 2**10
MAX_HEADER_BYTES = 16 * 2**20


class CorruptRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete WARC record."""


@dataclass
class WarcRecord:
    """A record at a byte ``offset`` in its archive. Header names are lowercase; ``fault`` describes any corruption."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: bytes | None = None
    payload: bytes | None = None
    fault: str | None = None


def serialize_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, omitting None headers and adding the block's length and digest."""
    framing_headers = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**headers, **framing_headers}.items()
        if value is not None
    ]
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    parts = (
        "\r\n".join(["WARC/1.1", *lines]).encode(),
        HEADER_TERMINATOR,
        block,
        HEADER_TERMINATOR,
    )
    return b"".join([*map(compressor.compress, parts), compressor.flush()])


def _parse_headers(raw: bytes) -> dict[str, str]:
    unfolded = raw.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    version, *lines = unfolded.split("\r\n")
    headers = {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptRecordError("no WARC header")
    return headers


def _read_member(stream: io.BufferedReader) -> tuple[dict[str, str], bytes]:
    """Decompress the gzip member at the current position in chunks, stopping if it exceeds its declared length."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    data = bytearray()
    headers = None
    block_start = 0
    expected_length = MAX_HEADER_BYTES
    while not decompressor.eof and len(data) <= expected_length:
        chunk = stream.read(READ_CHUNK_BYTES)
        if not chunk:
            raise CorruptRecordError("cut off")
        try:
            data += decompressor.decompress(chunk)
        except zlib.error:
            raise CorruptRecordError("broken gzip member") from None
        if headers is None and (header_end := data.find(HEADER_TERMINATOR)) >= 0:
            headers = _parse_headers(data[:header_end])
            block_start = header_end + len(HEADER_TERMINATOR)
            expected_length = (
                block_start + int(headers["content-length"]) + len(HEADER_TERMINATOR)
            )
    if headers is None:
        raise CorruptRecordError("no WARC header")
    if len(data) != expected_length or not data.endswith(HEADER_TERMINATOR):
        raise CorruptRecordError("wrong content length")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return headers, bytes(data[block_start : -len(HEADER_TERMINATOR)])


def _is_digest_mismatch(labelled_digest: str | None, content: bytes) -> bool:
    """Return whether ``content`` fails to match a digest such as ``sha1:BASE32`` or ``sha256:hex``.

    A missing digest or unsupported algorithm is not treated as a mismatch.
    """
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content).digest()
    return expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _build_verified_record(
    offset: int, headers: dict[str, str], block: bytes
) -> WarcRecord:
    record = WarcRecord(offset, headers, payload=block)
    if headers.get("content-type", "").startswith("application/http"):
        record.http_headers, _, record.payload = block.partition(HEADER_TERMINATOR)
    # The payload digest of a revisit or segmented record covers data stored in other records.
    has_payload = (
        headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers
    )
    if _is_digest_mismatch(headers.get("warc-block-digest"), block):
        record.fault = "wrong block digest"
    elif has_payload and _is_digest_mismatch(
        headers.get("warc-payload-digest"), record.payload
    ):
        record.fault = "wrong payload digest"
    return record


def _seek_next_member(stream: io.BufferedReader, position: int) -> None:
    """Seek to the next gzip magic number at or after ``position``, or to EOF if there is none."""
    while True:
        stream.seek(position)
        chunk = stream.read(READ_CHUNK_BYTES)
        magic_index = chunk.find(GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < READ_CHUNK_BYTES:
            stream.seek(position + (magic_index if magic_index >= 0 else len(chunk)))
            return
        position += READ_CHUNK_BYTES - len(GZIP_MAGIC) + 1


def read_records(stream: io.BufferedReader) -> Iterator[WarcRecord]:
    """Yield records in order, holding one in memory at a time.

    Each corrupt byte range yields a single record with only ``offset`` and ``fault`` set.
    """
    in_corrupt_range = False
    while stream.read(1):
        offset = stream.seek(-1, io.SEEK_CUR)
        try:
            yield _build_verified_record(offset, *_read_member(stream))
            in_corrupt_range = False
        except CorruptRecordError as error:
            if not in_corrupt_range:
                yield WarcRecord(offset, fault=str(error))
            in_corrupt_range = True
            _seek_next_member(stream, offset + 1)
