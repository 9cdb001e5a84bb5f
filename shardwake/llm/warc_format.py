"""Serialize and parse the ``.warc.gz`` format (ISO 28500), which stores one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_END_OF_HEADERS = _END_OF_RECORD = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one valid WARC record."""


@dataclass
class Record:
    """A WARC record parsed from the gzip member of ``length`` bytes at ``offset``. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    fault: str | None = None


def labelled_digest(content: bytes) -> str:
    """Return the SHA-1 of ``content`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(digest_header: str) -> tuple[str, str]:
    """Parse a base16 or base32 digest header into its algorithm and lowercase hex value."""
    algorithm, _, value = digest_header.lower().partition(":")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, value
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError as error:
        raise CorruptRecordError(f"unreadable digest {digest_header}") from error


def compress_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int
) -> bytes:
    """Serialize and gzip one record, adding the block's digest and length. Headers set to ``None`` are omitted."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        b"".join(("\r\n".join(lines).encode(), _END_OF_HEADERS, block, _END_OF_RECORD)),
        compression_level,
        _GZIP_WBITS,
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, holding only one in memory at a time.

    Corrupt data yields a record with ``fault`` set, and reading resumes at the next gzip member.
    """
    offset = 0
    while archive.read(1):
        archive.seek(offset)
        member = _GzipMemberReader(archive)
        try:
            headers, block = _read_headers_and_block(io.BufferedReader(member))
            record = Record(
                offset,
                archive.tell() - offset,
                headers,
                _extract_verified_payload(headers, block),
            )
        except (CorruptRecordError, zlib.error) as error:
            end = (
                archive.tell()
                if member.is_finished
                else _find_next_member(archive, offset + 1)
            )
            record = Record(offset, end - offset, fault=str(error))
        yield record
        offset = archive.seek(offset + record.length)


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses one gzip member. Once fully read, the archive is positioned at the end of the member."""

    def __init__(self, archive: BinaryIO) -> None:
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    @property
    def is_finished(self) -> bool:
        return self._inflater.eof

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflated = b""
        while not (inflated or self.is_finished):
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                _READ_BYTES
            )
            inflated = self._inflater.decompress(compressed, len(buffer))
            if self.is_finished:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not (compressed or inflated):
                raise CorruptRecordError("the archive ends inside a gzip member")
        buffer[: len(inflated)] = inflated
        return len(inflated)


def _read_headers_and_block(member: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Read the WARC headers and a block of exactly ``Content-Length`` bytes, regardless of its contents."""
    if not member.readline(16).startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    headers, name = {}, ""
    while line := member.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name in headers:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    if not headers.get("content-length", "").isdecimal():
        raise CorruptRecordError("no valid Content-Length")

    chunks = []
    remaining_bytes = int(headers["content-length"])
    while chunk := member.read(min(remaining_bytes, _INFLATE_BYTES)):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes or member.read(len(_END_OF_RECORD) + 1) != _END_OF_RECORD:
        raise CorruptRecordError(
            "the gzip member does not end where Content-Length says"
        )
    return headers, b"".join(chunks)


def _extract_verified_payload(headers: Mapping[str, str], block: bytes) -> bytes:
    """Verify the digests and return the block with any HTTP headers stripped.

    A revisit's payload digest describes the record it refers to, so it is not compared.
    """
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_END_OF_HEADERS)[2] if is_http else block
    for digest_type, content in (("block", block), ("payload", payload)):
        if digest_header := headers.get(f"warc-{digest_type}-digest"):
            algorithm, expected = parse_digest(digest_header)
            is_revisit_payload = (
                digest_type == "payload" and headers.get("warc-type") == "revisit"
            )
            if (
                not is_revisit_payload
                and hashlib.new(algorithm, content).hexdigest() != expected
            ):
                raise CorruptRecordError(f"the {digest_type} does not match its digest")
    return payload


def _find_next_member(archive: BinaryIO, offset: int) -> int:
    """Return the offset of the next candidate gzip member, or the end of the archive if there is none."""
    while True:
        archive.seek(offset)
        data = archive.read(_READ_BYTES)
        if (magic_index := data.find(_GZIP_MAGIC)) >= 0:
            return offset + magic_index
        if len(data) < _READ_BYTES:
            return offset + len(data)
        offset += len(data) - len(_GZIP_MAGIC)
