"""Encode and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_COMPRESSED_CHUNK = 8 << 10
_PLAIN_CHUNK = 256 << 10
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class BadRecordError(Exception):
    """Raised when a gzip member is not exactly one well-formed record, or fails digest validation."""


def encode_record(
    fields: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode `block` as a WARC record in one gzip member, adding its length and digest to the header `fields`."""
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Length": len(block),
    }
    header = (
        "WARC/1.1\r\n"
        + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        + "\r\n"
    )
    return zlib.compress(
        header.encode() + block + _RECORD_END, compression_level, _GZIP_WBITS
    )


def read_records(
    archive: BinaryIO, keep_payloads: bool = True
) -> Iterator[dict[str, Any]]:
    """Stream records from a seekable archive, keeping at most one in memory at a time.

    Each result has the `offset` and `compressed_bytes` of its gzip member, and either the record or an `error`. A run
    of corrupt compressed data is reported once, and reading resumes at the next member that decompresses.
    """
    recovering = False
    while archive.read(1):
        offset = archive.seek(-1, io.SEEK_CUR)
        try:
            record = _read_member(
                io.BufferedReader(_GzipMember(archive)), keep_payloads
            )
        except zlib.error as error:
            _seek_gzip_magic(archive, offset + 1)
            if recovering:
                continue
            record, recovering = {"error": f"damaged gzip member: {error}"}, True
        else:
            recovering = False
        yield {"offset": offset, "compressed_bytes": archive.tell() - offset, **record}


class _GzipMember(io.RawIOBase):
    """Lazily decompresses the gzip member at the archive's current position, leaving the position just past it."""

    def __init__(self, archive: BinaryIO) -> None:
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                _COMPRESSED_CHUNK
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not compressed:
                raise zlib.error("the file ends inside it")
        buffer[: len(data)] = data
        return len(data)


class _DeclaredDigest:
    """Validates an `algorithm:value` digest header in hex or base32. Missing or unsupported digests are not checked."""

    def __init__(self, header_value: str | None) -> None:
        algorithm, _, self._value = (
            (header_value or "").lower().rstrip("=").partition(":")
        )
        algorithm = algorithm.replace("-", "")
        self._hash = hashlib.new(algorithm) if algorithm in _DIGEST_ALGORITHMS else None

    def update(self, data: bytes) -> None:
        if self._hash:
            self._hash.update(data)

    def verify(self, part_name: str) -> None:
        if self._hash and self._value != self._hash.hexdigest():
            if self._value != base64.b32encode(
                self._hash.digest()
            ).decode().lower().rstrip("="):
                raise BadRecordError(f"the {part_name} does not match its digest")


def _read_member(member: BinaryIO, keep_payload: bool) -> dict[str, Any]:
    record: dict[str, Any] = {}
    try:
        if not member.readline(32).startswith(b"WARC/"):
            raise BadRecordError("not a WARC record")
        record["headers"], _ = _read_header_fields(member)
        record |= _read_block(member, record["headers"], keep_payload)
    except BadRecordError as error:
        record["error"] = str(error)
        while member.read(_PLAIN_CHUNK):
            pass
    return record


def _read_block(
    member: BinaryIO, headers: Mapping[str, str], keep_payload: bool
) -> dict[str, Any]:
    """Read exactly Content-Length bytes, so payload content is never mistaken for the record terminator."""
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        raise BadRecordError("no valid Content-Length")
    http_headers, raw_http_headers = {}, b""
    if headers.get("content-type", "").lower().startswith("application/http"):
        status_line = member.readline(int(length))
        http_headers, raw_http_headers = _read_header_fields(
            member, int(length) - len(status_line)
        )
        raw_http_headers = status_line + raw_http_headers

    # A revisit's payload digest refers to a payload stored in another record, so it can't be verified here.
    is_revisit = headers.get("warc-type") == "revisit"
    payload_digest = _DeclaredDigest(
        None if is_revisit else headers.get("warc-payload-digest")
    )
    block_digest = _DeclaredDigest(headers.get("warc-block-digest"))
    sha256 = hashlib.sha256()
    payload_chunks = []
    block_digest.update(raw_http_headers)
    remaining = payload_bytes = int(length) - len(raw_http_headers)
    while remaining and (chunk := member.read(min(remaining, _PLAIN_CHUNK))):
        remaining -= len(chunk)
        for digest in (block_digest, payload_digest, sha256):
            digest.update(chunk)
        if keep_payload:
            payload_chunks.append(chunk)

    if remaining or member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise BadRecordError("the gzip member does not end where Content-Length says")
    block_digest.verify("block")
    payload_digest.verify("payload")
    return {
        "http_headers": http_headers,
        "payload": b"".join(payload_chunks) if keep_payload else None,
        "payload_bytes": payload_bytes,
        "payload_digest": sha256.hexdigest(),
    }


def _read_header_fields(
    member: BinaryIO, limit: int = 1 << 62
) -> tuple[dict[str, str], bytes]:
    """Parse header fields up to the first blank line, joining the values of repeated fields with commas.

    Returns:
        The fields keyed by lowercase name, and the raw bytes read.
    """
    fields: dict[str, str] = {}
    name, lines = None, []
    while line := member.readline(limit):
        lines.append(line)
        limit -= len(line)
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields, b"".join(lines)


def _seek_gzip_magic(archive: BinaryIO, position: int) -> None:
    """Seek to the first gzip magic number at or after `position`, or to EOF if there is none."""
    while True:
        archive.seek(position)
        chunk = archive.read(_COMPRESSED_CHUNK)
        if (magic_offset := chunk.find(_GZIP_MAGIC)) >= 0:
            archive.seek(position + magic_offset)
        if magic_offset >= 0 or len(chunk) < _COMPRESSED_CHUNK:
            return
        position += len(chunk) - len(_GZIP_MAGIC) + 1
