"""Read and write individual WARC 1.1 records, uncompressed or as gzip members."""

from __future__ import annotations

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

Headers = dict[str, str]

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with the "sl" extra field, which holds the member's compressed and raw sizes. Layout:
# magic, method, flags, mtime, extra flags, OS, extra length, subfield ID, subfield length, sizes.
_SIZED_HEADER = "<2sBBIBBH2sHII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_GZIP_FEXTRA_FLAG = 4

_MAX_LINE_BYTES = 1 << 24
_HEADER_READ_BYTES = 1024
_UNSAFE_HEADER_VALUE_PATTERN = re.compile(r"[\x00-\x1f\x7f]|^ | $")
_HEADER_NAME_PATTERN = re.compile(r"[!-9;-~]+")


class WarcError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


def encode_gzip_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member that stores its own length, so readers can skip it.

    Control characters and leading or trailing spaces in header values are percent-encoded.
    """
    lines = ["WARC/1.1"]
    for name, value in headers.items():
        if not _HEADER_NAME_PATTERN.fullmatch(name):
            raise WarcError(f"{name!r} cannot be the name of a header")
        lines.append(
            f"{name}: "
            + _UNSAFE_HEADER_VALUE_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value
            )
        )
    lines.append(f"Content-Length: {len(block)}")
    record = b"".join(["\r\n".join(lines).encode(), _RECORD_END, block, _RECORD_END])
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    member_length = _SIZED_HEADER_BYTES + len(compressed) + len(trailer)
    fixed_fields = (
        _GZIP_MAGIC,
        zlib.DEFLATED,
        _GZIP_FEXTRA_FLAG,
        0,
        0,
        255,
        12,
        b"sl",
        8,
    )
    return (
        struct.pack(_SIZED_HEADER, *fixed_fields, member_length, len(record))
        + compressed
        + trailer
    )


def records(file: BinaryIO) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    """Yield each record's headers, keyed by lowercase name, and a function that reads its block.

    The function is only valid until the iterator advances. Unread blocks are skipped in
    uncompressed files and in gzip members that store their length; otherwise they are
    decompressed and discarded.
    """
    while prefix := file.read(_SIZED_HEADER_BYTES):
        offset = file.tell() - len(prefix)
        member_length = _parse_member_length(prefix)
        if member_length is None:
            file.seek(offset)
            is_gzip = prefix.startswith(_GZIP_MAGIC)
            yield from _iter_records_sequentially(
                gzip.GzipFile(fileobj=file) if is_gzip else file
            )
            return
        yield _read_sized_record(file, prefix, offset + member_length)
        file.seek(offset + member_length - 1)
        if not file.read(1):
            raise WarcError("The last record is cut off")


def _parse_member_length(prefix: bytes) -> int | None:
    if len(prefix) < _SIZED_HEADER_BYTES:
        return None
    magic, _, flags, *_, subfield_id, _, member_length, _ = struct.unpack(
        _SIZED_HEADER, prefix
    )
    has_length = (
        magic == _GZIP_MAGIC and flags & _GZIP_FEXTRA_FLAG and subfield_id == b"sl"
    )
    return member_length if has_length and member_length > len(prefix) else None


def _read_sized_record(
    file: BinaryIO, prefix: bytes, end_offset: int
) -> tuple[Headers, Callable[[], bytes]]:
    """Decompress just enough of a gzip member to parse its headers; read the block lazily."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    buffer = decompressor.decompress(prefix)
    while _RECORD_END not in buffer:
        chunk = file.read(
            min(max(_HEADER_READ_BYTES, len(buffer)), end_offset - file.tell())
        )
        if not chunk:
            raise WarcError("A record ends within its headers")
        buffer += decompressor.decompress(chunk)
    stream = io.BytesIO(buffer)
    headers = _read_headers(stream)

    def read_block() -> bytes:
        remaining = stream.read() + decompressor.decompress(
            file.read(end_offset - file.tell())
        )
        if not decompressor.eof or len(remaining) < _parse_content_length(headers):
            raise WarcError("A record is shorter than it says")
        return remaining[: _parse_content_length(headers)]

    return headers, read_block


def _iter_records_sequentially(
    stream: BinaryIO,
) -> Iterator[tuple[Headers, Callable[[], bytes]]]:
    while headers := _read_headers(stream):
        length = _parse_content_length(headers)
        end_offset = stream.tell() + length
        yield headers, partial(stream.read, length)
        stream.seek(end_offset)
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise WarcError("A record is not as long as it says")


def _read_headers(stream: BinaryIO) -> Headers:
    """Return the next record's headers, or ``{}`` at EOF. Repeated headers are comma-joined."""
    while (line := stream.readline(_MAX_LINE_BYTES)).isspace():
        pass
    if not line:
        return {}
    if not line.startswith(b"WARC/"):
        raise WarcError(f"Expected the start of a record, but found {line[:40]!r}")
    headers, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    _parse_content_length(headers)
    return headers


def _parse_content_length(headers: Headers) -> int:
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise WarcError("A record has no valid Content-Length")
    return int(length)
