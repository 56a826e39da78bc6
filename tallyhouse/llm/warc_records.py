"""WARC (ISO 28500) record encoding and parsing, with lazy reading of content blocks."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# Gzip header with the "sl" (skip lengths) extra field proposed in the WARC drafts. It stores the
# member's compressed and uncompressed sizes, so readers can skip a record without decompressing it.
_GZIP_MEMBER_HEADER = struct.Struct("<4s6x6sII")
_GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_GZIP_TRAILER = struct.Struct("<II")

_BLANK_LINE = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1024
_LINE_BREAK_ESCAPES = str.maketrans({"\r": "%0D", "\n": "%0A"})

Headers = dict[str, str]
Record = tuple[Headers, Callable[[], bytes]]


class MalformedWarcError(ValueError):
    """Raised when a file is truncated or is not valid WARC."""


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, optionally as its own gzip member, escaping line breaks in headers."""
    lines = (
        f"{name}: {str(value).translate(_LINE_BREAK_ESCAPES)}\r\n"
        for name, value in headers.items()
    )
    header_bytes = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}".encode()
    record = b"".join((header_bytes, _BLANK_LINE, block, _BLANK_LINE))
    if not compress:
        return record
    compressed = zlib.compress(record, level=1, wbits=-zlib.MAX_WBITS)
    size = _GZIP_MEMBER_HEADER.size + len(compressed) + _GZIP_TRAILER.size
    gzip_header = _GZIP_MEMBER_HEADER.pack(
        _GZIP_WITH_EXTRA, _SKIP_LENGTHS, size, len(record)
    )
    return b"".join(
        (gzip_header, compressed, _GZIP_TRAILER.pack(zlib.crc32(record), len(record)))
    )


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield each record's headers, keyed by lowercase name, and a callable that reads its block.

    The callable is only valid until the iterator advances. Unread blocks are skipped with a seek,
    except in gzip members without skip lengths, which must be decompressed and discarded.
    """
    offset = 0
    while prefix := file.read(_GZIP_MEMBER_HEADER.size):
        magic, extra, size, _ = _GZIP_MEMBER_HEADER.unpack(
            prefix.ljust(_GZIP_MEMBER_HEADER.size)
        )
        file.seek(offset)
        if (magic, extra) != (
            _GZIP_WITH_EXTRA,
            _SKIP_LENGTHS,
        ) or size <= _GZIP_MEMBER_HEADER.size:
            is_gzip = magic[:2] == _GZIP_WITH_EXTRA[:2]
            yield from _scan_stream(
                gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else file
            )
            return
        yield _open_member(file, offset, size)
        offset += size
        file.seek(offset - 1)
        _read_exactly(file, 1)


def _open_member(file: BinaryIO, offset: int, size: int) -> Record:
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    decompressed = b""
    while _BLANK_LINE not in decompressed:
        compressed = decompressor.unconsumed_tail or file.read(_READ_CHUNK_BYTES)
        if decompressor.eof or not compressed:
            raise MalformedWarcError("a record ends within its headers")
        decompressed += decompressor.decompress(compressed, _READ_CHUNK_BYTES)
    block_start = decompressed.index(_BLANK_LINE) + len(_BLANK_LINE)
    headers = _parse_headers(decompressed[:block_start])

    def read_block() -> bytes:
        file.seek(offset)
        record = zlib.decompress(_read_exactly(file, size), 16 + zlib.MAX_WBITS)
        return record[block_start : block_start + int(headers["content-length"])]

    return headers, read_block


def _scan_stream(stream: BinaryIO) -> Iterator[Record]:
    header_lines = []
    while line := stream.readline():
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            headers = _parse_headers(b"".join(header_lines))
            header_lines = []
            size = int(headers["content-length"])
            block_end = stream.tell() + size
            yield headers, lambda size=size: _read_exactly(stream, size)
            stream.seek(block_end, io.SEEK_SET)
            _read_exactly(stream, 1)
    if header_lines:
        raise MalformedWarcError("the file ends within the headers of a record")


def _parse_headers(header_bytes: bytes) -> Headers:
    text = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = text.strip().split("\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t\r") for name, _, value in fields}
    if not (
        version.startswith("WARC/") and headers.get("content-length", "").isdecimal()
    ):
        raise MalformedWarcError(f"no WARC record begins with {version[:40]!r}")
    return headers


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    if len(content) < size:
        raise MalformedWarcError("the file ends within a record")
    return content
