"""Serialize and parse WARC records (ISO 28500), reading content blocks lazily."""

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes, as
# written by some crawlers. It lets a reader skip a record without decompressing it.
_SIZED_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_SIZES_FORMAT = "<II"
_SIZED_HEADER_BYTES = len(_SIZED_HEADER) + struct.calcsize(_SIZES_FORMAT)

_RECORD_END = b"\r\n\r\n"
_MAX_LINE_BYTES = 2**20
_CHUNK_BYTES = 2**14
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class WarcError(ValueError):
    """Raised when an archive is corrupt or truncated."""


def serialize_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding header control characters."""
    fields = [
        _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}")
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    header = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + _RECORD_END


def compress_gzip_member(data: bytes, level: int) -> bytes:
    body = zlib.compress(data, level, wbits=-15) + struct.pack(
        _SIZES_FORMAT, zlib.crc32(data), len(data)
    )
    size = _SIZED_HEADER_BYTES + len(body)
    return _SIZED_HEADER + struct.pack(_SIZES_FORMAT, size, len(data)) + body


def _fields(lines: Iterable[str]) -> dict[str, str]:
    """Parse header lines into a dict, joining folded lines and the values of repeated headers."""
    fields, name = {}, None
    for line in lines:
        if name and line[:1] in (" ", "\t"):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = (part.strip() for part in line.split(":", 1))
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class Record:
    """A WARC record with a lazily read block. Access the block before reading the next record."""

    def __init__(self, offset: int, headers: dict[str, str], stream: BinaryIO):
        self.offset = offset
        self.headers = headers
        self._stream = stream
        self._by_lower_name = {name.lower(): value for name, value in headers.items()}
        if not (self.header("content-length") or "").isdecimal():
            raise WarcError(
                f"The record at offset {offset} has no valid Content-Length."
            )
        self.size = int(self.header("content-length"))

    def header(self, lower_name: str) -> str | None:
        return self._by_lower_name.get(lower_name)

    @property
    def was_read(self) -> bool:
        return "block" in vars(self)

    @cached_property
    def block(self) -> bytes:
        block = self._stream.read(self.size)
        if len(block) < self.size:
            raise WarcError(f"The record at offset {self.offset} is cut off.")
        return block

    @cached_property
    def http(self) -> tuple[int | None, dict[str, str] | None, bytes]:
        """The HTTP status, headers (lowercase keys) and payload. Non-HTTP blocks are all payload."""
        if (
            not (self.header("content-type") or "")
            .lower()
            .startswith("application/http")
        ):
            return None, None, self.block
        header_bytes, *body = re.split(rb"\r?\n\r?\n", self.block, maxsplit=1)
        status_line, *lines = header_bytes.decode("latin-1").split("\n")
        status = re.match(r"HTTP/\S+ (\d{3})", status_line)
        headers = {name.lower(): value for name, value in _fields(lines).items()}
        payload = b"".join(body)
        if "chunked" in headers.get("transfer-encoding", "").lower():
            payload = _decode_chunked_body(payload)
        return status and int(status[1]), headers, payload


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if the crawler stripped the chunk sizes."""
    stream, chunks = io.BytesIO(body), []
    while size_match := re.fullmatch(
        rb"([0-9A-Fa-f]{1,8})(;.*)?\s*", stream.readline()
    ):
        if not int(size_match[1], 16):
            return b"".join(chunks)
        chunks.append(stream.read(int(size_match[1], 16)))
        stream.readline()
    return b"".join(chunks) or body


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable file: uncompressed, gzipped per record, or gzipped whole."""
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    is_uncompressed = file.read(2) != _GZIP_MAGIC
    file.seek(0)
    if is_uncompressed:
        yield from _records(file, file_size)
        return
    while (offset := file.tell()) < file_size:
        header = file.read(_SIZED_HEADER_BYTES)
        has_sizes = (
            header[:4] == _SIZED_HEADER[:4] and header[10:-8] == _SIZED_HEADER[10:]
        )
        compressed_size, uncompressed_size = (
            struct.unpack(_SIZES_FORMAT, header[-8:]) if has_sizes else (None, None)
        )
        if has_sizes and not len(header) < compressed_size <= file_size - offset:
            raise WarcError(f"The gzip member at offset {offset} is cut off.")
        file.seek(offset)
        member = io.BufferedReader(_GzipMemberReader(file), 1024)
        record = None
        for record in _records(member, uncompressed_size, offset):
            yield record
        if has_sizes and record and not record.was_read:
            file.seek(offset + compressed_size)
        else:
            member.read()


def _records(
    stream: BinaryIO, size: int | None, offset: int | None = None
) -> Iterator[Record]:
    """Parse records from a stream. If ``size`` is known, stop after the last record's headers."""
    position = 0
    while first_line := stream.readline(_MAX_LINE_BYTES):
        start = position if offset is None else offset
        position += len(first_line)
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise WarcError(f"No record begins at offset {start}.")
        lines = [stream.readline()]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        header_bytes = b"".join(lines)
        record = Record(
            start, _fields(header_bytes.decode(errors="replace").split("\n")), stream
        )
        position += len(header_bytes) + record.size
        if not lines[-1] or size is not None and position > size:
            raise WarcError(f"The record at offset {start} is cut off.")
        yield record
        if size is not None and position + len(_RECORD_END) >= size:
            return
        if not record.was_read:
            _skip_bytes(stream, record.size)


def _skip_bytes(stream: BinaryIO, size: int) -> None:
    if stream.seekable():
        stream.seek(size, io.SEEK_CUR)
        return
    while size:
        if not (bytes_read := len(stream.read(min(size, _CHUNK_BYTES)))):
            raise WarcError("The last record is cut off.")
        size -= bytes_read


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress one gzip member. At its end, the file is positioned at the next member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            try:
                data = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise WarcError(f"A gzip member is damaged: {error}") from error
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not data and not compressed:
                raise WarcError("The last gzip member is cut off.")
        buffer[: len(data)] = data
        return len(data)
