"""Low-level WARC I/O: encode records as gzip members and parse headers without loading content blocks."""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

_RECORD_END = b"\r\n\r\n"
# Gzip header with a single extra field, "sl", that stores the member's compressed and uncompressed sizes.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_TWO_NUMBERS, _TWO_NUMBERS_BYTES = "<II", 8
_HEAD_BYTES = 1024
_READ_CHUNK_BYTES = 1 << 20
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC archive."""


def encode_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and percent-encoding line breaks in headers."""
    lines = [f"{name}: {value}" for name, value in fields if value is not None]
    escaped = (
        line.translate(_LINE_BREAK_ESCAPES) if "\n" in line or "\r" in line else line
        for line in lines
    )
    return (
        "\r\n".join(
            ["WARC/1.1", *escaped, f"Content-Length: {len(block)}\r\n\r\n"]
        ).encode()
        + block
        + _RECORD_END
    )


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own size, so readers can seek to the next member."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    sizes = struct.pack(
        _TWO_NUMBERS,
        len(_GZIP_MEMBER_HEADER) + len(compressed) + 2 * _TWO_NUMBERS_BYTES,
        len(record),
    )
    return (
        _GZIP_MEMBER_HEADER
        + sizes
        + compressed
        + struct.pack(_TWO_NUMBERS, zlib.crc32(record), len(record))
    )


class RecordBlock:
    """The current record's content block, read and decompressed lazily."""

    def __init__(self, stream: "_PlainStream | _GzipStream", length: int):
        self._stream, self.left = stream, length

    def readline(self) -> bytes:
        line = self._stream.readline(self.left)
        self.left -= len(line)
        return line

    def read(self) -> bytes:
        content = self._stream.read(self.left)
        if len(content) < self.left:
            raise CorruptArchiveError("the file ends inside a record")
        self.left = 0
        return content


def scan_records(
    file: io.BufferedReader,
) -> Iterator[tuple[dict[str, str], RecordBlock]]:
    """Yield each record's headers (keyed by lowercase name) and block. Unread block content is skipped."""
    stream = (
        _GzipStream(file)
        if file.peek(2)[:2] == _GZIP_MEMBER_HEADER[:2]
        else _PlainStream(file)
    )
    while version := stream.readline(_HEAD_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {version[:20]!r}")
        fields = parse_header_fields(iter(lambda: stream.readline(-1), b""))
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no Content-Length")
        block = RecordBlock(stream, int(fields["content-length"]))
        yield fields, block
        stream.skip(block.left)


def parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse ``Name: value`` lines up to the first empty line. Indented lines continue the previous value."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace").rstrip("\r\n")
        if not text:
            break
        if text[0] in " \t" and name:
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip(" \t")
    return fields


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. A body that the crawler already decoded is returned unchanged."""
    buffer, chunks = io.BytesIO(body), []
    try:
        while size := int(buffer.readline().partition(b";")[0], 16):
            chunks.append(buffer.read(size))
            buffer.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


class _PlainStream:
    def __init__(self, file: BinaryIO):
        self._file = file
        self.read = file.read
        self.readline = file.readline

    def skip(self, size: int) -> None:
        _seek_within(self._file, self._file.tell() + size)


class _GzipStream:
    """A single stream over concatenated gzip members, decompressed on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._ready = bytearray()
        self._inflater = None
        self._member_end, self._not_inflated = None, 0

    def read(self, size: int) -> bytes:
        while len(self._ready) < size and self._inflate(
            size - len(self._ready) + len(_RECORD_END)
        ):
            continue
        data = bytes(self._ready[:size])
        del self._ready[:size]
        return data

    def readline(self, limit: int) -> bytes:
        while not (end := self._ready.find(b"\n") + 1):
            if 0 <= limit <= len(self._ready) or not self._inflate(
                max(_HEAD_BYTES, len(self._ready))
            ):
                end = len(self._ready)
                break
        return self.read(end if limit < 0 else min(end, limit))

    def skip(self, size: int) -> None:
        """Seek past this member if its size is known and it has no more records; otherwise decompress and discard."""
        trailing_bytes = len(self._ready) + self._not_inflated - size
        if (
            self._member_end
            and size > len(self._ready)
            and 0 <= trailing_bytes <= len(_RECORD_END)
        ):
            _seek_within(self._file, self._member_end)
            self._ready, self._inflater, size = bytearray(), None, 0
        while size:
            if not (skipped_bytes := len(self.read(min(size, _READ_CHUNK_BYTES)))):
                raise CorruptArchiveError("the file ends inside a record")
            size -= skipped_bytes

    def _inflate(self, size: int) -> bool:
        """Decompress up to ``size`` more bytes into the buffer. Return False at EOF."""
        while self._inflater and not self._inflater.eof or self._open_member():
            compressed = self._inflater.unconsumed_tail or self._file.read(
                min(max(size, _HEAD_BYTES), _READ_CHUNK_BYTES)
            )
            try:
                decompressed = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            if decompressed:
                self._ready += decompressed
                self._not_inflated -= len(decompressed)
                return True
            if not compressed and not self._inflater.eof:
                raise CorruptArchiveError("the file ends inside a gzip member")
        return False

    def _open_member(self) -> bool:
        start = self._file.seek(
            -len(self._inflater.unused_data) if self._inflater else 0, io.SEEK_CUR
        )
        header = self._file.read(len(_GZIP_MEMBER_HEADER) + _TWO_NUMBERS_BYTES)
        self._file.seek(start)
        self._inflater, self._member_end = (
            zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        ), None
        if (
            header[:4] == _GZIP_MEMBER_HEADER[:4]
            and header[12:-_TWO_NUMBERS_BYTES] == _GZIP_MEMBER_HEADER[12:]
        ):
            member_size, self._not_inflated = struct.unpack(
                _TWO_NUMBERS, header[-_TWO_NUMBERS_BYTES:]
            )
            self._member_end = start + member_size
        return bool(header)


def _seek_within(file: BinaryIO, position: int) -> None:
    file.seek(position - 1)
    if not file.read(1):
        raise CorruptArchiveError("the file ends inside a record")
