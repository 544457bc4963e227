"""Read ZIP members by byte range, so each task needs only one central directory entry.

The standard library's reader loads every entry before opening a member, and decompresses bzip2
and LZMA without a size limit.
"""

import bz2
import io
import lzma
import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple
from zipfile import ZIP_BZIP2, ZIP_DEFLATED, ZIP_LZMA, ZIP_STORED, BadZipFile

from ledgerloom.formats.limits import (
    CHUNK_BYTES,
    HELD_BYTES,
    decompress_chunks,
    read_range,
)

# ZIP record signatures, and struct formats for the fields this module reads.
_MEMBER = b"PK\3\4"
_ENTRY = b"PK\1\2"
_END = b"PK\5\6"
_END_64 = b"PK\6\6"
_LOCAL_HEADER_FORMAT = "<4s22x2H"
_CENTRAL_HEADER_FORMAT = "<4s4x2H4x3I3H8xI"
_EOCD_FORMAT = "<12x2I2x"
_ZIP64_EOCD_FORMAT = "<40x2Q20x"
# Flag bits, extra field IDs, and the sentinel for values stored in the ZIP64 extra field.
_IS_ENCRYPTED, _IS_UTF8 = 0x1, 0x800
_WIDE_NUMBERS, _UNICODE_NAME = 0x1, 0x7075
_ZIP64_SENTINEL = 0xFFFFFFFF


class Entry(NamedTuple):
    """A ZIP member's offset, sizes, compression method and expected checksum."""

    offset: int
    packed_bytes: int
    size_bytes: int
    method: int
    crc32: int


def read_central_directory(archive: BinaryIO) -> Iterator[tuple[str, Entry]]:
    """Yield (name, entry) pairs in stored order. Directory names end in '/'."""
    position, end, prefix_size = _find_central_directory(archive)
    while position < end:
        archive.seek(position)
        fields = _read_fields(archive, _CENTRAL_HEADER_FORMAT)
        signature, flags, method, crc32, compressed_size, size, *lengths, offset = (
            fields
        )
        if signature != _ENTRY or flags & _IS_ENCRYPTED:
            raise BadZipFile("The archive is damaged or encrypted")
        name = archive.read(lengths[0])
        extras = _parse_extra_fields(archive.read(lengths[1]))
        zip64_extra = io.BytesIO(extras.get(_WIDE_NUMBERS, b""))
        size, compressed_size, offset = (
            _read_fields(zip64_extra, "<Q")[0] if value == _ZIP64_SENTINEL else value
            for value in (size, compressed_size, offset)
        )
        if max(size, compressed_size, offset) >= 2**62:
            raise BadZipFile("The directory states an impossible size")
        yield _decode_filename(name, flags, extras), Entry(
            offset + prefix_size, compressed_size, size, method, crc32
        )
        position += struct.calcsize(_CENTRAL_HEADER_FORMAT) + sum(lengths)


def iter_member_chunks(archive: BinaryIO, entry: Entry) -> Iterator[bytes]:
    """Yield a member's decompressed chunks, validating size and CRC before the final chunk."""
    remaining_bytes = entry.size_bytes
    checksum = 0
    chunks = _decompress_member(archive, entry)
    while True:
        chunk = next(chunks, b"")[:remaining_bytes]
        remaining_bytes = remaining_bytes - len(chunk)
        checksum = zlib.crc32(chunk, checksum)
        if not (remaining_bytes and chunk):
            break
        yield chunk
    if remaining_bytes or checksum != entry.crc32:
        raise BadZipFile(f"The member at byte {entry.offset} is damaged")
    if chunk:
        yield chunk


def open_member(archive: BinaryIO, entry: Entry) -> BinaryIO:
    """Open a member as a seekable stream with bounded memory usage."""
    if entry.size_bytes <= HELD_BYTES:
        return io.BytesIO(b"".join(iter_member_chunks(archive, entry)))
    return io.BufferedReader(_LargeMemberReader(archive, entry), CHUNK_BYTES)


def read_raw_member(archive: BinaryIO, entry: Entry) -> tuple[bytes, Entry]:
    """Return a member's local header and compressed data, with its entry rebased to offset 0."""
    end = _find_data_offset(archive, entry) + entry.packed_bytes
    return b"".join(read_range(archive, entry.offset, end)), entry._replace(offset=0)


def _find_central_directory(archive: BinaryIO) -> tuple[int, int, int]:
    """Return the central directory's start and end offsets, and the size of any prepended data."""
    eocd_size, zip64_eocd_size = map(
        struct.calcsize, (_EOCD_FORMAT, _ZIP64_EOCD_FORMAT)
    )
    max_tail_size = zip64_eocd_size + eocd_size + 0xFFFF
    tail_start = archive.seek(max(archive.seek(0, io.SEEK_END) - max_tail_size, 0))
    tail = archive.read()
    if (
        eocd_offset := tail.rfind(_END, 0, max(len(tail) - eocd_size + len(_END), 0))
    ) < 0:
        raise BadZipFile("Not a complete ZIP archive")
    size, declared_start = struct.unpack_from(_EOCD_FORMAT, tail, eocd_offset)
    if eocd_offset >= zip64_eocd_size and tail.startswith(
        _END_64, eocd_offset - zip64_eocd_size
    ):
        eocd_offset -= zip64_eocd_size
        size, declared_start = struct.unpack_from(_ZIP64_EOCD_FORMAT, tail, eocd_offset)
    start = tail_start + eocd_offset - size
    # In a truncated archive, a nested archive's central directory can be mistaken for the outer one.
    if start < declared_start or (
        start > declared_start and _MEMBER in read_range(archive, 0, 4)
    ):
        raise BadZipFile("The archive is cut off")
    return start, start + size, start - declared_start


def _read_fields(file: BinaryIO, struct_format: str) -> tuple:
    return struct.unpack(struct_format, file.read(struct.calcsize(struct_format)))


def _parse_extra_fields(data: bytes) -> dict[int, bytes]:
    fields, offset = {}, 0
    while offset + 4 <= len(data):
        header_id, length = struct.unpack_from("<2H", data, offset)
        fields[header_id], offset = (
            data[offset + 4 : offset + 4 + length],
            offset + 4 + length,
        )
    return fields


def _decode_filename(name: bytes, flags: int, extras: dict[int, bytes]) -> str:
    unicode_extra = extras.get(_UNICODE_NAME, b"")
    if unicode_extra[5:] and unicode_extra[:5] == struct.pack(
        "<BI", 1, zlib.crc32(name)
    ):
        name, flags = unicode_extra[5:], _IS_UTF8
    return name.decode("utf-8" if flags & _IS_UTF8 else "cp437", "backslashreplace")


def _find_data_offset(archive: BinaryIO, entry: Entry) -> int:
    archive.seek(entry.offset)
    signature, *lengths = _read_fields(archive, _LOCAL_HEADER_FORMAT)
    if signature != _MEMBER:
        raise BadZipFile(f"No member starts at byte {entry.offset}")
    return entry.offset + struct.calcsize(_LOCAL_HEADER_FORMAT) + sum(lengths)


def _decompress_member(archive: BinaryIO, entry: Entry) -> Iterator[bytes]:
    start = _find_data_offset(archive, entry)
    raw_chunks = read_range(archive, start, start + entry.packed_bytes)
    if entry.method == ZIP_STORED:
        return raw_chunks
    if entry.method == ZIP_DEFLATED:
        return decompress_chunks(raw_chunks, zlib.decompressobj(-zlib.MAX_WBITS))
    if entry.method == ZIP_BZIP2:
        return decompress_chunks(raw_chunks, bz2.BZ2Decompressor())
    if entry.method == ZIP_LZMA:
        # ZIP stores a version and five property bytes; .lzma expects the properties, then a size.
        first_chunk = next(raw_chunks, b"")
        lzma_chunk = first_chunk[4:9] + b"\xff" * 8 + first_chunk[9:]
        return decompress_chunks(
            chain([lzma_chunk], raw_chunks), lzma.LZMADecompressor(lzma.FORMAT_ALONE)
        )
    raise BadZipFile(f"Unsupported compression method {entry.method}")


class _LargeMemberReader(io.RawIOBase):
    """Seekable reader with a sliding buffer. Reading before the buffer restarts decompression."""

    def __init__(self, archive: BinaryIO, entry: Entry):
        self._archive = archive
        self._entry = entry
        self._at = 0
        self._rewind()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._at = max(offset + (0, self._at, self._entry.size_bytes)[whence], 0)
        return self._at

    def readinto(self, buffer: memoryview) -> int:
        if self._at < self._start:
            self._rewind()
        while self._at >= self._start + len(self._held) and (
            chunk := next(self._chunks, b"")
        ):
            if len(self._held) >= HELD_BYTES:
                del self._held[: HELD_BYTES // 2]
                self._start += HELD_BYTES // 2
            self._held += chunk
        data = self._held[self._at - self._start : self._at - self._start + len(buffer)]
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)

    def _rewind(self) -> None:
        self._chunks = iter_member_chunks(self._archive, self._entry)
        self._start, self._held = 0, bytearray()
