"""Memory limits and chunked I/O helpers. Total file size and text length are unbounded."""

from collections.abc import Iterable, Iterator
from typing import BinaryIO

# Files are read and decompressed in chunks of this size.
CHUNK_BYTES = 2**18
# Data is cached up to this size to avoid reading it twice.
HELD_BYTES = 32 * 2**20
# Memory limit for a single item that cannot be streamed, such as a worksheet row, an XML tag or a
# PDF's object index. The formats' own limits on cells and strings are far lower.
MAX_ITEM_BYTES = 256 * 2**20

TOO_LARGE_MESSAGE = "Too large to be held as one value"


class ItemTooLargeError(Exception):
    """Raised when an item is valid so far but too large to load into memory."""


def read_range(file: BinaryIO, start: int = 0, end: int = 2**63) -> Iterator[bytes]:
    """Yield a byte range in chunks. Other readers may use the file handle between chunks."""
    while start < end:
        file.seek(start)
        if not (chunk := file.read(min(end - start, CHUNK_BYTES))):
            return
        start += len(chunk)
        yield chunk


def decompress_chunks(chunks: Iterable[bytes], decompressor) -> Iterator[bytes]:
    """Incrementally decompress chunks with a zlib, bz2 or lzma decompressor."""
    for chunk in chunks:
        while not decompressor.eof and (
            data := decompressor.decompress(chunk, CHUNK_BYTES)
        ):
            yield data
            chunk = getattr(decompressor, "unconsumed_tail", b"")
