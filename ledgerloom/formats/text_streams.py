"""Helpers to decode, normalize and chunk streamed text without loading it all into memory."""

import codecs
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from ledgerloom.formats.limits import read_range

_BUFFER_CHARS = 2**16
# These two patterns match up to a valid chunk boundary: before a non-alphanumeric ASCII character,
# or before any UTF-8 character, respectively.
_WORD_END = re.compile(rb"(?s).+(?=[^0-9A-Za-z\x80-\xff])")
_CHARACTER_END = re.compile(rb"(?s).+(?=[^\x80-\xbf])")
_UNICODE_WORD_END = re.compile(r"(?s).+(?=\W)|.+")


def read_utf8_text(file: BinaryIO) -> Iterator[str]:
    """Incrementally decode a file as UTF-8, raising on the first invalid byte sequence."""
    return codecs.iterdecode(read_range(file), "utf-8")


def collapse_whitespace(fragments: Iterable[str]) -> Iterator[str]:
    """Collapse each run of whitespace to a single space and trim both ends of the stream."""
    pending_space = False
    has_output = False
    previous_text = ""
    collapsed = ""
    for text in _rebuffer_fragments(fragments):
        # Reuse the last result, since blank rows in a wide sheet can repeat thousands of times.
        if text != previous_text:
            previous_text = text
            collapsed = " ".join(text.split())
        if collapsed:
            yield (
                " " + collapsed
                if has_output and (pending_space or text[0].isspace())
                else collapsed
            )
            has_output = True
        pending_space = text[-1].isspace()


def split_utf8_chunks(
    fragments: Iterable[str], max_bytes: int
) -> Iterator[tuple[bytes, bool]]:
    """Split text into UTF-8 chunks of at most `max_bytes`, yielding (chunk, is_last) tuples.

    A word is split only if it fills an entire chunk. Empty text yields a single empty chunk.
    """
    buffer = b""
    for text in _rebuffer_fragments(fragments):
        buffer, start = buffer + text.encode(), 0
        while len(buffer) - start > max_bytes:
            end = _find_chunk_end(buffer, start, max_bytes)
            yield buffer[start:end], False
            start = end
        buffer = buffer[start:]
    yield buffer, True


def _find_chunk_end(buffer: bytes, start: int, max_bytes: int) -> int:
    match_args = buffer, start, start + max_bytes + 1
    if word_match := _WORD_END.match(*match_args):
        return word_match.end()
    text = _CHARACTER_END.match(*match_args)[0].decode()
    return start + len(_UNICODE_WORD_END.match(text)[0].encode())


def _rebuffer_fragments(fragments: Iterable[str]) -> Iterator[str]:
    """Merge short fragments and split very long ones. Never yields an empty string."""
    buffer, length = [], 0
    for fragment in filter(None, fragments):
        buffer.append(fragment)
        length += len(fragment)
        if length >= _BUFFER_CHARS:
            text, step = "".join(buffer), 8 * _BUFFER_CHARS
            yield from (text[start : start + step] for start in range(0, length, step))
            buffer, length = [], 0
    if buffer:
        yield "".join(buffer)
