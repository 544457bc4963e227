"""Streaming parser for a JSON array of objects that preserves the original text of numbers."""

import codecs
import json
import re
from collections.abc import Iterator
from typing import Any, BinaryIO

_READ_BYTES = 2**20
_CLOSING_BRACKETS = {dict: "}", list: "]"}
_WHITESPACE = re.compile(r"[ \t\r\n]*")
_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")


class _RawJson(str):
    """JSON text that is serialized verbatim: a number literal or punctuation."""


def iter_objects(file: BinaryIO) -> Iterator[dict]:
    """Yield each object from a single UTF-8 JSON array of objects. Raise on any other input."""
    buffer = _TextBuffer(file)
    buffer.expect("[")
    delimiter = buffer.expect("]") if buffer.peek() == "]" else ","
    while delimiter == ",":
        yield buffer.read_object()
        delimiter = buffer.expect(",", "]")
    buffer.expect("")


def as_text(value: Any) -> str | None:
    """Pass strings and nulls through; serialize other values as compact JSON with sorted keys."""
    if value is None:
        return None
    text = value if isinstance(value, str) else _to_compact_json(value)
    return (
        str(text)
        if text.isascii()
        else _SURROGATE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
    )


def _to_compact_json(value: Any) -> str:
    """Serialize to compact JSON, using a stack instead of recursion to support any depth."""
    tokens = []
    stack = [value]
    comma = _RawJson(",")
    colon = _RawJson(":")
    while stack:
        item = stack.pop()
        if isinstance(item, dict):
            parts = [
                part for key in sorted(item) for part in (comma, key, colon, item[key])
            ]
            stack += [_RawJson("}"), *parts[:0:-1], _RawJson("{")]
        elif isinstance(item, list):
            parts = [part for element in item for part in (comma, element)]
            stack += [_RawJson("]"), *parts[:0:-1], _RawJson("[")]
        elif isinstance(item, _RawJson):
            tokens.append(item)
        else:
            tokens.append(json.dumps(item, ensure_ascii=False))
    return "".join(tokens)


def _raise_parse_error(found: str) -> None:
    raise ValueError(f"Not one JSON array of objects: found {found or 'the end'!r}")


class _TextBuffer:
    """Sliding buffer over a file's text that grows only as needed to fit one object."""

    def __init__(self, file: BinaryIO):
        self._file, self._held, self._at = file, "", 0
        self._utf8 = codecs.getincrementaldecoder("utf-8")()
        self._json = json.JSONDecoder(
            parse_int=_RawJson, parse_float=_RawJson, parse_constant=_raise_parse_error
        )

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or '' at EOF."""
        while True:
            self._at = _WHITESPACE.match(self._held, self._at).end()
            if self._at < len(self._held) or not self._read_more():
                return self._held[self._at : self._at + 1]

    def expect(self, *expected: str) -> str:
        """Consume and return the next character, which must be one of `expected`."""
        if (found := self.peek()) not in expected:
            _raise_parse_error(found)
        self._at += 1
        return found

    def read_object(self) -> dict:
        """Consume and return the next value, which must be an object."""
        if self.peek() != "{":
            _raise_parse_error(self.peek())
        try:
            return self._read_value()
        except RecursionError:
            return self._read_level_by_level()

    def _read_value(self) -> Any:
        while True:
            try:
                value, end = self._json.raw_decode(self._held, self._at)
            except json.JSONDecodeError as exc:
                is_truncated = (
                    exc.msg.startswith("Unterminated") or exc.pos > len(self._held) - 16
                )
                if not (is_truncated and self._read_more()):
                    raise ValueError(f"Not valid JSON: {exc.msg}") from None
                continue
            length = end - self._at
            is_number = isinstance(value, _RawJson)
            if not (is_number and end > len(self._held) - 3 and self._read_more()):
                self._at += length
                return value

    def _read_level_by_level(self) -> Any:
        """Iteratively parse a value that is nested too deeply for the standard library's parser."""
        root = []
        stack = [root]
        while True:
            if isinstance(parent := stack[-1], dict):
                key = (
                    self._read_value()
                    if self.peek() == '"'
                    else _raise_parse_error(self.peek())
                )
                self.expect(":")
                value = parent[key] = self._begin_value()
            else:
                parent.append(value := self._begin_value())
            if type(value) in _CLOSING_BRACKETS:
                stack.append(value)
                if self.peek() != _CLOSING_BRACKETS[type(value)]:
                    continue
            while (
                len(stack) > 1
                and self.expect(",", _CLOSING_BRACKETS[type(stack[-1])]) != ","
            ):
                stack.pop()
            if len(stack) == 1:
                return root[0]

    def _begin_value(self) -> Any:
        """Consume a scalar value, or only the opening bracket of an object or array."""
        if self.peek() not in ("{", "["):
            return self._read_value()
        return {} if self.expect("{", "[") == "{" else []

    def _read_more(self) -> bool:
        data = self._file.read(max(_READ_BYTES, len(self._held) - self._at))
        self._held, self._at = (
            self._held[self._at :] + self._utf8.decode(data, not data),
            0,
        )
        return bool(data)
