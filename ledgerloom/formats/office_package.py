"""Reader for the ZIP container format used by DOCX and XLSX files."""

import posixpath
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser

from ledgerloom.formats.limits import MAX_ITEM_BYTES, ItemTooLargeError
from ledgerloom.formats.zip_entries import read_central_directory, iter_member_chunks

# Estimated memory overhead of a parsed tag or attribute, excluding its text.
NODE_BYTES = 200


class Relationship(NamedTuple):
    """A relationship from one part to another."""

    kind: str
    part: str


class Package:
    """The XML parts of an office document, resolved through their relationships."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._entries = dict(read_central_directory(file))
        self.main_part = dict(self.links("").values())["officeDocument"]

    def chunks(self, part: str) -> Iterator[bytes]:
        """Stream a part's bytes in chunks."""
        return iter_member_chunks(self._file, self._entries[part])

    def elements(self, part: str, name: str) -> Iterator[Element]:
        """Yield each outermost element with this name, discarding earlier elements."""
        builder, buffered_bytes = TreeBuilder(), 0
        root = builder.start("", {})
        parser = XMLParser(target=builder)
        for chunk in self.chunks(part):
            parser.feed(chunk)
            for parsed_element in _detach_parsed_elements(root, name):
                yield from _find_outermost(parsed_element, name)
                buffered_bytes = 0
            buffered_bytes += len(chunk) + NODE_BYTES * (
                chunk.count(b"<") + chunk.count(b'="')
            )
            if buffered_bytes > MAX_ITEM_BYTES:
                raise ItemTooLargeError
        parser.close()
        yield from _find_outermost(root, name)

    def parse(self, part: str, root_name: str) -> Element:
        """Parse a part and return its root element, which must be named `root_name`."""
        for root in self.elements(part, root_name):
            return root
        raise ValueError(f"{part} holds no {root_name}")

    def links(self, part: str) -> dict[str, Relationship]:
        """Return a part's relationships, keyed by relationship id."""
        directory, name = posixpath.split(part)
        relationships = self.parse(
            posixpath.join(directory, "_rels", f"{name}.rels"), "Relationships"
        )
        return {
            rel.get("Id"): Relationship(
                posixpath.basename(rel.get("Type")),
                posixpath.normpath(posixpath.join(directory, rel.get("Target"))).lstrip(
                    "/"
                ),
            )
            for rel in relationships
        }


def local_name(tag: str) -> str:
    """Strip the namespace from an XML name."""
    return tag.rpartition("}")[2]


def _detach_parsed_elements(element: Element, name: str) -> Iterator[Element]:
    """Yield and detach fully parsed elements: all but the last child at each level above `name`."""
    while len(element) and local_name(element.tag) != name:
        yield from element[:-1]
        del element[:-1]
        element = element[0]


def _find_outermost(element: Element, name: str) -> Iterator[Element]:
    stack = [element]
    while stack:
        element = stack.pop()
        if local_name(element.tag) == name:
            yield element
        else:
            stack += reversed(element)
