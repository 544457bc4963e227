"""Stream the body paragraphs of a DOCX file without building an XML tree."""

from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from xml.parsers import expat

from ledgerloom.formats.limits import MAX_ITEM_BYTES, ItemTooLargeError
from ledgerloom.formats.office_package import NODE_BYTES, Package, local_name

# Elements inside a run that represent a single character.
_TAG_TO_CHAR = {"tab": "\t", "ptab": "\t", "br": "\n", "cr": "\n", "noBreakHyphen": "-"}
# Transitions that lead to body text: (parent state, element name) -> element state.
_STATE_TRANSITIONS = {
    ("file", "document"): "document",
    ("document", "body"): "body",
    ("body", "p"): "runs",
    ("runs", "r"): "runs",
    ("runs", "hyperlink"): "runs",
    ("runs", "t"): "text",
}


def extract_paragraph_text(file: BinaryIO) -> Iterator[tuple[int, str]]:
    """Extract top-level body paragraphs, separated by LF, skipping tables and page headers.

    Yields (number of paragraphs started so far, text fragment) tuples.
    """
    package = Package(file)
    handler = _BodyTextHandler()
    bytes_fed = 0
    parser = expat.ParserCreate(namespace_separator="}")
    parser.StartElementHandler, parser.EndElementHandler = handler.start, handler.end
    parser.CharacterDataHandler, parser.buffer_text = handler.data, True
    for chunk in chain(package.chunks(package.main_part), [b""]):
        parser.Parse(chunk, not chunk)
        bytes_fed += len(chunk)
        if (
            bytes_fed - parser.CurrentByteIndex + NODE_BYTES * len(handler.roles)
            > MAX_ITEM_BYTES
        ):
            raise ItemTooLargeError
        yield handler.n_paragraphs, "".join(handler.texts)
        handler.texts.clear()


class _BodyTextHandler:
    """Expat handler that tracks open elements and collects body text."""

    def __init__(self):
        self.roles = ["file"]
        self.texts = []
        self.n_paragraphs = 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        parent_state = self.roles[-1]
        name = local_name(tag)
        self.roles.append(state := _STATE_TRANSITIONS.get((parent_state, name)))
        if parent_state == "file" and not state:
            raise ValueError("The file holds no document")
        if parent_state == "body" and state:
            self.texts.append("\n" if self.n_paragraphs else "")
            self.n_paragraphs += 1
        elif parent_state == "runs" and not {"page", "column"} & set(
            attributes.values()
        ):
            self.texts.append(_TAG_TO_CHAR.get(name, ""))

    def end(self, tag: str) -> None:
        self.roles.pop()

    def data(self, text: str) -> None:
        if self.roles[-1] == "text":
            self.texts.append(text)
