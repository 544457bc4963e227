"""Extract text runs and ruling lines, with their coordinates, from PDF pages."""

import math
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import groupby, pairwise
from typing import BinaryIO, NamedTuple

from ledgerloom.formats.pdf_fonts import Font
from ledgerloom.formats.pdf_objects import Document, Scanner

# Minimum gap between words, as a fraction of the font size. Smaller gaps are kerning.
WORD_GAP = 0.1
# Maximum thickness, in points, of a rectangle that counts as a ruling line.
MAX_RULE_THICKNESS = 2.0

# The PDF spec allows 32 operands and 28 saved states. Past this much higher limit, the oldest
# entries are dropped.
_MAX_STACK_DEPTH = 1024
# No real line is this long, so a run can safely be split at this length.
_MAX_RUN_CHARS = 4096
# A path with more ruling lines than this is a drawing rather than a table.
_MAX_PATH_RULES = 2**16
# A TJ adjustment of over half the font size repositions the text, possibly to another column.
_TJ_GAP_THRESHOLD = -500
# Operators that end a path by stroking it, only filling it, or discarding it unpainted.
_STROKING = ("S", "s", "B", "B*", "b", "b*")
_FILLING = ("f", "F", "f*")
_DROPPING = ("n",)

_IDENTITY = (1.0, 0.0, 0.0, 1.0, 0.0, 0.0)
_SPACING_OPERATORS = {"TL": "leading", "Tc": "letter_spacing", "Tw": "word_spacing"}


class TextRun(NamedTuple):
    """A contiguous run of text. `y` increases upwards, and all measurements are in points."""

    x: float
    y: float
    x_end: float
    size: float
    text: str


class RulingLine(NamedTuple):
    """A horizontal or vertical line."""

    left: float
    right: float
    top: float
    bottom: float


class _TextFragment(NamedTuple):
    """Text drawn by one operator, and whether it continues the previous text without a gap."""

    run: TextRun
    continues: bool


_PageElement = _TextFragment | RulingLine


@dataclass
class _TextState:
    """The subset of the graphics state that controls text positioning."""

    page_matrix: tuple = _IDENTITY
    line_matrix: tuple = _IDENTITY
    advance: float = 0.0
    font: Font | None = None
    size: float = 0.0
    leading: float = 0.0
    letter_spacing: float = 0.0
    word_spacing: float = 0.0

    def apply(self, operator: str, operands: list) -> None:
        """Apply a positioning or spacing operator, ignoring all others."""
        if operator in _SPACING_OPERATORS:
            setattr(self, _SPACING_OPERATORS[operator], operands[0])
        elif operator == "cm":
            self.page_matrix = _multiply(operands, self.page_matrix)
        elif operator in ("BT", "Tm"):
            self.line_matrix, self.advance = tuple(operands) or _IDENTITY, 0.0
        elif operator in ("Td", "TD", "T*", "'", '"'):
            dx, dy = operands if operator in ("Td", "TD") else (0.0, -self.leading)
            self.line_matrix, self.advance = _translate(self.line_matrix, dx, dy), 0.0
            self.leading = -dy if operator == "TD" else self.leading

    def show(self, items: list[bytes | float]) -> TextRun:
        """Build a text run from strings and kerning adjustments, and advance the text position."""
        a, _, c, d, x, y = _multiply(
            _translate(self.line_matrix, self.advance, 0.0), self.page_matrix
        )
        texts, width = [], 0.0
        for item in items:
            if isinstance(item, bytes):
                text, ems = self.font.show(item)
                width += (
                    len(text) * self.letter_spacing
                    + text.count(" ") * self.word_spacing
                )
            else:
                ems = -item / 1000
                text = " " if ems >= WORD_GAP else ""
            texts.append(text)
            width += ems * self.size
        self.advance += width
        return TextRun(
            x, y, x + a * width, abs(self.size) * math.hypot(c, d), "".join(texts)
        )


class _PathBuilder:
    """Collects ruling lines from the current path's straight segments and thin rectangles."""

    def __init__(self):
        self._sides = deque(maxlen=_MAX_PATH_RULES)
        self._bars = deque(maxlen=_MAX_PATH_RULES)
        self._start = self._end = (0.0, 0.0)

    def apply(self, operator: str, operands: list, matrix: tuple) -> list[RulingLine]:
        """Apply a path operator and return any ruling lines it paints."""
        if operator == "re":
            x, y, width, height = operands
            corners = [
                (x, y),
                (x + width, y),
                (x + width, y + height),
                (x, y + height),
                (x, y),
            ]
            self._sides += [
                line
                for side in pairwise(corners)
                for line in _box_to_ruling_lines(*side, matrix)
            ]
            self._bars += _box_to_ruling_lines(corners[0], corners[2], matrix)
            self._start = self._end = corners[0]
        elif operator in ("l", "h", "s", "b", "b*"):
            target = operands or self._start
            self._sides += _box_to_ruling_lines(self._end, target, matrix)
            self._end = target
        elif operator in ("m", "c", "v", "y"):
            self._start, self._end = (
                operands if operator == "m" else self._start
            ), operands[-2:]
        if operator not in _STROKING + _FILLING + _DROPPING:
            return []
        painted_lines = list(self._sides if operator in _STROKING else self._bars)
        self._sides.clear()
        self._bars.clear()
        return [] if operator in _DROPPING else painted_lines


@dataclass
class _PageInterpreter:
    """Extracts a page's text, plus ruling lines if `path` is set. Pages share the `fonts` cache."""

    document: Document
    fonts: dict[int, Font]
    path: _PathBuilder | None
    last_end: tuple[float, float] = (math.inf, math.inf)
    open_forms: set[int] = field(default_factory=set)

    def draw(
        self, content: Iterable[bytes], resources: dict, state: _TextState
    ) -> Iterator[_PageElement]:
        """Interpret a content stream and yield its elements in drawing order."""
        state_stack = deque(maxlen=_MAX_STACK_DEPTH)
        for operator, operands in _parse_operations(content):
            if operator == "q":
                state_stack.append(replace(state))
            elif operator == "Q" and state_stack:
                state = state_stack.pop()
            elif operator == "Tf":
                state.font, state.size = self._font(resources, operands[0]), operands[1]
            elif operator == "Do":
                yield from self._draw_form(resources, operands[0], state)
            state.apply(operator, operands)
            if operator in ("Tj", "TJ", "'", '"'):
                items = operands[-1] if operator == "TJ" else operands[-1:]
                for is_gap, group in groupby(
                    items, lambda x: type(x) is float and x < _TJ_GAP_THRESHOLD
                ):
                    if is_gap:
                        state.show(list(group))
                    else:
                        yield self._show(state, list(group))
            elif self.path:
                yield from self.path.apply(operator, operands, state.page_matrix)

    def _show(self, state: _TextState, items: list[bytes | float]) -> _TextFragment:
        # Without font widths, text is only known to continue a run if it wasn't repositioned.
        is_gap_known = state.font.has_widths or state.advance != 0
        run = state.show(items)
        continues = (
            is_gap_known
            and math.dist(self.last_end, (run.x, run.y)) < WORD_GAP * run.size
        )
        self.last_end = run.x_end, self.last_end[1] if continues else run.y
        return _TextFragment(run, continues)

    def _font(self, resources: dict, name: str) -> Font:
        font = self.document.get(self.document.get(resources, "/Font", {}), name)
        if id(font) not in self.fonts:
            self.fonts[id(font)] = Font(self.document, font or {})
        return self.fonts[id(font)]

    def _draw_form(
        self, resources: dict, name: str, state: _TextState
    ) -> Iterator[_PageElement]:
        get = self.document.get
        form = get(get(resources, "/XObject", {}), name, {})
        if form.get("/Subtype") == "/Form" and id(form) not in self.open_forms:
            form_to_page = _multiply(get(form, "/Matrix", _IDENTITY), state.page_matrix)
            content = self.document.chunks(form)
            form_resources = get(form, "/Resources", resources)
            self.open_forms.add(id(form))
            yield from self.draw(
                content, form_resources, replace(state, page_matrix=form_to_page)
            )
            self.open_forms.remove(id(form))


def extract_page_text(file: BinaryIO) -> Iterator[tuple[int, str]]:
    """Extract each page's text in drawing order, with a space before each run.

    Yields (1-based page number, text fragment) tuples.
    """
    for page_number, fragments in enumerate(
        _interpret_pages(file, with_rules=False), start=1
    ):
        yield page_number, ""
        for run, continues in fragments:
            yield page_number, run.text if continues else " " + run.text


def extract_page_elements(file: BinaryIO) -> Iterator[Iterator[TextRun | RulingLine]]:
    """Extract each page's ruling lines and text runs. Text runs are in drawing order."""
    return map(_merge_text_fragments, _interpret_pages(file, with_rules=True))


def _interpret_pages(
    file: BinaryIO, with_rules: bool
) -> Iterator[Iterator[_PageElement]]:
    document, font_cache = Document(file), {}
    for page in document.pages():
        yield _PageInterpreter(
            document, font_cache, _PathBuilder() if with_rules else None
        ).draw(*page, _TextState())


def _merge_text_fragments(
    elements: Iterator[_PageElement],
) -> Iterator[TextRun | RulingLine]:
    current_run = None
    for element in elements:
        if isinstance(element, RulingLine):
            yield element
        elif element.continues and len(current_run.text) < _MAX_RUN_CHARS:
            current_run = current_run._replace(
                x_end=element.run.x_end, text=current_run.text + element.run.text
            )
        else:
            yield from filter(None, [current_run])
            current_run = element.run
    yield from filter(None, [current_run])


def _box_to_ruling_lines(start: tuple, end: tuple, matrix: tuple) -> list[RulingLine]:
    """Convert the bounding box of two points to a page-space ruling line if it is long and thin."""
    page_points = (_translate(matrix, *point)[4:] for point in (start, end))
    (left, right), (bottom, top) = map(sorted, zip(*page_points))
    thickness, length = sorted((right - left, top - bottom))
    return (
        [RulingLine(left, right, top, bottom)]
        if thickness <= MAX_RULE_THICKNESS and length > 2 * MAX_RULE_THICKNESS
        else []
    )


def _parse_operations(content: Iterable[bytes]) -> Iterator[tuple[str, list]]:
    operands = deque(maxlen=_MAX_STACK_DEPTH)
    for value in Scanner(content).values():
        if isinstance(value, str) and not value.startswith("/"):
            yield value, list(operands)
            operands.clear()
        else:
            operands.append(value)


def _translate(matrix: tuple, dx: float, dy: float) -> tuple:
    return _multiply((1.0, 0.0, 0.0, 1.0, dx, dy), matrix)


def _multiply(first: tuple, second: tuple) -> tuple:
    a, b, c, d, e, f = first
    g, h, i, j, x, y = second
    linear_part = (a * g + b * i, a * h + b * j, c * g + d * i, c * h + d * j)
    return (*linear_part, e * g + f * i + x, e * h + f * j + y)
