"""Read XLSX cell values as text."""

import marshal
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from typing import BinaryIO
from xml.etree.ElementTree import Element

from ledgerloom.formats.limits import HELD_BYTES
from ledgerloom.formats.office_package import Package, local_name

# XLSX format limits, which bound the cost of reading one sheet.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

# Per-cell memory overhead, and the block size for compressing shared strings.
_CELL_BYTES = 100
_BLOCK_BYTES = 2**13

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {str(format_id) for format_id in (*range(14, 23), *range(45, 48))}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_CELL_IN_FORMULA = re.compile(
    r""""[^"]*"|'[^']*'|(?<![\w.$])(\$?)([A-Z]{1,3})(\$?)(\d+)(?![\w(!])"""
)

Cells = dict[int, str | None]


class Workbook:
    """XLSX reader that exposes worksheets in tab order.

    If `as_written` is true, formulas and errors are returned as text, and formatting-only cells
    as None. Otherwise, formulas return their cached result and errors return None.
    """

    def __init__(self, file: BinaryIO, as_written: bool):
        self._package = package = Package(file)
        self._as_written = as_written
        root = package.parse(package.main_part, "workbook")
        relationships = package.links(package.main_part)
        self._ns = ns = root.tag.removesuffix("workbook")
        tabs = [
            relationships[value]
            for sheet in root.iterfind(f"{ns}sheets/{ns}sheet")
            for name, value in sheet.items()
            if local_name(name) == "id"
        ]
        self.sheets = [tab.part for tab in tabs if tab.kind == "worksheet"]
        self._from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iter(f"{ns}workbookPr")
        )
        parts = dict(relationships.values())
        strings = (
            package.elements(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = _SharedStrings(map(self._rich_text, strings))
        self._date_styles = (
            self._find_date_styles(parts["styles"]) if "styles" in parts else set()
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, Cells]]:
        """Yield each stored row's number and its cells keyed by column number, both 1-based."""
        row_no, shared_formulas = 0, {}
        for row in self._package.elements(sheet, "row"):
            row_no = int(row.get("r", row_no + 1))
            column = 0
            cells = {}
            if not 1 <= row_no <= MAX_ROWS:
                raise ValueError(f"Row number {row_no} is outside the sheet")
            for cell in row.findall(f"{self._ns}c"):
                address = cell.get("r")
                column = (
                    _column_letters_to_number(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if (
                    self._as_written
                    and (formula := cell.find(f"{self._ns}f")) is not None
                ):
                    cells[column] = "=" + _resolve_formula(
                        formula, row_no, column, shared_formulas
                    )
                elif raw_value := cell.findtext(f"{self._ns}v"):
                    cells[column] = self._value_text(cell, raw_value)
                elif (inline := cell.find(f"{self._ns}is")) is not None:
                    cells[column] = self._rich_text(inline)
                elif self._as_written:
                    cells[column] = None
            yield row_no, cells

    def sheet_texts(self, empty_cell: str) -> Iterator[tuple[int, str]]:
        """Stream each sheet as text, from A1 to its last populated row and column.

        Yields (1-based sheet number, text fragment) pairs. Cells are tab-delimited and rows are
        LF-delimited. Gaps are filled with `empty_cell` on the fly, never materialized as cells.
        """
        line_end, padding = "", "\t" + empty_cell
        for sheet_no, sheet in enumerate(self.sheets, start=1):
            yield sheet_no, ""
            (width, rows), last_row = self._filled_rows(sheet), 0
            blank_line = empty_cell + padding * (width - 1)
            for row_no, cells in rows:
                for _ in range(last_row + 1, row_no):
                    yield sheet_no, line_end + blank_line
                    line_end = "\n"
                yield sheet_no, line_end + cells.pop(1, empty_cell)
                line_end, last_row, last_column = "\n", row_no, 1
                for column in sorted(cells):
                    yield sheet_no, padding * (column - last_column - 1) + "\t" + cells[
                        column
                    ]
                    last_column = column
                yield sheet_no, padding * (width - last_column)

    def _filled_rows(self, sheet: str) -> tuple[int, Iterable[tuple[int, Cells]]]:
        """Return a sheet's width and its non-empty rows in order. Large sheets are read twice."""

        def iter_non_empty_rows() -> Iterator[tuple[int, Cells]]:
            for row_no, cells in self.rows(sheet):
                if values := {
                    column: text for column, text in cells.items() if text is not None
                }:
                    yield row_no, values

        buffered_rows = {}
        buffered_bytes = 0
        width = 0
        last_row = 0
        is_sorted = True
        for row_no, values in iter_non_empty_rows():
            is_sorted &= row_no > last_row
            width, last_row = max(width, *values), row_no
            if buffered_bytes <= HELD_BYTES:
                buffered_rows[row_no] = values
                buffered_bytes += _CELL_BYTES * (len(values) + 2) + sum(
                    map(len, values.values())
                )
        if width > MAX_COLUMNS:
            raise ValueError(f"Column number {width} is outside the sheet")
        if buffered_bytes <= HELD_BYTES:
            return width, sorted(buffered_rows.items())
        return width, (
            iter_non_empty_rows()
            if is_sorted
            else sorted(dict(iter_non_empty_rows()).items())
        )

    def _rich_text(self, element: Element) -> str:
        runs = [element, *element.findall(f"{self._ns}r")]
        return "".join(run.findtext(f"{self._ns}t", "") for run in runs)

    def _find_date_styles(self, part: str) -> set[str]:
        styles = self._package.parse(part, "styleSheet")
        date_format_ids = set(_DATE_FORMAT_IDS)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            if re.search(
                "(?i)[dmyhs]", _FORMAT_LITERALS.sub("", custom_format.get("formatCode"))
            ):
                date_format_ids.add(custom_format.get("numFmtId"))
        cell_styles = styles.iterfind("{*}cellXfs/{*}xf")
        return {
            str(i)
            for i, style in enumerate(cell_styles)
            if style.get("numFmtId") in date_format_ids
        }

    def _value_text(self, cell: Element, raw_value: str) -> str | None:
        match cell.get("t", "n"):
            case "s":
                return self._strings[int(raw_value)]
            case "n" if cell.get("s", "0") in self._date_styles:
                return _format_serial_date(
                    float(raw_value), self._from_1904
                ) or _format_number(raw_value)
            case "n":
                return _format_number(raw_value)
            case "b":
                return str(raw_value in ("1", "true"))
            case "d":
                return raw_value.replace("T", " ")[:19] + " 00:00:00" * (
                    len(raw_value) == 10
                )
            case "e" if not self._as_written:
                return None
        return raw_value


class _SharedStrings:
    """Shared string table, accessed by index. Strings beyond `HELD_BYTES` are stored compressed."""

    def __init__(self, texts: Iterator[str]):
        self._plain = _take_within_limit(texts, HELD_BYTES)
        self._blocks = []
        self._firsts = [len(self._plain)]
        self._open_block = (None, [])
        while block := _take_within_limit(texts, _BLOCK_BYTES):
            self._blocks.append(zlib.compress(marshal.dumps(block), 1))
            self._firsts.append(self._firsts[-1] + len(block))

    def __getitem__(self, number: int) -> str:
        if number < len(self._plain):
            return self._plain[number]
        if (block_index := bisect_right(self._firsts, number) - 1) != self._open_block[
            0
        ]:
            self._open_block = block_index, marshal.loads(
                zlib.decompress(self._blocks[block_index])
            )
        return self._open_block[1][number - self._firsts[block_index]]


def _take_within_limit(texts: Iterator[str], remaining_bytes: int) -> list[str]:
    batch = []
    while remaining_bytes > 0 and (text := next(texts, None)) is not None:
        batch.append(text)
        remaining_bytes -= len(text) + _CELL_BYTES
    return batch


def _format_number(raw_value: str) -> str:
    if raw_value.lstrip("-").isdigit():
        return str(int(raw_value))
    return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f")


def _format_serial_date(days: float, use_1904_epoch: bool) -> str | None:
    """Format an Excel serial date to the nearest second, or return None if it is out of range."""
    # The 1900 date system treats 1900 as a leap year, so dates before 29 February need a later epoch.
    epoch = (
        datetime(1904, 1, 1)
        if use_1904_epoch
        else datetime(1899, 12, 31 if 0 < days < 60 else 30)
    )
    try:
        return str(epoch + timedelta(seconds=(days * 86_400 + 0.5) // 1))
    except OverflowError:
        return None


def _resolve_formula(
    formula: Element, row_no: int, column: int, shared_formulas: dict
) -> str:
    """Return a cell's formula, shifting relative references if it is a shared formula."""
    if formula.get("t") != "shared":
        return formula.text or ""
    text, anchor_row, anchor_column = shared_formulas.setdefault(
        formula.get("si"), (formula.text or "", row_no, column)
    )

    def shift_reference(match: re.Match) -> str:
        column_lock, letters, row_lock, digits = match.groups()
        if letters is None:
            return match[0]
        target_column = _column_letters_to_number(letters) + (
            0 if column_lock else column - anchor_column
        )
        target_row = int(digits) + (0 if row_lock else row_no - anchor_row)
        return f"{column_lock}{_column_number_to_letters(target_column)}{row_lock}{target_row}"

    return _CELL_IN_FORMULA.sub(shift_reference, text)


def _column_letters_to_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) % 32
    return number


def _column_number_to_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, 26)
    return (_column_number_to_letters(quotient) if quotient > 0 else "") + chr(
        ord("A") + remainder
    )
