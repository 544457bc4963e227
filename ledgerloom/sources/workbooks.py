"""Read XLSX workbooks into a single table with cell values as strings."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform_values, when

from ledgerloom.formats.xlsx import MAX_ROWS, Workbook
from ledgerloom.operators.columns import quoted
from ledgerloom.operators.decoding import (
    ParsedFiles,
    decode_records,
    find_column_indices,
)
from ledgerloom.operators.transactions import TRANSACTION_COLUMNS
from ledgerloom.sources.scratch import materialize

WORKBOOK_ORDER = ("source_path", "sheet_row")

# Strings that spreadsheets and export tools use for missing values. A cell is treated as null
# only if it matches exactly, before any trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def read_workbooks(
    files_df: DataFrame,
    columns: Sequence[str] = TRANSACTION_COLUMNS,
    with_extras: bool = False,
) -> ParsedFiles:
    """Read the first sheet of each workbook, adding `source_path` and `sheet_row` to each row.

    Row 1 is the header, and columns may appear in any order. A file is rejected entirely if it is
    unreadable or lacks any of `columns`. `with_extras` adds an `extras` map of the remaining named
    columns. Blank rows before the last non-empty row are kept so that the audit counts them. Each
    workbook is streamed by a single task; XLSX limits a sheet to about a million rows.
    """
    columns_ddl = ", ".join(f"{quoted(name)} string" for name in columns)
    records_df = decode_records(
        files_df,
        partial(_read_first_sheet_rows, needed=tuple(columns), with_extras=with_extras),
        f"sheet_row bigint, {columns_ddl}, extras map<string,string>",
    )
    cleaned_columns = {
        name: _nullify_missing_markers(col(quoted(name))) for name in columns
    }
    extras = transform_values("extras", lambda _, cell: _nullify_missing_markers(cell))
    records_df = records_df.withColumns({**cleaned_columns, "extras": extras})
    return ParsedFiles.split(
        materialize(records_df if with_extras else records_df.drop("extras"))
    )


def _nullify_missing_markers(cell: Column) -> Column:
    return when(~cell.isin(*MISSING_MARKERS), cell)


def _read_first_sheet_rows(
    file: BinaryIO, needed: Sequence[str], with_extras: bool
) -> Iterator[tuple]:
    workbook = Workbook(file, as_written=False)
    rows = workbook.rows(workbook.sheets[0])
    first_row_no, header_cells = first_row = next(rows, (1, {}))
    if first_row_no != 1:
        header_cells = next(
            (
                cells
                for row_no, cells in workbook.rows(workbook.sheets[0])
                if row_no == 1
            ),
            {},
        )
    header = ((index, (name or "").strip()) for index, name in header_cells.items())
    column_indices = find_column_indices(header, needed)
    required_indices = [column_indices.pop(name) for name in needed]
    extra_indices = {
        name: index for name, index in column_indices.items() if name and with_extras
    }

    def build_record(row_no: int, cells: dict) -> tuple:
        return (
            row_no,
            *map(cells.get, required_indices),
            {name: cells.get(i) for name, i in extra_indices.items()},
        )

    has_data, last_data_row_no = bytearray(MAX_ROWS + 1), 1
    for row_no, cells in chain([first_row], rows):
        if (
            row_no > 1
            and not has_data[row_no]
            and any(text != "" for text in cells.values())
        ):
            has_data[row_no], last_data_row_no = True, max(last_data_row_no, row_no)
            yield build_record(row_no, cells)
    yield from (
        build_record(row_no, {})
        for row_no in range(2, last_data_row_no)
        if not has_data[row_no]
    )
