"""Builders for small test files and tables."""

import io
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SHEET_NS = f'xmlns="{_OOXML_BASE_URI}/spreadsheetml/2006/main"'

HELVETICA = (
    b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>"
)


def make_uuid(number: int) -> str:
    """Return a deterministic UUID that contains letters and ends with `number` in hex."""
    return f"abcdef00-0000-4000-8000-{number:012x}"


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    fields = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields})
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the input tables to a data directory and return its path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    """Read an input table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def read_bodies_by_path(data_dir: str, name: str) -> dict[str, bytes]:
    """Read an input table of files as a mapping from path to contents."""
    return {path: body for path, body, *_ in read_table_rows(data_dir, name)}


def write_tree(root: Path, files: Mapping[str, bytes]) -> str:
    """Write files to a directory tree on disk and return its root."""
    root.mkdir(parents=True, exist_ok=True)
    for path, body in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(body)
    return str(root)


def make_zip(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive. Duplicate member names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, body in members:
            archive.writestr(name, body)
    return buffer.getvalue()


def _make_relationships_xml(*targets: tuple[str, str]) -> str:
    rels = "".join(
        f'<Relationship Id="r{index}" Target="{target}" '
        f'Type="{_OOXML_BASE_URI}/officeDocument/2006/relationships/{rel_type}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{rels}</Relationships>'


def make_docx(body_xml: str) -> bytes:
    """Build a DOCX file with the given body XML."""
    document = (
        f'<w:document xmlns:w="{_OOXML_BASE_URI}/wordprocessingml/2006/main">'
        f"<w:body>{body_xml}</w:body></w:document>"
    )
    part = "word/document.xml"
    return make_zip(
        ("_rels/.rels", _make_relationships_xml(("officeDocument", part))),
        (part, document),
    )


def make_paragraph_xml(text: str) -> str:
    """Build the XML for a paragraph with a single run."""
    return f"<w:p><w:r><w:t>{escape(text)}</w:t></w:r></w:p>"


def make_xlsx(*sheets: str, shared: str = "", settings: str = "") -> bytes:
    """Build an XLSX file from each sheet's row XML, numbering the parts in reverse tab order.

    Styles 1 and 2 are date formats; style 3 is a numeric format that resembles a date format.
    """
    parts = [f"worksheets/sheet{len(sheets) - tab}.xml" for tab in range(len(sheets))]
    tabs = "".join(
        f'<sheet name="t{tab}" r:id="r{tab}"/>' for tab in range(len(sheets))
    )
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    rels = [("worksheet", part) for part in parts]
    rels += [("styles", "styles.xml"), ("sharedStrings", "/xl/strings.xml")]
    return make_zip(
        ("_rels/.rels", _make_relationships_xml(("officeDocument", "xl/workbook.xml"))),
        ("xl/_rels/workbook.xml.rels", _make_relationships_xml(*rels)),
        (
            "xl/workbook.xml",
            f'<workbook {_SHEET_NS} xmlns:r="{_OOXML_BASE_URI}/officeDocument/2006/relationships">'
            f"{settings}<sheets>{tabs}</sheets></workbook>",
        ),
        ("xl/styles.xml", f"<styleSheet {_SHEET_NS}>{styles}</styleSheet>"),
        ("xl/strings.xml", f"<sst {_SHEET_NS}>{shared}</sst>"),
        *(
            (
                f"xl/{part}",
                f"<worksheet {_SHEET_NS}><sheetData>{rows}</sheetData></worksheet>",
            )
            for part, rows in zip(parts, sheets)
        ),
    )


def make_sheet_xml(*rows: Iterable[str | None]) -> str:
    """Build worksheet row XML from cell values.

    None is an empty cell, text starting with '<c' is raw cell XML, and any other text becomes
    an inline string.
    """

    def make_cell_xml(text: str | None) -> str:
        if text is None or text.startswith("<c"):
            return text or "<c/>"
        return f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)


def make_pdf_stream(data: bytes, entries: bytes = b"") -> bytes:
    """Build the body of a PDF stream object."""
    return b"<< /Length %d %s >>\nstream\n%s\nendstream" % (len(data), entries, data)


def make_pdf(
    *contents: bytes,
    font: bytes = HELVETICA,
    extra: bytes = b"null",
    resources: bytes = b"",
) -> bytes:
    """Build a PDF with one page per content stream, stored in reverse. `extra` is object 4."""
    page_ids = range(5, 5 + 2 * len(contents), 2)
    kids = b" ".join(b"%d 0 R" % page_id for page_id in page_ids)
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /Resources << /Font << /F1 3 0 R >> %s >> >>"
        % (kids, resources),
        3: font,
        4: extra,
    }
    for page_id, content in reversed(list(zip(page_ids, contents))):
        objects[page_id] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            page_id + 1
        )
        objects[page_id + 1] = (
            content if content.startswith(b"<<") else make_pdf_stream(content)
        )
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % entry for entry in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def draw_text_at(x: int, y: int, text: str) -> bytes:
    """Return PDF page content that draws 10-point text at (x, y)."""
    return f"BT /F1 10 Tf {x} {y} Td ({text}) Tj ET\n".encode("cp1252")
