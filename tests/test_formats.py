"""Tests for the format parsers, using hand-built documents that include deliberately corrupt ones."""

import base64
import hashlib
import io
import zipfile
import zlib

import pytest

from ledgerloom.formats import docx, json_array, limits, pdf
from ledgerloom.formats.xlsx import Workbook
from ledgerloom.operators import archives
from ledgerloom.operators.extraction import crawl
from ledgerloom.operators.pdf_layout import extract_layout_texts
from ledgerloom.sources.tables import FILES_SCHEMA
from tests.builders import (
    make_docx,
    make_paragraph_xml,
    make_pdf,
    make_pdf_stream,
    make_sheet_xml,
    draw_text_at,
    make_xlsx,
    make_zip,
)
from tests.compare import assert_rows


def _read_cells(body: bytes, as_written: bool) -> list[str | None]:
    workbook = Workbook(io.BytesIO(body), as_written)
    return [
        text
        for _, cells in workbook.rows(workbook.sheets[0])
        for text in cells.values()
    ]


def _extract_page_runs(body: bytes) -> list[list[pdf.TextRun]]:
    """Return each page's text runs, asserting that they are identical across chunk sizes."""
    results = []
    for chunk_bytes in (1, 7, 2**18):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(limits, "CHUNK_BYTES", chunk_bytes)
            results.append(
                [list(runs) for runs in pdf.extract_page_elements(io.BytesIO(body))]
            )
    assert results[0] == results[1] == results[2]
    return results[0]


def _extract_pdf_texts(body: bytes) -> list[str]:
    return [run.text for page in _extract_page_runs(body) for run in page]


def _extract_layout_text(spark, body: bytes) -> str:
    return (
        extract_layout_texts(spark.createDataFrame([("a.pdf", body)], FILES_SCHEMA))
        .first()
        .text
    )


def test_docx_runs_links_tabs_and_breaks():
    body = make_docx(
        '<w:p><w:pPr><w:tabs><w:tab w:pos="1"/></w:tabs></w:pPr><w:r><w:t>Sp</w:t></w:r>'
        '<w:r><w:t>lit &amp;</w:t><w:tab/><w:br/><w:br w:type="page"/></w:r>'
        "<w:hyperlink><w:r><w:t>link</w:t></w:r></w:hyperlink></w:p><w:p/>"
        f"<w:tbl><w:tr><w:tc>{make_paragraph_xml('cell')}</w:tc></w:tr></w:tbl>"
    )
    counts, texts = zip(*docx.extract_paragraph_text(io.BytesIO(body)))
    assert (counts[-1], "".join(texts)) == (2, "Split &\t\nlink\n")


@pytest.mark.parametrize(
    ("cell", "value", "as_written"),
    [
        ('<c t="s"><v>0</v></c>', "rich text", "rich text"),
        ("<c><v>1.2E3</v></c>", "1200", "1200"),
        ('<c s="3"><v>0.10000000000000001</v></c>', "0.1", "0.1"),
        ("<c><v>1e-7</v></c>", "0.0000001", "0.0000001"),
        (
            '<c s="2"><v>45657.999999</v></c>',
            "2025-01-01 00:00:00",
            "2025-01-01 00:00:00",
        ),
        ('<c s="1"><v>59</v></c>', "1900-02-28 00:00:00", "1900-02-28 00:00:00"),
        ('<c s="1"><v>9e9</v></c>', "9000000000", "9000000000"),
        (
            '<c t="d"><v>2025-01-05</v></c>',
            "2025-01-05 00:00:00",
            "2025-01-05 00:00:00",
        ),
        ('<c t="b"><v>0</v></c>', "False", "False"),
        ('<c t="e"><v>#DIV/0!</v></c>', None, "#DIV/0!"),
        ('<c t="str"><f>A1&amp;"x"</f><v>ax</v></c>', "ax", '=A1&"x"'),
    ],
)
def test_xlsx_cells(cell, value, as_written):
    shared_strings = (
        "<si><r><t>rich </t></r><r><t>text</t></r><rPh><t>reading</t></rPh></si>"
    )
    body = make_xlsx(make_sheet_xml([cell]), shared=shared_strings)
    assert (_read_cells(body, False), _read_cells(body, True)) == (
        [value],
        [as_written],
    )


def test_xlsx_styled_cell_without_value():
    body = make_xlsx(make_sheet_xml(["a", '<c s="1"/>']))
    assert (_read_cells(body, False), _read_cells(body, True)) == (["a"], ["a", None])


def test_xlsx_1904_date_system():
    body = make_xlsx(
        make_sheet_xml(['<c s="1"><v>1.5</v></c>']),
        settings='<workbookPr date1904="1"/>',
    )
    assert _read_cells(body, False) == ["1904-01-02 12:00:00"]


def test_xlsx_shared_formula_shifts_relative_references():
    anchor_cell = '<c><f t="shared" si="0">LOG10(Z1)+$B$1+$C2&amp;"A1"</f></c>'
    body = make_xlsx(
        make_sheet_xml([anchor_cell], [None, '<c><f t="shared" si="0"/></c>'])
    )
    assert _read_cells(body, True) == [
        '=LOG10(Z1)+$B$1+$C2&"A1"',
        None,
        '=LOG10(AA2)+$B$1+$C3&"A1"',
    ]


def test_pdf_strings_kerning_and_line_operators():
    content = (
        b"BT /F1 10 Tf 12 TL (a (b) \\(c\\351\\\n) Tj <2020 7> Tj % (comment) Tj\n"
        b"[(ke) -99 (rn) -100 (gap)] TJ (next) ' 0 0 (last) \" ET BI /W 1 ID (\xff EI"
    )
    assert _extract_pdf_texts(make_pdf(content)) == [
        "a (b) (cé  pkern gap",
        "next",
        "last",
    ]


def test_pdf_filters_and_page_order():
    compressed = zlib.compress(draw_text_at(0, 0, "two"))
    filters = b"/Filter [/ASCII85Decode /FlateDecode]"
    body = make_pdf(
        draw_text_at(0, 0, "one"),
        make_pdf_stream(base64.a85encode(compressed) + b"~>", filters),
        b"",
    )
    assert [[run.text for run in page] for page in _extract_page_runs(body)] == [
        ["one"],
        ["two"],
        [],
    ]


def test_pdf_embedded_cyrillic_fonts():
    unicode_map = make_pdf_stream(
        b"1 beginbfchar <0001> <0414> endbfchar "
        b"2 beginbfrange <0002> <0004> <0430> <0005> <0005> [<00660069>] endbfrange"
    )
    descendant_font = b"<< /W [1 [600] 2 5 400] >>"
    composite_font = (
        b"<< /Subtype /Type0 /ToUnicode 4 0 R /DescendantFonts [%s] >>"
        % descendant_font
    )
    content = b"BT /F1 10 Tf <0001> Tj 6 0 Td <00040002> Tj 12 0 Td <0005> Tj ET"
    assert _extract_pdf_texts(
        make_pdf(content, font=composite_font, extra=unicode_map)
    ) == ["Два", "fi"]

    simple_font = (
        b"<< /Encoding << /Differences [65 /afii10049 /uni0448 /afii10065] >> >>"
    )
    assert _extract_pdf_texts(
        make_pdf(draw_text_at(0, 0, "ABC!"), font=simple_font)
    ) == ["Яша!"]


@pytest.mark.parametrize(
    ("name", "glyphs", "shown", "texts"),
    [
        (b"Helvetica", b"/eacute /one /percent", b"(caf\1 \2\3)", ["café 1%"]),
        (b"Helvetica", b"/Oslash /germandbls /Euro", b"<010203>", ["Øß€"]),
        (b"Helvetica", b"", b"(\256nancial \261 it's)", ["financial – it’s"]),
        (
            b"Helvetica",
            b"",
            b"(Hel) Tj 18 0 Td (lo) Tj 12.7 0 Td (you)",
            ["Hello", "you"],
        ),
        (
            b"Helvetica-Bold",
            b"",
            b"(Hel) Tj 18.7 0 Td (lo) Tj 14 0 Td (you)",
            ["Hello", "you"],
        ),
        (
            b"Times-Bold",
            b"",
            b"(Hel) Tj 18 0 Td (lo) Tj 12.3 0 Td (you)",
            ["Hello", "you"],
        ),
        (b"Times-Italic", b"", b"(Hel) Tj 17.3 0 Td (lo)", ["Hello"]),
        (b"Courier-Bold", b"", b"(Hel) Tj 21.6 0 Td (lo)", ["Hello"]),
    ],
)
def test_pdf_standard_latin_fonts(name, glyphs, shown, texts):
    font = b"<< /BaseFont /%s /Encoding << /Differences [1 %s] >> >>" % (name, glyphs)
    body = make_pdf(b"BT /F1 12 Tf %s Tj ET" % shown, font=font)
    assert _extract_pdf_texts(body) == texts


@pytest.mark.parametrize("window", [1, 7, 2**20])
def test_json_preserves_number_literals_for_any_read_size(monkeypatch, window):
    monkeypatch.setattr(json_array, "_READ_BYTES", window)
    long_number = "9" * 5000
    text = f' [{{"a": 1.50, "b": {long_number}}} ,\n{{"я": {{"z": [1E+2, true], "a": "\\u0436"}}}}] '
    records = json_array.iter_objects(io.BytesIO(text.encode()))
    assert [list(map(json_array.as_text, record.values())) for record in records] == [
        ["1.50", long_number],
        ['{"a":"ж","z":[1E+2,true]}'],
    ]
    for malformed_json in (text[:-2], text + "1", "[{},]", '[{"a": NaN}]', "[1]", ""):
        with pytest.raises(ValueError):
            list(json_array.iter_objects(io.BytesIO(malformed_json.encode())))


@pytest.mark.parametrize("window", [3, 2**20])
@pytest.mark.parametrize("depth", [600, 30_000])
def test_json_parses_deeply_nested_values(monkeypatch, window, depth):
    monkeypatch.setattr(json_array, "_READ_BYTES", window)
    nested_json = '{"a":[' * depth + '{},[],-1.50e+3,"]",null' + '],"b":true}' * depth
    padded_json = nested_json.replace(",", " , ").replace(":", " : ")
    record, next_record = json_array.iter_objects(
        io.BytesIO(f'[{{"deep": {padded_json}}}, {{"n": 1}}]'.encode())
    )
    assert (json_array.as_text(record["deep"]), next_record) == (
        nested_json,
        {"n": "1"},
    )
    for invalid_fragment in ("null,", "nul", "{1:2}", "[}"):
        with pytest.raises(ValueError):
            list(
                json_array.iter_objects(
                    io.BytesIO(
                        f"[{nested_json.replace('null', invalid_fragment)}]".encode()
                    )
                )
            )


def test_pdf_recursive_form_xobject_is_drawn_once():
    form = make_pdf_stream(draw_text_at(0, 0, "stamp") + b"/X Do", b"/Subtype /Form")
    body = make_pdf(
        b"q 2 0 0 2 5 7 cm /X Do Q", extra=form, resources=b"/XObject << /X 4 0 R >>"
    )
    assert _extract_page_runs(body) == [
        [pdf.TextRun(5, 7, pytest.approx(59.46), 20, "stamp")]
    ]


def test_pdf_incremental_update_in_object_stream_replaces_font():
    font = b"3 0 << /Encoding << /Differences [97 /z] >> >>"
    object_stream = make_pdf_stream(
        zlib.compress(font), b"/Type /ObjStm /N 1 /First 4 /Filter /FlateDecode"
    )
    body = (
        make_pdf(draw_text_at(0, 0, "ab"))
        + b"9 0 obj\n"
        + object_stream
        + b"\nendobj\n%%EOF"
    )
    assert _extract_pdf_texts(body) == ["zb"]


def test_layout_extracts_columns_in_reading_order(spark):
    title = "A title that runs on across both of the columns below"
    footer = "and so " * 9 + "ends"
    left, right = (
        [f"{side} column has line {n}" for n in range(4)] for side in ("left", "right")
    )
    page = draw_text_at(50, 500, footer) + draw_text_at(50, 760, title)
    for n in range(4):
        page += draw_text_at(50, 700 - 14 * n, left[n]) + draw_text_at(
            250, 693 - 14 * n, right[n]
        )
    text = _extract_layout_text(
        spark, make_pdf(page, b"", draw_text_at(50, 700, "last page"))
    )
    assert text == "\n".join([title, *left, *right, footer]) + "\n\nlast page"


@pytest.mark.parametrize("ruling", ["lines", "boxes", "bars"])
def test_layout_reads_ruled_tables_by_row(spark, ruling):
    table = [["Service", "", "Fee"], ["", "", ""], ["Bond\npicks", "120", ""]]
    xs, ys = [50, 200, 350, 500], [700, 660, 620, 580]
    draw_ops = [
        draw_text_at(x + 5, y - 14 - 13 * line_index, text)
        for y, row in zip(ys, table)
        for x, cell in zip(xs, row)
        for line_index, text in enumerate(cell.split("\n"))
    ]
    draw_ops += [draw_text_at(50, 706, "Prices"), draw_text_at(50, 566, "in euros")]
    draw_ops += {
        "lines": [
            b"50 %d m 500 %d l %d 580 m %d 700 l S " % (y, y, x, x)
            for x, y in zip(xs, ys)
        ],
        "boxes": [
            b"q 2 0 0 2 %d %d cm 0 0 75 20 re S Q " % (x, y)
            for x in xs[:3]
            for y in ys[1:]
        ],
        "bars": [
            b"50 %d 450 .5 re %d 580 .5 120 re f " % (y, x) for x, y in zip(xs, ys)
        ],
    }[ruling]
    expected = "Prices\nService\t\tFee\n\t\t\nBond picks\t120\t\nin euros"
    body = make_pdf(b"".join(draw_ops), b"".join(reversed(draw_ops)))
    assert _extract_layout_text(spark, body) == f"{expected}\n{expected}"


def test_layout_is_independent_of_draw_order_and_operators(spark):
    reverse_order_text = (
        b"BT /F1 10 Tf 65 700 Td (lo) Tj -15 0 Td (Hel) Tj 26 0 Td (you) Tj ET"
    )
    wide_gap_text = b" BT /F1 10 Tf 50 687 Td [(left) -20000 (right)] TJ ET"
    shading = b" 0 0 600 800 re f 0 0 600 800 re W n"
    empty_grid = b"0 0 50 50 re 50 0 50 50 re S"
    text = _extract_layout_text(
        spark, make_pdf(reverse_order_text + wide_gap_text + shading, empty_grid)
    )
    assert text == "Hello you\nleft\nright\n"


def test_standalone_and_archived_documents_yield_same_text(spark):
    standalone_files = {
        "a.txt": b"plain note",
        "a.csv": b"plain note",
        "a.docx": make_docx(make_paragraph_xml("plain note")),
        "a.xlsx": make_xlsx(make_sheet_xml(["plain note"])),
        "a.pdf": make_pdf(draw_text_at(100, 750, "plain note")),
    }
    archive_files = {
        f"all.{ext}": make_zip(*standalone_files.items())
        for ext in ("zip", "rar", "7z")
    }
    paths = [
        *standalone_files,
        *(
            f"{archive}/{name}"
            for archive in archive_files
            for name in standalone_files
        ),
    ]
    result_df = crawl(
        spark.createDataFrame(
            [*standalone_files.items(), *archive_files.items()], FILES_SCHEMA
        )
    )
    assert_rows(
        result_df.select("path", "content"), [(path, "plain note") for path in paths]
    )


def test_recursive_archive_is_reported_as_error(spark, monkeypatch):
    def fake_recursive_members(file: io.BytesIO, *args, endings: tuple):
        for name, body in {"again.zip": file.read(), "a.txt": b"x"}.items():
            yield name, len(body), hashlib.sha256(
                body
            ).hexdigest(), None, 0, body, None, None

    monkeypatch.setattr(archives, "_members", fake_recursive_members)
    result_df = archives.unpack_nested(
        spark.createDataFrame([("q.zip", b"stand-in")], FILES_SCHEMA)
    )
    assert_rows(
        result_df.select("path", "depth", "error"),
        [("q.zip/a.txt", 1, None), ("q.zip/again.zip", 1, "The archive holds itself")],
    )


def test_only_oversized_text_is_rejected_as_too_large(spark):
    distant_empty_row = '<row r="20000"><c r="XFD20000" s="1"/></row>'
    files = {
        "formatted.xlsx": make_xlsx(make_sheet_xml(["hello"]) + distant_empty_row),
        "vast.xlsx": make_xlsx('<row r="1048576"><c r="XFD1048576"><v>1</v></c></row>'),
    }
    formatted, oversized = (
        crawl(spark.createDataFrame(list(files.items()), FILES_SCHEMA))
        .sort("path")
        .collect()
    )
    assert (formatted.status, formatted.content, oversized.status) == (
        "ok",
        "hello",
        "too_large",
    )


def test_unreadable_files_are_reported_as_errors(spark):
    uncompressed_zip = make_zip(
        ("a.txt", "intact"), ("b.txt", "spoilt"), method=zipfile.ZIP_STORED
    )
    nested_zip = make_zip(
        ("inner.zip", make_zip(("a.txt", "x"))), method=zipfile.ZIP_STORED
    )
    files = {
        "checksum.zip": uncompressed_zip.replace(b"spoilt", b"Spoilt"),
        "cut after an inner archive.zip": nested_zip[:-30],
        "locked.pdf": make_pdf(b"").replace(b"/Root", b"/Encrypt 4 0 R /Root"),
        "vanished.txt": None,
        "vanished.docx": None,
    }
    result_df = crawl(spark.createDataFrame(list(files.items()), FILES_SCHEMA))
    assert_rows(result_df.select("path", "status"), [(path, "error") for path in files])
