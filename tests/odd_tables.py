"""Small synthetic input tables covering edge cases and malformed data."""

import json
import random
from datetime import datetime, timedelta

from ledgerloom.operators.transactions import TRANSACTION_COLUMNS
from tests.builders import (
    make_docx,
    make_paragraph_xml,
    make_pdf,
    make_sheet_xml,
    draw_text_at,
    make_uuid,
    make_xlsx,
    make_zip,
)

_EM_SPACE = "\N{EM SPACE}"
_NARROW_SPACE = "\N{NARROW NO-BREAK SPACE}"
_INVALID_IDS = [None, "", "nan", "bad-id", "{" + make_uuid(1) + "}", make_uuid(1) + "0"]
_EDGE_CASE_DATES = [
    None,
    "2025-02-30 00:00:00",
    "2025-01-05",
    "2025-01-05T03:04:05",
    "2025-01-05 24:00:00",
    "2025-01-05 23:59:60",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1999-12-31 23:59:59",
    "2000-01-01 00:00:00",
    "2035-12-31 00:00:01",
    "2025-03-09 02:30:00",
    "\t2024-2-9 1:2:3\n",
]
_AMOUNTS = [
    None,
    "0",
    "007",
    "1,250",
    "12 345,67",
    "1\xa0000",
    "0.1",
    "0.2",
    "0.000125",
]
_AMOUNTS += ["99000000", "-5", "+5", ".5", "5.", "1e5", "1,234.56"]
_AMOUNTS += [f"1{_NARROW_SPACE}000", " nan ", "\x1f42\x85"]
_CATEGORIES = [
    None,
    "",
    " nan ",
    "NaN",
    "Не указано",
    "<пусто>",
    "Счёт",
    "счет",
    "СЧЁТ\xa0",
]
_CATEGORIES += [
    "a  b",
    "a\nb",
    'say "hi", \\',
    "📎",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
]
_NUMBERS = [
    None,
    "",
    "0",
    "-0",
    "-0.001",
    "1.015",
    "30.125",
    "1e2",
    "+.5",
    "5.",
    "1,5",
    "35d",
]
_NUMBERS += [
    "NaN",
    "inf",
    "1e999",
    f"{_EM_SPACE}41\n",
    "99999.9996",
    "1000000.0004",
    "1000000.001",
]
_GENDERS = ["Женщина", "Мужчина"] * 3 + [None, "", "мужчина", " Женщина"]


def _sample_skewed_id(rng: random.Random, pool_size: int) -> str | None:
    """Sample an ID from a small pool with one hot key, sometimes reformatted or invalid."""
    valid_id = make_uuid(0 if rng.random() < 0.3 else rng.randrange(pool_size))
    variants = [valid_id.upper(), f"{_EM_SPACE}{valid_id}\t", rng.choice(_INVALID_IDS)]
    return rng.choice([valid_id] * 7 + variants)


def _transactions() -> list[tuple]:
    rng, rows = random.Random(1), []
    for row_no in rng.sample(range(-50, 5000), 600):
        timestamp = datetime(2024, 1, 1) + timedelta(minutes=rng.randrange(900_000))
        rows.append(
            (
                row_no,
                _sample_skewed_id(rng, 500),
                _sample_skewed_id(rng, 70),
                rng.choice(_EDGE_CASE_DATES) if rng.random() < 0.25 else str(timestamp),
                rng.choice(_AMOUNTS) if rng.random() < 0.5 else str(rng.randrange(900)),
                *(rng.choice(_CATEGORIES) for _ in range(4)),
                datetime(2025, 5, 1) + timedelta(hours=rng.randrange(2900)),
            )
        )
    return rows


def _clients() -> list[tuple]:
    rng = random.Random(2)
    return [
        (
            n,
            _sample_skewed_id(rng, 80),
            rng.choice(_NUMBERS),
            rng.choice(_GENDERS),
            rng.choice(_NUMBERS),
        )
        for n in rng.sample(range(1000), 200)
    ]


_NESTED_ZIP = make_zip(("deep.txt", "deep text"), ("broken.7z", "not an archive"))
SHARE_FILES = {
    "e.txt": b"",
    "_x.txt": b"underscore",
    "_d/.h/50% [a] #1 & b+c, я.txt": "Вклады и тарифы".encode(),
    ".env": b"x",
    ".txt": b"x",
    "README": b"x",
    "a.tar.GZ": b"x",
    "v1.0/dot.": b"x",
    "NOTE.TXT": '\N{ZERO WIDTH NO-BREAK SPACE}a\tb\r\nc\rd\xa0"e", \\f\x1c '.encode(),
    "legacy.csv": "Отчёт".encode("cp1251"),
    "letter.docx": make_docx(
        make_paragraph_xml(" loans  and deposits ")
        + "<w:p/>"
        + make_paragraph_xml("a < b")
    ),
    "cut.docx": make_docx(make_paragraph_xml("lost"))[:-30],
    "sheet.docx": make_xlsx(make_sheet_xml(["a"])),
    "gaps.xlsx": make_xlsx(make_sheet_xml(["a", None, "<c><v>3</v></c>"]), ""),
    "empty.xlsx": b"",
    "two.pdf": make_pdf(
        draw_text_at(50, 700, "first café"), draw_text_at(50, 700, "second")
    ),
    "cut.pdf": make_pdf(draw_text_at(50, 700, "lost"))[:-8],
    "o.zip": make_zip(
        ("sub/", ""),
        ("sub/a.txt", "old"),
        ("sub/a.txt", "new"),
        ("i.zip", _NESTED_ZIP),
        (".e", ""),
    ),
    "UP.ZIP": make_zip(("in.docx", make_docx(make_paragraph_xml("packed loans")))),
    "none.zip": make_zip(),
    "bad.rar": b"Rar!\x1a\x07\x00",
}

_NOON = datetime(2025, 3, 9, 12)
_CHANGES = [
    (5, _NOON, "o.zip", "put", make_zip(("only.txt", "replaced"))),
    (5, _NOON, "o.zip", "put", make_zip(("only.txt", "replaced"))),
    (1, _NOON, "o.zip", "put", make_zip(("earlier.txt", "superseded"))),
    (2, _NOON, "UP.ZIP", "delete", None),
    (9, _NOON - timedelta(days=1), "UP.ZIP", "put", SHARE_FILES["UP.ZIP"]),
    (3, _NOON, "never.txt", "delete", None),
    (4, _NOON, "new.txt", "put", None),
    (6, _NOON, "_x.txt", "put", SHARE_FILES["_x.txt"]),
    (7, _NOON, "e.txt", "DELETE", None),
    (8, _NOON, "bad.rar", "put", make_zip()),
]

_TEXTS = [
    (
        2,
        "a.txt",
        "txt",
        "Вклады и тарифы: ВКЛАД, отчёт, отчет. Тариф тарифы тарифов тарифу",
    ),
    (3, "b\\c.txt", None, None),
    (5, "d.txt", "", ""),
    (
        7,
        "a.txt",
        "txt",
        "Loans of the bank; loan-for-deposits, client's k42 café 口座 İ ½",
    ),
    (8, "e.png", "png", "Unsupported file type"),
    (
        9,
        "f.txt",
        "txt",
        f"id={make_uuid(0).upper()}; ({make_uuid(0)}) x{make_uuid(3)} я{make_uuid(999)}",
    ),
    (11, "g.txt", "txt", "the of — !"),
    (12, "long.txt", "txt", "loans deposits " * 10_000 + "needle " + "z" * 5_000),
    (13, "long.txt", "txt", "loans тарифы"),
    (14, "dashes.txt", "txt", "ab--" * 10_000),
]

_SEARCHES = [None, "", "the OF", "?!"]
_SEARCHES += ["тариф вклады", "вкладом или тарифом", "тариф тариф", "ОТЧЁТЫ"]
_SEARCHES += [
    "loan",
    "loan",
    "the loan | !deposit",
    "loan for deposit the",
    "needle loans",
    "file",
]
_SEARCHES += ["K42", "CAFÉ", "cafe", "口座", "loan unheard", "Unheards", "txt"]

_CSV_FILES = [
    (
        "2/b.csv",
        'Content,Size,Path,Type\n"два\r\nряда ""q"" \\📎 ",1,a.txt,txt\n\nx\n'.encode(),
    ),
    (
        "1/_a.csv",
        b"Path,Type,Content\r\nnew,txt,\r\nnew,txt,\r\n,,\r\nd.txt,\r\n e.png ,x, y \r\n",
    ),
    (
        "3/.c",
        b"Path,Type,Content\r\ne.png,png,Unsupported file type\r\nz,txt,"
        + b"loan " * 40_000,
    ),
    ("4/header.csv", b"Path,Type,Text\r\na,b,c\r\n"),
    (
        "5/legacy.csv",
        "Path,Type,Content\r\nok,txt,fine\r\nx,txt,Отчёт\r\n".encode("cp1251"),
    ),
    ("6/empty.csv", b""),
    ("7/header only.csv", b'"Path","Type","Content"'),
]

_BRANCH_CLIENTS = [
    {
        "id": 1,
        "client_id": make_uuid(0).upper(),
        "age": 1.015,
        "gender": "Женщина",
        "net_worth": 1e6,
    },
    {"id": make_uuid(900), "age": True, "gender": ["Мужчина"], "net_worth": {"rub": 5}},
    {"client_id": make_uuid(901), "Age": 5, "net_worth": " 12 ", "office": {"id": 3}},
]
_JSON_FILES = [
    ("b/1.json", json.dumps(_BRANCH_CLIENTS, indent=2).encode()),
    (
        "a/_2.json",
        json.dumps(
            [{"id": make_uuid(901), "age": -1}, {"id": make_uuid(902)}]
        ).encode(),
    ),
    (
        "c/null key.json",
        json.dumps([{"id": make_uuid(903), "client_id": None}, {}]).encode(),
    ),
    ("c/none.json", b" [ ] \n"),
    *(
        (f"d/bad{i}.json", body)
        for i, body in enumerate(
            [
                b"",
                b"null",
                b"{}",
                b"[{}",
                b"[{}] x",
                b"[{}][{}]",
                b"[{}]}",
                b"[{},1]",
                b"[null]",
            ]
            + [
                b"[{'id': 1}]",
                b'[{"age": NaN}]',
                b'[{"id": "\xff"}]',
                b'[{}], "more": 1',
            ]
        )
    ),
]

_TRANSACTION_ROW = [
    make_uuid(1),
    make_uuid(0),
    "2025-01-05 10:00:00",
    "10,5",
    "NULL",
    " NULL ",
    "N/A",
    "x",
]
_TYPED_TRANSACTION_ROW = [
    make_uuid(2),
    None,
    '<c s="1"><v>45700.5</v></c>',
    "<c><v>-3</v></c>",
    "Счёт",
]
_WORKBOOKS = [
    (
        "b.xlsx",
        make_xlsx(
            make_sheet_xml(
                TRANSACTION_COLUMNS, _TRANSACTION_ROW, [], _TYPED_TRANSACTION_ROW, []
            ),
            make_sheet_xml(["other"]),
        ),
    ),
    (
        "a/.reordered.xlsx",
        make_xlsx(
            make_sheet_xml(
                [f" {name} " for name in TRANSACTION_COLUMNS[::-1]],
                _TRANSACTION_ROW[::-1],
            )
        ),
    ),
    ("header only.xlsx", make_xlsx(make_sheet_xml(TRANSACTION_COLUMNS))),
    (
        "no city.xlsx",
        make_xlsx(make_sheet_xml(TRANSACTION_COLUMNS[:6], _TRANSACTION_ROW)),
    ),
    (
        "cut.xlsx",
        make_xlsx(make_sheet_xml(TRANSACTION_COLUMNS, _TRANSACTION_ROW))[:200],
    ),
]

_REQUESTS = [
    (i, datetime(2025, 3, 9, 1, 30) + timedelta(minutes=4 * i), query_text)
    for i, query_text in enumerate(_SEARCHES * 2)
]

TABLES = {
    "raw_transactions": _transactions(),
    "raw_clients": _clients(),
    "transaction_workbooks": _WORKBOOKS,
    "client_exports": _JSON_FILES,
    "share_files": [(path, body, _NOON) for path, body in SHARE_FILES.items()],
    "report_files": [
        ("two.pdf", make_pdf(b"")),
        ("none.pdf", make_pdf()),
        ("note.txt", b"x"),
    ],
    "share_changes": _CHANGES,
    "file_texts": _TEXTS,
    "crawl_exports": _CSV_FILES,
    "search_log": _REQUESTS + _REQUESTS[::3],
    "saved_searches": list(enumerate(_SEARCHES)),
    "stop_words": [
        ("и", "ru"),
        ("или", "ru"),
        ("the", "en"),
        ("of", "en"),
        ("for", "ru"),
    ],
}
