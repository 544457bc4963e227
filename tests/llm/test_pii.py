"""Tests for anchor-based PII detection against a regex reference. All PII here is synthetic."""

import hashlib
import re
import time
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from ledgerloom.llm import queries
from ledgerloom.llm.pii import detect_pii, redact_pii
from ledgerloom.llm.pii_anchors import PiiScanner
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, read_column_by_id, make_documents_df


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(value: str) -> bool:
    weighted_digits = (
        str(int(digit) * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(map(int, "".join(weighted_digits))) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.+- ()_a0179é😀\n٣",
    "a@b.c",
    "1.2",
    "255",
    "256",
    "4111 1111",
    "11111111",
    "+1 555",
]


def find_pii_with_regex(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=3000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_scanner_matches_regex_reference(text):
    spans = PiiScanner().spans(text)
    expected = find_pii_with_regex(text)
    assert spans[: len(expected)] == expected
    for extra_span in spans[len(expected) :]:
        pattern, is_valid = PATTERNS[extra_span.family]
        rejected_spans = [
            match.span()
            for match in re.finditer(pattern, text)
            if not is_valid(match[0])
        ]
        assert extra_span.kind.endswith("_in_run") and is_valid(
            text[extra_span.start : extra_span.end]
        )
        assert any(
            start <= extra_span.start and extra_span.end <= end
            for start, end in rejected_spans
        )


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("see ftp://anna:madeup@files/x", [("login", "anna:madeup")]),
        (
            "at http://[2001:db8::7]/ or http://[::1]/ or http://[1:2]/",
            [("ipv6", "2001:db8::7")],
        ),
        ("Address: 12 Made Up Street, Town", [("street", "12 Made Up Street")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83 WEST 1234 5698 7654 32.", []),
        ("Account no. 12-345678 and account 2024", [("account", "12-345678")]),
        ('db_password="madeup123" token: nothing.', [("secret", "madeup123")]),
        ("a subtoken=madeup123 and a secret: something.", []),
        ("AKIA" + "X" * 16, [("key", "AKIA" + "X" * 16)]),
        (
            "Tel.: (555) 010-0199, fax 2024-01-31",
            [("phone_national", "(555) 010-0199")],
        ),
        ("order 1234567 2221000000000009", [("card_in_run", "2221000000000009")]),
        ("the hotel 555 010 0199", []),
        ("Version 1.2.3 of https://docs.example/a@b costs 12.50 +3", []),
    ],
)
def test_detects_pii_from_keywords_and_url_schemes(text, found):
    assert [
        (kind, text[start:end]) for kind, start, end in PiiScanner().spans(text)
    ] == found


@pytest.mark.parametrize("between", [" ", ". ", ", "])
def test_detects_all_adjacent_values(between):
    cards = [
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "4111111111111111",
        "3782 822463 10005",
    ]
    values = [*cards, "+1 (555) 010-0199", "+44 20 7946 0000", "192.0.2.17"]
    scanner = PiiScanner()
    for combination in product(values, repeat=3):
        text = between.join(combination)
        covered_offsets = {
            offset
            for _, start, end in scanner.spans(text)
            for offset in range(start, end)
        }
        assert all(
            digit.start() in covered_offsets for digit in re.finditer("[0-9]", text)
        ), text


def test_ignores_non_pii_number_sequences():
    years = " ".join(map(str, range(1900, 2100)))
    assert (
        PiiScanner().spans(f"{years}, 4111111111111112 4111111111111113, +1 2 3 4")
        == []
    )


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "4", "4000 ", "1.", "1 ", "a@", "@a.", "+1(", "://", "token=", "tel 1"],
)
def test_scan_runs_in_linear_time(unit):
    start_time = time.process_time()
    PiiScanner().spans(unit * 200_000 + ".1.1.1@")
    assert time.process_time() - start_time < 5


def test_pii_report_matches_reference_on_sample(spark, sample_dir):
    expected = []
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        spans = find_pii_with_regex(text)
        serialized_regex_spans = ",".join(
            ":".join(map(str, span)) for span in spans
        ).encode()
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        serialized_scanner_spans = ",".join(
            ":".join(map(str, span)) for span in PiiScanner().spans(text)
        )
        assert serialized_scanner_spans.startswith(serialized_regex_spans.decode())
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_regex_spans).hexdigest(),
                serialized_scanner_spans,
            )
        )
    assert_rows(queries.personal_data_report(spark, sample_dir), expected)


def test_redaction_replaces_only_pii(spark):
    text = "😀 Mail 10.0.0.1@host.example, call +1 (555) 010-0199, pay 4111-1111-1111-1111."
    input_df = make_documents_df(spark, [*EDGE_CASE_ROWS, (50, text, "a")])
    expected_df = make_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (50, "😀 Mail [EMAIL], call [PHONE], pay [CARD].", "a")],
    )
    assert Counter(redact_pii(input_df).collect()) == Counter(expected_df.collect())
    assert [row.spans for row in detect_pii(expected_df).collect()] == [
        []
    ] * expected_df.count()


def test_handles_invalid_utf8_and_empty_input(spark):
    invalid_utf8_df = spark.range(1).select(
        lit(b"\xff a@b.example").cast("string").alias("text")
    )
    assert detect_pii(invalid_utf8_df).first().spans == [("email", 2, 13)]
    assert detect_pii(redact_pii(make_documents_df(spark, []))).collect() == []
