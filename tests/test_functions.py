"""Tests for column expressions against hand-computed expected values."""

import sys
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from ledgerloom.functions import dates, identifiers, money, numbers, paths, text, tiers
from ledgerloom.functions.identifiers import PLACEHOLDER_ID
from tests.builders import make_uuid

ALL_WHITESPACE = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


def _make_null_cases(*values) -> dict:
    return dict.fromkeys((None, "", *values))


CASES = {
    text.strip: {
        f"{ALL_WHITESPACE}a b{ALL_WHITESPACE}": "a b",
        ALL_WHITESPACE: "",
        ZERO_WIDTH_SPACE: ZERO_WIDTH_SPACE,
    },
    text.collapse_whitespace: {f"\na{ALL_WHITESPACE}b\xa0": "a b", None: ""},
    identifiers.normalize_id: {
        f"\t{make_uuid(1).upper()}\n": make_uuid(1),
        make_uuid(1).replace("-", ""): PLACEHOLDER_ID,
        **dict.fromkeys([None, "", f"{{{make_uuid(1)}}}"], PLACEHOLDER_ID),
    },
    numbers.parse_amount: {
        **{
            "12 345,67": 12345.67,
            "12\xa0345 , 6 7\n": 12345.67,
            "1,234": 1.234,
            "0": 0.0,
        },
        **_make_null_cases("-5", "+5", ".5", "5.", "5, ", "1e5", "1,234.56"),
        **_make_null_cases("NaN", "1\t0", "٣", "9" * 400),
    },
    numbers.parse_number: {
        **{" 1e2 ": 100.0, "-.5": -0.5, "+5.": 5.0},
        **_make_null_cases(
            "1,5", "1d", "0x1p3", "NaN", "Infinity", "-1e999", "1 0", ".", "e1"
        ),
    },
    dates.parse_timestamp: {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        " 2024-2-29 1:2:3": datetime(2024, 2, 29, 1, 2, 3),
        **_make_null_cases("2025-02-30 00:00:00", "2025-01-05", "2025-01-05T03:04:05"),
        **_make_null_cases(
            "2025-01-05 03:04:05Z", "2025-01-05 23:59:60", "0000-01-01 00:00:00"
        ),
    },
    dates.next_month: {"2024-12": "2025-01", "2025-01": "2025-02"},
    paths.file_type: {
        "a.tar.GZ": "gz",
        "..txt": "",
        "v1.0/README": "",
        "d/.a.B": "b",
        "a.": "",
    },
    paths.parent_folder: {"a.txt": "", "a/b/я.txt": "a/b"},
    paths.folder_and_ancestors: {
        "": [""],
        "a/b": ["", "a", "a/b"],
        "a//b": ["", "a", "a/", "a//b"],
    },
}


def _apply(spark, function, values, data_type: str) -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(col("value"))).collect())


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_functions(spark, function):
    assert _apply(spark, function, CASES[function], "string") == CASES[function]


def test_round_half_even_scales_in_floating_point(spark):
    expected = {1.015: 1.01, 30.125: 30.12, 30.375: 30.38, 1e308: 1e308, None: None}
    assert (
        _apply(spark, lambda x: numbers.round_half_even(x, 2), expected, "double")
        == expected
    )


def test_wealth_tier_boundaries(spark):
    expected = {
        99_999.999: tiers.LOW_TIER,
        100_000.0: tiers.MIDDLE_TIER,
        1_000_000.0: tiers.MIDDLE_TIER,
        1_000_000.001: tiers.HIGH_TIER,
        None: tiers.UNKNOWN_TIER,
    }
    assert _apply(spark, tiers.wealth_tier, expected, "double") == expected


def test_date_range_is_inclusive(spark):
    expected = {
        datetime(1999, 12, 31, 23, 59, 59): False,
        datetime(2000, 1, 1): True,
        datetime(2035, 12, 31): True,
        datetime(2035, 12, 31, 0, 0, 1): False,
    }
    assert _apply(spark, dates.in_date_range, expected, "timestamp_ntz") == expected


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([0.1, 0.1, 0.1, None], 0.3, 0.1),
        ([None], 0.0, None),
        ([1e300, 1e300], 2e300, 1e300),
        ([2.0**-30, 2.0**-30], 2.0**-29, 2.0**-30),
    ],
)
def test_money_aggregates_are_exact_and_do_not_overflow(spark, amounts, total, mean):
    df = spark.createDataFrame([(amount,) for amount in amounts], "amount double")
    assert df.agg(money.total(df.amount), money.mean(df.amount)).first() == (
        total,
        mean,
    )
