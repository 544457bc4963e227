"""Strict number parsing and rounding."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, rint, translate, when

from ledgerloom.functions.text import extract_trimmed_match

# Monetary amount: digits with any spaces or no-break spaces, and an optional decimal point or comma.
_AMOUNT_PATTERN = r"[0-9][0-9 \xa0]*+(?:[.,][ \xa0]*+[0-9][0-9 \xa0]*+)?"
# General number. Stricter than Spark's cast, which also accepts '1d', '0x1p3' and 'NaN'.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_amount(text: Column) -> Column:
    """Parse an unsigned amount such as '12 345,67'. A comma is always the decimal separator."""
    normalized = translate(extract_trimmed_match(text, _AMOUNT_PATTERN), ", \xa0", ".")
    return nullif(normalized.cast("double"), lit(math.inf))


def parse_number(text: Column) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent; null if invalid."""
    number = extract_trimmed_match(text, _NUMBER_PATTERN).cast("double")
    return when(F.abs(number) < math.inf, number)


def negative_to_null(number: Column) -> Column:
    """Replace negative values with null; zero is valid."""
    return when(number >= 0, F.abs(number))


def round_half_even(number: Column, places: int) -> Column:
    """Round half to even using floating-point scaling, so 1.015 rounds to 1.01.

    Doubles of magnitude 2**52 or more are already integers, and scaling them could overflow.
    """
    scale = 10.0**places
    return when(F.abs(number) < 2.0**52, rint(number * scale) / scale).otherwise(number)


def clamp_to_zero(number: Column, threshold: float = 0.0) -> Column:
    """Replace values below `threshold` with 0. Unlike `greatest`, this preserves nulls."""
    return when(number < threshold, 0.0).otherwise(number)
