"""Whitespace normalization, blank value handling and display labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    try_validate_utf8,
    when,
)

# Unicode whitespace plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = (
    r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)

# Trimmed cell values treated as null.
BLANK_CELLS = ("", "nan")

# Display labels for missing values in frequency tables and reports.
EMPTY_LABEL = "<пусто>"
NOT_SPECIFIED_LABEL = "Не указано"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; Spark's `trim` removes only U+0020.

    Few values are padded, so checking the leading and trailing bytes skips the regex for most rows.
    """
    text_bytes = text.cast("binary")
    whitespace_bytes = lit(WHITESPACE.encode())
    may_be_padded = (
        contains(whitespace_bytes, text_bytes.substr(1, 1))
        | (text_bytes.substr(-1, 1) <= b" ")
        | contains(whitespace_bytes, text_bytes.substr(-2, 2))
    )
    trimmed = regexp_extract(
        text, rf"(?s)\A{SPACE_PATTERN}*+(.*(?<!{SPACE_PATTERN}))?", 1
    )
    return when(may_be_padded, trimmed).otherwise(text)


def build_padded_pattern(pattern: str) -> str:
    """Build a full-match regex that captures `pattern` as group 1 and allows surrounding whitespace."""
    return rf"\A{SPACE_PATTERN}*+({pattern}){SPACE_PATTERN}*+\z"


def extract_trimmed_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches `pattern`, otherwise null."""
    return nullif(regexp_extract(text, build_padded_pattern(pattern), 1), lit(""))


def blank_to_null(text: Column) -> Column:
    """Replace values in `BLANK_CELLS` with null. Expects trimmed input."""
    return when(~text.isin(*BLANK_CELLS), text)


def collapse_whitespace(text: Column) -> Column:
    """Collapse whitespace, including newlines, to single spaces and trim; null becomes ''."""
    return trim(regexp_replace(coalesce(text, lit("")), SPACE_PATTERN + "+", " "))


def fill_null_label(value: Column, label: str) -> Column:
    """Replace nulls with `label`. They then group with any existing values equal to `label`."""
    return coalesce(value, lit(label))


def normalize_spelling(value: Column) -> Column:
    """Lowercase, collapse whitespace and replace 'ё' with 'е' so spelling variants match."""
    return regexp_replace(translate(lower(value), "ё", "е"), SPACE_PATTERN + "+", " ")


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, returning null if any byte sequence is invalid."""
    return try_validate_utf8(raw_bytes.cast("string"))
