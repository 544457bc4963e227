"""Tokenization and stemming for full-text search."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    when,
)

from ledgerloom.functions.stem_english import stem_english
from ledgerloom.functions.stem_russian import stem_russian

WORD_CHARACTER = r"[\p{L}\p{N}]"


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase tokens of consecutive Unicode letters and numbers."""
    return regexp_extract_all(lower(text), lit(f"{WORD_CHARACTER}+"), 0)


def classify_word(word: Column) -> Column:
    """Return 'number' if any character is numeric, else 'english' if all ASCII, else 'russian'."""
    return _select_by_word_kind(word, lit("number"), lit("english"), lit("russian"))


def lexeme(word: Column) -> Column:
    """Stem a lowercase word by language, leaving words with numeric characters unchanged."""
    return _select_by_word_kind(word, word, stem_english(word), stem_russian(word))


def _select_by_word_kind(
    word: Column, if_number: Column, if_english: Column, if_russian: Column
) -> Column:
    is_ascii = length(word) == octet_length(word)
    return (
        when(word.rlike(r"\p{N}"), if_number)
        .when(is_ascii, if_english)
        .otherwise(if_russian)
    )
