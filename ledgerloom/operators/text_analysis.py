"""Tokenize and stem file contents and search queries into lexemes with positions."""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    first,
    isnull,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from ledgerloom.functions.words import lexeme, classify_word, tokenize_words
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.sizing import repartition_by_key, estimate_table_bytes
from ledgerloom.sources.scratch import materialize

# Size limits for the broadcast stem dictionary: typically a few megabytes, 32 MB at most.
COMMON_WORDS = 200_000
COMMON_WORD_BYTES = 64
# Inputs up to this stored size skip the dictionary. Above it, the dictionary is built from a
# sample that starts at this size and grows with the square root of the input size.
DICTIONARY_FROM_BYTES = 2 * 2**20


def split_words(texts: DataFrame, key: str, column: str) -> DataFrame:
    """Tokenize texts into `(key, position, word)` rows with 1-based positions.

    Texts are repartitioned by key before exploding, so grouping by that key needs no shuffle.
    """
    return (
        repartition_by_key(texts.select(key, column), key)
        .select(key, posexplode(tokenize_words(col(column))).alias("position", "word"))
        .withColumn("position", col("position") + 1)
    )


def to_postings(occurrences: DataFrame, key: str) -> DataFrame:
    """Aggregate to one row per key and `lexeme`, with sorted `positions` and `occurrences`."""
    return occurrences.groupBy(key, "lexeme").agg(
        sort_array(collect_list("position")).alias("positions"),
        count("*").alias("occurrences"),
    )


class ExactWordAnalyzer:
    """Analyzer without stop word removal or stemming: each word is used as its lexeme."""

    def occurrences(self, texts: DataFrame, key: str, column: str) -> DataFrame:
        """Return `(key, position, word, lexeme)` for every indexable word."""
        return self.analyse(split_words(texts, key, column), key)

    def analyse(self, tokens: DataFrame, key: str) -> DataFrame:
        """Keep rows whose `word` is indexable or null, and add a `lexeme` column."""
        return tokens.withColumn("lexeme", col("word"))

    def postings(self, files: DataFrame) -> DataFrame:
        """Build postings from `(file_id, content)` rows."""
        return to_postings(self.occurrences(files, "file_id", "content"), "file_id")

    def terms(self, queries: DataFrame) -> DataFrame:
        """Return the distinct lexemes and their positions for each `(query_id, query_text)` row."""
        terms = to_postings(
            self.occurrences(queries, "query_id", "query_text"), "query_id"
        )
        return materialize(terms.drop("occurrences"))


class Analyzer(ExactWordAnalyzer):
    """Russian and English analyzer that drops stop words, stems the rest and preserves positions.

    Stemming is expensive, and a few common words make up most of any text. An optional
    dictionary of their stems is broadcast, and all other words are stemmed inline. This avoids
    shuffling tokens by word. The dictionary affects performance only, not the result.
    """

    def __init__(self, stop_words: DataFrame, vocabulary: DataFrame | None = None):
        self.stop_words = stop_words.select("word")
        self._vocabulary = vocabulary

    @cached_property
    def _stem(self) -> Column:
        # A non-nullable column stops downstream joins from re-running the stemmer in a null filter.
        return coalesce(lexeme(col("word")), lit(""))

    def tuned_to(self, files: DataFrame) -> "Analyzer":
        """Return an equivalent analyzer, with a stem dictionary sampled from `files` if large."""
        contents = files.select("file_id", "content")
        size_bytes = estimate_table_bytes(contents)
        if size_bytes <= DICTIONARY_FROM_BYTES:
            return self
        sample = contents.sample(math.sqrt(DICTIONARY_FROM_BYTES / size_bytes), seed=0)
        vocabulary = (
            split_words(sample, "file_id", "content")
            .groupBy("word")
            .agg(count("*").alias("occurrences"))
            .filter(col("occurrences") > 1)
            .withColumn("lexeme", self._stem)
        )
        return Analyzer(self.stop_words, vocabulary)

    def analyse(self, tokens: DataFrame, key: str) -> DataFrame:
        """Filter out stop words and add a `lexeme` column."""
        filtered = lookup_join(
            tokens, self.stop_words, "word", salt_by=key, how="left_anti"
        )
        if self._vocabulary is None:
            return filtered.withColumn("lexeme", self._stem)
        dictionary = (
            self._vocabulary.filter(octet_length("word") <= COMMON_WORD_BYTES)
            .orderBy(desc("occurrences"), "word")
            .limit(COMMON_WORDS)
            .select("word", "lexeme")
        )
        joined = filtered.join(broadcast(dictionary), "word", "left")
        return joined.withColumn("lexeme", coalesce("lexeme", self._stem))

    def lexemes(self, files: DataFrame) -> DataFrame:
        """Return the distinct lexemes in `files`, stemming each distinct word once."""
        words = (
            split_words(files, "file_id", "content")
            .select("word")
            .subtract(self.stop_words)
        )
        return words.select(self._stem.alias("lexeme")).distinct()

    def vocabulary(self, files: DataFrame) -> DataFrame:
        """Return each distinct word with its kind, lexeme, occurrence count and file count."""
        counts = (
            split_words(files, "file_id", "content")
            .groupBy("file_id", "word")
            .count()
            .groupBy("word")
            .agg(F.sum("count").alias("occurrences"), count("*").alias("n_files"))
        )
        stop_flags = self.stop_words.distinct().withColumn("is_stop", lit(True))
        is_indexable = col("is_stop").isNull()
        return counts.join(stop_flags, "word", "left").select(
            "word",
            when(is_indexable, classify_word(col("word")))
            .otherwise("stop")
            .alias("kind"),
            when(is_indexable, self._stem).alias("lexeme"),
            "occurrences",
            "n_files",
        )


def with_text_vectors(files: DataFrame, analyzer: ExactWordAnalyzer) -> DataFrame:
    """Add `content_tsv`, each file's lexemes and positions formatted like 'deposit:1 tariff:3,5'.

    The file's columns are carried on a sentinel row (null word, position 0) to avoid a self-join.
    """
    words = array_prepend(
        tokenize_words(coalesce("content", lit(""))), lit(None).cast("string")
    )
    is_sentinel = col("position") == 0
    tokens = (
        repartition_by_key(files, "file_id")
        .select("*", posexplode(words).alias("position", "word"))
        .withColumn("file", when(is_sentinel, struct(files.columns)))
        .select("file_id", "position", "word", "file")
    )
    entry = concat("lexeme", lit(":"), format_positions()).alias("entry")
    entries = sort_array(collect_list(when(isnull("file"), struct("lexeme", entry))))
    file_struct = first("file", ignorenulls=True).alias("file")
    return (
        analyzer.analyse(tokens, "file_id")
        .groupBy("file_id", "lexeme", is_sentinel)
        .agg(file_struct, sort_array(collect_list("position")).alias("positions"))
        .groupBy("file_id")
        .agg(file_struct, array_join(entries["entry"], " ").alias("content_tsv"))
        .select("file.*", "content_tsv")
    )


def format_positions() -> Column:
    """Format a posting's positions as a comma-separated string."""
    return array_join(col("positions").cast("array<string>"), ",")


def text_vectors_to_postings(files: DataFrame) -> DataFrame:
    """Parse postings from `content_tsv` without reanalyzing the text."""
    entries = files.filter(col("content_tsv") != "").select(
        "file_id", explode(split("content_tsv", " ")).alias("entry")
    )
    return entries.select(
        "file_id",
        substring_index("entry", ":", 1).alias("lexeme"),
        split(substring_index("entry", ":", -1), ",")
        .cast("array<int>")
        .alias("positions"),
    ).withColumn("occurrences", size("positions").cast("bigint"))
