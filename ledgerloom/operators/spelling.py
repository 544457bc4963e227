"""'Did you mean' suggestions for search requests, based on the vocabulary of the stored texts."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    levenshtein,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.text_analysis import Analyzer, split_words
from ledgerloom.sources.scratch import materialize

# Prefix length for the join keys. A shorter prefix gives more candidate pairs but loses no matches.
KEY_PREFIX_LENGTH = 10


def find_nearest_words(
    query_words: DataFrame, vocabulary: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return a `correction` for each distinct query `word` that has one within `max_edits`.

    Vocabulary words are ranked by Levenshtein distance, then by descending document frequency,
    then lexicographically. Words with numeric characters are excluded. Two words are compared only
    if they share a deletion key (symmetric delete), which all pairs within `max_edits` do.
    """
    word = col("word")
    has_no_digits = ~word.rlike(r"\p{N}")
    key = explode(_deletion_keys(word, max_edits)).alias("key")
    query_keys = materialize(query_words.filter(has_no_digits).select(word, key))
    vocabulary_keys = vocabulary.filter(has_no_digits).select(
        word.alias("correction"), "n_files", key
    )
    return (
        lookup_join(
            vocabulary_keys, query_keys, "key", salt_by="correction", row_bytes=64
        )
        .withColumn("edits", levenshtein(word, "correction", max_edits))
        .filter(col("edits") >= 0)
        .groupBy(word)
        .agg(F.min(struct("edits", -col("n_files"), "correction")).alias("best"))
        .select(word, "best.correction")
    )


def suggest_corrections(
    requests: DataFrame, analyzer: Analyzer, vocabulary: DataFrame
) -> DataFrame:
    """Return `(request_id, n_unknown, suggestion)` for deduplicated requests with unknown words.

    A word is unknown if it is not a stop word and its lexeme is missing from the analyzer's stored
    `vocabulary`. The suggestion is the request's words with the unknown ones replaced using
    `find_nearest_words`, or null if any has no correction. Each distinct text is corrected once.
    """
    requests = requests.withColumn("text_id", sha2("query_text", 256))
    texts = requests.select("text_id", "query_text").distinct()
    query_words = materialize(split_words(texts, "text_id", "query_text"))
    query_terms = analyzer.analyse(query_words.select("word").distinct(), "word")
    unknown_words = materialize(
        query_terms.join(vocabulary, "lexeme", "left_anti").select("word")
    )
    corrections = unknown_words.join(
        find_nearest_words(unknown_words, vocabulary), "word", "left"
    )
    corrections = materialize(corrections.withColumn("unknown", col("word")))

    corrected_word = struct("position", coalesce("correction", "word").alias("word"))
    corrected_text = array_join(sort_array(collect_list(corrected_word))["word"], " ")
    suggestions = materialize(
        lookup_join(query_words, corrections, "word", salt_by="text_id", how="left")
        .groupBy("text_id")
        .agg(
            size(collect_set("unknown")).alias("n_unknown"),
            when(count("unknown") == count("correction"), corrected_text).alias(
                "suggestion"
            ),
        )
        .filter(col("n_unknown") > 0)
    )
    request_suggestions = lookup_join(
        requests, suggestions, "text_id", salt_by="request_id"
    )
    return request_suggestions.select("request_id", "n_unknown", "suggestion")


def _deletion_keys(word: Column, max_edits: int) -> Column:
    """Return the distinct variants of a word's prefix with up to `max_edits` characters deleted."""
    keys = []
    for n_deletions in range(max_edits + 1):
        for positions in combinations(range(1, KEY_PREFIX_LENGTH + 1), n_deletions):
            segments = zip((0, *positions), (*positions, KEY_PREFIX_LENGTH + 1))
            keys.append(
                concat(
                    *(
                        word.substr(left + 1, right - left - 1)
                        for left, right in segments
                    )
                )
            )
    return array_distinct(array(keys))
