"""Indexing and full-text search queries over the `file_texts` and `letter_texts` tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from ledgerloom.operators import compounds, mentions, search, search_log, spelling
from ledgerloom.operators.search import Index
from ledgerloom.operators.text_analysis import (
    Analyzer,
    ExactWordAnalyzer,
    format_positions,
)
from ledgerloom.plans import document_search
from ledgerloom.plans.index import open_index, write_index
from ledgerloom.queries import inputs
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table

# URLs, hosts and paths that the office searches its letters for, in addition to the saved searches.
WATCHED_ADDRESSES = (
    "https://docs.example/forms?id=7",
    "docs.example",
    "/srv/scans/new",
)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_texts")


def _build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _files(spark, data_dir)
    return inputs.build_analyzer(spark, data_dir).tuned_to(files).postings(files)


def _load_saved_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.build_analyzer(spark, data_dir).terms(
        read_table(spark, data_dir, "saved_searches")
    )


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_log.deduplicate_requests(read_table(spark, data_dir, "search_log"))


def write_search_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> Store:
    """Rebuild the store's index from `file_texts`, omitting positions as only phrase search needs them."""
    store = inputs.open_output_store(spark, output)
    with store.change() as change:
        write_index(
            change,
            _build_postings(spark, data_dir).drop("positions"),
            _files(spark, data_dir),
        )
    return store


def text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Russian and English stems in each document, with their positions."""
    return _build_postings(spark, data_dir).withColumn("positions", format_positions())


def text_vectors_compound_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `text_vectors` plus tokens for whole emails, URLs, paths, decimals and hyphenated words."""
    files = _files(spark, data_dir)
    postings = compounds.compound_postings(
        files, inputs.build_analyzer(spark, data_dir).tuned_to(files)
    )
    return postings.withColumn("positions", format_positions())


def stem_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return the corpus's word-to-lexeme lookup table, which an `Analyzer` can reuse."""
    vocabulary = inputs.build_analyzer(spark, data_dir).vocabulary(
        _files(spark, data_dir)
    )
    with inputs.open_output_store(spark, output).change() as change:
        return change.replace("vocabulary", vocabulary)


def inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the inverted index and return its postings with each lexeme's document frequency."""
    index = open_index(write_search_index(spark, data_dir, output).snapshot())
    return index.join_postings(index.lexemes).select("lexeme", "file_id", "n_files")


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each saved search into the lexemes that a file must contain to match."""
    searches = read_table(spark, data_dir, "saved_searches")
    return search.describe_searches(searches, _load_saved_search_terms(spark, data_dir))


def search_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the index and find the files matching all stemmed terms of each saved search."""
    store, terms = run_concurrently(
        spark,
        lambda: write_search_index(spark, data_dir, output),
        lambda: _load_saved_search_terms(spark, data_dir),
    )
    index = open_index(store.snapshot(), terms)
    return search.find_matching_files(terms, index, _files(spark, data_dir))


def search_addresses_and_paths(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extra_queries: Sequence[str] = WATCHED_ADDRESSES,
) -> DataFrame:
    """Index the letters, then run the saved searches and `extra_queries` on whole compound tokens."""
    store = inputs.open_output_store(spark, output)
    letters = read_table(spark, data_dir, "letter_texts")
    document_search.index_with_compounds(
        store, letters, inputs.build_analyzer(spark, data_dir)
    )
    saved_searches = read_table(spark, data_dir, "saved_searches").select("query_text")
    extra_searches = spark.range(1).select(
        explode(lit(list(extra_queries)).cast("array<string>"))
    )
    return document_search.search_compounds(
        store.snapshot(), saved_searches.union(extra_searches)
    )


def search_exact_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search without stemming or stop word removal, to match names, codes and exact word forms."""
    files = _files(spark, data_dir)
    analyzer = ExactWordAnalyzer()
    terms = analyzer.terms(read_table(spark, data_dir, "saved_searches"))
    index = Index.of(analyzer.postings(files).drop("positions"), terms)
    total_occurrences = F.sum("occurrences").alias("occurrences")
    return search.find_matching_files(terms, index, files, total_occurrences).drop(
        "file_type"
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching files by relevance for each saved search."""
    index = Index.of(_build_postings(spark, data_dir).drop("positions"))
    terms = _load_saved_search_terms(spark, data_dir)
    file_lengths = search.file_lengths(index.postings)
    return search.rank_matches(
        terms, index.narrowed_to(terms), _files(spark, data_dir), file_lengths
    )


def search_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files matching each saved search as a phrase, with terms adjacent and in order."""
    terms = _load_saved_search_terms(spark, data_dir)
    return search.match_phrases(
        terms, Index.of(_build_postings(spark, data_dir), terms)
    )


def search_log_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching files for each request in the search log."""
    batch = search_log.RequestBatch(
        _requests(spark, data_dir), inputs.build_analyzer(spark, data_dir)
    )
    index = Index.of(
        _build_postings(spark, data_dir).select("lexeme", "file_id"), batch.terms
    )
    return batch.hit_counts(index).select(
        "request_id", "n_terms", "n_hits", "first_file_id"
    )


def unmatched_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged search terms that do not appear in any stored document."""
    analyzer = inputs.build_analyzer(spark, data_dir)
    corpus_lexemes = analyzer.lexemes(_files(spark, data_dir))
    return search_log.find_unmatched_terms(
        _requests(spark, data_dir), analyzer, corpus_lexemes
    )


def suggest_search_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest spelling corrections, with hit counts, for requests with out-of-vocabulary words."""
    analyzer = inputs.build_analyzer(spark, data_dir)
    vocabulary = stem_vocabulary(spark, data_dir)
    suggestions = spelling.suggest_corrections(
        _requests(spark, data_dir), analyzer, vocabulary
    )
    corrected_requests = materialize(suggestions).withColumnRenamed(
        "suggestion", "query_text"
    )
    batch = search_log.RequestBatch(corrected_requests, analyzer)
    postings = Analyzer(analyzer.stop_words, vocabulary.dropna()).postings(
        _files(spark, data_dir)
    )
    return batch.hit_counts(
        Index.of(postings.select("lexeme", "file_id"), batch.terms)
    ).select(
        "request_id",
        "n_unknown",
        col("query_text").alias("suggestion"),
        when(col("query_text").isNotNull(), col("n_hits")).alias("n_hits"),
    )


def client_document_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client ID mentions in each stored document."""
    return mentions.count_client_mentions(
        _files(spark, data_dir), inputs.clients(spark, data_dir)
    )
