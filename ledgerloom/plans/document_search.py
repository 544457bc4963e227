"""Full-text search over stored files, and the end-to-end crawl, index and search pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, sha2, struct

from ledgerloom.operators import long_texts, search
from ledgerloom.operators.compounds import compound_terms
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.text_analysis import Analyzer
from ledgerloom.plans.crawl import crawl_folder
from ledgerloom.plans.file_table import load_files
from ledgerloom.plans.index import open_index, write_index
from ledgerloom.session import run_concurrently
from ledgerloom.sources.folders import read_data_files
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import StoreTransaction, Snapshot, Store


def _analyse_searches(snapshot: Snapshot, queries: DataFrame) -> DataFrame:
    return Analyzer(snapshot.read("stop_words")).terms(queries)


def search_store(snapshot: Snapshot, queries: DataFrame) -> DataFrame:
    """Return the stored files that contain all terms of each `(query_id, query_text)` query."""
    terms = _analyse_searches(snapshot, queries)
    return search.find_matching_files(
        terms, open_index(snapshot, terms), snapshot.read("files")
    )


def search_store_ranked(
    snapshot: Snapshot, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` most relevant stored files for each query."""
    terms = _analyse_searches(snapshot, queries)
    lengths = snapshot.read("file_lengths")
    return search.rank_matches(
        terms, open_index(snapshot, terms), snapshot.read("files"), lengths, k
    )


def search_store_phrases(snapshot: Snapshot, queries: DataFrame) -> DataFrame:
    """Return the stored files that match each query as a phrase."""
    terms = _analyse_searches(snapshot, queries)
    paths = snapshot.read("files").select("file_id", "path")
    index = open_index(snapshot, terms)
    matches = search.match_phrases(terms, index)
    if "long_texts" in snapshot.tables:
        matches = matches.unionByName(
            long_texts.match_phrases(terms, index, snapshot.read("long_texts"))
        )
    return matches.join(paths, "file_id")


def index_crawl(change: StoreTransaction, analyzer: Analyzer) -> int:
    """Rebuild `files` and its index directly from the stored crawl, and return the file count.

    This is cheaper than loading the CSV, and supports `search_store` and `search_store_ranked`.
    The index omits the positions needed for phrase search, and `files` has no content column.
    """
    chunks = change.read("document_pieces").withColumnRenamed("text_no", "file_id")
    keyed = chunks.select(struct("file_id", "piece_no").alias("piece"), "content")
    postings = (
        analyzer.tuned_to(chunks)
        .occurrences(keyed, "piece", "content")
        .groupBy("piece.file_id", "lexeme")
        .agg(count("*").alias("occurrences"))
    )
    files = chunks.filter("is_last").select("file_id", "path", "file_type")
    run_concurrently(
        change.spark,
        lambda: write_index(change, postings, sized_for=chunks),
        lambda: change.replace_all({"files": files, "stop_words": analyzer.stop_words}),
    )
    return change.read("files").count()


def index_with_compounds(store: Store, files: DataFrame, analyzer: Analyzer) -> None:
    """Index the words and compound tokens of `files` into `store`, for `search_compounds`."""
    metadata = files.select("file_id", "path", "file_type")
    with scratch_scope(), store.change() as change:
        postings = compound_terms(files, analyzer.tuned_to(files)).drop("positions")
        run_concurrently(
            store.spark,
            lambda: write_index(change, postings, sized_for=files),
            lambda: change.replace_all(
                {"files": metadata, "stop_words": analyzer.stop_words}
            ),
        )


def search_compounds(snapshot: Snapshot, queries: DataFrame) -> DataFrame:
    """Return `(query_text, file_id, path, file_type)` per distinct query text and matching file.

    Addresses, paths, decimals and hyphenated words in a query must match as whole tokens.
    """
    texts = queries.select("query_text").dropna().distinct()
    texts = materialize(
        texts.select(sha2("query_text", 256).alias("query_id"), "query_text")
    )
    analyzed = compound_terms(
        texts.toDF("file_id", "content"), Analyzer(snapshot.read("stop_words"))
    )
    terms = materialize(analyzed.withColumnRenamed("file_id", "query_id"))
    matches = search.find_matching_files(
        terms, open_index(snapshot, terms), snapshot.read("files")
    )
    with_query_text = lookup_join(
        materialize(matches), texts, "query_id", salt_by="file_id"
    )
    return with_query_text.select("query_text", "file_id", "path", "file_type")


def load_and_search(store: Store, queries: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Load and index the store's crawl CSV, run the queries and replace `search_results`."""
    with scratch_scope(), store.change() as change:
        csv_files = read_data_files(store.spark, change.export_folder("crawl_csv"))
        load_files(change, csv_files, analyzer)
        change.properties.pop("crawl_to_load", None)
        return change.replace("search_results", search_store(change, queries))


def crawl_load_and_search(
    store: Store, root: str, queries: DataFrame, analyzer: Analyzer
) -> DataFrame:
    """Crawl a folder tree into the crawl CSV, then run `load_and_search`.

    The crawl is committed separately, so a run interrupted after it resumes at the load step.
    """
    if store.snapshot().properties.get("crawl_to_load") != root:
        with scratch_scope(), store.change() as change:
            crawl_folder(change, root)
            change.properties["crawl_to_load"] = root
    return load_and_search(store, queries, analyzer)
