"""The command line. Every command writes to or reads from one store."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from ledgerloom.operators.pdf_layout import extract_layout_from_folders
from ledgerloom.operators.text_analysis import Analyzer
from ledgerloom.plans import (
    analytics_report,
    crawl,
    deliveries,
    document_search,
    file_table,
    ingest,
)
from ledgerloom.session import build_session
from ledgerloom.sources.database import DatabaseTable
from ledgerloom.sources.folders import read_data_files
from ledgerloom.sources.store import Store
from ledgerloom.streaming.documents import crawl_stream
from ledgerloom.streaming.runner import read_parquet_stream, run_available_now
from ledgerloom.streaming.transactions import (
    clean_stream,
    forecast_stream,
    quality_stream,
)

# Environment variables with the database login, which keeps it out of the process list.
CREDENTIAL_ENV_VARS = {
    "user": "LEDGERLOOM_DB_USER",
    "password": "LEDGERLOOM_DB_PASSWORD",
}

# The streams that need nothing but their arriving files, with the schema of those.
STREAMS = {
    "clean": ("raw_transactions", clean_stream),
    "forecast": ("raw_transactions", forecast_stream),
    "quality": ("raw_transactions", quality_stream),
    "crawl": ("share_changes", crawl_stream),
}


def run_report(store: Store, options: argparse.Namespace) -> DataFrame:
    """Clean client JSON files and transaction workbooks, and replace all reports."""
    figures = analytics_report.run_analytics(store, options.clients, options.workbooks)
    return figures.orderBy("metric", "item")


def run_export(store: Store, options: argparse.Namespace) -> None:
    """Export the store's clean clients and transactions as JSON."""
    with store.change() as change:
        ingest.export_json(change, change.read("transactions"), change.read("clients"))
    print(
        change.export_folder("transactions_json"),
        change.export_folder("clients_json"),
        sep="\n",
    )


def run_publish(store: Store, options: argparse.Namespace) -> None:
    """Clean the branches' files and export them joined, with all their columns, as JSON."""
    print(
        ingest.publish_joined_records(
            store, options.clients, options.workbooks, options.to
        )
    )


def run_crawl(store: Store, options: argparse.Namespace) -> DataFrame:
    """Extract the text of a folder tree and write the crawl CSV."""
    with store.change() as change:
        pieces = crawl.crawl_folder(change, options.root, options.largest_text)
    print(change.export_folder("crawl_csv"))
    return pieces.filter("is_last").groupBy("status").count().orderBy("status")


def run_recrawl(store: Store, options: argparse.Namespace) -> DataFrame:
    """Update the crawl and its CSV from the files that changed since the last recrawl."""
    with store.change() as change:
        outcomes = crawl.recrawl_folder(change, options.root)
    print(change.export_folder("crawl_csv"))
    return outcomes.groupBy("outcome").count().orderBy("outcome")


def run_layout(store: Store, options: argparse.Namespace) -> DataFrame:
    """Store a folder tree's PDF files in reading order, with their tables, as `pdf_texts`."""
    with store.change() as change:
        change.replace(
            "pdf_texts",
            extract_layout_from_folders(store.spark, {options.root: options.root}),
        )
    return change.read("pdf_texts").groupBy("status").count().orderBy("status")


def run_load(store: Store, options: argparse.Namespace) -> None:
    """Load crawl CSV files into the searchable file table, or into a database."""
    with store.change() as change:
        csv_files = read_data_files(
            store.spark, options.csv or change.export_folder("crawl_csv")
        )
        if options.jdbc_url:
            login = {
                key: os.environ[v]
                for key, v in CREDENTIAL_ENV_VARS.items()
                if v in os.environ
            }
            table = DatabaseTable(options.jdbc_url, properties=login)
            n_rows = file_table.reload_database(change, csv_files, table)
        else:
            n_rows = file_table.load_files(
                change, csv_files, _build_analyzer(store, options.stop_words)
            )
    print(f"Loaded {n_rows} rows")


def run_index(store: Store, options: argparse.Namespace) -> None:
    """Index the store's crawl, however long its texts, or a table of texts for `search --whole`."""
    analyzer = _build_analyzer(store, options.stop_words)
    if options.texts:
        texts = store.spark.read.parquet(options.texts)
        document_search.index_with_compounds(store, texts, analyzer)
        return
    with store.change() as change:
        n_files = document_search.index_crawl(change, analyzer)
    print(f"Indexed {n_files} files")


def run_search(store: Store, options: argparse.Namespace) -> DataFrame:
    """List the loaded files that hold every term of a text."""
    searches = store.spark.range(1).select(
        col("id").alias("query_id"), lit(options.text).alias("query_text")
    )
    stored = store.snapshot()
    if options.best:
        found = document_search.search_store_ranked(stored, searches, options.best)
        return found.select("hit_rank", "score", "path").orderBy("hit_rank")
    if options.phrase:
        found = document_search.search_store_phrases(stored, searches)
        return found.select("path", "n_matches").orderBy("path")
    search = (
        document_search.search_compounds
        if options.whole
        else document_search.search_store
    )
    return search(stored, searches).select("path", "file_type").sort("path")


def run_upsert(store: Store, options: argparse.Namespace) -> DataFrame:
    """Merge newer crawl CSV files into the loaded file table and its index."""
    with store.change() as change:
        csv_files = read_data_files(store.spark, options.csv)
        file_table.upsert_files(change, csv_files, Analyzer(change.read("stop_words")))
    return change.read("file_outcomes").groupBy("outcome").count().orderBy("outcome")


def run_merge(store: Store, options: argparse.Namespace) -> DataFrame:
    """Merge a Parquet delivery of raw transactions, and show the months that it changed."""
    with store.change() as change:
        months = deliveries.restate_months(
            change, store.spark.read.parquet(options.delivery)
        )
    return months.filter(col("outcome") != "unchanged").orderBy("month")


def run_stream(store: Store, options: argparse.Namespace) -> None:
    """Process the Parquet files that have arrived in a folder since the last run."""
    table, job = STREAMS[options.job]
    run_available_now(
        job(read_parquet_stream(store.spark, options.inbox, table), store)
    )


def run_show(store: Store, options: argparse.Namespace) -> DataFrame:
    """Print a stored table."""
    return store.read(options.table)


def run_compact(store: Store, options: argparse.Namespace) -> None:
    """Rewrite a table that has had many updates, so that it reads faster."""
    with store.change() as change:
        change.compact(options.table)


def _build_analyzer(store: Store, stop_words: str | None) -> Analyzer:
    if stop_words:
        return Analyzer(store.spark.read.parquet(stop_words))
    default_list = StopWordsRemover.loadDefaultStopWords
    listed = default_list("russian") + default_list("english")
    return Analyzer(store.spark.range(1).select(explode(lit(listed)).alias("word")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom")
    commands = parser.add_subparsers(required=True)

    def command(run, *arguments: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(run.__name__.removeprefix("run_"), help=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument("store", help="the folder of the stored tables")
        for name in arguments:
            sub.add_argument(name)
        sub.add_argument("--rows", type=int, default=200, help="how many rows to print")
        return sub

    command(run_report, "clients", "workbooks")
    command(run_export)
    publish = command(run_publish, "clients", "workbooks")
    publish.add_argument(
        "--to", help="the export's folder; by default joined_json in the store"
    )
    command(run_crawl, "root").add_argument(
        "--largest-text",
        type=int,
        metavar="BYTES",
        help="mark longer texts as too large",
    )
    command(run_recrawl, "root")
    command(run_layout, "root")
    load = command(run_load)
    load.add_argument(
        "--csv", help="a folder of crawl CSV files; by default the store's own crawl"
    )
    index = command(run_index)
    index.add_argument(
        "texts", nargs="?", help="a Parquet table to index in place of the crawl"
    )
    for sub in (load, index):
        sub.add_argument(
            "--stop-words", help="a Parquet table of words; by default Spark's lists"
        )
    load.add_argument("--jdbc-url", help="load into this database instead of the store")
    kind = command(run_search, "text").add_mutually_exclusive_group()
    kind.add_argument(
        "--best", type=int, metavar="K", help="only the K most relevant files"
    )
    kind.add_argument(
        "--phrase", action="store_true", help="the words must stand together"
    )
    kind.add_argument(
        "--whole", action="store_true", help="addresses and paths must stand whole"
    )
    command(run_upsert, "csv")
    command(run_merge, "delivery")
    command(run_stream, "inbox").add_argument("--job", choices=STREAMS, required=True)
    command(run_show, "table")
    command(run_compact, "table")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(level=logging.WARNING)
    result = options.run(Store(build_session(), options.store), options)
    if result is not None:
        result.show(options.rows, truncate=False)
