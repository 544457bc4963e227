"""Ingest source files and raw rows into cleaned tables and exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, map_filter

from ledgerloom.operators.client_reports import TIER_COLUMN
from ledgerloom.operators.clients import CLIENT_VALUES, CleanClients
from ledgerloom.operators.decoding import ParsedFiles
from ledgerloom.operators.extras import enrich_with_extras
from ledgerloom.operators.profiling import rank_values, value_counts
from ledgerloom.operators.transactions import (
    CATEGORY_COLUMNS,
    TRANSACTION_COLUMNS,
    CleanTransactions,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.client_json import CLIENT_FILE_ORDER, read_client_files
from ledgerloom.sources.folders import read_data_files
from ledgerloom.sources.json_records import (
    read_flat_records,
    write_flat_records,
    write_json_records,
)
from ledgerloom.sources.scratch import scratch_scope
from ledgerloom.sources.store import StoreTransaction, Store
from ledgerloom.sources.workbooks import WORKBOOK_ORDER, read_workbooks


def ingest_clients(change: StoreTransaction, source: str) -> DataFrame:
    """Clean and store clients from a JSON file or directory, keeping extra keys in `extras`."""
    parsed_files = read_client_files(
        read_data_files(change.spark, source), with_extras=True
    )
    records = quarantine_rejected_files(change, parsed_files, "rejected_client_files")
    return store_clients(change, CleanClients(records, CLIENT_FILE_ORDER))


def ingest_transactions(change: StoreTransaction, source: str) -> DataFrame:
    """Clean and store transactions from a workbook or directory, keeping extra columns in `extras`."""
    parsed_files = read_workbooks(
        read_data_files(change.spark, source), with_extras=True
    )
    records = quarantine_rejected_files(change, parsed_files, "rejected_workbooks")
    return store_transactions(change, CleanTransactions(records, WORKBOOK_ORDER))


def ingest_clients_and_transactions(
    change: StoreTransaction, clients_dir: str, workbooks_dir: str
) -> list[DataFrame]:
    """Ingest clients and transactions concurrently and return both stored tables."""
    return run_concurrently(
        change.spark,
        partial(ingest_clients, change, clients_dir),
        partial(ingest_transactions, change, workbooks_dir),
    )


def publish_joined_records(
    store: Store, clients_dir: str, workbooks_dir: str, export_path: str | None = None
) -> str:
    """Clean the branch files and export each transaction joined to its client as a JSON object.

    An extra column in any source file becomes a key in every object. Overwrites the export at
    `export_path` and returns its path. Cleaned tables and rejected files are recorded in the store.
    """
    with scratch_scope(), store.change() as change:
        clients, transactions = ingest_clients_and_transactions(
            change, clients_dir, workbooks_dir
        )
        joined = enrich_with_extras(
            transactions.drop(*WORKBOOK_ORDER), clients.drop(*CLIENT_FILE_ORDER)
        )
        write_flat_records(joined, change.new_export_folder("joined_json", export_path))
    return change.export_folder("joined_json")


def read_published_extras(spark: SparkSession, export_path: str) -> DataFrame:
    """Unpivot a joined export's non-null extras into `column_name` and `value` per transaction.

    A transaction with no extras yields one row with both columns null.
    """
    record = col("record")
    known_columns = [*TRANSACTION_COLUMNS, *CLIENT_VALUES, TIER_COLUMN]
    extras = map_filter(
        record, lambda name, value: ~name.isin(known_columns) & value.isNotNull()
    )
    context_columns = ("transaction_id", "client_id", "amount", TIER_COLUMN)
    return (
        read_flat_records(spark, export_path)
        .select(
            *(record[name].alias(name) for name in context_columns),
            explode_outer(extras).alias("column_name", "value"),
        )
        .withColumn("amount", col("amount").cast("double"))
    )


def quarantine_rejected_files(
    change: StoreTransaction, parsed_files: ParsedFiles, rejects_table: str
) -> DataFrame:
    """Record rejected files and reasons in `rejects_table` and return the accepted files' records."""
    change.replace(rejects_table, parsed_files.rejected)
    return parsed_files.records


def store_clients(change: StoreTransaction, cleaned: CleanClients) -> DataFrame:
    """Overwrite `clients` and `client_audit` and return the stored clients."""
    change.replace_all({"clients": cleaned.rows, "client_audit": cleaned.audit})
    return change.read("clients")


def store_transactions(
    change: StoreTransaction, cleaned: CleanTransactions
) -> DataFrame:
    """Overwrite and return `transactions`; also overwrite `transaction_audit` and `category_frequencies`."""
    audit = cleaned.write_and_audit(partial(change.replace, "transactions"))
    category_counts = value_counts(change.read("transactions"), CATEGORY_COLUMNS)
    run_concurrently(
        change.spark,
        lambda: change.replace("category_frequencies", rank_values(category_counts)),
        lambda: change.replace("transaction_audit", audit),
    )
    return change.read("transactions")


def clean_with_quarantine(
    change: StoreTransaction, raw_transactions: DataFrame
) -> None:
    """Write cleaned rows to `transactions` and rejected rows, unmodified, to `quarantine`."""
    flagged = CleanTransactions(raw_transactions).mark_duplicates()
    change.replace_all({"transactions": flagged.rows, "quarantine": flagged.rejected})


def export_json(
    change: StoreTransaction, transactions: DataFrame, clients: DataFrame
) -> None:
    """Overwrite the `transactions_json` and `clients_json` exports with the given cleaned tables."""
    write_json_records(transactions, change.new_export_folder("transactions_json"))
    write_json_records(clients, change.new_export_folder("clients_json"))
