"""Input loaders and helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.clients import CLIENT_COLUMNS, CleanClients
from ledgerloom.operators.sizing import repartition_if_small
from ledgerloom.operators.text_analysis import Analyzer
from ledgerloom.operators.transactions import TRANSACTION_COLUMNS, CleanTransactions
from ledgerloom.sources.scratch import create_scratch_folder
from ledgerloom.sources.store import Store
from ledgerloom.sources.tables import read_table


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw transactions, repartitioning small inputs so that parsing uses all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, "raw_transactions"), "row_no"
    )


def build_client_cleaning(spark: SparkSession, data_dir: str) -> CleanClients:
    """Build the `raw_clients` cleaning pipeline, exposing rows, audit and repair log."""
    return CleanClients(read_table(spark, data_dir, "raw_clients"))


def build_transaction_cleaning(spark: SparkSession, data_dir: str) -> CleanTransactions:
    """Build the `raw_transactions` cleaning pipeline, exposing rows, audit, frequencies and ID conflicts."""
    return CleanTransactions(raw_transactions(spark, data_dir))


def clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned clients, projected to `CLIENT_COLUMNS`."""
    return build_client_cleaning(spark, data_dir).rows.select(*CLIENT_COLUMNS)


def load_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned transactions, projected to `TRANSACTION_COLUMNS`."""
    return build_transaction_cleaning(spark, data_dir).rows.select(*TRANSACTION_COLUMNS)


def load_clean_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned tables as `(transactions, clients)`."""
    return load_clean_transactions(spark, data_dir), clients(spark, data_dir)


def build_analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    """Build a Russian and English text analyzer using the `stop_words` table in `data_dir`."""
    return Analyzer(read_table(spark, data_dir, "stop_words"))


def open_output_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store at `output`, defaulting to a temporary store scoped to the application."""
    return Store(spark, output or create_scratch_folder(spark))
