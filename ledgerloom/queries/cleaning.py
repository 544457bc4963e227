"""Data cleaning, audit and data quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.operators import profiling
from ledgerloom.operators.clients import CLIENT_COLUMNS
from ledgerloom.operators.transactions import (
    CATEGORY_COLUMNS,
    TRANSACTION_COLUMNS,
    CleanTransactions,
)
from ledgerloom.plans import ingest
from ledgerloom.plans.analytics_report import profile_clean_tables
from ledgerloom.queries import inputs
from ledgerloom.sources.json_records import read_json_records
from ledgerloom.sources.scratch import materialize


def clean_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return one validated, typed row per client. Also stores the audit."""
    with inputs.open_output_store(spark, output).change() as change:
        clients = ingest.store_clients(
            change, inputs.build_client_cleaning(spark, data_dir)
        )
    return clients.select(*CLIENT_COLUMNS)


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return one validated, typed row per transaction.

    Also stores the audit and category frequencies.
    """
    with inputs.open_output_store(spark, output).change() as change:
        transactions = ingest.store_transactions(
            change, inputs.build_transaction_cleaning(spark, data_dir)
        )
    return transactions.select(*TRANSACTION_COLUMNS)


def audit_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records affected by each client cleaning rule."""
    return inputs.build_client_cleaning(spark, data_dir).audit


def audit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each transaction cleaning rule."""
    return inputs.build_transaction_cleaning(spark, data_dir).audit


def audit_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit transactions by delivery date to track source data quality over time."""
    raw_transactions = inputs.raw_transactions(spark, data_dir)
    with_delivery_date = raw_transactions.withColumn(
        "delivery_date", col("received_at").cast("date")
    )
    return CleanTransactions(with_delivery_date).audit_by("delivery_date")


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank service, payment method, city and consultant values by frequency."""
    return profiling.rank_values(
        inputs.build_transaction_cleaning(spark, data_dir).frequencies
    )


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category spelling variants that split report groups, with their most common spelling."""
    return profiling.find_spelling_variants(
        inputs.load_clean_transactions(spark, data_dir), CATEGORY_COLUMNS
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type, non-null count and null count for the cleaned and joined tables."""
    transactions, clients = map(materialize, inputs.load_clean_tables(spark, data_dir))
    return profile_clean_tables(transactions, clients)


def quarantine_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store cleaned and rejected rows in one commit and return the rejected rows with reasons."""
    with inputs.open_output_store(spark, output).change() as change:
        ingest.clean_with_quarantine(change, inputs.raw_transactions(spark, data_dir))
    return change.read("quarantine").select(
        "row_no",
        "reason",
        col("repeat_of").alias("first_row_no"),
        col("transaction_id").alias("raw_transaction_id"),
        col("transaction_date").alias("raw_transaction_date"),
    )


def client_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every client record and value discarded during cleaning, with the original text."""
    return inputs.build_client_cleaning(spark, data_dir).repair_log


def transaction_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs and whether keeping the first row retained, duplicated or lost the transaction."""
    return inputs.build_transaction_cleaning(spark, data_dir).id_conflicts


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts per service, such as those caused by misplaced decimal separators."""
    amounts = inputs.load_clean_transactions(spark, data_dir).select(
        "transaction_id", "service", "amount"
    )
    return profiling.find_outliers(
        materialize(amounts), "amount", by="service", key="transaction_id"
    )


def export_clean_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both cleaned tables as JSON and return the transactions read back from the export."""
    transactions, clients = inputs.load_clean_tables(spark, data_dir)
    with inputs.open_output_store(spark, output).change() as change:
        ingest.export_json(change, transactions, clients)
    return read_json_records(
        spark, change.export_folder("transactions_json"), transactions.schema
    )
