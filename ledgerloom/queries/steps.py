"""Individual pipeline steps applied to full tables, for tracing which rule changed a value."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month, year

from ledgerloom.functions import dates, identifiers, numbers, text, tiers
from ledgerloom.operators import (
    clients,
    columns,
    forecast,
    ordering,
    reports,
    transactions,
)
from ledgerloom.operators.client_reports import TIER_COLUMN
from ledgerloom.operators.counters import combine_counts
from ledgerloom.operators.transactions import TRANSACTION_COLUMNS
from ledgerloom.queries import inputs
from ledgerloom.queries.documents import extract_text_plain
from ledgerloom.sources.crawl_csv import CSV_COLUMNS, read_crawl_files, write_crawl_csv
from ledgerloom.sources.folders import read_data_files
from ledgerloom.sources.tables import read_table


def _read_raw_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions").select(
        "row_no", *TRANSACTION_COLUMNS
    )


def _select_raw_and_cleaned(
    raw: DataFrame, name: str, rule: Callable[[Column], Column]
) -> DataFrame:
    return raw.select(
        "row_no", col(name).alias("raw_value"), rule(col(name)).alias(name)
    )


def trim_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the raw transaction values."""
    return columns.trim_cells(_read_raw_cells(spark, data_dir), TRANSACTION_COLUMNS)


def nullify_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank values in the trimmed transactions with null."""
    return columns.nullify_blanks(trim_cells(spark, data_dir), TRANSACTION_COLUMNS)


def uuid_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw row's transaction ID and client ID are valid UUIDs."""
    id_columns = ("transaction_id", "client_id")
    checks = [
        identifiers.is_uuid(col(name)).alias(f"has_{name}") for name in id_columns
    ]
    return _read_raw_cells(spark, data_dir).select("row_no", *checks)


def filter_valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a valid transaction ID."""
    return _read_raw_cells(spark, data_dir).filter(
        identifiers.is_uuid(col("transaction_id"))
    )


def id_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw client ID and its normalized join key."""
    return _select_raw_and_cleaned(
        _read_raw_cells(spark, data_dir), "client_id", identifiers.normalize_id
    )


def amount_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and parsed amount."""
    return _select_raw_and_cleaned(
        _read_raw_cells(spark, data_dir), "amount", numbers.parse_amount
    )


def timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and parsed transaction date."""
    return _select_raw_and_cleaned(
        _read_raw_cells(spark, data_dir), "transaction_date", dates.parse_timestamp
    )


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row for each transaction ID, before date validation."""
    deduplicated_df = inputs.build_transaction_cleaning(spark, data_dir).first_rows
    return deduplicated_df.select("row_no", "transaction_id", "transaction_date")


def filter_parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated transactions that have a parseable date."""
    return dedup_transactions(spark, data_dir).dropna(subset=["transaction_date"])


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated transactions whose parsed date is within the valid range."""
    return transactions.filter_valid_dates(dedup_transactions(spark, data_dir))


def drop_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that the forecast's lenient date parsing would keep without cleaning."""
    return forecast.drop_undated(
        trim_cells(spark, data_dir).select("row_no", "transaction_date")
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each nullable column of the cleaned transactions."""
    null_conditions = {
        name: col(name).isNull() for name in transactions.NULLABLE_COLUMNS
    }
    return combine_counts(
        [(inputs.load_clean_transactions(spark, data_dir), null_conditions)]
    )


def fill_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null services and payment methods with the placeholder label used in reports."""
    label_columns = ("service", "payment_method")
    filled_columns = [
        text.fill_null_label(col(name), text.NOT_SPECIFIED_LABEL).alias(name)
        for name in label_columns
    ]
    return inputs.load_clean_transactions(spark, data_dir).select(
        "transaction_id", *filled_columns
    )


def month_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's calendar month and the following month."""
    return reports.with_month(inputs.load_clean_transactions(spark, data_dir)).select(
        "transaction_id",
        year("transaction_date").alias("year"),
        month("transaction_date").alias("month_of_year"),
        "month",
        dates.next_month(col("month")).alias("next_month"),
    )


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all client IDs by revenue, using the sort order shared by all reports."""
    totals_df = reports.totals_by(
        inputs.load_clean_transactions(spark, data_dir), "client_id"
    )
    sort_order = ordering.ranking_order("total_revenue", "client_id")
    return ordering.number_rows(
        totals_df.select("client_id", "total_revenue"), sort_order, "revenue_rank"
    )


def rename_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the `id` column of the raw client records to `client_id`."""
    return columns.rename_key_column(
        read_table(spark, data_dir, "raw_clients"), "id", "client_id"
    )


def dedup_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each client, with its raw values."""
    return inputs.build_client_cleaning(spark, data_dir).first_records


def numeric_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw client record's age and net worth as numbers."""
    parsed_columns = [
        numbers.parse_number(col(name)).alias(name) for name in clients.DECIMAL_PLACES
    ]
    return read_table(spark, data_dir, "raw_clients").select("row_no", *parsed_columns)


def nullify_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace negative age and net worth values with null."""
    non_negative_columns = {
        name: numbers.negative_to_null(col(name)) for name in clients.DECIMAL_PLACES
    }
    return numeric_coerce(spark, data_dir).withColumns(non_negative_columns)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round valid age and net worth values using half-even rounding."""
    rounded_columns = {
        name: numbers.round_half_even(col(name), scale)
        for name, scale in clients.DECIMAL_PLACES.items()
    }
    return nullify_negatives(spark, data_dir).withColumns(rounded_columns)


def nullify_outside_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client record's raw and validated gender."""
    raw = read_table(spark, data_dir, "raw_clients")
    return _select_raw_and_cleaned(raw, "gender", clients.valid_gender)


def wealth_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net worth and wealth tier of each cleaned client record."""
    tier = tiers.wealth_tier(col("net_worth")).alias(TIER_COLUMN)
    return inputs.clients(spark, data_dir).select("client_id", "net_worth", tier)


def whitespace_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace so that the text of each TXT and CSV file is a single line."""
    content = text.collapse_whitespace(col("text")).alias("content")
    return extract_text_plain(spark, data_dir).select("path", content)


def assign_file_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs, starting at 1 and ordered by path, to the folder tree's files."""
    paths_df = read_table(spark, data_dir, "share_files").select("path")
    return ordering.number_rows(paths_df, ["path"], "file_id")


def sink_crawl_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the stored texts as the crawl CSV and read them back with the loader."""
    with inputs.open_output_store(spark, output).change() as change:
        texts_df = read_table(spark, data_dir, "file_texts")
        write_crawl_csv(texts_df, change.new_export_folder("crawl_csv"))
    csv_files_df = read_data_files(spark, change.export_folder("crawl_csv"))
    return read_crawl_files(csv_files_df).records.select(*CSV_COLUMNS.values())
