"""Schemas and readers for input tables, stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.sizing import repartition_if_small

FILES_SCHEMA = "path string, body binary"
TEXTS_SCHEMA = "file_id bigint, path string, file_type string, content string"

SCHEMAS = {
    "raw_transactions": (
        "row_no bigint, transaction_id string, client_id string, transaction_date string, "
        "amount string, service string, payment_method string, city string, consultant string, "
        "received_at timestamp_ntz"
    ),
    "raw_clients": "row_no bigint, id string, age string, gender string, net_worth string",
    "transaction_workbooks": FILES_SCHEMA,
    "client_exports": FILES_SCHEMA,
    "share_files": f"{FILES_SCHEMA}, modified_at timestamp_ntz",
    "share_changes": (
        "change_id bigint, changed_at timestamp_ntz, path string, change_kind string, body binary"
    ),
    "report_files": FILES_SCHEMA,
    "file_texts": TEXTS_SCHEMA,
    "letter_texts": TEXTS_SCHEMA,
    "crawl_exports": FILES_SCHEMA,
    "search_log": "request_id bigint, requested_at timestamp_ntz, query_text string",
    "saved_searches": "query_id bigint, query_text string",
    "stop_words": "word string, lang string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using the schema stored in its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_file_bodies(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `(path, body)` from a table of files, repartitioning if needed to decode on all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, name).select("path", "body"), "path"
    )
