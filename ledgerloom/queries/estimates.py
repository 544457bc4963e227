"""Approximate profiling and model-based estimation queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import amount_regression as regression
from ledgerloom.models import imputation, segments, wealth
from ledgerloom.operators import sketches
from ledgerloom.operators.transactions import CATEGORY_COLUMNS
from ledgerloom.queries import inputs
from ledgerloom.queries.reports import enrich_transactions
from ledgerloom.sources.tables import read_table

log = logging.getLogger(__name__)


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per city by month, by year and overall."""
    return sketches.estimate_active_clients(
        inputs.load_clean_transactions(spark, data_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of transaction amounts per service."""
    return sketches.estimate_amount_quantiles(
        inputs.load_clean_transactions(spark, data_dir)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients and category values that each appear in more than 1% of transactions."""
    columns = ("client_id", *CATEGORY_COLUMNS)
    return sketches.find_frequent_values(
        inputs.load_clean_transactions(spark, data_dir), columns
    )


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, maximum length and approximate distinct count for every raw text column."""
    table_names = ("raw_transactions", "raw_clients")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return sketches.profile_text_columns(tables)


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five segments by purchasing behaviour."""
    return segments.segment_clients(inputs.load_clean_transactions(spark, data_dir))


def amount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of transaction amount on client age, net worth and gender."""
    return regression.fit_amount_regression(enrich_transactions(spark, data_dir))


def predict_wealth_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a wealth tier for every client with transactions, whether or not net worth is known."""
    return wealth.predict_wealth_tier(*inputs.load_clean_tables(spark, data_dir))


def impute_missing_amounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate an amount for every transaction, and store and log the estimated missing revenue."""
    imputed = imputation.impute_amounts(enrich_transactions(spark, data_dir))
    with inputs.open_output_store(spark, output).change() as change:
        stored_amounts = change.replace("imputed_amounts", imputed)
        summary = change.replace(
            "missing_revenue", imputation.missing_revenue(stored_amounts)
        ).first()
    log.info("Estimated missing revenue: %.2f", summary.estimated_missing_revenue)
    return stored_amounts
