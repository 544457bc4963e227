"""Monthly time series, trend and forecast queries."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import daily_demand, robust_trend
from ledgerloom.operators import forecast
from ledgerloom.operators.forecast import Forecast
from ledgerloom.plans.analytics_report import store_forecast
from ledgerloom.queries import inputs


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and revenue by calendar month."""
    return forecast.monthly_stats(inputs.load_clean_transactions(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trends to monthly transaction counts and revenue."""
    return Forecast.of(inputs.load_clean_transactions(spark, data_dir)).trend


def forecast_next_month(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast next month's transaction count and revenue, and store them with the monthly series."""
    with inputs.open_output_store(spark, output).change() as change:
        return store_forecast(change, inputs.load_clean_transactions(spark, data_dir))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data with the actual monthly counts and next month's forecast."""
    return Forecast.of(inputs.load_clean_transactions(spark, data_dir)).chart


def forecast_by_city_and_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's demand and revenue separately for each city and service pair."""
    return forecast.forecast_by(
        inputs.load_clean_transactions(spark, data_dir), ["city", "service"]
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend forecast against actuals for each past month and service."""
    return forecast.backtest(
        inputs.load_clean_transactions(spark, data_dir), ["service"]
    )


def robust_service_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a revenue trend per service that is robust to outlier months."""
    return robust_trend.fit_robust_trends(
        inputs.load_clean_transactions(spark, data_dir), ["service"]
    )


def forecast_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily transactions per city for the next four weeks and backtest on the last four."""
    return daily_demand.forecast_daily_demand(
        inputs.load_clean_transactions(spark, data_dir)
    )
