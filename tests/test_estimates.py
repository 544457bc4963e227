"""Test that sketches meet their error bounds and models beat simple baselines on held-out rows."""

from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from ledgerloom.functions.identifiers import PLACEHOLDER_ID
from ledgerloom.models.daily_demand import forecast_daily_demand
from ledgerloom.models.imputation import impute_amounts
from ledgerloom.models.robust_trend import fit_lad_line
from ledgerloom.models.wealth import predict_wealth_tier
from ledgerloom.operators.clients import FEMALE, MALE
from ledgerloom.operators.transactions import CATEGORY_COLUMNS
from ledgerloom.queries import estimates, forecasts, inputs, reports
from ledgerloom.queries.sql import load_sql
from tests.builders import make_uuid, write_tables
from tests.compare import assert_rows, collect_sorted_rows, run_sql


def _run_sql_to_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return run_sql(data_dir, load_sql(name)).df()


def _min_fit_error(y: np.ndarray) -> float:
    """Brute-force the minimum L1 error; some optimal line passes through two data points."""
    x = np.arange(len(y))
    lines = (y[i] + (y[j] - y[i]) / (j - i) * (x - i) for i, j in combinations(x, 2))
    return min(np.abs(y - line).sum() for line in lines)


def test_approx_active_clients_within_error_bound(spark, data_dir):
    sql = f"""
        SELECT city, period, count(*), count(DISTINCT client_id)
        FROM (SELECT *, unnest([month, month[:4], 'all']) AS period
              FROM ({load_sql("kept_transactions")}) WHERE client_ok)
        GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in run_sql(data_dir, sql).fetchall()}
    approx_counts = {
        row[:3]: row[3]
        for row in estimates.approx_active_clients(spark, data_dir).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_approx_amount_quantiles_within_error_bound(spark, data_dir):
    sql = f"""SELECT service, list(amount ORDER BY amount) FROM ({load_sql("kept_transactions")})
              WHERE amount IS NOT NULL GROUP BY service"""
    amounts = dict(run_sql(data_dir, sql).fetchall())
    rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(amounts)
    for service, percentile, n, estimate in rows:
        rank_error = np.abs(np.arange(1, n + 1) - percentile * n / 100)
        assert estimate in np.array(amounts[service])[rank_error <= 0.001 * n + 1]


def test_approx_frequent_values_within_error_bound(spark, large_dir):
    clean_df = _run_sql_to_pandas(large_dir, "clean_transactions")
    actual = estimates.approx_frequent_values(spark, large_dir).toPandas()
    assert set(actual.n_rows) == {len(clean_df)}
    for column in ("client_id", *CATEGORY_COLUMNS):
        frequencies = clean_df[column].fillna("<пусто>").value_counts(normalize=True)
        counts = actual[actual.column_name == column].set_index("value").approx_count
        assert set(frequencies.index[frequencies > 0.01]) <= set(counts.index)
        assert frequencies[counts.index].min() >= 0.008
        assert (counts / len(clean_df) - frequencies[counts.index]).abs().max() <= 0.002


def test_approx_raw_profile_within_error_bound(spark, data_dir):
    rows = estimates.approx_raw_profile(spark, data_dir).collect()
    assert len(rows) == 12
    for table, column, *exact_stats, approx_distinct in rows:
        values = pd.read_parquet(f"{data_dir}/{table}.parquet")[column]
        assert exact_stats == [len(values), values.isna().sum(), values.str.len().max()]
        assert approx_distinct == pytest.approx(values.nunique(), rel=0.05)


def test_lad_fit_minimizes_absolute_error():
    rng = np.random.default_rng(5)
    for n in [*range(2, 12), 40] * 10:
        with_ties = rng.integers(0, 3, n).astype(float)
        for y in (with_ties, rng.lognormal(10, 4, n), 1e9 + 7.5 * np.arange(n)):
            assert fit_lad_line(y)[2] <= _min_fit_error(y) * (1 + 1e-9) + 1e-5


def test_robust_trends_minimize_absolute_error(spark, data_dir):
    sql = f"SELECT service, list(total_revenue ORDER BY month) FROM ({load_sql('service_months')})"
    series = dict(run_sql(data_dir, f"{sql} GROUP BY service").fetchall())
    rows = forecasts.robust_service_trends(spark, data_dir).collect()
    assert {row.service: row.n_months for row in rows} == {
        k: len(y) for k, y in series.items()
    }
    for service, n, slope, intercept, error in rows:
        y = np.array(series[service])
        if n == 1:
            assert slope is intercept is error is None
        else:
            recomputed_error = np.abs(y - intercept - slope * np.arange(n)).sum()
            assert [error, error] == pytest.approx(
                [recomputed_error, _min_fit_error(y)], abs=1e-4
            )


def test_segments_are_compact_and_ordered_by_revenue(spark, sample_dir):
    segments = (
        estimates.client_segments(spark, sample_dir).toPandas().set_index("client_id")
    )
    clean_df = _run_sql_to_pandas(sample_dir, "clean_transactions")
    last_day = (
        clean_df.transaction_date.dt.normalize().groupby(clean_df.client_id).max()
    )
    idle_days = (last_day.max() - last_day).dt.days.drop(PLACEHOLDER_ID)
    assert segments.idle_days.to_dict() == idle_days.to_dict()

    features = np.log1p(segments[["transactions_count", "total_revenue"]]).join(
        segments.idle_days
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(segments)), segments.segment - 1]
    by_revenue = segments.groupby("segment").total_revenue.mean().sort_values()
    assert list(by_revenue.index) == [1, 2, 3, 4, 5]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.9
    assert assigned_sq_distances.sum() <= 0.4 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_models_handle_few_distinct_client_profiles(spark, tmp_path, kinds):
    clients = [(n, make_uuid(n), str(n % kinds)) for n in range(4, 10)]
    input_dir = write_tables(
        tmp_path,
        raw_transactions=[
            (n, key, key, "2025-01-05 10:00:00", kind) for n, key, kind in clients
        ],
        raw_clients=[
            (n, key, kind, [FEMALE, MALE][int(kind)], kind) for n, key, kind in clients
        ],
    )
    segments = estimates.client_segments(spark, input_dir).select(
        "client_id", "segment"
    )
    assert_rows(segments, [(key, int(kind) + 1) for _, key, kind in clients])
    assert_rows(estimates.amount_regression(spark, input_dir), [(6, *[None] * 5)])


def test_produces_five_segments_despite_extreme_outliers(spark, tmp_path):
    amounts = [str(10**6 + n) for n in range(60)] + [
        "1" + "0" * zeros for zeros in (7, 30, 300)
    ]
    rows = [
        (n, make_uuid(n), make_uuid(n), "2025-01-05 10:00:00", a)
        for n, a in enumerate(amounts)
    ]
    segments = estimates.client_segments(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    assert_rows(segments.select("segment").distinct(), [(n,) for n in range(1, 6)])


def test_predicts_holdout_wealth_tiers_without_label_leakage(spark, sample_dir):
    predictions = estimates.predict_wealth_tier(spark, sample_dir)
    test = predictions.where("split = 'test'").toPandas()
    assert len(test) >= 100
    assert (test.actual_tier == test.predicted_tier).groupby(
        test.actual_tier
    ).mean().mean() >= 0.5

    transactions, clients = inputs.load_clean_tables(spark, sample_dir)
    masked_net_worth = when(col("client_id").rlike("[0-3]$"), 5.0).otherwise(
        col("net_worth")
    )
    masked_predictions = predict_wealth_tier(
        transactions, clients.withColumn("net_worth", masked_net_worth)
    )
    columns = ["client_id", "predicted_tier"]
    assert collect_sorted_rows(
        masked_predictions.select(columns)
    ) == collect_sorted_rows(predictions.select(columns))


def test_imputation_beats_baseline_without_label_leakage(spark, sample_dir, store):
    predictions = estimates.impute_missing_amounts(spark, sample_dir, store.root)
    missing, test, train = (rows for _, rows in predictions.toPandas().groupby("split"))
    baseline_mae = (test.amount - train.amount.median()).abs().mean()
    assert (test.amount - test.predicted_amount).abs().mean() <= 0.75 * baseline_mae
    reported_revenue = store.read("missing_revenue").first().estimated_missing_revenue
    assert reported_revenue == pytest.approx(missing.predicted_amount.sum())

    masked_amount = when(col("transaction_id").rlike("[0-2]$"), 1e12).otherwise(
        col("amount")
    )
    enriched = reports.enrich_transactions(spark, sample_dir)
    masked_predictions = impute_amounts(enriched.withColumn("amount", masked_amount))
    columns = ["transaction_id", "predicted_amount"]
    assert_rows(
        masked_predictions.select(columns),
        collect_sorted_rows(predictions.select(columns)),
    )


def test_daily_demand_forecast_beats_baseline_on_holdout(spark, large_dir):
    predictions = forecasts.forecast_daily_demand(spark, large_dir).toPandas()
    clean_df = _run_sql_to_pandas(large_dir, "clean_transactions")
    daily_counts = clean_df.groupby(clean_df.transaction_date.dt.date).size()
    test = (
        predictions[predictions.split == "test"]
        .groupby("day")[["actual_count", "predicted_count"]]
        .sum()
    )
    assert len(predictions) == 56 * clean_df.city.nunique(dropna=False)
    assert test.actual_count.to_dict() == daily_counts.tail(28).to_dict()
    baseline_mae = (test.actual_count - daily_counts.iloc[-56:-28].mean()).abs().mean()
    assert (test.actual_count - test.predicted_count).abs().mean() <= 0.7 * baseline_mae


def test_old_transactions_still_contribute_to_forecast(spark):
    start_date = datetime(2015, 1, 1)
    days = {"old": range(900), "new": range(3000, 3100)}
    rows = [(city, start_date + timedelta(days=n)) for city in days for n in days[city]]
    sales = spark.createDataFrame(rows, "city string, transaction_date timestamp_ntz")
    min_forecast = dict(
        forecast_daily_demand(sales).groupBy("city").min("predicted_count").collect()
    )
    assert 0 < min_forecast["old"] < min_forecast["new"] / 100


@pytest.mark.parametrize("months", [12, 24])
def test_forecast_is_stable_with_extra_month_of_history(spark, months):
    def forecast_total_demand(n_months: int) -> float:
        """Forecast January demand for a growing business whose volume doubles each January."""
        start_date = f"add_months(date'2025-01-01', -{n_months})"
        days = spark.sql(
            f"SELECT explode(sequence({start_date}, date'2024-12-31')) AS transaction_date"
        )
        growth = "exp(datediff(transaction_date, date'2025-01-01') / 500)"
        daily_count = f"int(60 * {growth} * if(month(transaction_date) = 1, 2, 1))"
        sales = days.selectExpr(
            "*", "'a' AS city", f"explode(sequence(1, {daily_count}))"
        )
        future_df = forecast_daily_demand(sales).where("split = 'future'")
        return future_df.agg(F.sum("predicted_count")).first()[0]

    assert forecast_total_demand(months) == pytest.approx(
        forecast_total_demand(months - 1), rel=0.05
    )


def test_imputes_service_specific_amounts_for_rare_services(spark):
    sales = spark.range(20_000).selectExpr(
        "string(id) AS transaction_id",
        "string(id DIV 100) AS service",
        "IF(id DIV 100 % 2 = 0, 10D, 1000D) AS amount",
        "'card' AS payment_method",
        "double(id % 7) AS age",
        "double(id % 11) AS net_worth",
    )
    assert (
        impute_amounts(sales)
        .where("abs(predicted_amount / amount - 1) > 0.05")
        .isEmpty()
    )


def test_holdout_days_do_not_leak_into_their_forecast(spark, odd_dir):
    transactions = inputs.load_clean_transactions(spark, odd_dir)
    last_day = transactions.agg(F.max("transaction_date")).first()[0].date()
    holdout_df = transactions.where(
        to_date("transaction_date") > last_day - timedelta(days=28)
    )
    expected, actual = (
        forecast_daily_demand(df).where("split = 'test'").drop("actual_count")
        for df in (transactions, transactions.union(holdout_df))
    )
    assert_rows(actual, collect_sorted_rows(expected))


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (estimates.approx_frequent_values, "approx_count"),
        (estimates.client_segments, "segment"),
        (estimates.predict_wealth_tier, "length(predicted_tier)"),
        (estimates.impute_missing_amounts, "predicted_amount"),
        (forecasts.forecast_daily_demand, "predicted_count"),
    ],
)
def test_estimates_handle_edge_cases_and_empty_input(
    spark, odd_dir, empty_dir, query, estimate
):
    values = query(spark, odd_dir).selectExpr(estimate).toPandas().squeeze(axis=1)
    assert len(values) and values.between(0, 1e12).all()
    assert query(spark, empty_dir).isEmpty()
