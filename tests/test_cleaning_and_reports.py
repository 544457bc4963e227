"""Test edge cases in the cleaning, join and forecasting rules."""

from datetime import datetime

import pytest

from ledgerloom.functions.identifiers import PLACEHOLDER_ID
from ledgerloom.functions.tiers import HIGH_TIER, UNKNOWN_TIER
from ledgerloom.operators.client_reports import TIER_COLUMN, enrich
from ledgerloom.operators.clients import CleanClients
from ledgerloom.operators.forecast import Forecast
from ledgerloom.operators.profiling import histogram
from ledgerloom.operators.transactions import CleanTransactions
from ledgerloom.queries import steps
from ledgerloom.sources.tables import SCHEMAS
from tests.builders import make_uuid, write_tables
from tests.compare import assert_rows

VALID_DATE = "2025-01-05 10:00:00"


def _make_raw_transactions(spark, *ids_and_dates: tuple[str, str]):
    rows = [
        (row_no, key, None, date, *[None] * 6)
        for row_no, (key, date) in enumerate(ids_and_dates)
    ]
    return spark.createDataFrame(rows, SCHEMAS["raw_transactions"])


def _build_forecast(spark, **counts_by_month: int) -> Forecast:
    rows = [
        (datetime.strptime(month, "%b%Y"), 100.0)
        for month, count in counts_by_month.items()
        for _ in range(count)
    ]
    return Forecast.of(
        spark.createDataFrame(rows, "transaction_date timestamp_ntz, amount double")
    )


def test_rejects_duplicate_even_when_first_row_has_invalid_date(spark):
    cleaned = CleanTransactions(
        _make_raw_transactions(spark, (make_uuid(1), "x"), (make_uuid(1), VALID_DATE))
    )
    assert cleaned.rows.isEmpty()
    reasons = cleaned.mark_duplicates().rejected.select("row_no", "reason", "repeat_of")
    assert_rows(reasons, [(0, "bad_date", None), (1, "duplicate", 0)])


def test_transaction_id_deduplication_is_case_sensitive(spark):
    id_variants = [make_uuid(1), make_uuid(1).upper(), f" {make_uuid(1)}"]
    cleaned = CleanTransactions(
        _make_raw_transactions(spark, *((key, VALID_DATE) for key in id_variants))
    )
    assert_rows(
        cleaned.rows.select("transaction_id"), [(key,) for key in id_variants[:2]]
    )


def test_trims_headers_and_preserves_extra_columns(spark):
    raw_df = _make_raw_transactions(spark, (make_uuid(1), VALID_DATE)).selectExpr(
        "*", "' x ' AS `No. 2`"
    )
    cleaned = CleanTransactions(raw_df.toDF(*(f" {name}\t" for name in raw_df.columns)))
    assert cleaned.rows.first()["No. 2"] == "x"


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="city"):
        CleanTransactions(_make_raw_transactions(spark).drop("city"))
    with pytest.raises(ValueError, match="client_id"):
        CleanClients(spark.createDataFrame([], SCHEMAS["raw_clients"]).drop("id"))


def test_prefers_client_id_to_id_and_accepts_numeric_columns(spark):
    schema = "row_no int, id int, client_id string, age double, gender string, net_worth double"
    raw_df = spark.createDataFrame(
        [(1, 7, make_uuid(1), float("nan"), None, 1e7)], schema
    )
    assert_rows(CleanClients(raw_df).rows, [(1, 7, make_uuid(1), None, None, 1e7)])


@pytest.mark.parametrize(
    ("match_placeholder", "tier"), [(True, HIGH_TIER), (False, UNKNOWN_TIER)]
)
def test_placeholder_join_key_matches_unless_disabled(spark, match_placeholder, tier):
    transactions = CleanTransactions(
        _make_raw_transactions(spark, (make_uuid(1), VALID_DATE))
    ).rows
    records = [(1, "bad", None, None, "2e6"), (2, None, None, None, "5")]
    clients = CleanClients(spark.createDataFrame(records, SCHEMAS["raw_clients"])).rows
    enriched = enrich(transactions, clients, match_placeholder)
    assert_rows(
        enriched.select("row_no", "client_id", TIER_COLUMN), [(0, PLACEHOLDER_ID, tier)]
    )


def test_histogram_bin_edges(spark):
    def get_nonempty_bins(*values: float) -> list[tuple]:
        bins = histogram(
            spark.createDataFrame([(value,) for value in values], "x double"), "x"
        )
        assert bins.count() == 50
        return sorted(map(tuple, bins.filter("n > 0").collect()))

    assert get_nonempty_bins(0.0, 2.0, 100.0, None) == [
        (1, 0, 2, 1),
        (2, 2, 4, 1),
        (50, 98, 100, 1),
    ]
    assert get_nonempty_bins(7.0, 7.0) == [(26, 7.0, 7.02, 2)]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ({"Jan2025": 1, "Feb2025": 2, "Jun2025": 3}, ("ok", 3, "2025-07", 4, 400.0)),
        ({"Nov2025": 5, "Dec2025": 1}, ("ok", 2, "2026-01", 0, 0.0)),
        (
            {"Jan2025": 1, "Feb2025": 7, "Mar2025": 2, "Apr2025": 2},
            ("ok", 4, "2025-05", 2, 250.0),
        ),
        ({"Jan2025": 3}, ("insufficient_data", 1, None, None, None)),
    ],
    ids=["gap", "falling", "half to even", "one month"],
)
def test_forecast(spark, counts, expected):
    forecast = _build_forecast(spark, **counts)
    assert_rows(forecast.next_month, [expected])
    assert forecast.chart.count() == (len(counts) + 1 if len(counts) > 1 else 0)


def test_lenient_parsing_accepts_iso_date_variants(spark, tmp_path):
    raw_dates = [
        "2025-01-05",
        "2025-01-05T03:04:05",
        " 2025-1-5 3:04\xa0",
        "2025-02-30",
        "вчера",
        None,
    ]
    rows = [(row_no, None, None, date) for row_no, date in enumerate(raw_dates)]
    valid_df = steps.drop_undated(spark, write_tables(tmp_path, raw_transactions=rows))
    timestamps = [
        datetime(2025, 1, 5),
        datetime(2025, 1, 5, 3, 4, 5),
        datetime(2025, 1, 5, 3, 4),
    ]
    assert_rows(valid_df, enumerate(timestamps))
