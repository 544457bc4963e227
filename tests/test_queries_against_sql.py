"""Tests that each query with a SQL equivalent returns the same rows as its reference SQL."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgerloom.queries import (
    cleaning,
    documents,
    estimates,
    forecasts,
    reports,
    search,
    steps,
)
from ledgerloom.queries.sql import has_sql, load_sql
from tests.compare import assert_matches_sql

QUERIES = {
    name: query
    for module in (cleaning, documents, estimates, forecasts, reports, search, steps)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if has_sql(name)
}
QUERIES_WITH_LARGE_TABLE_PLAN = [
    "amount_outliers",
    "category_spelling_variants",
    "category_value_counts",
    "client_document_mentions",
    "client_repair_log",
    "enrich_transactions",
    "quarantine_transactions",
    "revenue_by_service",
    "search_exact_words",
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def comparisons(request, spark) -> dict[str, Future]:
    """Run the selected comparisons on one dataset concurrently, since each mostly waits for results."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_tests = {item.name for item in request.session.items}

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, load_sql(name))

    with ThreadPoolExecutor(6) as pool:
        query_names = [
            name
            for name in QUERIES
            if f"test_query[{request.param}-{name}]" in selected_tests
        ]
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES)
def test_query(comparisons, name):
    comparisons[name].result()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_TABLE_PLAN)
def test_large_table_plan_matches_sql(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, load_sql(name))
