"""Tests for URL rule matching against a linear scan of all rules."""

import random
import re
from collections import Counter

import duckdb
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.url_filter import apply_url_rules
from tests.compare import assert_rows
from tests.llm.corpora import make_documents_df

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/a",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.b.www.example.com/en/#x",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://com/",
    "http://.com//",
    "http://É.example.net/es/\nline",
    "http://example.net/es",
    "x?y=http://example.net/fr/?z=http://example.com/",
    "http://" + "a." * 5000 + "example.com/en" + "/b" * 5000,
]


def classify_url(url: str | None, rules) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for rule_host, path_prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_url_verdicts_match_reference_sql_on_sample(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    expected = conn.sql(queries.URL_VERDICTS_SQL).fetchall()
    assert_rows(queries.url_verdicts(spark, sample_dir), expected)


@pytest.mark.parametrize("rules", [queries.URL_RULES, ()])
def test_handles_edge_case_urls_and_ignores_invalid_rules(spark, rules):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (6, EDGE_CASE_URLS[6]),
        (None, EDGE_CASE_URLS[7]),
    ]
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("com", "/en/", None)]
    result_df = apply_url_rules(
        make_documents_df(spark, rows, PAGES),
        make_documents_df(spark, [*rules, *invalid_rules], RULES),
    )
    actual = result_df.select(
        "page_id", "address", "host", "path", "rule", "verdict"
    ).collect()
    assert Counter(actual) == Counter(
        (page_id, "extra", *classify_url(url, rules)) for page_id, url in rows
    )


def test_hash_prefix_collisions_are_resolved_by_digest(spark, as_if_huge):
    rng = random.Random(1)

    def generate_host() -> str:
        return ".".join([*rng.choices("abc", k=rng.randint(0, 4)), "example"])

    def generate_path(max_length: int) -> str:
        return ("/" + "".join(rng.choices("xy/", k=max_length)))[
            : rng.randint(0, max_length)
        ]

    rules = [
        (generate_host(), generate_path(5), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    urls = [f"https://{generate_host()}{generate_path(8)}" for _ in range(500)] + [
        "https://a.example/x"
    ] * 250
    pages_df = make_documents_df(spark, enumerate(urls), PAGES)
    result_df = apply_url_rules(
        pages_df, make_documents_df(spark, rules, RULES), prefix_bytes=1
    )
    expected = [
        (page_id, *classify_url(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )


def test_handles_empty_input(spark):
    rules_df = make_documents_df(spark, queries.URL_RULES, RULES)
    assert (
        apply_url_rules(make_documents_df(spark, [], PAGES), rules_df).collect() == []
    )
