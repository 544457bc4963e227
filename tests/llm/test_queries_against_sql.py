"""Tests for the source audit and ranked search against reference SQL with no trees or pruning."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import queries
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

QUERY_SQL_PAIRS = [
    (queries.source_divergences, queries.SOURCE_DIVERGENCES_SQL),
    (queries.benchmark_matches, queries.BENCHMARK_MATCHES_SQL),
]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    texts = [text for _, text, _ in EDGE_CASE_ROWS] + ["Tie 😀 ～ É é", None, "12"] * 60
    documents = {
        "doc_id": range(len(texts), 0, -1),
        "text": texts,
        "lang": [(None, "", "en", "en")[i % 4] for i in range(len(texts))],
        "source": [(None, "a", "a", "😀", "～")[i % 5] for i in range(len(texts))],
    }
    query_texts = ["tie TIE É", None, "", "unheard", generate_text(1, 40), "12"]
    benchmark = {"item_id": range(len(query_texts)), "text": query_texts}
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    data_dir = request.getfixturevalue(tables)
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    result_df = query(spark, data_dir)
    sql_result = conn.sql(sql)
    expected = sql_result.fetchall()
    assert expected and result_df.columns == sql_result.columns
    assert_rows(result_df, expected)
