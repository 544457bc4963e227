"""Tests for ranked search against brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm import ranked_search
from ledgerloom.llm.impact_treap import BestFirstSearch, TopKResults, Treap
from ledgerloom.llm.queries import benchmark_matches
from ledgerloom.llm.ranked_search import build_index, search_index
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    make_documents_df,
    make_document_rows,
    generate_text,
    deduplicate_texts,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def count_terms(text: str | None) -> Counter:
    lowercased = (text or "").encode().lower().decode()
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowercased))


def brute_force(
    texts: dict, items: dict, k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    term_counts = {
        doc_id: counts
        for doc_id, text in texts.items()
        if (counts := count_terms(text))
    }
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for counts in term_counts.values())
    length_norms = {
        doc_id: 100 - b + b * counts.total() * n_docs // n_terms
        for doc_id, counts in term_counts.items()
    }
    doc_freqs = Counter(term for counts in term_counts.values() for term in counts)
    result = []
    for item_id, text in items.items():
        scores = Counter()
        for term in count_terms(text):
            idf = math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for doc_id, counts in term_counts.items():
                if tf := counts[term]:
                    scores[doc_id] += idf * (
                        10**9 * tf // (1000 * tf + k1 * length_norms[doc_id])
                    )
        top_k = sorted((+scores).items(), key=lambda entry: (-entry[1], entry[0]))[:k]
        result += [(item_id, rank, *entry) for rank, entry in enumerate(top_k, 1)]
    return result


def test_search_matches_reference_on_sample(spark, sample_dir):
    texts, items = (
        read_column_by_id(sample_dir, name, "text")
        for name in ("documents", "benchmark")
    )
    result_df = benchmark_matches(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows(result_df, brute_force(texts, items, 50))


def test_handles_edge_case_documents_and_queries(spark):
    items = [row[:2] for row in EDGE_CASE_ROWS] + [
        (20, "unheard of"),
        (21, "One, one: ÜNÏCODE bytes"),
    ]
    result_df = search_index(
        build_index(make_documents_df(spark, EDGE_CASE_ROWS)),
        make_documents_df(spark, items, ITEMS_SCHEMA),
        3,
    )
    assert_rows(
        result_df,
        brute_force(deduplicate_texts(EDGE_CASE_ROWS), deduplicate_texts(items), 3),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_persisted_multi_block_index_handles_tied_duplicates(
    spark, tmp_path, monkeypatch
):
    limits = {
        "BLOCK_DOCUMENTS": 70,
        "BATCH_TERMS": 40,
        "_HELD_BATCHES": 3,
        "BROADCAST_BYTES": 0,
    }
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    rows = make_document_rows(
        f"everywhere {generate_text(n if n % 3 else 0, 30)}" for n in range(600)
    )[::-1]
    items = dict(enumerate(["everywhere", *(generate_text(n, 9) for n in range(30))]))
    build_index(
        make_documents_df(spark, rows), str(tmp_path), saturation=12, length_weight=75
    )
    index_df = spark.read.parquet(str(tmp_path / "table"))
    assert index_df.agg(F.max("n_docs"), F.sum("n_docs")).first() == (70, 600)
    result_df = search_index(
        index_df, make_documents_df(spark, items.items(), ITEMS_SCHEMA), 5
    )
    assert_rows(result_df, brute_force(deduplicate_texts(rows), items, 5, k1=12, b=75))


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a"]), (["a"], []), ([None, "?"], ["a"])]
)
def test_empty_index_or_queries_return_no_results(spark, texts, items):
    index_df = build_index(make_documents_df(spark, make_document_rows(texts)))
    assert search_index(
        index_df, make_documents_df(spark, enumerate(items), ITEMS_SCHEMA), 5
    ).isEmpty()


def search_grid(
    grid: np.ndarray, weights: np.ndarray, k: int
) -> tuple[list[tuple], int]:
    nonzero_cells = np.nonzero(grid)
    query_terms = np.nonzero(weights)
    top_k = TopKResults(k)
    treap = Treap.from_bytes(Treap.of(*nonzero_cells, grid[nonzero_cells]).to_bytes())
    assert len(treap.maxima) == len(nonzero_cells[0]) and treap.maxima[0] == grid.max()
    search = BestFirstSearch(treap, -np.arange(grid.shape[1]))
    search.run(*query_terms, weights[query_terms], top_k)
    expected = [
        (item, score, -column)
        for item, scores in enumerate(weights @ grid)
        for score, column in sorted(zip(scores, range(len(scores))), reverse=True)[:k]
        if score
    ]
    assert list(zip(top_k.items, top_k.scores, top_k.doc_ids)) == expected
    return expected, search.ranges_opened


@settings(deadline=None, max_examples=150)
@given(st.integers(0, 2**32), st.integers(1, 70), st.integers(1, 70), st.floats(0, 1))
def test_search_matches_reference_on_random_grids(seed, n_rows, n_columns, density):
    rng = np.random.default_rng(seed)
    grid = rng.integers(1, 6, (n_rows, n_columns))
    grid[:-1] *= rng.random((n_rows - 1, n_columns)) < density
    weights = rng.integers(1, 4, (5, n_rows)) * (rng.random((5, n_rows)) < 0.3)
    search_grid(grid, weights, int(rng.integers(1, 6)))


def test_prunes_low_scoring_ranges():
    grid = np.random.default_rng(0).integers(0, 10, (8, 4096))
    grid[:, [77, 3000]] = 1000
    top_k, ranges_opened = search_grid(grid, np.ones((1, 8), np.int64), 2)
    assert [doc_id for *_, doc_id in top_k] == [-3000, -77] and ranges_opened < 40
