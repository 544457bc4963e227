"""Test the source divergence audit against a brute-force Python reference."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import divergence
from ledgerloom.llm.divergence import ShareTree, audit_sources
from ledgerloom.llm.queries import source_divergences
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

CORPUS_SCHEMA = "text string, lang string, source string"


def brute_force(rows: list[tuple], top_terms: int = 200) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    result = []
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[lang][source].update(terms)
        doc_freq[lang].update(set(terms))

    def compute_shares(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(term_counts[term] for term in vocab) + len(vocab)
        return {term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocab}

    for lang, sources in counts.items():
        vocab = [term for term, n_docs in doc_freq[lang].items() if n_docs >= 3]
        overall_shares = compute_shares(sum(sources.values(), Counter()), vocab)
        shares_by_source = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, shares in shares_by_source.items():
            pairs = {
                other: sum(
                    (shares[term] - share) ** 2 // share
                    for term, share in other_shares.items()
                )
                for other, other_shares in shares_by_source.items()
                if other != source
            }
            terms = {
                term: (shares[term] - share) ** 2 // share
                for term, share in overall_shares.items()
                if sources[source][term] and shares[term] > share
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )
                result += [
                    (lang, source, part, *e, n) for n, e in enumerate(ranked[:limit], 1)
                ]
    return result


def assert_audit(spark, rows: list[tuple], top_terms: int = 200) -> None:
    audit = audit_sources(
        make_documents_df(spark, rows, CORPUS_SCHEMA), top_terms=top_terms
    )
    expected = brute_force(rows, top_terms)
    for part, df in (("pair", audit.pairs), ("term", audit.terms)):
        assert_rows(df, [(*row[:2], *row[3:]) for row in expected if row[2] == part])


def test_sample_corpus(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["text", "lang", "source"]
    )
    result_df = source_divergences(spark, sample_dir)
    assert result_df.dtypes[3:] == [
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert_rows(
        result_df, brute_force([tuple(row.values()) for row in table.to_pylist()])
    )


def test_edge_case_rows(spark):
    rows = [
        (text, lang, source)
        for _, text, source in EDGE_CASE_ROWS
        for lang in (None, "", "en")
    ]
    rows += [("too rare", "no kept terms", "a"), ("12 34", "no kept terms", "b")]
    rows += [("same", "one source", "a")] * 3 + [("same", "one term", s) for s in "aab"]
    rows += [(None, "one term", "silent")]
    # The emoji sorts last in UTF-8 but not in UTF-16.
    rows += [("😀 ～ É é z_Z", "ties", "a")] * 3 + [
        ("else " * 9, "ties", s) for s in "😀～z"
    ]
    assert_audit(spark, rows)


@pytest.mark.usefixtures("as_if_huge")
def test_many_sources_across_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BAND_SOURCES", 6)
    monkeypatch.setattr(divergence, "TILE_CELLS", 700)
    sources = ["hot" if i % 3 == 0 else f"s{i % 22}" for i in range(150)]
    assert_audit(
        spark,
        [(generate_text(n, n), "en", source) for n, source in enumerate(sources)],
        7,
    )


def test_empty_table(spark):
    assert_audit(spark, [])


def test_share_tree_skips_all_zero_quadrants():
    terms = np.arange(6400)
    tree = ShareTree(terms % 64, terms, np.full(6400, 9), np.ones(64, np.int64))
    divergences, widths = tree.leaf_prices()
    assert widths.max() == 6400 / 8
    assert divergences[0, 63] == divergences[5, 4] == 100 * (8**2 // 1 + 8**2 // 9)


def test_scaled_shares_are_exact_beyond_64_bits(spark):
    counts = [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 7 * 10**14]
    df = spark.createDataFrame(
        [(n, 10**15, 12_345) for n in counts], ["n", "total", "n_terms"]
    )
    expected = [(1 + 10**9 * (n + 1) // (10**15 + 12_345),) for n in counts]
    assert_rows(df.select(divergence._scaled_share("n", "total")), expected)
