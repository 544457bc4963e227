"""Test the Jaccard similarity join against an all-pairs reference."""

import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.llm import queries
from ledgerloom.llm.jaccard import metric, regions
from ledgerloom.llm.jaccard.join import jaccard_groups
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    make_documents_df,
    make_near_duplicate,
    compute_components_and_degrees,
    make_document_rows,
    generate_text,
    deduplicate_texts,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def all_pairs(sets: dict, threshold: Fraction) -> list[tuple]:
    return [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(sets.items(), 2)
        if 0 < len(left) <= 2 * len(right) <= 4 * len(left)
        and (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]


def brute_force(texts: dict, width: int, threshold: str) -> list[tuple]:
    sets = {
        doc_id: shingles(text, width)
        for doc_id, text in texts.items()
        if doc_id is not None
    }
    components = compute_components_and_degrees(
        sets, all_pairs(sets, Fraction(threshold))
    )
    return [(doc_id, len(sets[doc_id]), *components[doc_id]) for doc_id in sets]


def make_duplicate_clusters() -> list[str]:
    """Generate tight and loose clusters, a chain of edits, boilerplate and exact duplicates."""
    chain = [generate_text(3, 150)]
    for step in range(50):
        chain.append(make_near_duplicate(chain[-1], step, 2))
    return [
        *(make_near_duplicate(generate_text(1, 300), n, 1) for n in range(70)),
        *(make_near_duplicate(generate_text(2, 120), n, n % 5) for n in range(60)),
        *chain,
        *(generate_text(4, 60) + " " + generate_text(100 + n, n) for n in range(30)),
        *[generate_text(5, 40)] * 20,
    ]


def test_sample_documents(spark, sample_dir):
    expected = brute_force(read_column_by_id(sample_dir, "documents", "text"), 3, "0.9")
    assert_rows(queries.near_duplicate_documents(spark, sample_dir), expected)


def test_query_uses_windows_to_find_pairs_across_voronoi_boundaries(
    spark, tmp_path, monkeypatch
):
    words = generate_text(8, 700).split()
    texts = [" ".join(words[start : start + 100]) for start in range(0, 600, 4)]
    make_documents_df(spark, make_document_rows(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = brute_force(dict(enumerate(texts)), 3, "0.9")
    original_assign = metric.assign
    assert {component for _, _, component, _ in expected} == {0}
    assert_rows(queries.near_duplicate_documents(spark, str(tmp_path)), expected)

    def assign_without_windows(*args):
        assignments = original_assign(*args)
        return [column[~assignments[2]] for column in assignments]

    monkeypatch.setattr(metric, "assign", assign_without_windows)
    disconnected_df = queries.near_duplicate_documents(spark, str(tmp_path))
    assert (
        disconnected_df.select("component_id").distinct().count() >= metric.NUM_PIVOTS
    )


@pytest.mark.parametrize("use_islands", [True, False])
def test_regions_exceeding_task_load(spark, use_islands):
    docs_df = make_documents_df(spark, make_document_rows(make_duplicate_clusters()))
    result_df = jaccard_groups(
        docs_df, width=3, task_load=40 * regions.PER_SET_LOAD, use_islands=use_islands
    )
    assert_rows(
        result_df, brute_force(dict(enumerate(make_duplicate_clusters())), 3, "0.8")
    )


def test_connected_cluster_skips_all_pairs_comparison(spark, monkeypatch):
    # Texts with two edits fall outside the cluster core and connect through those with one edit.
    edit_counts = [1] * 40 + [2] * 350 + [6] * 10
    texts = [
        make_near_duplicate(generate_text(1, 100), seed, count)
        for seed, count in enumerate(edit_counts)
    ]
    tile_row_counts = []
    original_tiles = regions.tiles

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(regions, "tiles", tiles_spy)
    docs_df = make_documents_df(spark, make_document_rows(texts))
    result_df = jaccard_groups(
        docs_df, width=3, task_load=80 * regions.PER_SET_LOAD, count_links=False
    )
    assert_rows(
        result_df, [row[:3] for row in brute_force(dict(enumerate(texts)), 3, "0.8")]
    )
    assert tile_row_counts[0] < 4 * len(texts)


def test_edge_case_rows_and_pair_exactly_at_threshold(spark, as_if_huge):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c d e f g h", "a"),
        (21, "a b c d e f g h i", "a"),
    ]
    expected = brute_force(deduplicate_texts(rows), 5, "0.8")
    assert (21, 5, 20, 1) in expected
    assert_rows(jaccard_groups(make_documents_df(spark, rows)), expected)


def test_empty_table(spark):
    assert jaccard_groups(make_documents_df(spark, [])).collect() == []


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.sets(st.integers(0, 70), max_size=4)),
        min_size=30,
    ),
    st.sampled_from([Fraction(3, 5), Fraction(4, 5), Fraction(9, 10), Fraction(1)]),
)
def test_recursive_partitioning_finds_each_pair_exactly_once(set_specs, threshold):
    sets = [set(range(start, start + 30)) ^ changes for start, changes in set_specs]
    arrays = [np.array(sorted(elements)) for elements in sets]
    pairs = np.vstack(
        list(metric.find_similar_pairs(arrays, np.zeros(len(sets), int), threshold, 0))
    )
    assert sorted(map(tuple, pairs.tolist())) == all_pairs(
        dict(enumerate(sets)), threshold
    )
