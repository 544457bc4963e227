"""Test nearest-neighbour search and embedding deduplication against an all-pairs reference."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerloom.llm import neighbours, queries
from ledgerloom.llm.neighbours import cells_per_table, nearest_neighbours
from ledgerloom.llm.sorted_projections import Passes, near_duplicate_vectors
from ledgerloom.llm.stable_hashing import perturbation_order
from ledgerloom.llm.support.vectors import unit_rows
from tests.compare import assert_rows
from tests.llm.corpora import (
    read_column_by_id,
    make_documents_df,
    compute_components_and_degrees,
)

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]
VALID_VECTORS = {
    1: [1.0, 0.0],
    2: [1.0, 0.0],
    3: [5.0, 0.1],
    4: [-1.0, 2.0],
    5: [3.0, 0.0],
}
EDGE_CASE_ROWS = [
    *list(VALID_VECTORS.items())[:4],
    (4, [-1.0, 2.0]),
    (4, [1.0, 0.0]),
    (4, None),
    (5, [3.0]),
    (None, [1.0, 0.0]),
    *enumerate(INVALID_VECTORS, 10),
]


def table(spark, vectors: np.ndarray):
    return make_documents_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)


def exact_neighbours(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def assert_recall(df, vectors: dict, k: int) -> None:
    rows = df.collect()
    expected = exact_neighbours(vectors, [n for n in vectors if n % 20 == 0], k)
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in expected)
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, vec_id, score in rows:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-12
        )
    assert len(
        {row[::2] for row in rows} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def exact_groups(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    components = compute_components_and_degrees(range(len(unit_vectors)), edges)
    return [
        (n, degree, component, n == component)
        for n, (component, degree) in components.items()
    ]


def test_recall_on_sample_data(spark, large_dir):
    vectors = read_column_by_id(large_dir, "embeddings", "embedding")
    assert_recall(queries.embedding_neighbours(spark, large_dir), vectors, 20)


def test_layouts_agree_with_varying_norms_and_skew(spark, as_if_huge, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=2000)]
    vectors = (vectors + 0.5 * rng.normal(size=(2000, 16))) * rng.lognormal(
        0, 0.4, (2000, 1)
    )
    vectors[::3] = vectors[0]
    corpus_df = table(spark, vectors)
    query_df = corpus_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(
        corpus_df, query_df, 10, task_rows=500, tuning_queries=40
    )
    assert_recall(result_df, dict(enumerate(vectors)), 10)
    monkeypatch.setattr("ledgerloom.llm.neighbours.cells_per_table", lambda *sizes: 9)
    partitioned_df = nearest_neighbours(
        corpus_df, query_df, 10, task_rows=500, tuning_queries=40
    )
    assert sorted(partitioned_df.collect()) == sorted(result_df.collect())


@pytest.mark.parametrize("stretch", [1, 10])
def test_prunes_clustered_vectors_despite_large_norm_outlier(
    spark, monkeypatch, stretch
):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(200, 64))[rng.integers(200, size=20_000)]
    vectors = unit_rows(centres + 0.3 * rng.normal(size=(20_000, 64)))
    vectors[7] *= stretch
    n_scored = spark.sparkContext.accumulator(0)
    scored_candidates = neighbours._scored_candidates

    def scored_candidates_spy(
        corpus_vectors: np.ndarray, query_vectors: np.ndarray, tables
    ):
        for rows, scores in scored_candidates(corpus_vectors, query_vectors, tables):
            n_scored.add(len(rows) if tables.planes.size else 0)
            yield rows, scores

    monkeypatch.setattr(neighbours, "_scored_candidates", scored_candidates_spy)
    corpus_df = table(spark, vectors)
    result_df = nearest_neighbours(corpus_df, corpus_df.filter("vec_id % 20 = 0"), 20)
    assert 0 < n_scored.value < 0.05 * 1000 * len(vectors)
    dot_products = vectors[::20] @ vectors.T
    np.fill_diagonal(dot_products[:, ::20], -np.inf)
    expected = {
        (20 * n, i)
        for n, row in enumerate(np.argsort(-dot_products)[:, :20])
        for i in row
    }
    assert len({row[::2] for row in result_df.collect()} & expected) > 0.9 * len(
        expected
    )


def test_tables_are_partitioned_only_when_both_sides_are_large():
    assert cells_per_table(10**5, 5000, 8, 256, 2**15) == 0
    assert cells_per_table(10**10, 5000, 8, 256, 2**15) == 0
    assert cells_per_table(10**10, 10**8, 8, 256, 2**15) > 10**10 / 2**15


def test_ranking_is_exact_beyond_float32_precision(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=64) + 1e-7 * rng.normal(size=(400, 64))
    corpus_df = table(spark, vectors).selectExpr(
        "*", "'x' AS id", "0 AS vector", "NULL AS cell"
    )
    actual = nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id < 5"), 3, recall=1
    ).collect()
    expected = exact_neighbours(dict(enumerate(vectors)), list(range(5)), 3)
    assert sorted(row[:3] for row in actual) == [row[:3] for row in expected]


def test_edge_case_rows_return_all_candidates_with_ties_broken_by_id(spark):
    df = make_documents_df(spark, EDGE_CASE_ROWS, EMBEDDINGS_SCHEMA)
    assert_rows(
        nearest_neighbours(df, df, 20),
        exact_neighbours(VALID_VECTORS, list(VALID_VECTORS), 20),
    )


def test_search_with_empty_corpus_or_queries(spark):
    empty_df, vectors_df = (
        make_documents_df(spark, rows, EMBEDDINGS_SCHEMA)
        for rows in ([], EDGE_CASE_ROWS)
    )
    assert nearest_neighbours(empty_df, vectors_df, 3).collect() == []
    assert nearest_neighbours(vectors_df, empty_df, 3).collect() == []


def test_probes_start_at_query_bucket_and_never_perturb_a_hash_both_ways():
    order = perturbation_order(3, 100)
    assert [np.flatnonzero(row).tolist() for row in order[:4]] == [[], [0], [1], [0, 1]]
    assert len(np.unique(order, axis=0)) == len(order) == 3**3
    assert not (order & order[:, ::-1]).any()


def test_finds_all_pairs_in_clusters_larger_than_window(spark, as_if_huge):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 32))
    specs = [(300, 0.05), (200, 0.22), (50, 0.0), *[(2, 0.2)] * 60]
    clusters = [
        centre + std * rng.normal(size=(size, 32))
        for centre, (size, std) in zip(centres, specs)
    ]
    vectors = rng.permutation(np.vstack([centres, *clusters, clusters[1][:20]]))
    result_df = near_duplicate_vectors(
        table(spark, vectors), window=16, tile_rows=64, recall=1 - 1e-6
    )
    assert_rows(result_df, exact_groups(vectors))


def test_pairs_are_not_double_counted_with_few_passes(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(300, 32)), 2, 0) + 0.15 * rng.normal(
        size=(600, 32)
    )
    result_df = near_duplicate_vectors(table(spark, vectors), recall=0.8)
    degrees = [row.n_links for row in result_df.collect()]
    assert max(degrees) == 1 and sum(degrees) > 570


@pytest.mark.parametrize("threshold", [0.9, 0.95, 0.999])
def test_sketches_keep_pairs_at_threshold_and_filter_out_unrelated_vectors(threshold):
    base, orthogonal, unrelated = map(
        unit_rows, np.random.default_rng(4).normal(size=(3, 3000, 256))
    )
    orthogonal = unit_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    similar = threshold * base + np.sqrt(1 - threshold**2) * orthogonal
    vectors = np.stack([base, unrelated, similar], axis=1).reshape(-1, 256)
    passes = Passes.draw(len(vectors), base[:99], threshold, 2, 64, 0.9, 0)
    ids = np.arange(len(vectors))
    batch = pa.table(
        {"id": ids, "key": ids << 34, "sketch": list(passes.sketches(vectors))}
    )
    assert passes.screen_windows(batch)["id"].to_pylist() == ids[ids % 3 != 1].tolist()


def test_vectors_in_same_run_are_compared_beyond_window():
    vectors = np.eye(50)[[*range(50), 0]]
    passes = Passes.draw(51, vectors, 0.95, 4, 64, 0.9, 0)
    ids = np.arange(51)
    batch = pa.table({"id": ids, "key": ids, "sketch": list(passes.sketches(vectors))})
    assert passes.screen_windows(batch)["id"].to_pylist() == [0, 50]


def make_anisotropic_vectors(count: int, n_pairs: int) -> np.ndarray:
    """Generate unit vectors with a mean cosine similarity of 0.75.

    The first and last `n_pairs` vectors form pairs with a similarity just above 0.95.
    """
    rng = np.random.default_rng(count)
    vectors = unit_rows(
        np.sqrt(3) * np.eye(64)[0] + unit_rows(rng.normal(size=(count, 64)))
    )
    base = vectors[:n_pairs]
    orthogonal = rng.normal(size=(n_pairs, 64))
    orthogonal = unit_rows(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    vectors[-n_pairs:] = 0.9501 * base + np.sqrt(1 - 0.9501**2) * orthogonal
    return vectors


def test_comparisons_scale_subquadratically_for_anisotropic_vectors():
    def count_comparisons(n_vectors: int) -> int:
        vectors = make_anisotropic_vectors(n_vectors, 2000)
        passes = Passes.draw(n_vectors, vectors[:1024], 0.95, 128, 1024, 0.999, 0)
        run_keys = passes.keys(vectors, passes.run_bits)
        assert (run_keys[:2000] == run_keys[-2000:]).any(axis=1).mean() > 0.99
        sizes = np.concatenate(
            [np.unique_counts(pass_keys).counts for pass_keys in run_keys.T]
        )
        return (sizes * np.maximum(sizes // 2, passes.window)).sum()

    assert count_comparisons(200_000) < min(
        6.8 * count_comparisons(50_000), 0.2 * 200_000**2 / 2
    )


def test_query_finds_known_pairs_among_anisotropic_vectors(spark, tmp_path):
    vectors = make_anisotropic_vectors(4000, 300)
    table(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = set(
        map(tuple, queries.near_duplicate_embeddings(spark, str(tmp_path)).collect())
    )
    expected = set(exact_groups(vectors))
    assert sum(row[1] for row in expected) >= 600 and len(actual) == len(expected)
    assert len(expected - actual) <= 4 and all(row[1] == 0 for row in actual - expected)


def test_keeps_all_vectors_when_there_are_no_candidate_pairs(spark):
    result_df = near_duplicate_vectors(table(spark, np.eye(20)))
    assert_rows(result_df, [(n, 0, n, True) for n in range(20)])


def test_near_duplicates_in_sample_data(spark, sample_dir):
    vectors = read_column_by_id(sample_dir, "embeddings", "embedding")
    expected = exact_groups(np.array([vectors[n] for n in range(len(vectors))]))
    assert_rows(queries.near_duplicate_embeddings(spark, sample_dir), expected)


def test_near_duplicates_in_edge_case_rows_and_empty_table(spark):
    singletons = [(n, 0, n, True) for n in (4, *range(10, 16))]
    result_df = near_duplicate_vectors(
        make_documents_df(spark, EDGE_CASE_ROWS, EMBEDDINGS_SCHEMA)
    )
    assert_rows(result_df, [*((n, 3, 1, n == 1) for n in (1, 2, 3, 5)), *singletons])
    assert (
        near_duplicate_vectors(
            make_documents_df(spark, [], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
