"""Tests for connected components, pair tiling and per-word tokenization."""

import os
import random
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ledgerloom.llm.support import components, tokenizing
from ledgerloom.llm.support.links import compute_region_loads, tiles
from ledgerloom.llm.support.tokenizing import Vocabulary
from tests.llm.corpora import compute_components_and_degrees, generate_text

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0  　.,:;!?'\"-<|>0179aAstzéÉß×Σς中😀̸́",
    *("  ", "'s", "'re", "'ll", "word", "İ", "<|endoftext|>", "<|startoftext|>"),
]


@pytest.mark.parametrize("chunk_edges", [10, 10**6])
def test_connected_components_on_chain_and_star_graphs(
    spark, as_if_huge, configure, monkeypatch, chunk_edges
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    monkeypatch.setattr(components, "CHUNK_EDGES", chunk_edges)
    chain = random.Random(1).sample(range(-50, 50), 40)
    edges = [
        *pairwise(chain),
        *((900, n) for n in range(100, 400)),
        (7000, 7000),
        (501, 500),
    ] * 2
    result_df = components.connected_components(
        spark.createDataFrame(edges, "id long, other long")
    )
    expected = compute_components_and_degrees(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result_df.collect()) == sorted(
        (node, root) for node, (root, _) in expected.items() if node != root
    )


def test_hub_with_max_id_does_not_skew_shuffle(spark, monkeypatch):
    max_edge_counts = []
    original_contract = components._contract

    def contract_spy(edges):
        edge_counts_df = (
            edges.selectExpr("greatest(id, root) AS id").groupBy("id").count()
        )
        max_edge_counts.append(edge_counts_df.groupBy().max("count").first()[0])
        return original_contract(edges)

    monkeypatch.setattr(components, "_contract", contract_spy)
    star_edges_df = spark.range(5000, numPartitions=4).selectExpr(
        "id", "9999L AS other"
    )
    assert (
        components.connected_components(star_edges_df).filter("root = 0").count()
        == 5000
    )
    assert max(max_edge_counts) <= 4


def test_tiles_cover_each_non_core_pair_exactly_once(spark):
    rows = [(n % 2, n, 1, 7 if n < 60 else 0) for n in range(100)]
    members_df = spark.createDataFrame(
        rows, "region long, id long, load long, core long"
    )
    tiled_df = tiles(
        members_df.join(compute_region_loads(members_df), "region"), 16
    ).sort("region", "tile", "id")
    pair_counts = Counter(
        (left.id, right.id)
        for _, tile in groupby(tiled_df.collect(), lambda row: (row.region, row.tile))
        for left, right in combinations(tile, 2)
        if not left.side & right.side
    )
    all_pairs = combinations(range(100), 2)
    assert pair_counts == Counter(
        (a, b) for a, b in all_pairs if a % 2 == b % 2 and b >= 60
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_ways(request) -> tuple[Vocabulary, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Vocabulary(request.param), Tokenizer.from_file(path)


def assert_same_ids(
    vocabulary: Vocabulary, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = vocabulary.encode(pa.array(texts, pa.binary()), 2)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(both_ways, texts):
    assert_same_ids(*both_ways, texts)


def test_word_cache_eviction_preserves_token_ids(both_ways, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    for seed in range(4):
        assert_same_ids(*both_ways, [generate_text(seed, 300), generate_text(0, 100)])


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "spaced.json"))
    assert_same_ids(Vocabulary(path), tokenizer, ["One.\nTwo, three", ""])
