"""Tests that token IDs round-trip exactly through token files and packed sequences."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from ledgerloom.llm.packing_plan import (
    enumerate_packing_combinations,
    plan_packing,
    solve_repeat_counts,
)
from ledgerloom.llm.token_files import read_token_files, write_token_files
from tests.compare import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, read_column_by_id, make_documents_df

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


def encode_texts(tokenizer_name: str, texts, eos_id: int) -> list[bytes]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    )
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, eos_id], "<u4").tobytes() for encoding in encodings
    ]


def filled_sequences(chunks: list) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sequence_lengths


def test_token_files_round_trip_and_can_be_memory_mapped(
    spark, sample_dir, tmp_path, as_if_huge
):
    texts = dict(sorted(read_column_by_id(sample_dir, "documents", "text").items()))
    encoded_docs = encode_texts(WORDS, texts.values(), 2)
    token_counts = [len(ids) // 4 for ids in encoded_docs]
    expected = zip(
        texts,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, encoded_docs),
    )
    assert_rows(queries.stored_token_ids(spark, sample_dir, str(tmp_path)), expected)

    parts = pq.read_table(tmp_path / "manifest").sort_by("part").to_pylist()
    stream = np.concatenate(
        [np.memmap(tmp_path / f"{p['name']}.tokens", "<u2") for p in parts]
    )
    end_offsets = [
        p["base"] + np.memmap(tmp_path / f"{p['name']}.offsets", "<u8")[1:]
        for p in parts
    ]
    assert len(parts) > 1 and stream.astype("<u4").tobytes() == b"".join(encoded_docs)
    assert np.concatenate(end_offsets).tolist() == list(accumulate(token_counts))


def test_edge_case_rows_round_trip_with_32_bit_token_ids(spark, tmp_path):
    output_dir = str(tmp_path / "new [folder]")
    write_token_files(
        make_documents_df(spark, EDGE_CASE_ROWS), output_dir, BYTES, 70_000, parts=4
    )
    rows = read_token_files(spark, output_dir).sort("start").collect()
    doc_ids, texts, _ = zip(*EDGE_CASE_ROWS)
    assert Counter(row[::3] for row in rows) == Counter(
        zip(doc_ids, encode_texts(BYTES, texts, 70_000))
    )
    assert [row.doc_id for row in rows] == [None, *sorted(filter(None, doc_ids))]
    assert [row.start for row in rows[1:]] == list(
        accumulate(row.n_tokens for row in rows[:-1])
    )
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), output_dir, BYTES, 0)


def test_duplicate_rows_are_distributed_across_parts(spark, tmp_path, as_if_huge):
    duplicates_df = spark.range(400, numPartitions=8).selectExpr(
        "7 AS doc_id", "'the same' AS text"
    )
    write_token_files(duplicates_df, str(tmp_path), WORDS, 2, parts=4)
    doc_counts = pq.read_table(tmp_path / "manifest")["n_docs"].to_pylist()
    assert sum(doc_counts) == 400 and max(doc_counts) <= 150


def test_token_files_handle_empty_input(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), WORDS, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_packing_preserves_all_tokens_with_little_padding(
    spark, sample_dir, as_if_huge
):
    texts = read_column_by_id(sample_dir, "documents", "text")
    encoded_docs = dict(zip(texts, encode_texts(BYTES, texts.values(), 0)))
    packed_counts = Counter()
    chunks = sorted(queries.packed_pieces(spark, sample_dir).collect())
    for doc_id, start, length, checksum, n_tokens, *_ in chunks:
        assert (start, 4 * n_tokens) == (
            packed_counts[doc_id],
            len(encoded_docs[doc_id]),
        )
        assert checksum == zlib.crc32(
            encoded_docs[doc_id][4 * start : 4 * (start + length)]
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(ids) // 4 for doc_id, ids in encoded_docs.items()
    }
    sequence_lengths = filled_sequences(chunks).values()
    assert max(sequence_lengths) <= 1024 and sum(sequence_lengths) > 0.99 * 1024 * len(
        sequence_lengths
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    packed_df = pack_chunks(
        tokenize_and_chunk(make_documents_df(spark, EDGE_CASE_ROWS), BYTES, 0, 100), 100
    )
    actual_chunks = Counter()
    for _, doc_ids, lengths, ids in assemble_sequences(packed_df, 100, 9).collect():
        for doc_id, length, end in zip(doc_ids, lengths, accumulate(lengths)):
            actual_chunks[doc_id, bytes(ids[4 * (end - length) : 4 * end])] += 1
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [9] * (
            100 - sum(lengths)
        )
    doc_ids, texts, _ = zip(*EDGE_CASE_ROWS)
    assert actual_chunks == Counter(
        (doc_id, ids[start : start + 400])
        for doc_id, ids in zip(doc_ids, encode_texts(BYTES, texts, 0))
        for start in range(0, len(ids), 400)
    )


def test_packing_keeps_duplicates_and_extra_columns_and_rejects_invalid_lengths(spark):
    packed_rows = pack_chunks(
        make_documents_df(spark, [(None, None, 4)] * 6, PIECES_SCHEMA), 8
    ).collect()
    assert filled_sequences(packed_rows) == {0: 8, 1: 8, 2: 8}
    assert {(row.row, row["dotted.name"]) for row in packed_rows} == {("extra", 1)}
    assert (
        pack_chunks(
            tokenize_and_chunk(make_documents_df(spark, []), BYTES, 0, 8), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(
            make_documents_df(spark, [(1, 0, 9), (2, 0, None)], PIECES_SCHEMA), 8
        )


def test_least_squares_finds_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([5, 4, 3, 3, 3, 2] * 1000, minlength=11)
    combinations = np.array(list(enumerate_packing_combinations(10, 3, 10)))
    repeat_counts = solve_repeat_counts(combinations, histogram)
    packed_histogram = np.bincount(combinations.ravel(), np.repeat(repeat_counts, 3))
    assert repeat_counts.min() >= 0 and packed_histogram[1:] == pytest.approx(
        histogram[1:], abs=1e-3
    )
    plan = plan_packing(histogram, 3, 256)
    assert (
        max(
            first_seq + (end - start) // chunks_per_seq
            for start, end, first_seq, chunks_per_seq in plan
        )
        <= 2001
    )


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), min_size=1, max_size=4)
)
def test_plan_uses_near_optimal_sequence_count(split_points):
    @cache
    def count_min_sequences(chunks: tuple, capacity: int) -> int:
        choices = [
            (size, chunks[:i] + chunks[i + 1 :]) for i, size in enumerate(chunks)
        ]
        costs = [
            (size > capacity)
            + count_min_sequences(rest, (capacity if size <= capacity else 24) - size)
            for size, rest in choices
        ]
        return min(costs, default=0)

    lengths = [
        int(n) for pair in split_points for n in np.diff([0, *sorted(pair), 24]) if n
    ]
    plan = plan_packing(np.bincount(lengths, minlength=25) * 1000, 3, 256)
    n_sequences = max(
        first_seq - (start - end) // chunks_per_seq
        for start, end, first_seq, chunks_per_seq in plan
    )
    assert 0 <= n_sequences - 1000 * count_min_sequences(tuple(sorted(lengths)), 0) <= 4


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(1, 24),
)
def test_plan_assigns_each_chunk_once_within_max_sequence_length(counts, depth, bins):
    histogram = np.array([0, *counts])
    chunk_lengths = np.repeat(np.arange(len(histogram)), histogram)[::-1]
    sequence_lengths = Counter()
    ranks = []
    for start, end, first_seq, chunks_per_seq in plan_packing(histogram, depth, bins):
        ranks += range(start, end)
        for rank in range(start, end):
            sequence_lengths[
                first_seq + (rank - start) // chunks_per_seq
            ] += chunk_lengths[rank]
    assert sorted(ranks) == list(range(len(chunk_lengths)))
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= len(counts)
