"""Tests for source mixing: target sizes, upsampling and even interleaving of sources."""

import math
from collections import Counter
from fractions import Fraction
from itertools import count, cycle

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.mixing import mix_sources
from ledgerloom.llm.stages import build_training_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    make_documents_df,
    spark_hash,
    deduplicate_rows,
)

SIZES = "doc_id bigint, source string, size bigint"
WEIGHTS = "source string, weight double"


def compute_source_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        uncapped, remaining_budget = weights.keys() - capped, Fraction(
            3, 2
        ) * sizes.total() - sum(capped.values())
        scale = remaining_budget / sum(map(weights.get, uncapped))
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def reference_mix_stream(docs: dict) -> list[tuple]:
    """Return `(slot, source, doc_id, epoch, word_index)` for each word in the mix, in stream order."""
    sizes = {
        doc_id: len((text or "").encode().split()) for doc_id, (text, _) in docs.items()
    }
    source_sizes, blocks = Counter(), {}
    for doc_id, (_, source) in docs.items():
        source_sizes[source] += sizes[doc_id]
    for source, target in compute_source_targets(source_sizes).items():
        shuffled_docs = sorted(
            (epoch, spark_hash(np.int32(0), np.int32(epoch), np.int64(doc_id)), doc_id)
            for epoch in range(2)
            for doc_id in docs
            if docs[doc_id][1] == source
        )
        words = [
            (source, doc_id, epoch, i)
            for epoch, _, doc_id in shuffled_docs
            for i in range(sizes[doc_id])
        ]
        del words[math.floor(target) :]
        blocks[source] = [
            words[start : start + 2048] for start in range(0, len(words), 2048)
        ]
    sorted_sources = sorted(blocks, key=lambda name: (name is not None, name))
    block_sources = [source for source in sorted_sources for _ in blocks[source]]
    stream = []
    for slot in count():
        if not any(blocks.values()):
            return stream
        if pending_blocks := blocks[
            block_sources[int(slot * (5**0.5 - 1) / 2 % 1 * len(block_sources))]
        ]:
            stream += [(slot, *word) for word in pending_blocks.pop(0)]


def assert_usage(usage_df, docs: dict) -> None:
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, (text, _) in docs.items()
    }
    source_sizes = Counter()
    taken_by_source = Counter()
    rows = usage_df.collect()
    for doc_id, (_, source) in docs.items():
        source_sizes[source] += word_counts[doc_id]
    targets = compute_source_targets(source_sizes)
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(word_counts.items())
    expected_taken = Counter(doc_id for _, _, doc_id, *_ in reference_mix_stream(docs))
    for row in rows:
        assert row.taken == expected_taken[row.doc_id]
        epochs = targets[row.source] / max(source_sizes[row.source], 1)
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        taken_by_source[row.source] += row.taken
    assert taken_by_source == Counter(
        {source: math.floor(target) for source, target in targets.items()}
    )


def test_source_mix_matches_reference_on_sample(spark, sample_dir):
    texts, sources = (
        read_column_by_id(sample_dir, "documents", name) for name in ("text", "source")
    )
    docs = {doc_id: (text, sources[doc_id]) for doc_id, text in texts.items()}
    assert_usage(queries.source_mix(spark, sample_dir), docs)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (30, None, "no words")]
    docs = {doc_id: row[1:] for doc_id, row in deduplicate_rows(rows).items()}
    mix = build_training_mix(make_documents_df(spark, rows))
    assert_usage(mix.usage, docs)
    assert reference_mix_stream(docs) == [
        (span.slot, span.source, span.doc_id, span.epoch, span.start + i)
        for span in mix.spans.sort("slot", "offset").collect()
        for i in range(span.length)
    ]
    assert build_training_mix(make_documents_df(spark, [])).usage.collect() == []


def test_every_stream_prefix_approximates_target_shares(spark, as_if_huge):
    sizes_df = make_documents_df(
        spark, [(n, "aabcd"[n % 5], 1 + n % 37) for n in range(3000)], SIZES
    )
    shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    weights_df = make_documents_df(
        spark, [*shares.items(), ("d", None), ("absent", 9.0)], WEIGHTS
    )
    stream, repartitioned_stream = (
        sorted(mix_sources(df, weights_df, max_epochs=3, block_size=50).spans.collect())
        for df in (sizes_df, sizes_df.repartition(5))
    )
    assert stream == repartitioned_stream

    block_sizes, block_counts = Counter(), Counter()
    for span in stream:
        assert span.offset == block_sizes[span.slot, span.source]
        block_sizes[span.slot, span.source] += span.length
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes)
    assert sum(size != 50 for size in block_sizes.values()) <= len(shares)
    for _, source in block_sizes:
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * block_counts.total()) < 4
            for name, share in shares.items()
        )
    first_epoch_ids = [
        span.doc_id for span in stream if span.source == "a" and span.epoch == 0
    ]
    assert first_epoch_ids != sorted(first_epoch_ids)
