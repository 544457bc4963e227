"""Tests for importance resampling against a reference implementation and held-out labels."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from ledgerloom.llm import queries
from ledgerloom.llm.quality import select_by_importance
from ledgerloom.sources.tables import read_table
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    make_documents_df,
    make_document_rows,
    spark_hash,
    deduplicate_texts,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def count_hashed_ngrams(text: str | None, buckets: int) -> Counter:
    words = re.findall(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+", (text or "").encode())
    unigram_hashes = [
        1 if prev == word else xxh3_64_intdigest(word)
        for prev, word in pairwise([None, *words])
    ]
    mixed_hashes = [
        unigram_hash * 0x9E3779B97F4A7C15 % 2**64 for unigram_hash in unigram_hashes
    ]
    bigram_hashes = [
        (first ^ first >> 29) + second
        for first, second in zip(mixed_hashes, unigram_hashes[1:])
    ]
    return Counter(
        ngram_hash % buckets for ngram_hash in unigram_hashes + bigram_hashes
    )


def brute_force(texts: dict, labels: dict, buckets: int = 2**14) -> list[tuple]:
    doc_ngrams = {
        doc_id: count_hashed_ngrams(text, buckets) for doc_id, text in texts.items()
    }
    raw_counts, target_counts = Counter(), Counter()
    for doc_id, ngrams in doc_ngrams.items():
        raw_counts.update(ngrams)
        target_counts.update(ngrams if labels.get(doc_id) else ())
    n_raw = raw_counts.total() + buckets
    n_target = target_counts.total()
    prior = 2 * buckets
    raw_probs = {bucket: (count + 1) / n_raw for bucket, count in raw_counts.items()}
    log_ratios = {
        b: math.log((target_counts[b] + prior * p) / (n_target + prior) / p)
        for b, p in raw_probs.items()
    }
    log_weights = {
        doc_id: 256
        * sum(count * log_ratios[bucket] for bucket, count in ngrams.items())
        / ngrams.total()
        for doc_id, ngrams in doc_ngrams.items()
        if ngrams
    }
    labeled_weights = [
        (log_weights[doc_id], label)
        for doc_id, label in labels.items()
        if doc_id in log_weights
    ]
    thresholds = [
        -math.inf,
        *((a + b) / 2 for a, b in pairwise(sorted({w for w, _ in labeled_weights}))),
    ]
    threshold = min(
        thresholds,
        key=lambda t: sum((weight > t) != label for weight, label in labeled_weights),
    )

    def gumbel_sort_key(doc_id: int) -> tuple:
        uniform = (
            (spark_hash(np.int32(0), "noise", np.int64(doc_id)) % 2**64 >> 12) + 0.5
        ) / 2**52
        return math.log(-math.log(uniform)) - log_weights.get(doc_id, -math.inf), doc_id

    k = sum(weight > threshold for weight in log_weights.values())
    ranked_ids = enumerate(sorted(texts, key=gumbel_sort_key), start=1)
    return [
        (doc_id, doc_ngrams[doc_id].total(), log_weights.get(doc_id), rank, rank <= k)
        for rank, doc_id in ranked_ids
    ]


def test_quality_selection_matches_reference_on_sample(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    expected = brute_force(texts, read_column_by_id(sample_dir, "labels", "quality"))
    assert_rows(queries.quality_selection(spark, sample_dir), expected)


def test_training_ignores_dropped_duplicates_and_negative_label_takes_precedence(spark):
    labels_df = make_documents_df(
        spark, [(12, 1), (9, 1), (4, 1), (4, 0), (4, None), (7, 0)], LABELS_SCHEMA
    )
    expected = brute_force(deduplicate_texts(EDGE_CASE_ROWS), {12: 1, 9: 1, 4: 0, 7: 0})
    assert_rows(
        select_by_importance(make_documents_df(spark, EDGE_CASE_ROWS), labels_df),
        expected,
    )
    assert {row[0]: row[-1] for row in expected if row[0] in (4, 12)} == {
        4: False,
        12: True,
    }


def test_held_out_accuracy(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    selection_df = select_by_importance(
        docs_df, labels_df.filter("doc_id % 2 = 0"), most_labels=1000
    )
    held_out_df = selection_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
    outcomes_df = held_out_df.selectExpr("quality", "int(kept)")
    selection_rates = dict(outcomes_df.groupBy("quality").avg("kept").collect())
    assert selection_rates[1] > 0.99 and selection_rates[0] < 0.02


def test_every_sample_document_is_ranked(spark, sample_dir, as_if_huge):
    rows = queries.quality_selection(spark, sample_dir).sort("rank").collect()
    assert {row.doc_id for row in rows} == read_column_by_id(
        sample_dir, "documents", "text"
    ).keys()
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    assert [row.kept for row in rows] == sorted(
        (row.kept for row in rows), reverse=True
    )


def test_documents_are_sampled_in_proportion_to_weights(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.quality.PASSAGE_NGRAMS", 1)
    docs_df = make_documents_df(
        spark, make_document_rows(["good"] * 5000 + ["poor"] * 5000)
    )
    labels_df = make_documents_df(
        spark, [(doc_id, 1) for doc_id in range(2000, 6000)], LABELS_SCHEMA
    )
    rows = (
        select_by_importance(docs_df, labels_df, k=600, buckets=64)
        .sort("doc_id")
        .collect()
    )
    assert math.exp(rows[0].log_weight - rows[-1].log_weight) == pytest.approx(
        3, abs=0.2
    )
    assert sum(row.kept for row in rows) == 600
    assert sum(row.kept for row in rows[:5000]) == pytest.approx(450, abs=35)


@pytest.mark.parametrize(
    "labels", [[], [(9, 1), (None, 0), (4, None), (99, 0)], [(4, 0)]]
)
def test_keeps_all_non_blank_texts_when_labels_are_uninformative(spark, labels):
    selection_df = select_by_importance(
        make_documents_df(spark, EDGE_CASE_ROWS),
        make_documents_df(spark, labels, LABELS_SCHEMA),
    )
    assert sorted(selection_df.select("doc_id", "kept").collect()) == sorted(
        {
            (doc_id, bool(text and text.strip()))
            for doc_id, text, _ in EDGE_CASE_ROWS
            if doc_id
        }
    )


def test_handles_empty_input(spark):
    labels_df = make_documents_df(spark, [(1, 1)], LABELS_SCHEMA)
    assert select_by_importance(make_documents_df(spark, []), labels_df).collect() == []
