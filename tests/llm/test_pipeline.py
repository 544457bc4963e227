"""Tests that validate each corpus pipeline stage against the previous stage's output."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from ledgerloom.llm import stages
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    make_documents_df,
    deduplicate_rows,
    deduplicate_texts,
)
from tests.llm.test_jaccard import brute_force
from tests.llm.test_mixing import reference_mix_stream, compute_source_targets
from tests.llm.test_pii import find_pii_with_regex
from tests.llm.test_quality import brute_force as drawn_by_hand
from tests.llm.test_tokens import BYTES, encode_texts, filled_sequences

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def after(spark, sample_dir) -> dict[str, list]:
    docs_df = read_table(spark, sample_dir, "documents")
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    for name, run_stage in STAGES.items():
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(run_stage(spark, docs_df, sample_dir))
        stage_outputs[name] = docs_df.collect()
    return stage_outputs


def test_quality_filter_agrees_with_labels(after, sample_dir):
    selected_ids = {row.doc_id for row in after["quality"]}
    labels = read_column_by_id(sample_dir, "labels", 1)
    assert (
        sum((doc_id in selected_ids) != label for doc_id, label in labels.items())
        <= len(labels) / 100
    )


def test_deduplication_keeps_one_document_per_cluster(after):
    cluster_rows = brute_force(
        {row.doc_id: row.text for row in after["quality"]}, 5, "0.8"
    )
    retained_ids = sorted(row.doc_id for row in after["near_duplicates"])
    assert retained_ids == sorted(
        {cluster_id for _, _, cluster_id, _ in cluster_rows}
    ) and len(retained_ids) < len(cluster_rows)


def test_redaction_removes_all_pii(after):
    assert any(find_pii_with_regex(row.text) for row in after["near_duplicates"])
    assert len(after["personal_data"]) == len(after["near_duplicates"])
    for row in after["personal_data"]:
        assert not find_pii_with_regex(row.text) and row.n_chars == len(row.text)


def test_mixing_reaches_source_targets_with_whole_documents(after):
    word_counts = {name: Counter() for name in ("personal_data", "mixing")}
    for name, source_counts in word_counts.items():
        for row in after[name]:
            source_counts[row.source] += len(row.text.encode().split())
    for source, target in compute_source_targets(word_counts["personal_data"]).items():
        max_doc_words = max(
            len(row.text.split()) for row in after["mixing"] if row.source == source
        )
        assert -1 < word_counts["mixing"][source] - target < max_doc_words
    assert set(Counter(after["mixing"]).values()) == {1, 2}
    assert set(after["mixing"]) <= set(after["personal_data"])


def test_end_to_end_run_packs_all_mixed_tokens(spark, sample_dir, after):
    encoded_docs = encode_texts(BYTES, [row.text for row in after["mixing"]], 0)
    chunks = (
        ids[start : start + 4096]
        for ids in encoded_docs
        for start in range(0, len(ids), 4096)
    )
    assert Counter(bytes(row.ids) for row in after["packing"]) == Counter(chunks)
    assert max(filled_sequences(after["packing"]).values()) <= 1024
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(
        after["packing"]
    )


@pytest.mark.usefixtures("as_if_huge")
def test_large_corpus_is_shuffled_once_before_packing(
    spark, sample_dir, after, monkeypatch
):
    text_shuffle_counts = []
    original_store = stages.store_in_buckets

    def store_spy(docs, folder):
        plan = spark._jvm.PythonSQLUtils.explainString(
            docs._jdf.queryExecution(), "formatted"
        )
        text_shuffle_counts.append(
            len(re.findall(r"Exchange\nInput .*(?:row|text)#", plan))
        )
        return original_store(docs, folder)

    monkeypatch.setattr(stages, "store_in_buckets", store_spy)
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(
        after["packing"]
    )
    assert text_shuffle_counts == [1, 0, 0, 0]


def reference_doc_ids(stage_name: str, rows: list[tuple], labels: dict) -> list[int]:
    if stage_name == "quality":
        return [
            row[0] for row in drawn_by_hand(deduplicate_texts(rows), labels) if row[-1]
        ]
    if stage_name == "near_duplicates":
        return list(
            {
                cluster_id
                for _, _, cluster_id, _ in brute_force(
                    deduplicate_texts(rows), 5, "0.8"
                )
            }
        )
    stream = reference_mix_stream(
        {doc_id: row[1:] for doc_id, row in deduplicate_rows(rows).items()}
    )
    return [doc_id for _, _, doc_id, _, word_index in stream if word_index == 0]


@pytest.mark.parametrize("name", STAGES)
def test_handles_edge_case_rows_and_empty_input(spark, sample_dir, name):
    rows = [*EDGE_CASE_ROWS, (4, "another text under the same id", "b")]
    docs_df = make_documents_df(spark, rows)
    result_df = STAGES[name](spark, docs_df, sample_dir)
    if name == "packing":
        assert result_df.filter("start = 0").count() == docs_df.count()
    else:
        if name != "personal_data":
            expected_ids = reference_doc_ids(
                name, rows, read_column_by_id(sample_dir, "labels", "quality")
            )
            rows = list(map(deduplicate_rows(rows).get, expected_ids))
        assert result_df.dtypes == docs_df.dtypes
        assert Counter(result_df.collect()) == Counter(
            make_documents_df(spark, rows).collect()
        )
    assert STAGES[name](spark, make_documents_df(spark, []), sample_dir).collect() == []
