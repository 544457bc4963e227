"""Test fingerprints against a Python reference that sorts and hashes each document's terms."""

import hashlib
import math
import re
import struct
from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from ledgerloom.llm import fingerprints
from ledgerloom.llm.fingerprints import Lexicon, LexiconSubsets, estimate_similarity
from ledgerloom.llm.queries import fingerprint_sensitivity
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    make_documents_df,
    make_document_rows,
    generate_text,
    deduplicate_texts,
)


def hash_terms(text: str | None) -> set[int]:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    return set(map(xxh3_64_intdigest, words))


def build_lexicon(texts: list, idf_range: tuple = (3, 9)) -> set[int]:
    doc_freq = Counter(term for text in texts for term in hash_terms(text))
    return {
        term
        for term, n in doc_freq.items()
        if idf_range[0] <= math.log(len(texts) / n) <= idf_range[1]
    }


def compute_signatures(text: str | None, lexicon: set[int]) -> list[int]:
    terms = hash_terms(text)
    selected_terms = np.array(
        sorted(terms & lexicon if len(terms & lexicon) >= 5 else terms), "<u8"
    )
    return [
        (
            xxh32_intdigest(selected_terms[is_member].tobytes(), seed)
            if is_member.any()
            else 0
        )
        for seed, is_member in enumerate(LexiconSubsets().memberships(selected_terms))
    ]


def reference_similarity(left: list[int], right: list[int]) -> float:
    n_matches = sum(0 != a == b for a, b in zip(left, right))
    return 1.0 if left == right else 1 - 1024 ** (-n_matches / 63)


def brute_force(texts: dict) -> list[tuple]:
    ids = sorted(texts)
    lexicon = build_lexicon(list(texts.values()))
    result = []
    for doc_id, next_id in zip(ids, ids[1:] + ids[:1]):
        text, next_text = texts[doc_id] or "", texts[next_id] or ""
        edited = text[: len(text) - len(text) // 2] + next_text[: len(text) // 2]
        original_sig, *other_sigs = (
            compute_signatures(doc, lexicon) for doc in (text, edited, next_text)
        )
        similarities = [reference_similarity(original_sig, sig) for sig in other_sigs]
        hex_sigs = (
            struct.pack(">64I", *sig).hex() for sig in (original_sig, other_sigs[0])
        )
        checksum = hashlib.sha256(edited.encode()).hexdigest()
        result.append((doc_id, len(text), checksum, *hex_sigs, *similarities))
    return result


def test_sample_corpus(spark, sample_dir):
    expected = brute_force(read_column_by_id(sample_dir, "documents", "text"))
    assert_rows(fingerprint_sensitivity(spark, sample_dir), expected)
    assert (
        mean(edited_score > next_score for *_, edited_score, next_score in expected)
        > 0.9
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, [(5, "the only 😀 text", "a")], []])
def test_edge_case_tables(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        fingerprint_sensitivity(spark, str(tmp_path)),
        brute_force(deduplicate_texts(rows)),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_finds_next_document_with_joined_lexicon(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fingerprints, "BROADCAST_TERMS", -1)
    rows = make_document_rows(generate_text(i // 2, 40 + i) for i in range(60))
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        fingerprint_sensitivity(spark, str(tmp_path)),
        brute_force(deduplicate_texts(rows)),
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("broadcast_terms", [2**22, 0])
def test_joined_and_broadcast_lexicons_give_same_fingerprints(
    spark, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(fingerprints, "BROADCAST_TERMS", broadcast_terms)
    rows = EDGE_CASE_ROWS + make_document_rows(
        generate_text(n if n % 3 else 0, n) for n in range(90)
    )
    docs_df = make_documents_df(spark, rows)
    lexicon = build_lexicon([row[1] for row in rows], (1, 4))
    fingerprints_df = Lexicon.learn(docs_df, (1, 4)).fingerprint(docs_df, name="digest")
    assert fingerprints_df.columns == docs_df.columns
    expected = [
        (row[0], struct.pack(">64I", *compute_signatures(row[1], lexicon)))
        for row in rows
    ]
    assert_rows(fingerprints_df.select("doc_id", "digest"), expected)


def test_similarity_ignores_noise_and_decreases_with_edits(spark):
    words = [f"w{i}" for i in range(400)]
    corpus = [" ".join(["the", *words[n % 20 :: 20]]) for n in range(60)] + ["the tpyo"]
    lexicon = Lexicon.learn(
        make_documents_df(spark, make_document_rows(corpus)), (1, 4)
    )
    variants = [["THE", "tpyo", "unseen", *words[199::-1], "w7"]]
    variants += [words[shift : 200 + shift] for shift in (1, 10, 60, 200)]
    pairs = [(" ".join(words[:200]), " ".join(variant)) for variant in variants]
    pairs_df = spark.createDataFrame(pairs, ["one", "other"])
    fingerprints_df = lexicon.fingerprint(
        lexicon.fingerprint(pairs_df, "one", "one"), "other", "other"
    )
    scores = [
        row[0]
        for row in fingerprints_df.select(
            estimate_similarity(col("one"), col("other"))
        ).collect()
    ]
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and scores == sorted(set(scores), reverse=True)
    )


def test_similarity_approximates_jaccard_index(spark):
    pairs = [
        (
            shift,
            *(
                " ".join(f"p{pair}w{n}" for n in range(start, start + 100))
                for start in (0, shift)
            ),
        )
        for shift in (5, 25, 50, 80)
        for pair in range(100)
    ]
    pairs_df = spark.createDataFrame(pairs, ["shift", "one", "other"])
    lexicon = Lexicon.learn(make_documents_df(spark, []))
    fingerprints_df = lexicon.fingerprint(
        lexicon.fingerprint(pairs_df, "one", "one"), "other", "other"
    )
    estimates_df = fingerprints_df.groupBy("shift").agg(
        avg(estimate_similarity(col("one"), col("other")))
    )
    for shift, estimate in estimates_df.collect():
        assert estimate == pytest.approx((100 - shift) / (100 + shift), abs=0.08)


def test_subsets_are_sampled_independently_at_decreasing_rates():
    masks = np.array(
        list(LexiconSubsets(5, 1 / 16).memberships(np.arange(100_000, dtype=np.uint64)))
    )
    assert masks.mean(axis=1) == pytest.approx(
        [1, 1 / 2, 1 / 4, 1 / 8, 1 / 16], rel=0.05
    )
    assert (masks[1] & masks[2]).mean() == pytest.approx(1 / 8, rel=0.05)
