"""Quality selection by importance resampling with hashed n-gram models.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
Two bag-of-n-grams models are fitted: a target model on the documents labelled good, and a raw
model on the whole corpus. A document's weight is its likelihood ratio under the two. Taking the
top k documents by log weight plus Gumbel noise samples without replacement.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from ledgerloom.llm.support.arrays import hash_ngrams, hash_words, slice_text_batches
from ledgerloom.llm.support.tables import stage_table, select_unique_texts
from ledgerloom.operators.ordering import number_rows

# Log weights are normalized to a passage of this many n-grams to avoid length bias.
PASSAGE_NGRAMS = 256
# The target model uses the raw model as a prior, with this mean pseudocount per bucket.
PRIOR_NGRAMS = 2

_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_REPEAT_MARKER = 1


def select_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    *,
    k: int | None = None,
    buckets: int = 2**14,
    most_labels: int = 200_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Return `(doc_id, n_ngrams, log_weight, rank, kept)`, marking the first `k` sampled as kept.

    `labels` mark documents as good (1) or bad (0). At most `most_labels` labels are used, sampled
    by hash; the raw model counts every n-gram of every text. `k` defaults to the number of
    documents above the weight threshold that best separates the labels. If either label class is
    missing, no threshold applies and all texts are kept.

    A null or blank text has a null weight and is never kept. Rows with a null id are dropped, and
    duplicate ids keep the row with the smallest text hash. Null labels are ignored, and
    conflicting labels resolve to bad. Ties break by ascending id. Other columns are ignored, and
    empty input returns no rows. Each text is loaded fully into memory, regardless of length.
    """
    texts = select_unique_texts(docs, id_col, text_col)
    sampled_labels = stage_table(
        labels.filter(col(id_col).isNotNull() & col(label_col).isNotNull())
        .groupBy(col(id_col).cast("bigint").alias("doc_id"))
        .agg(bool_and(col(label_col).cast("boolean")).alias("is_good"))
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(most_labels)
    )
    log_ratios = _fit_log_ratios(
        texts.join(broadcast(sampled_labels), "doc_id", "left"), buckets
    )
    schema = "doc_id bigint, n_ngrams bigint, log_weight double"
    weighted_docs = stage_table(
        texts.mapInArrow(partial(_compute_log_weights, log_ratios), schema)
    )
    if k is None:
        threshold = _find_best_threshold(
            weighted_docs.join(broadcast(sampled_labels), "doc_id")
        )
        k = weighted_docs.filter(col("log_weight") > threshold).count()

    random_bits = shiftrightunsigned(xxhash64(lit(seed), lit("noise"), "doc_id"), 12)
    gumbel = -log(-log((random_bits + 0.5) / 2.0**52))
    ranked = number_rows(
        weighted_docs, [(col("log_weight") + gumbel).desc(), "doc_id"], "rank"
    )
    return ranked.withColumn("kept", (col("rank") <= k) & col("log_weight").isNotNull())


def hashed_ngrams(text: bytes, buckets: int) -> np.ndarray:
    """Return the hash buckets of a text's unigrams and bigrams of words and punctuation runs.

    A token equal to the previous one is replaced with a repeat marker. This makes repetition a
    single feature instead of spreading it thinly over the whole vocabulary.
    """
    tokens = hash_words(_TOKEN.findall(text))
    tokens[1:][tokens[1:] == tokens[:-1]] = _REPEAT_MARKER
    return (np.concatenate([tokens, hash_ngrams(tokens, 2)]) % np.uint64(buckets)).view(
        np.int64
    )


def _fit_log_ratios(texts: DataFrame, buckets: int) -> np.ndarray:
    """Fit both models and return each bucket's log ratio of target to raw probability."""
    totals = (
        texts.mapInArrow(
            partial(_count_ngram_buckets, buckets),
            "bucket bigint, raw bigint, target bigint",
        )
        .groupBy("bucket")
        .sum("raw", "target")
        .toArrow()
    )
    raw, target = np.ones(buckets), np.zeros(buckets)
    bucket_ids, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    raw[bucket_ids] += raw_counts
    target[bucket_ids] = target_counts
    raw /= raw.sum()
    target += PRIOR_NGRAMS * buckets * raw
    return np.log(target / target.sum() / raw)


def _count_ngram_buckets(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, buckets), np.int64)
    for batch in slice_text_batches(batches):
        for text, is_good in zip(
            batch["text"].to_pylist(), batch["is_good"].to_pylist()
        ):
            ngrams = hashed_ngrams(text, buckets)
            np.add.at(raw, ngrams, 1)
            if is_good:
                np.add.at(target, ngrams, 1)
    bucket_ids = np.flatnonzero(raw)
    yield pa.record_batch(
        {"bucket": bucket_ids, "raw": raw[bucket_ids], "target": target[bucket_ids]}
    )


def _compute_log_weights(
    log_ratios: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ngram_counts, log_weights = [], []
        for text in batch["text"].to_pylist():
            ratios = log_ratios[hashed_ngrams(text, len(log_ratios))]
            ngram_counts.append(len(ratios))
            log_weights.append(
                PASSAGE_NGRAMS * ratios.sum() / len(ratios) if len(ratios) else None
            )
        yield (
            batch.drop_columns("text")
            .append_column("n_ngrams", pa.array(ngram_counts, pa.int64()))
            .append_column("log_weight", pa.array(log_weights, pa.float64()))
        )


def _find_best_threshold(labelled_docs: DataFrame) -> float:
    """Return the midpoint between adjacent log weights that misclassifies the fewest labels."""
    examples = labelled_docs.select("log_weight", "is_good").dropna().toArrow()
    weights, weight_indices = np.unique(
        examples["log_weight"].to_numpy(), return_inverse=True
    )
    is_good = examples["is_good"].to_numpy()
    # Raising the threshold past a bad document removes an error; passing a good one adds an error.
    errors = np.cumsum(np.bincount(weight_indices, np.where(is_good, 1, -1)))[:-1]
    if not is_good.any() or errors.min(initial=0) == 0:
        return float("-inf")
    return float(weights[errors.argmin() : errors.argmin() + 2].mean())
