"""Convert texts to sets of hashed word shingles."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from ledgerloom.llm.support.arrays import (
    hash_ngrams,
    hash_words,
    slice_text_batches,
    to_list_array,
)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's `width`-word shingles.

    A text with fewer words uses all of them as one shingle. Words are split on ASCII whitespace,
    and only A-Z are lowercased.
    """
    word_hashes = hash_words(text.lower().split())
    hashes = np.sort(
        hash_ngrams(word_hashes, min(width, len(word_hashes))).view(np.int64)
    )
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def with_shingles(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Replace `text` with its shingle set's `size`, `digest` (null if empty) and `shingles`.

    `shingles` is sampled to a fraction `share` of the hash space, the same range for every text.
    """
    shingle_fields = StructType.fromDDL(
        "size bigint, digest binary, shingles array<bigint>"
    )
    schema = StructType([*texts.drop("text").schema, *shingle_fields])
    return texts.mapInArrow(partial(_shingle_batches, width, share), schema)


def _shingle_batches(
    width: int, share: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_hash = round(min(share, 1) * 2**64) - 2**63 - 1
    for batch in slice_text_batches(batches):
        sets = [shingle_set(text, width) for text in batch["text"].to_pylist()]
        digests = [xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets]
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(map(len, sets), pa.int64()))
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column(
                "shingles",
                to_list_array([hashes[hashes <= max_hash] for hashes in sets]),
            )
        )
