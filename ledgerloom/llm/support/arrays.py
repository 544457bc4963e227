"""Helpers for converting between Arrow and NumPy within a task, in bounded-size batches."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 * 2**20

# An odd 64-bit constant with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about `slice_bytes` (default `SLICE_BYTES`) of `text`."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // (slice_bytes or SLICE_BYTES)))
            + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return each element's sorted position, given the output of `argsort`."""
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def positions_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's 0-based position in its run of equal values. Input must be sorted."""
    return np.arange(len(values)) - np.searchsorted(values, values)


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from a non-empty sequence of NumPy arrays."""
    offsets = pa.array(lengths_to_offsets([len(row) for row in rows]), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows))


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a list column that has no nulls."""
    lengths = pc.list_value_length(column).to_numpy().astype(np.int64)
    return pc.list_flatten(column).to_numpy(), lengths


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array from the slices of `values` between consecutive offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `width` consecutive word hashes."""
    n_ngrams = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_ngrams]
    for offset in range(1, width):
        hashes = hashes * np.uint64(GOLDEN_RATIO_64)
        hashes = (hashes ^ (hashes >> np.uint64(29))) + word_hashes[
            offset : offset + n_ngrams
        ]
    return hashes
