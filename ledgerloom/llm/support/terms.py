"""Vectorized term counting for batches of texts, without a Python object per word."""

from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.support.arrays import (
    lengths_to_offsets,
    slice_text_batches,
    to_binary_array,
)


def _build_translation_table(allowed_chars: str) -> bytes:
    """Build a byte table that lowercases A-Z and zeroes ASCII bytes outside `allowed_chars`."""
    return bytes(
        code if code > 127 or chr(code) in allowed_chars else 0 for code in range(256)
    ).lower()


# Alphabets that define the characters allowed in a term. Both include all non-ASCII characters.
LETTERS = _build_translation_table(ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(ascii_letters + digits)


class TermCounts(NamedTuple):
    """A sparse document-term matrix in COO format, sorted by text index.

    The term `vocabulary[term[i]]` occurs `count[i]` times in the text at index `text[i]`.
    """

    vocabulary: pa.BinaryArray
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray

    def document_frequencies(self) -> np.ndarray:
        """Return the number of texts that contain each vocabulary term."""
        return np.bincount(self.term, minlength=len(self.vocabulary))


def count_terms(texts: pa.Array, alphabet: bytes) -> TermCounts:
    """Count the occurrences of each term per text. Texts must be non-null UTF-8."""
    normalized, starts, ends, terms_per_text = _find_term_boundaries(texts, alphabet)
    terms = to_binary_array(
        normalized[normalized != 0], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    text_keys = np.repeat(np.arange(len(texts)) << 32, terms_per_text)
    packed_keys, counts = np.unique(
        text_keys | terms.indices.to_numpy(), return_counts=True
    )
    return TermCounts(
        terms.dictionary, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts
    )


def count_terms_by_slice(
    batches: Iterator[pa.RecordBatch], alphabet: bytes
) -> Iterator[tuple[pa.RecordBatch, TermCounts]]:
    """Yield size-bounded batch slices, each with the term counts of its `text` column."""
    return (
        (batch, count_terms(batch["text"], alphabet))
        for batch in slice_text_batches(batches)
    )


def text_lengths(texts: pa.Array, alphabet: bytes) -> np.ndarray:
    """Return the number of terms in each text, including duplicates."""
    return _find_term_boundaries(texts, alphabet)[-1]


def _find_term_boundaries(texts: pa.Array, alphabet: bytes) -> tuple[np.ndarray, ...]:
    joined = b"\0".join([b"", *texts.to_pylist(), b""])
    normalized = np.frombuffer(joined.translate(alphabet), np.uint8)
    boundaries = np.flatnonzero(np.diff(normalized != 0))
    starts, ends = boundaries[0::2], boundaries[1::2]
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return normalized, starts, ends, np.diff(np.searchsorted(starts, text_starts))
