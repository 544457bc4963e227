"""I-Match fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kołcz, 2004).

The lexicon holds terms with mid-range IDF: common words do not distinguish texts, and the rarest
are mostly typos, names and numbers. A signature is the hash of a text's sorted distinct terms in
one lexicon. A fingerprint concatenates the signatures for the full lexicon and for random subsets
of it. An edit only affects signatures whose subset contains a changed term. The subsets get
progressively smaller, so the more terms two texts share, the more of their signatures match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    length,
    lit,
    ln,
    sequence,
    sha2,
    size,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh32_intdigest

from ledgerloom.llm.support.arrays import (
    GOLDEN_RATIO_64,
    flatten_list_array,
    hash_words,
    invert_permutation,
    to_binary_array,
)
from ledgerloom.llm.support.tables import stage_table
from ledgerloom.llm.support.terms import LETTERS_AND_DIGITS, count_terms_by_slice
from ledgerloom.operators.columns import quoted
from ledgerloom.operators.joins import lookup_join

SIGNATURE_BYTES = 4
# Maximum number of terms (8 bytes each) to broadcast. Larger lexicons fall back to a join.
BROADCAST_TERMS = 2**22


@dataclass(frozen=True)
class LexiconSubsets:
    """A fingerprint's `count` lexicon subsets, with sampling rates from 1 down to `thinnest`.

    A text with fewer than `least_terms` lexicon terms cannot be distinguished reliably, so all of
    its terms are treated as lexicon terms.
    """

    count: int = 64
    thinnest: float = 1 / 1024
    least_terms: int = 5
    seed: int = 0

    def sign(
        self,
        n_texts: int,
        text: np.ndarray,
        term: np.ndarray,
        hashes: np.ndarray,
        in_lexicon: np.ndarray,
    ) -> pa.BinaryArray:
        """Compute fingerprints, where `text[i]` contains the term with hash `hashes[term[i]]`."""
        is_short = (
            np.bincount(text[in_lexicon[term]], minlength=n_texts) < self.least_terms
        )
        is_included = in_lexicon[term] | is_short[text]
        hash_order = np.argsort(hashes)
        cell_keys = np.sort(
            text[is_included] << 32 | invert_permutation(hash_order)[term[is_included]]
        )
        text_offsets = np.searchsorted(cell_keys, np.arange(n_texts + 1) << 32)
        term = cell_keys & 0xFFFFFFFF
        hashes = hashes[hash_order]
        signatures = np.zeros((n_texts, self.count), ">u4")
        for subset_idx, is_member in enumerate(self.memberships(hashes)):
            members = np.flatnonzero(is_member[term])
            hash_bytes = hashes[term[members]].astype("<u8").tobytes()
            signatures[:, subset_idx] = [
                (
                    xxh32_intdigest(hash_bytes[start:end], subset_idx) or 1
                    if start < end
                    else 0
                )
                for start, end in pairwise(
                    (8 * np.searchsorted(members, text_offsets)).tolist()
                )
            ]
        return to_binary_array(
            signatures.ravel().view(np.uint32), np.arange(n_texts + 1) * self.count
        )

    def memberships(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a boolean membership mask over `hashes` for each subset."""
        for subset_idx, sample_rate in enumerate(
            np.geomspace(1, self.thinnest, self.count)
        ):
            draws = hashes + np.uint64(
                (self.seed * self.count + subset_idx) * GOLDEN_RATIO_64 % 2**64
            )
            for _ in range(2):
                draws = (draws ^ draws >> np.uint64(32)) * np.uint64(GOLDEN_RATIO_64)
            yield draws >> np.uint64(32) < round(sample_rate * 2**32)


class Lexicon:
    """A table of `term` hashes. Save `terms` to fingerprint future texts consistently."""

    def __init__(self, terms: DataFrame, subsets: LexiconSubsets = LexiconSubsets()):
        self.terms, self.subsets = terms, subsets

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        idf_range: tuple[float, float] = (3.0, 9.0),
        *,
        subsets: LexiconSubsets = LexiconSubsets(),
        text_col: str = "text",
    ) -> "Lexicon":
        """Build a lexicon of terms whose IDF, `ln(rows / document frequency)`, is in `idf_range`.

        A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
        All rows are counted, including null texts and duplicates. Empty input gives an empty
        lexicon. The lexicon has at most `exp(idf_range[1])` times as many terms as the average
        text, so its size is bounded regardless of corpus size.
        """
        texts = docs.select(_as_bytes(F.col(text_col)).alias("text"))
        idf = ln(docs.count() / F.col("df"))
        partial_counts = texts.mapInArrow(
            _count_document_frequencies, "term bigint, df bigint"
        )
        doc_freqs = partial_counts.groupBy("term").agg(F.sum("df").alias("df"))
        return cls(stage_table(doc_freqs.filter(idf.between(*idf_range))), subsets)

    def fingerprint(
        self, docs: DataFrame, text_col: str = "text", name: str = "fingerprint"
    ) -> DataFrame:
        """Add each text's binary fingerprint as column `name`, replacing it if it exists.

        Texts with the same set of terms get the same fingerprint. A signature is zero when the
        text has no terms in that subset, so null, empty or wordless texts get all zeros. All rows
        and other columns are preserved, and empty input gives empty output. Each text is loaded
        fully into a task's memory, regardless of length.
        """
        text = _as_bytes(F.col(text_col))
        if self._shared_terms is None:
            return self._fingerprint_by_join(docs, text, name)
        broadcast_terms = self._shared_terms
        subsets = self.subsets

        @arrow_udf("binary")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            slices = count_terms_by_slice(
                [pa.record_batch({"text": texts})], LETTERS_AND_DIGITS
            )
            fingerprints = [pa.array([], pa.binary())]
            for rows, counts in slices:
                hashes = hash_words(counts.vocabulary.to_pylist())
                in_lexicon = _isin_sorted(hashes, broadcast_terms.value)
                fingerprints.append(
                    subsets.sign(
                        len(rows), counts.text, counts.term, hashes, in_lexicon
                    )
                )
            return pa.concat_arrays(fingerprints)

        return docs.withColumn(name, compute_fingerprints(text))

    @cached_property
    def _shared_terms(self) -> Broadcast | None:
        if self.terms.count() > BROADCAST_TERMS:
            return None
        hashes = self.terms.select("term").toArrow()["term"].to_numpy().view(np.uint64)
        return self.terms.sparkSession.sparkContext.broadcast(np.sort(hashes))

    def _fingerprint_by_join(
        self, docs: DataFrame, text: Column, name: str
    ) -> DataFrame:
        """Compute the same fingerprints without a broadcast, once per distinct text."""
        digest = unhex(sha2(text, 256)).alias("digest")
        distinct_texts = docs.select(digest, text.alias("text")).dropDuplicates(
            ["digest"]
        )
        terms = stage_table(
            distinct_texts.mapInArrow(_hash_terms, "digest binary, term bigint")
        )
        lexicon_terms = self.terms.select("term", lit(1).alias("listings"))
        flagged_terms = lookup_join(
            terms, lexicon_terms, "term", salt_by="digest", how="left", row_bytes=24
        )
        fingerprints = stage_table(
            flagged_terms.fillna(0)
            .groupBy("digest")
            .agg(collect_list(struct("term", "listings")).alias("terms"))
            .select("digest", "terms.term", "terms.listings")
            .mapInArrow(
                partial(_compute_signatures, self.subsets),
                "digest binary, signed binary",
            )
        )
        rows = docs.select(digest, struct("*").alias("row"))
        rows = rows.withColumn("salt", xxhash64(F.col("row").cast("string")))
        zero_fingerprint = lit(bytes(self.subsets.count * SIGNATURE_BYTES))
        return (
            lookup_join(rows, fingerprints, "digest", salt_by="salt", how="left")
            .select(
                F.col("row")
                .withField(quoted(name), coalesce("signed", zero_fingerprint))
                .alias("row")
            )
            .select("row.*")
        )


def estimate_similarity(
    fingerprint: Column, other: Column, subsets: LexiconSubsets = LexiconSubsets()
) -> Column:
    """Estimate the fraction of lexicon terms that two texts share from their fingerprints.

    Signatures match in subsets small enough to exclude every differing term while still keeping
    a shared one. Each match scales the estimated difference by the ratio between consecutive
    sampling rates. Similarity is underestimated for texts with many terms even in the smallest
    subset. Returns 1 for equal fingerprints, including those of two texts with no terms, and null
    if either input is null.
    """

    def signatures_match(start: Column) -> Column:
        left, right = (
            substr(col, start, lit(SIGNATURE_BYTES)) for col in (fingerprint, other)
        )
        return (left == right) & (left != bytes(SIGNATURE_BYTES))

    starts = sequence(lit(1), length(fingerprint), lit(SIGNATURE_BYTES))
    rate_ratio = subsets.thinnest ** (1 / max(subsets.count - 1, 1))
    distance = F.pow(rate_ratio, size(F.filter(starts, signatures_match)))
    return when(fingerprint == other, 1.0).when(fingerprint != other, 1 - distance)


def _as_bytes(text: Column) -> Column:
    return coalesce(text.cast("string"), lit("")).cast("binary")


def _isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    return sorted_hashes.searchsorted(hashes) < sorted_hashes.searchsorted(
        hashes, "right"
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, counts in count_terms_by_slice(batches, LETTERS_AND_DIGITS):
        hashes = hash_words(counts.vocabulary.to_pylist()).view(np.int64)
        yield pa.record_batch({"term": hashes, "df": counts.document_frequencies()})


def _hash_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, counts in count_terms_by_slice(batches, LETTERS_AND_DIGITS):
        hashes = hash_words(counts.vocabulary.to_pylist()).view(np.int64)[counts.term]
        yield pa.record_batch(
            {"digest": rows["digest"].take(counts.text), "term": hashes}
        )


def _compute_signatures(
    subsets: LexiconSubsets, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (terms, lengths), (lexicon_flags, _) = flatten_list_array(
            batch["term"]
        ), flatten_list_array(batch["listings"])
        hashes, first_idx, term_idx = np.unique(terms.view(np.uint64), True, True)
        text_idx = np.repeat(np.arange(len(batch)), lengths)
        fingerprints = subsets.sign(
            len(batch), text_idx, term_idx, hashes, lexicon_flags[first_idx] > 0
        )
        yield pa.record_batch({"digest": batch["digest"], "signed": fingerprints})
