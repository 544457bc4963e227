"""Pack documents into fixed-length training sequences with little padding.

`tokenize_and_chunk` splits documents into token chunks, `pack_chunks` assigns them to sequences
using a least-squares plan, and `assemble_sequences` concatenates their token ids. Token ids are
little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.packing_plan import plan_packing
from ledgerloom.llm.support.arrays import (
    expand_ranges,
    slice_text_batches,
    to_binary_array,
)
from ledgerloom.llm.support.tables import join_rank_ranges, stage_table, select_texts
from ledgerloom.llm.support.tokenizing import Vocabulary
from ledgerloom.operators.ordering import number_rows


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id` and split into chunks of at most `window` tokens.

    Returns `(doc_id, start, length, doc_tokens, ids)`. Every row is treated as a document,
    including duplicates and rows with a null id. A null or empty text yields only `end_id`. Each
    text is held fully in task memory, regardless of length. Other columns are ignored, and empty
    input returns no chunks.
    """
    return select_texts(docs, id_col, text_col).mapInArrow(
        partial(_chunk_batches, Vocabulary(tokenizer), end_id, window),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, window: int, *, depth: int = 3, bins: int = 256
) -> DataFrame:
    """Add zero-based, gapless `sequence_id` and `offset` to chunks `(doc_id, start, length)`.

    Only the length histogram is collected to the driver; see `plan_packing` for `depth` and
    `bins`. Chunks of equal length are assigned in hash order, and each duplicate row gets its own
    position. Existing `sequence_id` and `offset` columns are replaced; others pass through. Empty
    input returns no rows. Raises ValueError if a length is null or outside `[1, window]`.
    """
    staged = stage_table(
        chunks.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("row"), struct("*").alias("piece")
        )
    )
    chunk_hash = xxhash64("piece.doc_id", "piece.start")
    lengths = staged.select("row", "piece.length", chunk_hash.alias("spin"))
    plan = plan_packing(_collect_length_histogram(lengths, window), depth, bins)

    ranked = number_rows(lengths, [desc("length"), "spin", "row"], "rank")
    assigned = join_rank_ranges(
        ranked.withColumn("rank", col("rank") - 1),
        plan,
        "first_sequence bigint, per_sequence bigint",
    ).withColumn(
        "sequence_id", expr("first_sequence + (rank - first) div per_sequence")
    )
    end_offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("rank"))
    positions = assigned.select(
        "row", "sequence_id", (end_offset - col("length")).alias("offset")
    )
    return staged.join(positions, "row").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate chunks into `(sequence_id, doc_ids, lengths, ids)`, padding `ids` to `window`.

    `doc_ids` and `lengths` describe the chunks in order, for masking attention between them.
    Other columns are ignored, and empty input returns no sequences.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            padded.alias("ids"),
        )
    )


def _collect_length_histogram(lengths: DataFrame, window: int) -> np.ndarray:
    length = col("length")
    histogram = np.zeros(window + 1, np.int64)
    for size, count in (
        lengths.groupBy(when(length.between(1, window), length)).count().collect()
    ):
        if size is None:
            raise ValueError(f"{count} pieces do not have a length from 1 to {window}")
        histogram[size] = count
    return histogram


def _chunk_batches(
    vocabulary: Vocabulary, end_id: int, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        token_counts = np.diff(offsets)
        chunk_counts = -(-token_counts // window)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = expand_ranges(np.zeros_like(chunk_counts), chunk_counts) * window
        chunk_offsets = np.append(offsets[doc_indices] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(chunk_offsets),
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary_array(ids.astype("<u4", copy=False), chunk_offsets),
            }
        )
