"""Operators for tables that store arbitrarily long texts as ordered, size-bounded chunks.

Each text has one row per chunk, keyed by `path` and `text_no`. `piece_no` is the 0-based chunk
index and `is_last` flags the final chunk. Concatenating `content` in order, with no separator,
restores the text. Most texts fit in a single chunk.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerloom.formats.limits import HELD_BYTES, TOO_LARGE_MESSAGE
from ledgerloom.operators.sizing import get_max_value_bytes

CHUNK_COLUMNS = ("text_no", "piece_no", "is_last")
# Spark reads Parquet in batches of 4,096 rows regardless of row size; this caps a batch at 64 MiB.
TEXT_CHUNK_BYTES = 2**14

_TOO_LARGE_VALUES = {
    "status": "too_large",
    "content": TOO_LARGE_MESSAGE,
    "detail": TOO_LARGE_MESSAGE,
}


def is_single_chunk() -> Column:
    """Return whether a chunk contains its entire text."""
    return (col("piece_no") == 0) & col("is_last")


def colocate_and_sort_chunks(chunks: DataFrame) -> DataFrame:
    """Put each text's chunks in one partition, in order. Only multi-chunk texts are shuffled."""
    repartitioned = chunks.filter(~is_single_chunk()).repartition("path", "text_no")
    sorted_chunks = repartitioned.sortWithinPartitions("path", "text_no", "piece_no")
    return chunks.filter(is_single_chunk()).union(sorted_chunks)


def reassemble_texts(sorted_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per text.

    The input must come directly from a decoder or `colocate_and_sort_chunks`. Other columns are
    taken from the last chunk. A text larger than the session's `get_max_value_bytes` would crash
    its executor, so it gets `status` 'too_large' and must be read in chunks instead.
    """
    schema = sorted_chunks.drop(*CHUNK_COLUMNS).schema
    concat_chunks = partial(
        _concat_chunks, schema.names, get_max_value_bytes(sorted_chunks.sparkSession)
    )
    return sorted_chunks.mapInArrow(concat_chunks, schema)


def _concat_chunks(
    columns: list[str], max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate chunks in a buffer shared with Arrow, so each text is in memory only once."""
    data, offsets, text_bytes = bytearray(), [0], 0
    for batch in batches:
        projected = batch.select(columns)
        last_indices = []
        chunks = batch["content"].cast(pa.binary()).fill_null(b"").to_pylist()
        for index, (chunk, is_last) in enumerate(
            zip(chunks, batch["is_last"].to_pylist())
        ):
            if (text_bytes := text_bytes + len(chunk)) <= max_bytes:
                data += chunk
            if not is_last:
                continue
            if text_bytes > max_bytes:
                del data[offsets[-1] :]
                yield _mark_too_large(projected.slice(index, 1))
            else:
                offsets.append(len(data))
                last_indices.append(index)
            text_bytes = 0
            if len(data) > HELD_BYTES:
                yield _with_content(projected.take(last_indices), offsets, data)
                data, offsets, last_indices = bytearray(), [0], []
        if last_indices:
            yield _with_content(projected.take(last_indices), offsets, data)
            data, offsets = data[offsets[-1] :], [0]


def _with_content(
    batch: pa.RecordBatch, offsets: list[int], data: bytearray
) -> pa.RecordBatch:
    validity = batch["content"].is_valid()
    offset_array = pa.array(offsets, pa.int32())
    buffers = [validity.buffers()[1], offset_array.buffers()[1], pa.py_buffer(data)]
    content = pa.Array.from_buffers(pa.string(), len(batch), buffers).cast(
        batch["content"].type
    )
    return batch.set_column(
        batch.schema.get_field_index("content"), batch.field("content"), content
    )


def _mark_too_large(row: pa.RecordBatch) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [row.to_pylist()[0] | _TOO_LARGE_VALUES], row.schema
    )
