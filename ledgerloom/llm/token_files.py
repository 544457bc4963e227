"""Read and write a corpus as flat files of token ids that a training job can memory-map.

The corpus is range-partitioned by ascending document id. Each part has three little-endian
arrays: `<part>.tokens` (uint16 token ids if the vocabulary fits, otherwise uint32),
`<part>.offsets` (uint64, one more entry than the part has documents) and `<part>.docs` (int64
document ids). The Parquet table `manifest` lists each part with its `base`, the number of
tokens before it. The manifest is written last; files that it does not list, such as those
from a failed attempt, do not belong to the corpus.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from ledgerloom.llm.support.arrays import (
    SLICE_BYTES,
    slice_text_batches,
    to_binary_array,
)
from ledgerloom.llm.support.tables import text_hash, select_texts
from ledgerloom.llm.support.tokenizing import Vocabulary
from ledgerloom.sources.folders import open_storage
from ledgerloom.sources.shared_path import SharedPath, escape_glob

_PART_SCHEMA = "part bigint, name string, dtype string, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    parts: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append `end_id`, and write the tokens in document id order.

    Every row is a document: a null or empty text encodes to just `end_id`, null ids sort first,
    and rows with duplicate ids are ordered by text hash. Other columns are ignored, and empty
    input produces an empty manifest. `parts` defaults to Spark's number of shuffle partitions.
    Each text is loaded fully into task memory, regardless of its length. Raises
    `FileExistsError` if the folder already contains a corpus.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    if SharedPath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    dtype = "<u2" if max(vocabulary.largest_id(), end_id) < 2**16 else "<u4"
    # The input partition id lets identical rows be split across ranges. A row number would too,
    # but a retried task may renumber its rows and send a boundary row to a different range.
    texts = select_texts(docs, id_col, text_col).withColumn(
        "origin", spark_partition_id()
    )
    sort_keys = [col("doc_id"), text_hash("text"), col("origin")]
    partitioned = (
        texts.repartitionByRange(parts, *sort_keys)
        if parts
        else texts.repartitionByRange(*sort_keys)
    )
    write_partition = partial(
        _write_part, *open_storage(spark, folder), vocabulary, end_id, dtype
    )
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _PART_SCHEMA
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    manifest.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `(doc_id, start, n_tokens, ids)` for each stored document.

    `start` is the document's token offset in the corpus, and `ids` holds its token ids as
    little-endian uint32 values.
    """
    manifest = spark.read.parquet(f"{escape_glob(folder)}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        partial(_read_parts, *open_storage(spark, folder)),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _write_part(
    filesystem: fs.FileSystem,
    prefix: str,
    vocabulary: Vocabulary,
    end_id: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slices = slice_text_batches(batches)
    if (first_slice := next(slices, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    n_docs = 0
    n_tokens = 0
    name = f"{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    filesystem.create_dir(prefix)
    with (
        filesystem.open_output_stream(f"{prefix}{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{prefix}{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{prefix}{name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_slice], slices):
            ids, offsets = vocabulary.encode(batch["text"], end_id)
            token_file.write(ids.astype(dtype))
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
    entry = {
        "part": partition_id,
        "name": name,
        "dtype": dtype,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([entry])


def _read_parts(
    filesystem: fs.FileSystem, prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Object stores do not support memory mapping, so use range reads for them.
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    open_file = pa.memory_map if is_local else filesystem.open_input_file
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = prefix + part["name"]
        dtype = np.dtype(part["dtype"])
        with (
            open_file(f"{path}.tokens") as token_file,
            open_file(f"{path}.offsets") as offset_file,
            open_file(f"{path}.docs") as doc_file,
        ):
            offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
            non_null_ids = pa.array(np.frombuffer(doc_file.read(), "<i8"))
            doc_ids = pa.concat_arrays(
                [pa.nulls(part["n_docs"] - len(non_null_ids), pa.int64()), non_null_ids]
            )
            split_points = np.flatnonzero(np.diff(offsets[1:] * 4 // SLICE_BYTES)) + 1
            for start, end in pairwise([0, *split_points, part["n_docs"]]):
                slice_offsets = offsets[start : end + 1]
                buffer = token_file.read_buffer(
                    (slice_offsets[-1] - slice_offsets[0]) * dtype.itemsize
                )
                ids = np.frombuffer(buffer, dtype).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": part["base"] + slice_offsets[:-1],
                        "n_tokens": np.diff(slice_offsets),
                        "ids": to_binary_array(ids, slice_offsets - slice_offsets[0]),
                    }
                )
