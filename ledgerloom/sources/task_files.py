"""Write custom-format files from tasks, with a commit protocol like that of Spark's writers."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerloom.formats.limits import CHUNK_BYTES
from ledgerloom.sources.folders import move_files, open_storage
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.shared_path import SharedPath

# Serializes a partition's record batches into files, each an iterable of byte chunks.
BatchSerializer = Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable[bytes]]]


def write_files(
    rows: DataFrame, output_dir: str, extension: str, serializer: BatchSerializer
) -> int:
    """Serialize each partition to files in a new directory and return the file count.

    Each task attempt writes uniquely named files to a sibling staging directory and returns their
    names as rows. Spark commits the rows of one attempt per task, and only the files they list
    are moved to `output_dir`. Failed, retried or speculative attempts leave no extra files there.
    """
    spark = rows.sparkSession
    staging_dir = f"{output_dir.rstrip('/')}.attempts-{uuid.uuid4().hex}"
    if SharedPath(spark, output_dir).exists():
        raise FileExistsError(output_dir)
    SharedPath(spark, staging_dir).create_temporary()
    try:
        write_partition = partial(
            _attempt, *open_storage(spark, staging_dir), extension, serializer
        )
        return move_files(
            materialize(rows.mapInArrow(write_partition, "path string")),
            staging_dir,
            output_dir,
        )
    finally:
        SharedPath(spark, staging_dir).release_temporary()


def _attempt(
    filesystem: fs.FileSystem,
    prefix: str,
    extension: str,
    serializer: BatchSerializer,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for file_index, chunks in enumerate(serializer(batches)):
        filename = f"part-{partition_id:05d}-{file_index:03d}-{attempt_id}.{extension}"
        with filesystem.open_output_stream(
            prefix + filename, None, CHUNK_BYTES
        ) as file:
            file.writelines(chunks)
        yield pa.record_batch({"path": [filename]})
