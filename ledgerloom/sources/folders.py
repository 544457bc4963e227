"""Distributed listing of a folder tree into a DataFrame of files.

Spark's `binaryFile` source is unsuitable here: it skips empty files and names that start with
'.' or '_', holds the whole listing in one process, and rejects files over 2 GB. Each row holds
a file's `location` rather than its content, which the decoding task streams from storage.
`location` has the raw bytes of the file name, and `path` is their `escape_invalid_utf8` form.
"""

import posixpath
from collections import deque
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    every,
    lit,
    struct,
    when,
    xxhash64,
)

from ledgerloom.operators.columns import union_all
from ledgerloom.operators.sizing import OPEN_COST_BYTES, estimate_task_count
from ledgerloom.sources.listing import ListingEntry, lister, escape_invalid_utf8
from ledgerloom.sources.scratch import materialize_with_stats
from ledgerloom.sources.shared_path import SharedPath
from ledgerloom.sources.stored_files import storage_of, get_storage_settings

# Each task lists up to this many folders and returns any others it finds for redistribution.
FOLDERS_PER_TASK = 4_000
# Empty marker file that distinguishes an export from a folder of unrelated files.
EXPORT_MARKER = "_EXPORT"

_ENTRY_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "exact": pa.binary(),
        "kind": pa.string(),
        "size_bytes": pa.int64(),
        "stamp": pa.string(),
    }
)
_ENTRY_DDL = "path string, exact binary, kind string, size_bytes bigint, stamp string"
_BATCH_ROWS = 10_000


class FolderTree:
    """A recursive listing of all files under a root folder.

    Raises if the root is not a folder or permission to list any folder is denied, so a partial
    listing is never mistaken for a complete one.
    """

    def __init__(
        self, spark: SparkSession, root: str, folders_per_task: int = FOLDERS_PER_TASK
    ):
        self._spark = spark
        self._uri = SharedPath(spark, root).uri()
        filesystem, prefix = open_storage(spark, root)
        if filesystem.get_file_info(prefix).type != fs.FileType.Directory:
            raise NotADirectoryError(f"Not a folder: {root}")
        self._work_bytes = self._n_files = 0
        lister_factory = partial(lister, self._uri, get_storage_settings(spark))
        walk = partial(_walk_folders, lister_factory, folders_per_task)
        self._files = union_all(self._list(walk, folders_per_task))
        self.listing = self._files.select("path", "size_bytes")

    def _list(self, walk: partial, folders_per_task: int) -> Iterator[DataFrame]:
        """List the tree in passes, repartitioning the unvisited folders after each pass."""
        parallelism = self._spark.sparkContext.defaultParallelism
        kind = col("kind")
        pending_df = self._spark.range(1, numPartitions=1).select(
            lit(b"").alias("exact")
        )
        while True:
            entries_df, (n_folders, n_files, work_bytes, n_denied, denied_path) = (
                materialize_with_stats(
                    pending_df.mapInArrow(walk, _ENTRY_DDL),
                    count_if(kind == "folder"),
                    count_if(kind == "file"),
                    F.sum(col("size_bytes") + OPEN_COST_BYTES),
                    count_if(kind == "denied"),
                    F.min(when(kind == "denied", col("path"))),
                )
            )
            if n_denied:
                raise PermissionError(
                    f"{n_denied} folders may not be listed, such as {denied_path!r}"
                )
            self._n_files += n_files
            self._work_bytes += work_bytes or 0
            yield entries_df.filter(kind == "file")
            if not n_folders:
                return
            n_partitions = min(
                n_folders, max(parallelism, 10 * n_folders // folders_per_task)
            )
            pending_df = (
                entries_df.filter(kind == "folder")
                .select("exact")
                .repartition(n_partitions, "exact")
            )

    def files(self) -> DataFrame:
        """Return `(path, location)` rows, partitioned by workload. `path` is root-relative."""
        n_partitions = estimate_task_count(self._spark, self._work_bytes, self._n_files)
        return _add_location(self._files.repartition(n_partitions, "path"), self._uri)

    def files_at(self, paths_df: DataFrame) -> DataFrame:
        """Return the `files` whose `path` is in `paths_df`, repartitioned for their total size."""
        work_bytes = F.sum(col("size_bytes") + OPEN_COST_BYTES)
        matched_df, stats = materialize_with_stats(
            self._files.join(paths_df, "path", "left_semi"), work_bytes, count("*")
        )
        return _add_location(
            matched_df.repartition(estimate_task_count(self._spark, *stats), "path"),
            self._uri,
        )

    def revisions(self) -> DataFrame:
        """Return one row per `path`, with a `revision` hash that changes on every write to it.

        No files are opened. The revision is null if the storage provides no timestamp or ETag.
        """
        metadata_hash = xxhash64(
            lit(self._uri.rstrip("/")), "exact", "size_bytes", "stamp"
        )
        revision = when(every(col("stamp").isNotNull()), bit_xor(metadata_hash))
        return self._files.groupBy("path").agg(revision.alias("revision"))


def read_data_files(spark: SparkSession, root: str) -> DataFrame:
    """List a single file, or all files under a folder except marker and checksum files."""
    filesystem, prefix = open_storage(spark, root)
    if (root_info := filesystem.get_file_info(prefix.rstrip("/"))).is_file:
        path_columns = {
            "path": lit(root_info.base_name),
            "exact": lit(root_info.base_name.encode()),
        }
        file_df = spark.range(1, numPartitions=1).withColumns(path_columns)
        return _add_location(
            file_df, SharedPath(spark, root).uri().rpartition("/")[0] + "/"
        )
    is_metadata_file = col("path").rlike(
        rf"(?:\A|/)(?:_SUCCESS|{EXPORT_MARKER}|\.[^/]*\.crc)\z"
    )
    return FolderTree(spark, root).files().filter(~is_metadata_file)


def open_storage(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to a file system usable in tasks and a path prefix ending in '/'."""
    return storage_of(SharedPath(spark, root).uri(), get_storage_settings(spark))


def move_files(files: DataFrame, source: str, target: str) -> int:
    """Move each `path` from `source` to `target` on the executors and return the file count.

    Files that have already been moved are skipped, so task retries are safe.
    """
    filesystem, source_prefix = open_storage(files.sparkSession, source)
    _, target_prefix = open_storage(files.sparkSession, target)

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        create_folder = cache(filesystem.create_dir)
        for batch in batches:
            for path in batch["path"].to_pylist():
                create_folder(posixpath.dirname(target_prefix + path))
                try:
                    filesystem.move(source_prefix + path, target_prefix + path)
                except OSError:
                    source_info, target_info = filesystem.get_file_info(
                        [source_prefix + path, target_prefix + path]
                    )
                    if source_info.is_file or not target_info.is_file:
                        raise
            yield batch

    return files.select("path").mapInArrow(move_partition, "path string").count()


def _add_location(files: DataFrame, root_uri: str) -> DataFrame:
    location = struct(lit(root_uri).alias("root"), col("exact").alias("path"))
    return files.select("path", location.alias("location"))


def _walk_folders(
    lister_factory: Callable[[], Callable],
    budget: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    queue = deque(folder for batch in batches for folder in batch["exact"].to_pylist())
    entries = _entries(lister_factory(), queue, budget - len(queue))
    while batch_rows := list(islice(entries, _BATCH_ROWS)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _ENTRY_ARROW_TYPE))


def _entries(
    list_children: Callable[[bytes], Iterator[ListingEntry]], queue: deque, budget: int
) -> Iterator[tuple]:
    """Traverse the queued folders and up to `budget` subfolders, breadth-first.

    Yields an entry for each file, each unvisited folder and each folder with a permission error.
    """
    while queue:
        folder = queue.popleft()
        try:
            for name, kind, size, version_stamp in list_children(folder):
                if kind == "file":
                    yield escape_invalid_utf8(
                        folder + name
                    ), folder + name, kind, size, version_stamp
                elif budget > 0:
                    budget -= 1
                    queue.append(folder + name + b"/")
                else:
                    yield None, folder + name + b"/", kind, None, None
        except PermissionError:
            yield escape_invalid_utf8(folder.rstrip(b"/")), folder, "denied", None, None
