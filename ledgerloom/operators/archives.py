"""Expand archives into DataFrames of their member files. Every archive type is read as ZIP.

Each member row holds the byte range of its compressed data, and the decoding task reads only that
range. This distributes an archive's members across tasks without storing or shuffling any
decompressed data.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import count
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    inline_outer,
    length,
    lit,
    sha2,
    struct,
    try_element_at,
    when,
)

from ledgerloom.formats.limits import CHUNK_BYTES, read_range
from ledgerloom.formats.zip_entries import (
    Entry,
    read_raw_member,
    read_central_directory,
    iter_member_chunks,
)
from ledgerloom.functions.paths import ARCHIVE_TYPES, DOCUMENT_TYPES, file_type
from ledgerloom.operators.decoding import (
    CONTENT_COLUMNS,
    select_path_and_content,
    decode_files,
    status_from_error,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import keep_first_per_key
from ledgerloom.operators.sizing import OPEN_COST_BYTES, estimate_task_count
from ledgerloom.sources.folders import open_storage
from ledgerloom.sources.scratch import (
    materialize,
    materialize_with_stats,
    create_scratch_folder,
)
from ledgerloom.sources.shared_path import SharedPath
from ledgerloom.sources.stored_files import StorageError

# Adjacent members are grouped into splits (the `share` column) of roughly this estimated cost.
SHARE_BYTES = 8 * 2**20
# Inline or nested archives up to this size are unpacked by a single task.
ENCLOSED_BYTES = 2**20

_CONTENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CONTENT_COLUMNS.items()
)
_MEMBER_SCHEMA = (
    "name string, size_bytes bigint, sha256 string, entry_no bigint, share bigint"
)


def is_archive() -> Column:
    """Return whether a row's `path` has an archive file type."""
    return file_type(col("path")).isin(*ARCHIVE_TYPES)


def unpack_archives(
    archives: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Return a files DataFrame with one row per archive member, at the path 'archive/member'.

    Every member gets `size_bytes` and `sha256`, regardless of size. Members of the given file
    `types` (all by default) can be decoded like any other file. Members inherit the archive's
    other columns, and its path as `archive_path`. Duplicate names keep the last entry. An archive
    that cannot be fully read produces one row at its own path, with the reason in `error`.

    Inline (`body`) and nested archives do not support range reads. Small ones are unpacked in a
    single task, with each member's compressed bytes stored inline. Large ones are first staged in
    the shared checkpoint folder, then distributed like any other archive.
    """
    endings = ("",) if types is None else tuple(f".{extension}" for extension in types)
    archives = archives.drop("archive_path", "error").withColumnRenamed(
        "path", "archive_path"
    )
    needs_staging = _embedded_archive_bytes(archives) > ENCLOSED_BYTES
    members = _read_members(archives.filter(~needs_staging), endings)
    if not (large_archives := archives.filter(needs_staging)).isEmpty():
        members = _union_files(
            members, _read_members(_stage_archives(large_archives), endings)
        )
    return (
        members.filter(col("name").isNull() | ~col("name").endswith("/"))
        .withColumn("path", concat_ws("/", "archive_path", "name"))
        .drop("name", "entry_no", "share")
    )


def _embedded_archive_bytes(archives: DataFrame) -> Column:
    """Return the size of a nested or inline archive, or 0 for a standalone file."""
    sizes = {
        "zip_entries": try_element_at("zip_entries", lit(-1))["size_bytes"],
        "body": length("body"),
    }
    return coalesce(
        *(sizes[name] for name in sizes if name in archives.columns), lit(0)
    )


def _stage_archives(archives: DataFrame) -> DataFrame:
    """Copy archives to a scratch `location`. Each task attempt writes to unique file names."""
    spark = archives.sparkSession
    folder = create_scratch_folder(spark)
    root, (storage, prefix) = SharedPath(spark, folder).uri(), open_storage(
        spark, folder
    )

    def copy_archive(archive: BinaryIO) -> Iterator[tuple]:
        name = uuid.uuid4().hex
        try:
            with storage.open_output_stream(prefix + name, None, CHUNK_BYTES) as file:
                file.writelines(read_range(archive))
        except OSError as error:
            raise StorageError(prefix + name) from error
        yield ({"root": root, "path": name.encode()},)

    staged = decode_files(
        archives, copy_archive, f"location {CONTENT_COLUMNS['location']}"
    )
    return materialize(staged.drop("error"))


def _read_members(archives: DataFrame, endings: tuple[str, ...]) -> DataFrame:
    members = decode_files(
        archives,
        partial(_members, endings=endings),
        f"{_MEMBER_SCHEMA}, {_CONTENT_SCHEMA}",
        arguments=list(CONTENT_COLUMNS),
    )
    if "location" in archives.columns:
        return _distribute_members(members, may_carry_bytes="body" in archives.columns)
    return members.drop("location")


def _union_files(files: DataFrame, other_files: DataFrame) -> DataFrame:
    return files.unionByName(other_files, allowMissingColumns=True)


def _members(
    file: BinaryIO,
    body: bytes | None,
    location: dict | None,
    zip_entries: list[dict] | None,
    endings: tuple[str, ...],
) -> Iterator[tuple]:
    """Yield member rows, deferring checksums only for standalone archives with multiple splits."""
    is_standalone = body is None and not zip_entries
    if is_standalone and any(
        split_id for split_id, _, _ in _assign_entries_to_splits(file)
    ):
        for entry_no, (split_id, name, entry) in enumerate(
            _assign_entries_to_splits(file)
        ):
            yield name, entry.size_bytes, None, entry_no, split_id, None, location, [
                entry._asdict()
            ]
        return
    entries = list(read_central_directory(file))
    latest_by_name = {
        name: (entry, _sha256(iter_member_chunks(file, entry)))
        for name, entry in entries
    }
    for name, (entry, checksum) in latest_by_name.items():
        if is_standalone:
            content = None, location, [entry._asdict()]
        elif name.lower().endswith(endings):
            compressed, inline_entry = read_raw_member(file, entry)
            content = compressed, None, [inline_entry._asdict()]
        else:
            content = None, None, None
        yield name, entry.size_bytes, checksum, None, 0, *content


def _assign_entries_to_splits(file: BinaryIO) -> Iterator[tuple[int, str, Entry]]:
    cost_bytes = 0
    for name, entry in read_central_directory(file):
        yield cost_bytes // SHARE_BYTES, name, entry
        cost_bytes += entry.size_bytes + OPEN_COST_BYTES


def _sha256(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
    return digest.hexdigest()


def _distribute_members(members: DataFrame, may_carry_bytes: bool) -> DataFrame:
    """Materialize member offsets, compute deferred checksums and repartition by split."""
    needs_checksum = col("entry_no").isNotNull()
    is_inline = col("location").isNull()
    total_cost = F.sum(col("size_bytes").cast("double") + OPEN_COST_BYTES)
    members, stats = materialize_with_stats(
        members, total_cost, F.count("*"), count_if(needs_checksum)
    )
    cost_bytes, n_members, n_deferred = stats
    n_partitions = estimate_task_count(members.sparkSession, cost_bytes, n_members)

    def repartition_by_split(df: DataFrame) -> DataFrame:
        partitioned = df.repartition(n_partitions, "archive_path", "share")
        return partitioned.sortWithinPartitions("location", "zip_entries")

    if n_deferred:
        checksummed = _with_checksums(
            repartition_by_split(members.filter(needs_checksum))
        )
        members = members.filter(~needs_checksum).unionByName(
            checksummed, allowMissingColumns=True
        )
    if not may_carry_bytes:
        return repartition_by_split(members)
    return repartition_by_split(members.filter(~is_inline)).union(
        members.filter(is_inline)
    )


def _with_checksums(members: DataFrame) -> DataFrame:
    """Add member checksums. An archive with a corrupt member is reduced to a single error row."""
    checksummed = decode_files(
        members.drop("sha256", "error").withColumn("content", struct(*CONTENT_COLUMNS)),
        lambda member: [(_sha256(read_range(member)),)],
        "sha256 string",
    )
    archive_key = struct("archive_path", "content.location").alias("archive")
    checksummed = materialize(
        checksummed.select("*", "content.*", archive_key).drop("content")
    )
    errors = keep_first_per_key(
        checksummed.filter(col("error").isNotNull()), ["archive"], ["entry_no"]
    )
    errors = materialize(errors.drop("name", "size_bytes", *CONTENT_COLUMNS))
    valid_members = lookup_join(
        checksummed, errors.select("archive"), "archive", salt_by="name", how="anti"
    )
    deduplicated = keep_first_per_key(
        valid_members, ["archive", "name"], [desc("entry_no")]
    )
    return deduplicated.unionByName(errors, allowMissingColumns=True).drop("archive")


def describe_members(archives: DataFrame) -> DataFrame:
    """Return each member's type, size, checksum and status without shuffling its content."""
    return unpack_archives(archives, types=()).select(
        "path",
        "archive_path",
        file_type(col("path")).alias("file_type"),
        "size_bytes",
        "sha256",
        status_from_error(col("error")).alias("status"),
    )


def member_ranges(archives: DataFrame) -> DataFrame:
    """Return each member's byte range in its stored archive, for range reads by other tools.

    `offset` points to the member's header, and `method` is the ZIP compression method code.
    An unreadable archive produces one row with the status 'error'.
    """
    return unpack_archives(archives, types=()).select(
        "path",
        "archive_path",
        inline_outer("zip_entries"),
        "sha256",
        status_from_error(col("error")).alias("status"),
    )


def unpack_nested(archives: DataFrame) -> DataFrame:
    """Recursively unpack nested archives into a files DataFrame with `depth` and `error`.

    Returns the non-archive members, of which documents can be decoded, and the unreadable archives
    at every level. Each level runs as one Spark job over a materialized table, so inner archives
    are distributed across the cluster. An archive identical to one of its ancestors is marked
    unreadable, which prevents infinite recursion on self-containing archives.
    """
    # A streamed root archive has no checksum, so a cycle through it is detected one level deeper.
    root_checksum = sha2("body", 256) if "body" in archives.columns else lit("")
    pending = select_path_and_content(archives).withColumn(
        "around", array(root_checksum)
    )
    has_error = col("error").isNotNull()
    is_cycle = is_archive() & array_contains("around", col("sha256"))
    error = coalesce("error", when(is_cycle, "The archive holds itself"))
    levels = []
    for depth in count(1):
        members = unpack_archives(pending, DOCUMENT_TYPES + ARCHIVE_TYPES)
        level = materialize(
            members.select(
                *select_path_and_content(members).columns,
                when(col("sha256").isNull(), depth - 1).otherwise(depth).alias("depth"),
                error.alias("error"),
                array_append("around", col("sha256")).alias("around"),
            )
        )
        levels.append(level.filter(has_error | ~is_archive()).drop("around"))
        pending = level.filter(~has_error & is_archive()).drop("depth")
        if pending.isEmpty():
            return reduce(_union_files, levels)
