"""Lazily list a single folder from within a task, returning names as raw bytes."""

import os
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial

from pyarrow import fs

from ledgerloom.sources.stored_files import resolve_s3_options, storage_of

# An entry's name, its kind ('file' or 'folder') and, for files, the size and version stamp. The
# stamp changes on every write and is None if the storage does not provide one.
ListingEntry = tuple[bytes, str, int | None, str | None]

_SURROGATE_ESCAPE_PATTERN = re.compile("[\udc80-\udcff]")


def escape_invalid_utf8(name: bytes) -> str:
    """Decode a name as UTF-8, percent-encoding each invalid byte (e.g. '%CE')."""
    decoded = name.decode(errors="surrogateescape")
    return _SURROGATE_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]) & 0xFF:02X}", decoded
    )


def lister(
    root_uri: str, settings: dict[str, str]
) -> Callable[[bytes], Iterator[ListingEntry]]:
    """Return a function that lists a folder given its root-relative path (e.g. b'' or b'a/b/').

    Mounted folders are scanned lazily, and S3 listings are paginated if boto3 is installed.
    All other cases fall back to PyArrow, which loads a folder's full listing into memory.
    """
    filesystem, prefix = storage_of(root_uri, settings)
    if isinstance(filesystem, fs.LocalFileSystem):
        return partial(_entry_by_entry, prefix.encode())
    if filesystem.type_name == "s3":
        bucket, _, root_key = prefix.partition("/")
        with suppress(ImportError):
            client = _create_s3_client(resolve_s3_options(bucket, settings))
            return partial(_list_s3_paginated, client, bucket, root_key)
    return partial(_list_with_pyarrow, filesystem, prefix)


def _entry_by_entry(prefix: bytes, folder: bytes) -> Iterator[ListingEntry]:
    with suppress(FileNotFoundError), os.scandir(prefix + folder) as entries:
        for entry in entries:
            # Only follow symlinks to files, since a symlink to a folder could create a cycle.
            if entry.is_symlink() and not os.path.isfile(entry.path):
                continue
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    yield entry.name, "folder", None, None
                elif entry.is_file():
                    # Include ctime because copy tools can preserve mtime but cannot reset ctime.
                    file_stat = entry.stat()
                    version_stamp = f"{file_stat.st_mtime_ns} {file_stat.st_ctime_ns}"
                    yield entry.name, "file", file_stat.st_size, version_stamp


def _list_s3_paginated(
    client, bucket: str, root_key: str, folder: bytes
) -> Iterator[ListingEntry]:
    key_prefix = root_key + folder.decode()
    paginator = client.get_paginator("list_objects_v2")
    for page in paginator.paginate(Bucket=bucket, Prefix=key_prefix, Delimiter="/"):
        for subfolder in page.get("CommonPrefixes", ()):
            yield subfolder["Prefix"][
                len(key_prefix) : -1
            ].encode(), "folder", None, None
        for s3_object in page.get("Contents", ()):
            # Skip the empty placeholder object that some tools create to represent a folder.
            if s3_object["Key"] != key_prefix:
                name = s3_object["Key"][len(key_prefix) :].encode()
                yield name, "file", s3_object["Size"], s3_object.get("ETag")


def _list_with_pyarrow(
    filesystem: fs.FileSystem, prefix: str, folder: bytes
) -> Iterator[ListingEntry]:
    selector = fs.FileSelector(prefix + folder.decode(), allow_not_found=True)
    for info in filesystem.get_file_info(selector):
        version_stamp = str(info.mtime_ns) if info.is_file and info.mtime_ns else None
        yield info.base_name.encode(), (
            "file" if info.is_file else "folder"
        ), info.size, version_stamp


def _create_s3_client(options: dict[str, str]):
    import boto3

    endpoint = options.get("endpoint_override")
    if endpoint and "://" not in endpoint:
        endpoint = f"{options['scheme']}://{endpoint}"
    return boto3.client(
        "s3",
        aws_access_key_id=options.get("access_key"),
        aws_secret_access_key=options.get("secret_key"),
        aws_session_token=options.get("session_token"),
        region_name=options.get("region"),
        endpoint_url=endpoint,
    )
