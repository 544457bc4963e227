"""Buffered streams for reading files on shared storage from Spark tasks."""

import io
import re
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

from pyarrow import NativeFile, OSFile, fs
from pyspark.sql import SparkSession

_READ_AHEAD_BYTES = 2**18

# Maps Hadoop S3 connection settings (without the 'fs.s3a.' prefix) to PyArrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_SSL_ENABLED_KEY = "connection.ssl.enabled"


class StorageError(RuntimeError):
    """A storage failure, as opposed to a bad file. Fails the task so that Spark retries it."""


def get_storage_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's S3 credentials and endpoints.

    These are serialized with tasks and are never stored in a table.
    """
    key_pattern = "|".join(map(re.escape, [*_S3_OPTIONS, _S3_SSL_ENABLED_KEY]))
    pattern = rf"^fs\.s3a\.(?:bucket\..+\.)?(?:{key_pattern})$"
    s3_conf = spark._jsc.hadoopConfiguration().getValByRegex(pattern)
    # Iterating over a Java map ends with an exception that is slow to transfer through Py4J.
    return {name: s3_conf[name] for name in s3_conf.keySet().toArray()}


def storage_of(uri: str, settings: dict[str, str]) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute, percent-encoded URI to a filesystem and a path ending in '/'.

    PyArrow falls back to the environment for options not provided by `get_storage_settings`.
    """
    parts = urlsplit(uri)
    if parts.scheme == "file":
        filesystem = fs.LocalFileSystem()
        path = unquote(parts.path)
    elif parts.scheme in ("s3", "s3a") and (
        filesystem := _create_s3_filesystem(parts.netloc, settings)
    ):
        path = parts.netloc + unquote(parts.path)
    else:
        scheme = "s3" if parts.scheme == "s3a" else parts.scheme
        filesystem, path = fs.FileSystem.from_uri(
            parts._replace(scheme=scheme).geturl()
        )
    return filesystem, path.rstrip("/") + "/"


def open_stored_file(filesystem: fs.FileSystem, path: bytes) -> BinaryIO:
    """Open a file as a seekable stream.

    `FileNotFoundError` and `PermissionError` propagate; any other `OSError` is wrapped in
    `StorageError`.
    """
    try:
        # Only locally mounted files can have non-UTF-8 names.
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        file = OSFile(path) if is_local else filesystem.open_input_file(path.decode())
        return io.BufferedReader(_StoredFile(file), _READ_AHEAD_BYTES)
    except (FileNotFoundError, PermissionError):
        raise
    except OSError as error:
        raise StorageError(path) from error


def resolve_s3_options(bucket: str, settings: dict[str, str]) -> dict[str, str]:
    """Return PyArrow S3 options for a bucket, preferring per-bucket settings to global ones."""

    def get_setting(name: str) -> str:
        return settings.get(
            f"fs.s3a.bucket.{bucket}.{name}", settings.get(f"fs.s3a.{name}", "")
        )

    options = {
        option: value
        for name, option in _S3_OPTIONS.items()
        if (value := get_setting(name))
    }
    is_ssl_disabled = get_setting(_S3_SSL_ENABLED_KEY).lower() == "false"
    return options and {**options, "scheme": "http" if is_ssl_disabled else "https"}


def _create_s3_filesystem(
    bucket: str, settings: dict[str, str]
) -> fs.FileSystem | None:
    if not (options := resolve_s3_options(bucket, settings)):
        return None
    if not options.keys() & {"region", "endpoint_override"}:
        options["region"] = fs.resolve_s3_region(bucket)
    return fs.S3FileSystem(**options)


class _StoredFile(io.RawIOBase):
    def __init__(self, file: NativeFile):
        self._file = file
        self._size = file.size()
        self._at = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._at, self._size)[whence]) < 0:
            raise OSError("The file is too short")
        self._at = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        num_bytes = max(min(len(buffer), self._size - self._at), 0)
        try:
            data = self._file.read_at(num_bytes, self._at) if num_bytes else b""
        except OSError as error:
            raise StorageError(f"A read failed at byte {self._at}") from error
        buffer[: len(data)] = data
        self._at += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()
