"""Lightweight file operations on shared storage, using Spark's URI schemes and credentials."""

import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


class SharedPath:
    """A file or folder on any file system that the session can write tables to."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def children_descending(self) -> Iterator[str]:
        """Yield child names in descending order, or nothing if this folder does not exist."""
        pattern = SharedPath(self._spark, f"{escape_glob(self._path.toString())}/*")
        sorted_statuses = self._files.globStatus(pattern._path) or ()
        return (status.getPath().getName() for status in reversed(sorted_statuses))

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def is_empty_folder(self) -> bool:
        """Return whether this path is an empty folder."""
        return self._files.isDirectory(self._path) and not any(
            self.children_descending()
        )

    def uri(self) -> str:
        """Return the percent-encoded URI, qualified against the session's default file system."""
        return self._files.makeQualified(self._path).toUri().toString()

    def absolute(self) -> str:
        """Return the absolute path, independent of the working directory."""
        path = (
            self._path
            if self._path.isAbsolute()
            else self._files.makeQualified(self._path)
        )
        return path.toString()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file. Fails if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        hadoop_fs = self._spark._jvm.org.apache.hadoop.fs
        # Unlike FileSystem.rename, FileUtil.rename never nests a folder inside an existing target.
        empty_options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 0
        )
        try:
            hadoop_fs.FileUtil.rename(
                self._files, self._path, target._path, empty_options
            )
        except Py4JJavaError as error:
            if target.exists():
                raise FileExistsError(
                    f"{target.uri()} was written by another job"
                ) from error
            if not self.exists():
                raise FileNotFoundError(self.uri()) from error
            raise

    def create_temporary(self) -> None:
        """Create a new folder at this path and register it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def release_temporary(self) -> None:
        """Delete the folder immediately. No-op unless it was created by `create_temporary`."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)
