"""Publish versioned exports to a stable path for downstream consumers."""

from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from ledgerloom.sources.folders import EXPORT_MARKER, FolderTree, move_files
from ledgerloom.sources.shared_path import SharedPath

# Object stores, where renaming a folder means copying each of its files.
COPYING_SCHEMES = ("s3:", "s3a:", "gs:")


@dataclass(frozen=True)
class Export:
    """A single `version` of the export at `location`.

    Files are staged under the sibling folder `_<name>.versions` and marked complete with `seal`.
    Once the version is committed, `finish` publishes it and archives the previous export.
    Nothing is deleted, and an uncommitted version does not affect the published export.
    """

    spark: SparkSession
    location: str
    version: str

    @property
    def draft(self) -> str:
        """The staging folder for this version's files."""
        parent, separator, name = self.location.rstrip("/").rpartition("/")
        return f"{parent}{separator}_{name}.versions/{self.version}"

    def seal(self) -> None:
        """Mark the staged version as complete. Fails if `location` contains non-export data."""
        destination = SharedPath(self.spark, self.location)
        if destination.exists() and not (
            self._is_export(self.location) or destination.is_empty_folder()
        ):
            raise FileExistsError(
                f"{self.location} exists and is not an earlier export"
            )
        self._marker(self.draft).write_text("")

    def finish(self) -> None:
        """Publish the sealed version if it has not been published yet.

        Idempotent: marker files track progress, so any caller can retry after a crash.
        """
        # Check this first: once the staging folder is gone, `location` may hold this same version.
        has_previous_export = self._is_export(self.location)
        if not self._is_export(self.draft):
            return
        if (
            has_previous_export
            or SharedPath(self.spark, self.location).is_empty_folder()
        ):
            with suppress(FileExistsError, FileNotFoundError):
                self._move(self.location, f"{self.draft}-replaced")
        try:
            self._move(self.draft, self.location)
        except (FileExistsError, FileNotFoundError):
            if self._is_export(self.draft):
                raise

    def _move(self, source: str, target: str) -> None:
        """Rename a folder. On object stores, move its files on the executors, then its marker."""
        if not SharedPath(self.spark, source).uri().startswith(COPYING_SCHEMES):
            SharedPath(self.spark, source).move_to(SharedPath(self.spark, target))
            return
        files_df = (
            FolderTree(self.spark, source).files().filter(col("path") != EXPORT_MARKER)
        )
        if not self._is_export(target):
            move_files(files_df, source, target)
        self._marker(source).move_to(self._marker(target))

    def _marker(self, folder: str) -> SharedPath:
        return SharedPath(self.spark, f"{folder}/{EXPORT_MARKER}")

    def _is_export(self, folder: str) -> bool:
        return self._marker(folder).exists()
