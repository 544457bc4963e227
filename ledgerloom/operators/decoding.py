"""The single entry point for decoding file bytes in Python, producing rows or an error per file."""

import io
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import cache, partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.formats.limits import HELD_BYTES, TOO_LARGE_MESSAGE, ItemTooLargeError
from ledgerloom.formats.zip_entries import Entry, open_member
from ledgerloom.operators.sizing import get_max_value_bytes
from ledgerloom.sources.stored_files import (
    StorageError,
    open_stored_file,
    storage_of,
    get_storage_settings,
)

# A files DataFrame holds either each file's bytes or its storage location. For an archive member
# these refer to the enclosing archive, and `zip_entries` locates the member within it.
CONTENT_COLUMNS = {
    "body": "binary",
    "location": "struct<root string, path binary>",
    "zip_entries": f"array<struct<{', '.join(f'{name} bigint' for name in Entry._fields)}>>",
}

# Approximate size of the batches returned to the JVM, regardless of a file's uncompressed size.
_BATCH_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 256
# Error messages are truncated because they can include arbitrarily long file content.
_MAX_ERROR_LENGTH = 1000


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed `records` from readable files, and `(source_path, reason)` for rejected files."""

    records: DataFrame
    rejected: DataFrame

    @classmethod
    def split(cls, parsed: DataFrame) -> "ParsedFiles":
        """Split rows on the `error` column. Materialize `parsed` first if both outputs are used."""
        has_error = col("error").isNotNull()
        return cls(
            parsed.where(~has_error).drop("error"),
            parsed.where(has_error).select("source_path", col("error").alias("reason")),
        )


def decode_files(
    files: DataFrame,
    decoder: Callable[..., Iterable[tuple]],
    schema_ddl: str,
    arguments: Sequence[str] = (),
) -> DataFrame:
    """Replace each file's content with the rows produced by `decoder(stream, *arguments)`.

    Output rows have the `schema_ddl` columns, the file's other columns and a null `error`. A
    decoder may be lazy and fail at any point, in which case the file produces a single row with
    the reason in `error`. To guarantee this, rows are buffered until the file is fully decoded,
    and a file that overflows the buffer is read twice. A row larger than the session's
    `get_max_value_bytes` is replaced by a row with the error `TOO_LARGE_MESSAGE`.
    """
    decoded_schema = StructType.fromDDL(f"{schema_ddl}, error string")
    passthrough_schema = files.drop(*CONTENT_COLUMNS).schema
    input_columns = [
        name for name in files.columns if name in (*CONTENT_COLUMNS, *arguments)
    ]
    schema = StructType([*passthrough_schema, *decoded_schema])
    decoded_types = to_arrow_schema(decoded_schema).types
    nulls = (None,) * (len(decoded_schema) - 1)
    settings = get_storage_settings(files.sparkSession)
    max_row_bytes = get_max_value_bytes(files.sparkSession)

    def iter_rows_with_size(
        file: dict, opener: _FileOpener
    ) -> Iterator[tuple[tuple, int]]:
        with opener.open(file) as stream:
            for row in decoder(stream, *map(file.get, arguments)):
                within_limit = (
                    size := _estimate_row_bytes(row) + _ROW_OVERHEAD_BYTES
                ) <= max_row_bytes
                yield (
                    ((*row, None), size)
                    if within_limit
                    else build_error_row(TOO_LARGE_MESSAGE)
                )

    def build_error_row(reason: str) -> tuple[tuple, int]:
        return (*nulls, reason.encode(errors="replace").decode()), _ROW_OVERHEAD_BYTES

    def decode_atomically(
        file: dict, opener: _FileOpener
    ) -> Iterable[tuple[tuple, int]]:
        buffer = []
        buffered_bytes = 0
        rows = iter_rows_with_size(file, opener)
        try:
            for row in rows:
                if buffered_bytes > HELD_BYTES:
                    buffer.clear()
                    deque(rows, maxlen=0)
                    # If this second read fails, the file has changed and the task is retried.
                    return iter_rows_with_size(file, opener)
                buffer.append(row)
                buffered_bytes += row[1]
        except StorageError:
            raise
        except ItemTooLargeError:
            return [build_error_row(TOO_LARGE_MESSAGE)]
        except Exception as error:
            return [
                build_error_row(f"{type(error).__name__}: {error}"[:_MAX_ERROR_LENGTH])
            ]
        return buffer

    def build_batch(
        source: pa.RecordBatch, file_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = (
            source.select(passthrough_schema.names).take(file_indices).columns
        )
        decoded_arrays = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*rows), decoded_types)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + decoded_arrays, schema.names
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_FileOpener(settings)) as opener:
            for batch in batches:
                file_indices, rows, batch_bytes = [], [], 0
                for file_index, values in enumerate(
                    zip(*batch.select(input_columns).columns)
                ):
                    file = {
                        name: value.as_py()
                        for name, value in zip(input_columns, values)
                    }
                    for row, row_bytes in decode_atomically(file, opener):
                        if rows and batch_bytes + row_bytes > _BATCH_BYTES:
                            yield build_batch(batch, file_indices, rows)
                            file_indices, rows, batch_bytes = [], [], 0
                        file_indices.append(file_index)
                        rows.append(row)
                        batch_bytes += row_bytes
                if rows:
                    yield build_batch(batch, file_indices, rows)

    return files.mapInArrow(decode_batches, schema)


def decode_records(files: DataFrame, decoder: Callable, schema_ddl: str) -> DataFrame:
    """Run `decode_files` on record files, passing through only the file path as `source_path`."""
    return decode_files(
        select_path_and_content(files).withColumnRenamed("path", "source_path"),
        decoder,
        schema_ddl,
    )


def select_path_and_content(files: DataFrame) -> DataFrame:
    """Select only the path and content columns of a files DataFrame."""
    return files.select(
        "path", *(name for name in CONTENT_COLUMNS if name in files.columns)
    )


def status_from_error(error: Column) -> Column:
    """Map an error to a status: 'ok' if null, 'too_large' if over a size limit, else 'error'."""
    return (
        when(error.isNull(), "ok")
        .when(error == TOO_LARGE_MESSAGE, "too_large")
        .otherwise("error")
    )


class _FileOpener:
    """Opens files for a single task, reusing an open archive across its consecutive members."""

    def __init__(self, settings: dict[str, str]):
        self._storages = cache(partial(storage_of, settings=settings))
        self._location = None
        self._archive = None
        self._held = ExitStack()

    def open(self, file: dict) -> BinaryIO:
        """Open a file or archive member as a seekable binary stream."""
        body, location, zip_entries = map(file.get, CONTENT_COLUMNS)
        if body is not None:
            stream = io.BytesIO(body)
        elif location is None:
            raise FileNotFoundError("The file has no content")
        else:
            stream = (
                self._open_archive(location)
                if zip_entries
                else self._open_stored(location)
            )
        for entry in zip_entries or ():
            stream = open_member(stream, Entry(**entry))
        return stream

    def close(self) -> None:
        """Close the currently open archive, if any."""
        self._held.close()
        self._location = None

    def _open_archive(self, location: dict) -> BinaryIO:
        if location != self._location:
            self.close()
            self._archive = self._held.enter_context(self._open_stored(location))
            self._location = location
        return self._archive

    def _open_stored(self, location: dict) -> BinaryIO:
        storage, prefix = self._storages(location["root"])
        return open_stored_file(storage, prefix.encode() + location["path"])


def _estimate_row_bytes(values: Iterable) -> int:
    size = 0
    for value in values:
        if isinstance(value, dict):
            size += _estimate_row_bytes([*value, *value.values()])
        elif isinstance(value, (str, bytes)):
            size += len(
                value if isinstance(value, bytes) or value.isascii() else value.encode()
            )
    return size


def find_column_indices(
    header: Iterable[tuple[int, str]], needed: Sequence[str]
) -> dict[str, int]:
    """Map each header name to its first index. Raise `ValueError` if a needed column is missing."""
    indices: dict[str, int] = {}
    for index, name in header:
        indices.setdefault(name, index)
    if missing := [name for name in needed if name not in indices]:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
    return indices
