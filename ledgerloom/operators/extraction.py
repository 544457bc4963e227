"""Text extraction from files DataFrames. A corrupt file yields an error row, not a job failure.

All decoders stream their input and emit text in chunks (see `text_pieces`). Operators that return
each text as a single value reassemble the chunks as their final step.
"""

from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from ledgerloom.formats import docx, pdf
from ledgerloom.formats.limits import TOO_LARGE_MESSAGE, ItemTooLargeError
from ledgerloom.formats.text_streams import (
    split_utf8_chunks,
    collapse_whitespace,
    read_utf8_text,
)
from ledgerloom.formats.xlsx import Workbook
from ledgerloom.functions import paths
from ledgerloom.functions.text import decode_utf8
from ledgerloom.operators.archives import is_archive, unpack_archives
from ledgerloom.operators.decoding import (
    CONTENT_COLUMNS,
    select_path_and_content,
    decode_files,
    status_from_error,
)
from ledgerloom.operators.sizing import get_max_value_bytes
from ledgerloom.operators.text_pieces import (
    TEXT_CHUNK_BYTES,
    CHUNK_COLUMNS,
    reassemble_texts,
)

# Placeholders for unreadable files, unsupported files and empty spreadsheet cells.
ERROR_CONTENT = "Error reading file:"
UNSUPPORTED_CONTENT = "Unsupported file type"
EMPTY_CELL = "None"


def with_file_type(files: DataFrame) -> DataFrame:
    """Add `file_type`, the lower-case extension of `path`."""
    return files.withColumn("file_type", paths.file_type(col("path")))


def decode_plain_texts(files: DataFrame) -> DataFrame:
    """Decode the `body` of txt and csv files as strict UTF-8 and normalize line endings to LF."""
    text = regexp_replace(decode_utf8(col("body")), "\r\n?", "\n")
    status = when(col("text").isNull(), "error").otherwise("ok")
    return (
        with_file_type(files)
        .filter(col("file_type").isin(*paths.PLAIN_TEXT_TYPES))
        .withColumn("text", text)
        .select("path", "file_type", status.alias("status"), "text")
    )


def extract_office_chunks(
    files: DataFrame,
    file_type: str,
    empty_cell: str = EMPTY_CELL,
    largest_text: int | None = None,
) -> DataFrame:
    """Extract text chunks from docx, xlsx or pdf files, preserving line breaks except in PDFs.

    In a text's last chunk, `n_parts` is its paragraph, sheet or page count. A file without text
    produces one row with a null `content`. See `extract_chunks` for further details.
    """
    matching_files = with_file_type(select_path_and_content(files)).filter(
        col("file_type") == file_type
    )
    chunks = _decode_chunks(
        matching_files, empty_cell, largest_text, one_line=file_type == "pdf"
    )
    status = status_from_error(col("error")).alias("status")
    return chunks.select("path", status, "n_parts", "content", *CHUNK_COLUMNS)


def extract_office_texts(
    files: DataFrame, file_type: str, empty_cell: str = EMPTY_CELL
) -> DataFrame:
    """Reassemble the output of `extract_office_chunks` into `(path, status, n_parts, text)`."""
    chunks = extract_office_chunks(
        files, file_type, empty_cell, get_max_value_bytes(files.sparkSession)
    )
    return reassemble_texts(chunks).withColumnRenamed("content", "text")


def extract_chunks(
    files: DataFrame, empty_cell: str = EMPTY_CELL, largest_text: int | None = None
) -> DataFrame:
    """Extract each file into single-line `content` chunks with `file_type`, `status` and `detail`.

    The status is 'ok', 'unsupported', or 'error' if the file cannot be parsed as its type, with
    the reason in `detail`. Text length is unlimited unless `largest_text` (in bytes) is set, which
    stops a small file from expanding to fill storage. The status is 'too_large' if that limit is
    exceeded, or if a single cell, tag or string is far beyond its format's limits. A file whose
    optional `error` column is set has already failed upstream and keeps that reason.
    """
    is_supported = col("file_type").isin(*paths.DOCUMENT_TYPES)
    detail = col("detail")
    upstream_error = (
        col("error") if "error" in files.columns else lit(None).cast("string")
    )
    should_decode = is_supported & upstream_error.isNull()
    masked_content = {
        name: when(should_decode, col(name))
        for name in select_path_and_content(files).columns[1:]
    }
    prepared = with_file_type(files).withColumns(
        {"detail": upstream_error, **masked_content}
    )
    status = when(
        is_supported | detail.isNotNull(), status_from_error(detail)
    ).otherwise("unsupported")
    content = (
        when(detail == TOO_LARGE_MESSAGE, TOO_LARGE_MESSAGE)
        .when(detail.isNotNull(), ERROR_CONTENT)
        .when(is_supported, col("content"))
        .otherwise(UNSUPPORTED_CONTENT)
    )
    return (
        _decode_chunks(prepared.drop("error"), empty_cell, largest_text, one_line=True)
        .withColumn("detail", coalesce(detail, when(is_supported, col("error"))))
        .select(
            *files.drop(*CONTENT_COLUMNS, "error", "file_type").columns,
            "file_type",
            status.alias("status"),
            content.alias("content"),
            "detail",
            *CHUNK_COLUMNS,
        )
    )


def extract_texts(files: DataFrame, empty_cell: str = EMPTY_CELL) -> DataFrame:
    """Reassemble the output of `extract_chunks` into one row per file."""
    return reassemble_texts(
        extract_chunks(files, empty_cell, get_max_value_bytes(files.sparkSession))
    )


def with_members(files: DataFrame) -> DataFrame:
    """Prepare files for extraction by replacing each archive with its members, one level deep.

    `source_path` is the file or archive that a row came from.
    """
    source_files = files.withColumn("source_path", col("path"))
    members = unpack_archives(source_files.filter(is_archive()), paths.DOCUMENT_TYPES)
    members = members.drop("archive_path", "size_bytes", "sha256")
    return source_files.filter(~is_archive()).unionByName(
        members, allowMissingColumns=True
    )


def crawl(files: DataFrame, empty_cell: str = EMPTY_CELL) -> DataFrame:
    """Extract text from the files of a directory tree, including archive members."""
    return extract_texts(with_members(files), empty_cell)


def _decode_chunks(
    files: DataFrame, empty_cell: str, largest_text: int | None, one_line: bool
) -> DataFrame:
    # Paths are not unique, so a surrogate key identifies the chunks of each text.
    return decode_files(
        files.withColumn("text_no", monotonically_increasing_id()),
        partial(
            _iter_text_chunks,
            empty_cell=empty_cell,
            largest_text=largest_text,
            one_line=one_line,
        ),
        "n_parts bigint, content string, piece_no bigint, is_last boolean",
        ["file_type"],
    ).fillna({"piece_no": 0, "is_last": True})


def _iter_text_chunks(
    file: BinaryIO,
    file_type: str,
    empty_cell: str,
    largest_text: int | None,
    one_line: bool,
) -> Iterator[tuple]:
    n_parts = text_bytes = 0

    def iter_fragments() -> Iterator[str]:
        nonlocal n_parts
        for n_parts, fragment in _iter_text_fragments(file, file_type, empty_cell):
            yield fragment

    text = collapse_whitespace(iter_fragments()) if one_line else iter_fragments()
    for chunk_index, (chunk, is_last) in enumerate(
        split_utf8_chunks(text, TEXT_CHUNK_BYTES)
    ):
        text_bytes += len(chunk)
        if largest_text is not None and text_bytes > largest_text:
            raise ItemTooLargeError
        yield n_parts, chunk, chunk_index, is_last


def _iter_text_fragments(
    file: BinaryIO, file_type: str, empty_cell: str
) -> Iterator[tuple[int, str]]:
    match file_type:
        case "docx":
            return docx.extract_paragraph_text(file)
        case "xlsx":
            return Workbook(file, as_written=True).sheet_texts(empty_cell)
        case "pdf":
            return pdf.extract_page_text(file)
    return ((1, text) for text in read_utf8_text(file))
