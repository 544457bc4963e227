"""Parse '/'-separated file paths and classify file types for the crawler."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    left,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    sequence,
    split,
    substring_index,
    transform,
    when,
)

# File extensions grouped by text extraction method.
PLAIN_TEXT_TYPES = ("txt", "csv")
OFFICE_TYPES = ("docx", "xlsx", "pdf")
DOCUMENT_TYPES = PLAIN_TEXT_TYPES + OFFICE_TYPES
ARCHIVE_TYPES = ("zip", "rar", "7z")


def file_name(path: Column) -> Column:
    """Return the path component after the last '/'."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the parent folder's path, or '' at the root."""
    return left(path, length(path) - length(file_name(path)) - 1)


def folder_and_ancestors(folder: Column) -> Column:
    """Return the distinct paths from the root '' down to `folder`, inclusive."""
    depths = sequence(lit(0), regexp_count(folder, lit("/")) + 1)
    segments = split(folder, "/")
    return array_distinct(
        transform(depths, lambda n: array_join(F.slice(segments, 1, n), "/"))
    )


def file_type(path: Column) -> Column:
    """Return the last extension in lowercase, or '' if there is none. Leading dots are ignored."""
    name = ltrim(file_name(path), lit("."))
    return when(name.contains("."), lower(substring_index(name, ".", -1))).otherwise("")


def classify_extension(extension: Column) -> Column:
    """Classify an extension as 'archive', 'document' or 'unsupported', ignoring file content."""
    return (
        when(extension.isin(*ARCHIVE_TYPES), "archive")
        .when(extension.isin(*DOCUMENT_TYPES), "document")
        .otherwise("unsupported")
    )
