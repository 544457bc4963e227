"""File inventory and text extraction coverage for a directory tree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, length, when

from ledgerloom.functions import paths


def describe_files(listing: DataFrame) -> DataFrame:
    """Derive the folder, name, type and crawl route for each `(path, size_bytes)` row."""
    path = col("path")
    return listing.select(
        "path",
        paths.parent_folder(path).alias("folder"),
        paths.file_name(path).alias("file_name"),
        paths.file_type(path).alias("file_type"),
        "size_bytes",
    ).withColumn("route", paths.classify_extension(col("file_type")))


def folder_report(chunks: DataFrame) -> DataFrame:
    """Count crawled files by status per folder and file type, including subfolders and archives.

    Takes the crawl's text chunks (see `text_pieces`). Files are pre-aggregated by parent folder,
    so only those counts are rolled up to ancestor folders.
    """
    status = col("status")
    is_first_chunk = col("piece_no") == 0
    aggregates = {
        "n_files": count_if(is_first_chunk),
        "n_ok": count_if(is_first_chunk & (status == "ok")),
        "n_error": count_if(status.isin("error", "too_large")),
        "n_unsupported": count_if(status == "unsupported"),
        "n_empty": count_if((status == "ok") & (col("content") == "")),
        "total_chars": F.sum(when(status == "ok", length("content")).otherwise(0)),
    }
    return (
        chunks.groupBy(paths.parent_folder(col("path")).alias("parent"), "file_type")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumn("folder", explode(paths.folder_and_ancestors(col("parent"))))
        .groupBy("folder", "file_type")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
