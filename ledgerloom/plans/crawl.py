"""Crawl a folder tree into a stored table and update it incrementally.

`document_pieces` stores texts as chunks (see `text_pieces`), so no step has to hold a full text
in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when, xxhash64

from ledgerloom.operators.extraction import extract_chunks, with_members
from ledgerloom.operators.joins import semi_join_stored
from ledgerloom.operators.ordering import keep_first_per_key
from ledgerloom.operators.sizing import repartition_if_small
from ledgerloom.operators.text_pieces import (
    CHUNK_COLUMNS,
    colocate_and_sort_chunks,
    reassemble_texts,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.crawl_csv import write_crawl_csv
from ledgerloom.sources.folders import FolderTree
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import StoreTransaction, Snapshot

DOCUMENT_COLUMNS = (
    "source_path",
    "path",
    "file_type",
    "status",
    "content",
    "detail",
    "change_id",
)


def crawl_folder(
    change: StoreTransaction, root: str, largest_text: int | None = None
) -> DataFrame:
    """Crawl a folder tree, replacing `document_pieces` and the `crawl_csv` export.

    Returns the stored chunks. See `extract_chunks` for `largest_text`.
    """
    chunks = store_crawl(change, FolderTree(change.spark, root).files(), largest_text)
    write_crawl_csv(chunks, change.new_export_folder("crawl_csv"))
    return chunks


def recrawl_folder(change: StoreTransaction, root: str) -> DataFrame:
    """Sync the stored crawl and its CSV with a folder tree, reading only new or changed files.

    The file listing is compared with that of the previous recrawl. If there is none, or another
    operation has since written the crawl, all files are read. Returns each `path` with its
    `outcome`: 'added', 'changed', 'deleted' or 'unchanged'. An archive counts as one file.
    """
    tree = FolderTree(change.spark, root)
    needs_full_crawl = "crawled_files" not in change.tables
    listing = tree.revisions()
    outcomes = materialize(
        _diff_listings(change.read("crawled_files", or_empty_like=listing), listing)
    )
    changed_paths = outcomes.filter(col("outcome") != "unchanged").select("path")
    if needs_full_crawl:
        store_crawl(change, tree.files(), change.properties.get("largest_text"))
    elif changed_paths.isEmpty():
        return outcomes.drop("revision")
    else:
        extracted = _extract_document_chunks(
            change, _with_null_change_id(tree.files_at(changed_paths))
        )
        change.append("document_pieces", extracted)
        change.remove("document_pieces", changed_paths.toDF("source_path"))
    change.replace(
        "crawled_files", outcomes.filter(col("outcome") != "deleted").drop("outcome")
    )
    write_crawl_csv(
        change.read("document_pieces"), change.new_export_folder("crawl_csv")
    )
    return outcomes.drop("revision")


def store_crawl(
    change: StoreTransaction, files: DataFrame, largest_text: int | None = None
) -> DataFrame:
    """Replace `document_pieces` with the chunks extracted from `files`, and return the table."""
    change.drop("decided_notices")
    change.drop("crawled_files")
    change.properties["largest_text"] = largest_text
    return change.replace(
        "document_pieces", _extract_document_chunks(change, _with_null_change_id(files))
    )


def read_documents(snapshot: Snapshot, *columns: Column | str) -> DataFrame:
    """Read the stored crawl as reassembled texts, with `columns` (default: `DOCUMENT_COLUMNS`).

    Select columns here rather than downstream, because each later step copies every text. The
    selection must include `path` and `content`.
    """
    chunks = snapshot.read("document_pieces").select(
        *(columns or DOCUMENT_COLUMNS), *CHUNK_COLUMNS
    )
    return reassemble_texts(colocate_and_sort_chunks(chunks))


def apply_notices(change: StoreTransaction, events: DataFrame) -> None:
    """Apply 'put' and 'delete' change events to the stored crawl, extracting only 'put' files.

    The latest event per path wins, ordered by `changed_at` and then `change_id`. Applied versions
    are recorded, so late or duplicate events are safe. Replacing or deleting an archive also
    removes its old members.
    """
    change.drop("crawled_files")
    newest_first = [desc("changed_at"), desc("change_id")]
    relevant = events.filter(col("change_kind").isin("put", "delete"))
    versions = relevant.select("path", "changed_at", "change_id")
    version = struct("changed_at", "change_id")
    stored_versions = change.read("decided_notices", or_empty_like=versions)
    applied = semi_join_stored(
        stored_versions, versions.select("path").distinct(), ["path"]
    )
    new_events = materialize(
        keep_first_per_key(relevant, ["path"], newest_first)
        .join(applied.select("path", version.alias("decided")), "path", "left")
        .filter(col("decided").isNull() | (version > col("decided")))
    )
    put_files = new_events.filter(col("change_kind") == "put").select(
        "path", coalesce("body", lit(b"")).alias("body"), "change_id"
    )
    extracted = _extract_document_chunks(
        change, repartition_if_small(put_files, "path")
    )
    run_concurrently(
        change.spark,
        lambda: change.append("document_pieces", extracted),
        lambda: change.remove(
            "document_pieces", new_events.select(col("path").alias("source_path"))
        ),
        lambda: change.upsert(
            "decided_notices", new_events.select(*versions.columns), ["path"]
        ),
    )


def _diff_listings(previous: DataFrame, current: DataFrame) -> DataFrame:
    old, new = (
        listing.select("path", struct("revision").alias(name))
        for name, listing in (("old", previous), ("new", current))
    )
    outcome = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "deleted")
        .when(col("old.revision") == col("new.revision"), "unchanged")
        .otherwise("changed")
    )
    return new.join(old, "path", "full").select(
        "path", outcome.alias("outcome"), "new.revision"
    )


def _with_null_change_id(files: DataFrame) -> DataFrame:
    return files.withColumn("change_id", lit(None).cast("bigint"))


def _extract_document_chunks(change: StoreTransaction, files: DataFrame) -> DataFrame:
    chunks = extract_chunks(
        with_members(files), largest_text=change.properties.get("largest_text")
    )
    # `text_no` restarts at 0 in every job, so hash it with the store version to avoid collisions.
    versioned_text_no = xxhash64("text_no", lit(change.version))
    return chunks.withColumn("text_no", versioned_text_no).select(
        *DOCUMENT_COLUMNS, *CHUNK_COLUMNS
    )
