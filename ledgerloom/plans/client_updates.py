"""Upsert client files from branch offices into the stored client table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ledgerloom.functions.tiers import wealth_tier
from ledgerloom.operators import upserts
from ledgerloom.operators.clients import CLIENT_COLUMNS, CLIENT_VALUES, CleanClients
from ledgerloom.operators.joins import semi_join_stored
from ledgerloom.sources.client_json import CLIENT_FILE_ORDER, read_client_files
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.store import StoreTransaction, Snapshot


def upsert_client_files(change: StoreTransaction, json_files: DataFrame) -> None:
    """Upsert clients from JSON files, overwriting all columns of matching rows.

    Only new or changed rows are written. Also replaces `client_outcomes` and
    `rejected_client_files`.
    """
    parsed = read_client_files(json_files)
    incoming = CleanClients(parsed.records, CLIENT_FILE_ORDER).rows
    stored = change.read("clients", or_empty_like=incoming).select(*CLIENT_COLUMNS)
    matched = semi_join_stored(stored, incoming, ["client_id"])
    classified = materialize(
        upserts.classify_changes(incoming, matched, "client_id", CLIENT_VALUES)
    )
    changed = classified.filter(col("outcome") != "unchanged")
    change.upsert(
        "clients", changed.select(*CLIENT_COLUMNS, *CLIENT_FILE_ORDER), ["client_id"]
    )
    outcomes = classified.select(
        "client_id", "outcome", col("old.net_worth").alias("old_worth")
    )
    change.replace_all(
        {"client_outcomes": outcomes, "rejected_client_files": parsed.rejected}
    )


def tier_changes(snapshot: Snapshot) -> DataFrame:
    """Return every client with the last upsert's outcome and the old and new wealth tiers."""
    clients = snapshot.read("clients").select(*CLIENT_COLUMNS)
    outcome = col("outcome")
    new_tier = wealth_tier(col("net_worth"))
    old_tier = when(outcome == "untouched", new_tier).when(
        outcome != "inserted", wealth_tier(col("old_worth"))
    )
    return upserts.with_outcomes(
        clients, snapshot.read("client_outcomes"), "client_id"
    ).select(
        *CLIENT_COLUMNS,
        "outcome",
        old_tier.alias("old_tier"),
        new_tier.alias("new_tier")
    )
