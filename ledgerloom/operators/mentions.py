"""Links from stored documents to the clients whose ids they mention."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, lower

from ledgerloom.functions.identifiers import find_uuids
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize


def count_client_mentions(files: DataFrame, clients: DataFrame) -> DataFrame:
    """Count mentions of each UUID per file and flag those that match a known client."""
    mentions = materialize(
        files.select(
            "file_id", "path", explode(find_uuids(col("content"))).alias("mention")
        )
        .groupBy(lower("mention").alias("client_id"), "file_id", "path")
        .agg(count("*").alias("n_mentions"))
    )
    known_clients = clients.select("client_id", lit(True).alias("is_known"))
    joined = lookup_join(
        mentions, known_clients, "client_id", salt_by="file_id", how="left"
    )
    return joined.fillna(False, ["is_known"])
