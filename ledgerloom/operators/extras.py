"""Extra source columns outside the known schema, stored in a map so they need not be declared.

Unlike column names, map keys are case-sensitive and can vary between files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    octet_length,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from ledgerloom.operators.client_reports import enrich
from ledgerloom.operators.columns import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize, materialize_with_stats

# Every record includes all extra keys as long as their total size is within this limit.
HEADER_BYTES = 2**20

# The two map columns of a joined row, and the suffix each uses to resolve name collisions.
_SUFFIXES = {"extras": "_x", "client_extras": "_y"}
_ENTRY_BYTES = len('"":null,')


def enrich_with_extras(transactions: DataFrame, clients: DataFrame) -> DataFrame:
    """Join cleaned transactions and clients with `enrich` and merge their `extras` into one map.

    A name that collides with another joined column gets the suffix '_x' for transactions or '_y'
    for clients. The map contains every key from both tables, with null for missing values. If the
    keys exceed `HEADER_BYTES`, e.g. when files use ids as keys, each row keeps only its own keys.
    """
    joined = enrich(transactions, clients)
    known_columns = joined.drop(*_SUFFIXES).columns
    extra_names = union_all(
        df.select(
            lit(suffix).alias("suffix"), explode(map_keys("extras")).alias("name")
        )
        for df, suffix in zip((transactions, clients), _SUFFIXES.values())
    )
    name_mapping, header_bytes = _resolve_name_collisions(
        extra_names.distinct(), known_columns
    )
    merge = (
        _merge_dense_extras
        if (header_bytes or 0) <= HEADER_BYTES
        else _merge_sparse_extras
    )
    return merge(joined, name_mapping).select(*known_columns, "extras")


def _resolve_name_collisions(
    extra_names: DataFrame, known_columns: list[str]
) -> tuple[DataFrame, int | None]:
    """Suffix each name until its `title` is unique. Return the mapping and header size in bytes."""
    name_mapping = extra_names.withColumn("title", col("name"))
    title = col("title")
    suffix_length = length("title") - length("name")
    collision_window = Window.partitionBy("title").orderBy(suffix_length)
    while True:
        # On a collision, the name with the fewest suffixes keeps the title, unless there is a tie.
        has_collision = title.isin(known_columns) | (
            count("*").over(collision_window) > 1
        )
        next_title = when(col("is_taken"), concat(title, "suffix")).otherwise(title)
        name_mapping, (n_collisions, header_bytes) = materialize_with_stats(
            name_mapping.withColumn("is_taken", has_collision).withColumn(
                "title", next_title
            ),
            count_if("is_taken"),
            F.sum(octet_length(title) + _ENTRY_BYTES),
        )
        if not n_collisions:
            return name_mapping.drop("is_taken"), header_bytes


def _merge_dense_extras(joined: DataFrame, name_mapping: DataFrame) -> DataFrame:
    header = name_mapping.agg(
        sort_array(collect_list(struct("suffix", "name", "title")))
    ).scalar()

    def lookup_value(column: Column) -> Column:
        return coalesce(
            *(
                when(
                    column["suffix"] == suffix,
                    try_element_at(map_column, column["name"]),
                )
                for map_column, suffix in _SUFFIXES.items()
            )
        )

    merged = map_from_arrays("header.title", transform("header", lookup_value))
    return joined.withColumn("header", header).withColumn("extras", merged)


def _merge_sparse_extras(joined: DataFrame, name_mapping: DataFrame) -> DataFrame:
    joined, join_key = materialize(joined), struct("suffix", "name").alias("column")
    entries = union_all(
        joined.select("transaction_id", explode(map_column).alias("name", "value"))
        .withColumn("suffix", lit(suffix))
        .select("transaction_id", join_key, "value")
        for map_column, suffix in _SUFFIXES.items()
    )
    merged = (
        lookup_join(
            entries,
            name_mapping.select(join_key, "title"),
            "column",
            salt_by="transaction_id",
        )
        .groupBy("transaction_id")
        .agg(map_from_entries(collect_list(struct("title", "value"))).alias("extras"))
    )
    return joined.drop(*_SUFFIXES).join(merged, "transaction_id", "left")
