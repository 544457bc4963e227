"""DataFrame helpers for staging intermediate results, deduplicating by id and range joins."""

import json
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from ledgerloom.operators.ordering import keep_first_per_key
from ledgerloom.operators.sizing import fits_broadcast, repartition_if_small
from ledgerloom.sources.scratch import create_scratch_folder, scratch_scope

_BITMAP_WORDS = 2**19


def stage_table(df: DataFrame, folder: str | None = None, **options) -> DataFrame:
    """Write `df` to shared storage and read it back. `options` are passed to the Parquet writer."""
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/table"
    df.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an operator to stage its result and then clean up its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, /, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return stage_table(operator(df, *args, **kwargs), folder)

    return wrapper


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select `(doc_id, text)` with text as UTF-8 bytes (empty if null); repartition if small."""
    text = coalesce(col(text_col).cast("string"), lit("")).cast("binary")
    doc_id = col(id_col).cast("bigint")
    return repartition_if_small(
        docs.select(doc_id.alias("doc_id"), text.alias("text")), "doc_id"
    )


def text_hash(text_col: str) -> Column:
    """Hash the text as a tiebreaker for duplicate ids (lowest wins). Null is hashed as empty."""
    return xxhash64(coalesce(col(text_col).cast("string"), lit("")))


def deduplicate_by_id(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per id. Rows with a null id cannot be referenced and are dropped."""
    return keep_first_per_key(df.filter(col(id_col).isNotNull()), [id_col], order_by)


def deduplicate_large_rows(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Like `deduplicate_by_id`, but count ids first to avoid shuffling large rows with unique ids."""
    non_null_df = df.filter(col(id_col).isNotNull())
    id_counts = non_null_df.groupBy(id_col).agg(count("*").alias("_rows"))
    duplicate_ids = id_counts.filter(col("_rows") > 1).select(id_col)
    if duplicate_ids.isEmpty():
        return non_null_df
    duplicate_ids = stage_table(duplicate_ids)
    if not fits_broadcast(duplicate_ids, row_bytes=16):
        return keep_first_per_key(non_null_df, [id_col], order_by)
    unique_df, duplicates_df = (
        non_null_df.join(broadcast(duplicate_ids), id_col, how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(keep_first_per_key(duplicates_df, [id_col], order_by))


def select_unique_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Like `select_texts`, but drop null ids and keep the row with the lowest `text_hash` per id."""
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
    )
    return select_texts(
        deduplicate_large_rows(texts, "id", [text_hash("text")]), "id", "text"
    )


def prefilter_for_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows of a large DataFrame with no match in `keys_df`, and repartition by `key`.

    The join keys are broadcast as a single-hash Bloom filter of at most `_BITMAP_WORDS` words.
    The false positive rate grows with the number of keys, but there are no false negatives.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)).alias("word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    joined = df.select("*", word_index).join(broadcast(bitmap), "word")
    return (
        joined.filter(col("bits").bitwiseAND(bit_mask) != 0)
        .select(df.columns)
        .repartition(key)
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame from a literal in the query plan, so executors need no Python."""
    schema = StructType.fromDDL(schema_ddl)
    records_json = json.dumps(
        [dict(zip(schema.names, row)) for row in rows], default=int
    )
    records = from_json(lit(records_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(records))


def join_rank_ranges(
    ranked_df: DataFrame, ranges: Sequence[tuple], values_ddl: str
) -> DataFrame:
    """Join each row to the range where `first <= rank < end`.

    `ranges` are `(first, end, *values)` tuples that cover the ranks from 0 without overlap, and
    `values_ddl` is the schema of the values. Ranks are split into as many bins as there are
    ranges, so this is an equi-join that broadcasts at most twice as many rows as ranges.
    """
    bin_size = max((end for _, end, *_ in ranges), default=0) // max(len(ranges), 1) + 1
    bins = sequence(expr(f"first div {bin_size}"), expr(f"(end - 1) div {bin_size}"))
    ranges_df = create_literal_table(
        ranked_df.sparkSession, ranges, f"first bigint, end bigint, {values_ddl}"
    )
    return (
        ranked_df.withColumn("cell", expr(f"rank div {bin_size}"))
        .join(broadcast(ranges_df.withColumn("cell", explode(bins))), "cell")
        .filter((col("first") <= col("rank")) & (col("rank") < col("end")))
    )
