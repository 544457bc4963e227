"""Corpus pipeline stages that run an operator and apply its results to the documents.

Each stage takes `(spark, docs, data_dir)`. All stages except packing preserve the input columns,
whatever their names. Stages that select by id drop rows with a null id and deduplicate on id.
Empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    struct,
    when,
)

from ledgerloom.llm.jaccard.join import jaccard_groups
from ledgerloom.llm.mixing import (
    Mix,
    assign_cyclic_weights,
    mix_sources,
    compute_word_counts,
)
from ledgerloom.llm.packing import tokenize_and_chunk, pack_chunks
from ledgerloom.llm.pii import redact_pii
from ledgerloom.llm.quality import select_by_importance
from ledgerloom.llm.support.tables import stage_table, text_hash, deduplicate_large_rows
from ledgerloom.operators.sizing import fits_broadcast, repartition_if_small
from ledgerloom.session import enable_shuffle_cleanup
from ledgerloom.sources.tables import read_table

SEQUENCE_TOKENS = 1024

_DECISION_BYTES = 16


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter by importance resampling towards the good `labels`. Blank texts are dropped."""
    selection_df = select_by_importance(docs, read_table(spark, data_dir, "labels"))
    return _replicate_docs(
        docs, selection_df.select("doc_id", col("kept").cast("int").alias("times"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the minimum id in each near-duplicate group. Null or blank texts are never grouped."""
    enable_shuffle_cleanup(spark)
    is_representative = col("doc_id") == col("component_id")
    groups_df = jaccard_groups(docs, width=5, threshold=0.8, count_links=False)
    return _replicate_docs(
        docs, groups_df.select("doc_id", is_representative.cast("int").alias("times"))
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` for changed texts, keeping all rows."""
    wrapped_df = repartition_if_small(docs, "doc_id").select(
        "text", struct("*").alias("row")
    )
    redacted_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(col("text") != col("row.text"), redacted_row).otherwise(
        col("row")
    )
    return redact_pii(wrapped_df).select(output_row.alias("row")).select("row.*")


def resample_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Emit each document once per epoch in which the mix samples it, possibly zero times.

    The document that takes a source to its target size is not truncated.
    """
    occurrences_df = build_training_mix(docs).spans.filter(col("start") == 0)
    return _replicate_docs(
        docs, occurrences_df.groupBy("doc_id").agg(count("*").alias("times"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and chunk every row, assigning each chunk a position in a training sequence."""
    return pack_chunks(build_training_chunks(docs), SEQUENCE_TOKENS)


def build_training_mix(docs: DataFrame) -> Mix:
    """Mix sources with cyclic weights 5, 2, 1, a budget of 150% of all words and up to 2 epochs."""
    word_counts = compute_word_counts(docs)
    return mix_sources(
        word_counts,
        assign_cyclic_weights(word_counts, (5, 2, 1)),
        budget=1.5,
        max_epochs=2,
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize with byte-level BPE (EOS id 0) and split into chunks that fit a sequence."""
    return tokenize_and_chunk(docs, "byte_bpe_50k.json", 0, SEQUENCE_TOKENS)


def exceeds_broadcast_limit(docs: DataFrame) -> bool:
    """Return whether a table of per-document decisions would be too large to broadcast."""
    return not fits_broadcast(docs, _DECISION_BYTES)


def store_in_buckets(docs: DataFrame, folder: str) -> DataFrame:
    """Write documents as Parquet bucketed by `doc_id` and read them back as a bucketed table.

    Later joins then shuffle only the decisions, not the texts. Spark can only get bucketing
    metadata from a catalog, so the folder is briefly registered as a table.
    """
    spark = docs.sparkSession
    table_name = f"stage_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.write.bucketBy(n_buckets, "doc_id").saveAsTable(
        table_name, "parquet", path=folder
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _replicate_docs(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Deduplicate documents on id and repeat each according to `times` in `decisions_df`."""
    wrapped_df = docs.select("doc_id", struct("*").alias("row"))
    tie_breakers = ["row.source"] if "source" in docs.columns else []
    selected_df = stage_table(decisions_df.filter(col("times") > 0))
    join_hint = "shuffle_hash" if exceeds_broadcast_limit(docs) else "broadcast"
    return (
        deduplicate_large_rows(
            wrapped_df, "doc_id", [text_hash("row.text"), *tie_breakers]
        )
        .join(selected_df.hint(join_hint), "doc_id")
        .select("row", explode(sequence(lit(1), "times")))
        .select("row.*")
    )
