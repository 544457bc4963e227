"""Write streaming micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.functions import money
from ledgerloom.sources.scratch import materialize, scratch_scope
from ledgerloom.sources.store import StoreTransaction, Store
from ledgerloom.sources.tables import SCHEMAS


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using an input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[StoreTransaction, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that commits each micro-batch's changes atomically with its batch ID.

    Committed batches that Spark replays after a restart are detected by ID and skipped. The
    checkpoint is kept inside the store so that the two stay in sync. The caller sets the trigger
    and starts the query.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Materializing runs the stateful operators once, which even a replayed batch requires,
            # and moves the rows to the main session, where adaptive query execution is enabled.
            materialized_df = materialize(batch_df, store.spark)
            if batch_id > store.snapshot().properties.get("last_batch", -1):
                with store.change() as txn:
                    apply_batch(txn, materialized_df)
                    txn.properties["last_batch"] = batch_id

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{store.root}/_stream")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def increment_totals(
    txn: StoreTransaction, name: str, increments_df: DataFrame, keys: Sequence[str]
) -> None:
    """Add a batch's counts and monetary sums to the stored totals, upserting only changed rows."""
    sum_exprs = [
        (money.total(col(column)) if dtype == "double" else F.sum(column)).alias(column)
        for column, dtype in increments_df.drop(*keys).dtypes
    ]
    totals_df = (
        increments_df.withColumn("is_changed", lit(True))
        .unionByName(
            txn.read(name, or_empty_like=increments_df), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(*sum_exprs, F.max("is_changed").alias("is_changed"))
    )
    txn.upsert(name, totals_df.filter("is_changed").drop("is_changed"), keys)
