"""Compute `lead` in global id order without a single-partition window."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, lead, posexplode, xxhash64

# Run lengths are random, so several runs per task reduce skew.
RUNS_PER_TASK = 16


def split_into_overlapping_runs(df: DataFrame, id_col: str) -> DataFrame:
    """Split a DataFrame with unique integer ids into runs of consecutive rows for `lead_in_run`.

    Adds `run` and `is_guest`. Each run ends with an overlap row, flagged by `is_guest`, which is a
    copy of the next run's first row; the last run wraps around to the first. Drop the overlap rows
    after computing the lead. Run boundaries are sampled by hash, so they are stable across retries.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids_df = df.select(id_col)
    sample_ids_df = ids_df.orderBy(xxhash64(id_col)).limit(n_partitions * RUNS_PER_TASK)
    run_starts = np.unique(
        sample_ids_df.union(ids_df.orderBy(id_col).limit(1)).toArrow()[0].to_numpy()
    )

    @arrow_udf("array<bigint>")
    def assign_runs(ids: pa.Array) -> pa.Array:
        current_run, previous_run = (
            run_starts.searchsorted(ids, side) - 1 for side in ("right", "left")
        )
        runs = np.column_stack([current_run, previous_run % len(run_starts)])
        is_member = np.column_stack([current_run >= 0, current_run != previous_run])
        return pa.ListArray.from_arrays(
            np.append(0, is_member.sum(axis=1).cumsum()), runs[is_member]
        )

    exploded_df = df.select(
        "*", posexplode(assign_runs(id_col)).alias("is_guest", "run")
    )
    return exploded_df.withColumn("is_guest", col("is_guest") > 0).repartition(
        n_partitions, "run"
    )


def lead_in_run(column: str, id_col: str) -> Column:
    """Return the next row's value of `column` in the output of `split_into_overlapping_runs`."""
    return lead(column).over(Window.partitionBy("run").orderBy("is_guest", id_col))
