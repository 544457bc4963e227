"""Size estimates for choosing between execution plans for small and large inputs."""

from pyspark.sql import DataFrame, SparkSession

# The target on-disk input size per task, and the minimum that justifies an additional task.
TASK_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 64 * 2**10
# Opening a file costs about as much as reading this many bytes.
OPEN_COST_BYTES = 16 * 2**10

# The addressable size of an Arrow batch or Spark row, minus headroom for other values.
_MAX_ROW_BYTES = 2**31 - 2**26
# Spark copies a value into a row buffer of twice its size, and the next operator does so again.
_HEAP_PER_VALUE_BYTE = 4


def estimate_table_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, row_bytes: int | None = None) -> bool:
    """Whether a table is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    For one that compresses too well to be judged by its files, give the `row_bytes` to count.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    size = df.count() * row_bytes if row_bytes else estimate_table_bytes(df)
    return size <= conf.autoBroadcastJoinThreshold()


def get_max_value_bytes(spark: SparkSession) -> int:
    """Return the maximum value size: a quarter of the executor heap, capped at the row limit."""
    context = spark.sparkContext._jsc
    role = "driver" if context.isLocal() else "executor"
    heap_bytes = context.getConf().getSizeAsMb(f"spark.{role}.memory", "1g") * 2**20
    return min(heap_bytes // _HEAP_PER_VALUE_BYTE, _MAX_ROW_BYTES)


def estimate_task_count(
    spark: SparkSession, total_bytes: float | None, n_files: int
) -> int:
    """Estimate the read task count from total size and file count, with at least one per core."""
    tasks_by_size = min(
        int(total_bytes or 0) // max(TASK_BYTES, _MIN_TASK_BYTES), n_files
    )
    return max(spark.sparkContext.defaultParallelism, tasks_by_size)


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key, using multiple cores even if the input is small."""
    n_partitions = _task_count_if_small(df)
    return df.repartition(n_partitions, key) if n_partitions else df.repartition(key)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a few small files by a unique key to parallelize expensive per-row work.

    Input that is already read by many tasks is not shuffled.
    """
    n_partitions = _task_count_if_small(df)
    needs_repartition = n_partitions and n_partitions > 2 * len(df.inputFiles())
    return df.repartition(n_partitions, key) if needs_repartition else df


def _task_count_if_small(df: DataFrame) -> int | None:
    """Return a task count for small input that Spark would under-partition, otherwise None."""
    size = estimate_table_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if size >= cores * TASK_BYTES / 8:
        return None
    return min(cores, 2 + size // _MIN_TASK_BYTES)
