"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession

from ledgerloom.sources.shared_path import SharedPath

_scoped_folders: ContextVar[list[SharedPath]] = ContextVar("scoped_folders")


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    location = f"{_get_checkpoint_dir(spark).rstrip('/')}/ledgerloom-{uuid.uuid4().hex}"
    folder = SharedPath(spark, location)
    folder.create_temporary()
    _scoped_folders.get([]).append(folder)
    return location


def materialize(table: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    Unlike a cache, the result survives executor loss, and downstream steps get column pruning
    and accurate size statistics for join planning. `spark` is the session used to read it back
    and defaults to the DataFrame's own.
    """
    spark = spark or table.sparkSession
    location = f"{create_scratch_folder(spark)}/table"
    table.write.parquet(location)
    return spark.read.schema(table.schema).parquet(location)


def materialize_with_stats(
    table: DataFrame, *aggregations: Column
) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and return it with statistics for planning downstream steps."""
    materialized_df = materialize(table)
    return materialized_df, materialized_df.agg(*aggregations).first()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context. Use in long-running jobs."""
    folders: list[SharedPath] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.release_temporary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()
