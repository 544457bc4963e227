"""Row counters for multiple pipeline stages, computed in a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, lit

from ledgerloom.operators.columns import union_all

CounterStage = tuple[DataFrame, Mapping[str, Column]]


def combine_counts(stages: Sequence[CounterStage], by: Sequence[str] = ()) -> DataFrame:
    """Count the rows matching each named condition in its own stage's DataFrame.

    Returns one row per group of the `by` columns, or exactly one row if `by` is empty.
    """
    counter_names = [name for _, conditions in stages for name in conditions]
    flags = union_all(
        df.select(
            *by,
            *(conditions.get(name, lit(False)).alias(name) for name in counter_names)
        )
        for df, conditions in stages
    )
    return flags.groupBy(*by).agg(
        *(count_if(name).alias(name) for name in counter_names)
    )
