"""Operators on DataFrame column names and string values."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.text import blank_to_null, strip


def quoted(name: str) -> str:
    """Quote a column name so it can be selected even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_columns(table: DataFrame) -> list[str]:
    """Return the names of the table's string columns."""
    return [name for name, data_type in table.dtypes if data_type == "string"]


def require_columns(table: DataFrame, needed: Iterable[str]) -> DataFrame:
    """Return the table unchanged, or raise ValueError listing the missing required columns."""
    existing_cols = set(table.columns)
    missing_cols = [name for name in needed if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"Missing columns: {', '.join(missing_cols)}")
    return table


def cast_to_string(table: DataFrame, needed: Sequence[str]) -> DataFrame:
    """Validate that the given columns exist and cast any non-string ones to string."""
    non_string_cols = set(needed) - set(text_columns(require_columns(table, needed)))
    return table.withColumns(
        {name: col(name).cast("string") for name in non_string_cols}
    )


def rename_key_column(table: DataFrame, alias: str, key: str) -> DataFrame:
    """Rename the `alias` column to `key`, unless `key` already exists."""
    return table if key in table.columns else table.withColumnRenamed(alias, key)


def trim_column_names(table: DataFrame) -> DataFrame:
    """Trim leading and trailing whitespace from column names."""
    return table.toDF(*(name.strip() for name in table.columns))


def trim_cells(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing whitespace from values in the given columns."""
    return table.withColumns({name: strip(col(quoted(name))) for name in columns})


def nullify_blanks(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace blank values with null in the given columns, which must already be trimmed."""
    return table.withColumns(
        {name: blank_to_null(col(quoted(name))) for name in columns}
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, tables)
