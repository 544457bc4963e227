"""Read and write UTF-8 JSON Lines exports for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from ledgerloom.operators.columns import quoted
from ledgerloom.sources.shared_path import escape_glob

_JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreNullFields": "false",
}


def write_json_records(df: DataFrame, folder: str) -> None:
    """Write JSON Lines to a new folder, keeping null fields and writing timestamps as strings."""
    df.write.options(**_JSON_WRITE_OPTIONS).json(folder)


def write_flat_records(df: DataFrame, folder: str) -> None:
    """Write JSON Lines like `write_json_records`, flattening `extras` into top-level keys."""
    base_json = to_json(
        struct(*map(quoted, df.drop("extras").columns)), _JSON_WRITE_OPTIONS
    )
    merged_json = concat(
        regexp_replace(base_json, r"\}\z", ","), substr(to_json("extras"), lit(2))
    )
    df.select(when(size("extras") > 0, merged_json).otherwise(base_json)).write.text(
        folder
    )


def read_flat_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported object into a `record` map with arbitrary keys and string values."""
    record = from_json("value", "map<string,string>", {"mode": "FAILFAST"})
    return spark.read.text(escape_glob(folder)).select(record.alias("record"))


def read_json_records(
    spark: SparkSession, folder: str, writer_schema: StructType
) -> DataFrame:
    """Read records written with `writer_schema` as a consumer would, with timestamps as strings."""
    fields = [
        (
            StructField(field.name, StringType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in writer_schema
    ]
    return spark.read.json(escape_glob(folder), StructType(fields), mode="FAILFAST")
