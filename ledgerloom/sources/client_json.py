"""Read client records from JSON files into a single DataFrame of string values."""

from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame

from ledgerloom.formats.json_array import as_text, iter_objects
from ledgerloom.operators.clients import CLIENT_COLUMNS, CLIENT_VALUES
from ledgerloom.operators.decoding import ParsedFiles, decode_records
from ledgerloom.sources.scratch import materialize

CLIENT_FILE_ORDER = ("source_path", "record_no")


def read_client_files(files: DataFrame, with_extras: bool = False) -> ParsedFiles:
    """Parse each file as a single JSON array of objects, numbering records by position.

    Files with any other structure are rejected entirely. IDs are read from `client_id` if any
    record in the file has that key, otherwise from `id`. Values of all JSON types are converted
    to strings for the cleaning rules to validate; numbers keep their original formatting.
    `with_extras` adds an `extras` map column containing each record's remaining fields.
    """
    client_fields_ddl = ", ".join(f"{name} string" for name in CLIENT_COLUMNS)
    schema_ddl = f"record_no bigint, {client_fields_ddl}, extras map<string,string>"
    decoded_df = decode_records(
        files, partial(_records, with_extras=with_extras), schema_ddl
    )
    return ParsedFiles.split(
        materialize(decoded_df if with_extras else decoded_df.drop("extras"))
    )


def _records(file: BinaryIO, with_extras: bool) -> Iterator[tuple]:
    has_client_id = any("client_id" in record for record in iter_objects(file))
    keys = ("client_id" if has_client_id else "id", *CLIENT_VALUES)

    def build_row(record_no: int, record: dict) -> tuple:
        known_values = [as_text(record.pop(key, None)) for key in keys]
        extra_fields = record.items() if with_extras else ()
        return (
            record_no,
            *known_values,
            {as_text(key): as_text(value) for key, value in extra_fields},
        )

    file.seek(0)
    return (
        build_row(*numbered_record)
        for numbered_record in enumerate(iter_objects(file), start=1)
    )
