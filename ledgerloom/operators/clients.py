"""Client record cleaning, with audit counters and a log of discarded records and values."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from ledgerloom.functions.identifiers import PLACEHOLDER_ID, normalize_id
from ledgerloom.functions.numbers import negative_to_null, parse_number, round_half_even
from ledgerloom.operators.columns import (
    cast_to_string,
    rename_key_column,
    require_columns,
)
from ledgerloom.operators.counters import combine_counts
from ledgerloom.operators.ordering import keep_first_per_key
from ledgerloom.operators.repeats import mark_repeats

CLIENT_COLUMNS = ("client_id", "age", "gender", "net_worth")
CLIENT_VALUES = CLIENT_COLUMNS[1:]

# Accepted gender values, and the decimal places kept for each numeric column.
FEMALE = "Женщина"
MALE = "Мужчина"
DECIMAL_PLACES = {"age": 2, "net_worth": 3}

AUDIT_COUNTERS = (
    "input_rows",
    "client_id_replaced",
    "duplicates_removed",
    "age_negative",
    "age_missing",
    "gender_invalid",
    "gender_missing",
    "net_worth_negative",
    "net_worth_missing",
    "output_rows",
)


def valid_gender(gender: Column) -> Column:
    """Return the gender if it exactly matches an accepted value, otherwise null."""
    return when(gender.isin(FEMALE, MALE), gender)


class CleanClients:
    """Validate, deduplicate and cast raw client records. Every result is a lazy DataFrame.

    The id column may be named `client_id` or `id`; extra columns pass through. `order_by` names
    the columns that define source order. Each client's first record is kept without merging in
    later ones, and all records with an invalid id map to a single placeholder client.
    """

    def __init__(self, raw: DataFrame, order_by: Sequence[str] = ("row_no",)):
        renamed = require_columns(rename_key_column(raw, "id", "client_id"), order_by)
        self._records = cast_to_string(renamed, CLIENT_COLUMNS).withColumns(
            {"client_id": normalize_id(col("client_id")), "_raw_id": col("client_id")}
        )
        self._order_by = tuple(order_by)

    @cached_property
    def first_records(self) -> DataFrame:
        """Each client's first record, with its raw values."""
        return keep_first_per_key(
            self._records.drop("_raw_id"), ["client_id"], self._order_by
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        numeric_cols = {name: parse_number(col(name)) for name in DECIMAL_PLACES}
        return self.first_records.withColumns(numeric_cols)

    @cached_property
    def rows(self) -> DataFrame:
        """The cleaned table, with one row per `client_id`."""
        numeric_cols = {
            name: round_half_even(negative_to_null(col(name)), scale)
            for name, scale in DECIMAL_PLACES.items()
        }
        return self._parsed.withColumns(
            {**numeric_cols, "gender": valid_gender(col("gender"))}
        )

    @cached_property
    def audit(self) -> DataFrame:
        """One row of audit counters. Ids are checked before deduplication, values after it."""
        is_gender_missing = valid_gender(col("gender")).isNull()
        input_conditions = {
            "input_rows": lit(True),
            "client_id_replaced": col("client_id") == PLACEHOLDER_ID,
        }
        output_conditions = {
            "gender_invalid": col("gender").isNotNull() & is_gender_missing,
            "gender_missing": is_gender_missing,
            "output_rows": lit(True),
        }
        for name in DECIMAL_PLACES:
            output_conditions[f"{name}_negative"] = col(name) < 0
            output_conditions[f"{name}_missing"] = negative_to_null(col(name)).isNull()
        return (
            combine_counts(
                [(self._records, input_conditions), (self._parsed, output_conditions)]
            )
            .withColumn("duplicates_removed", col("input_rows") - col("output_rows"))
            .select(*AUDIT_COUNTERS)
        )

    @cached_property
    def repair_log(self) -> DataFrame:
        """The source position, field, issue and raw value of each dropped record or value."""
        records = mark_repeats(self._records, "client_id", self._order_by)
        is_first = col("repeat_of").isNull()
        is_gender_invalid = (
            col("gender").isNotNull() & valid_gender(col("gender")).isNull()
        )
        issues = [
            _issue_when(
                "id", "not_a_uuid", "_raw_id", col("client_id") == PLACEHOLDER_ID
            ),
            _issue_when("id", "duplicate", "_raw_id", ~is_first),
            _issue_when(
                "gender", "not_allowed", "gender", is_first & is_gender_invalid
            ),
        ]
        for name in DECIMAL_PLACES:
            number = parse_number(col(name))
            is_unparseable = col(name).isNotNull() & number.isNull()
            issues.append(_issue_when(name, "negative", name, is_first & (number < 0)))
            issues.append(
                _issue_when(name, "not_a_number", name, is_first & is_unparseable)
            )
        return records.select(*self._order_by, inline(array_compact(array(*issues))))


def _issue_when(field: str, issue: str, column: str, condition: Column) -> Column:
    entry = struct(
        lit(field).alias("field"),
        lit(issue).alias("issue"),
        col(column).alias("raw_value"),
    )
    return when(condition, entry)
