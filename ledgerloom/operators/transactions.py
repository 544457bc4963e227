"""Clean transactions and report audit counts and rejected rows.

Rule order matters: validate the id, deduplicate by keeping the first row per id, then validate
the date. If the first row has an invalid date, the transaction is dropped even when a later
duplicate has a valid one.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    lower,
    min_by,
    sha2,
    to_json,
    transform_values,
    unhex,
    when,
)

from ledgerloom.functions.dates import in_date_range, parse_timestamp
from ledgerloom.functions.identifiers import PLACEHOLDER_ID, is_uuid, normalize_id
from ledgerloom.functions.numbers import parse_amount
from ledgerloom.functions.text import blank_to_null, strip
from ledgerloom.operators import columns
from ledgerloom.operators.counters import combine_counts
from ledgerloom.operators.ordering import keep_first_per_key
from ledgerloom.operators.profiling import value_counts
from ledgerloom.operators.repeats import mark_repeats, row_sort_key

PARSED_COLUMNS = ("transaction_id", "client_id", "transaction_date", "amount")
CATEGORY_COLUMNS = ("service", "payment_method", "city", "consultant")
TRANSACTION_COLUMNS = PARSED_COLUMNS + CATEGORY_COLUMNS
NULLABLE_COLUMNS = ("amount", *CATEGORY_COLUMNS)

AUDIT_COUNTERS = (
    "input_rows",
    "invalid_id_removed",
    "duplicates_removed",
    "client_id_replaced",
    "bad_date_removed",
    "out_of_range_removed",
    *(f"{name}_missing" for name in NULLABLE_COLUMNS),
    "output_rows",
)


def date_rejection_reason(timestamp: Column) -> Column:
    """Return 'bad_date' or 'out_of_range' for an invalid parsed date, or null for a valid one."""
    return when(timestamp.isNull(), "bad_date").when(
        ~in_date_range(timestamp), "out_of_range"
    )


def filter_valid_dates(deduplicated: DataFrame) -> DataFrame:
    """Filter parsed, deduplicated transactions to those within the accepted date range."""
    return deduplicated.filter(in_date_range(col("transaction_date")))


def parse_transaction_id(raw_id: Column) -> Column:
    """Return the trimmed transaction id with its case preserved, or null if it is not a UUID."""
    return when(is_uuid(raw_id), strip(raw_id))


def _parse_non_key_columns(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    excluded = {*PARSED_COLUMNS, *order_by}
    text_cols = [name for name in columns.text_columns(df) if name not in excluded]
    parsed = {
        "client_id": normalize_id(col("client_id")),
        "amount": parse_amount(col("amount")),
    }
    if ("extras", "map<string,string>") in df.dtypes:
        parsed["extras"] = transform_values(
            "extras", lambda _, value: blank_to_null(strip(value))
        )
    return columns.nullify_blanks(
        columns.trim_cells(df, text_cols), text_cols
    ).withColumns(parsed)


def _first_row_counters() -> dict[str, Column]:
    reason = date_rejection_reason(col("transaction_date"))
    is_valid = reason.isNull()
    return {
        "distinct_ids": lit(True),
        "client_id_replaced": col("client_id") == PLACEHOLDER_ID,
        "bad_date_removed": reason == "bad_date",
        "out_of_range_removed": reason == "out_of_range",
        **{
            f"{name}_missing": is_valid & col(name).isNull()
            for name in NULLABLE_COLUMNS
        },
        "output_rows": is_valid,
    }


def _counts_to_audit(counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    duplicates = col("input_rows") - col("invalid_id_removed") - col("distinct_ids")
    return counts.withColumn("duplicates_removed", duplicates).select(
        *group_by, *AUDIT_COUNTERS
    )


@dataclass(frozen=True)
class MarkedTransactions:
    """Raw rows with duplicates flagged: `repeat_of` is the position of the first occurrence."""

    marked: DataFrame
    order_by: Sequence[str] = ("row_no",)

    @property
    def _with_reasons(self) -> DataFrame:
        # Spark inlines a column's expression into every filter that uses it, unless the column
        # comes from a generator. Wrapping it in explode ensures each date is parsed only once.
        timestamp = explode(array(parse_timestamp(col("transaction_date"))))
        reason = (
            when(~is_uuid(col("transaction_id")), "invalid_id")
            .when(col("repeat_of").isNotNull(), "duplicate")
            .otherwise(date_rejection_reason(col("_moment")))
        )
        return self.marked.withColumn("_moment", timestamp).withColumn("reason", reason)

    @contextmanager
    def judged_once(self) -> Iterator[None]:
        """Persist validation results to disk so `rows` and `rejected` share them in this block."""
        validated = self._with_reasons.persist(StorageLevel.DISK_ONLY)
        try:
            # Populate the cache eagerly, or concurrent readers would each compute it.
            validated.count()
            yield
        finally:
            validated.unpersist()

    @property
    def rows(self) -> DataFrame:
        """The parsed rows that pass all validation rules."""
        valid = self._with_reasons.filter(col("reason").isNull()).withColumns(
            {
                "transaction_id": strip(col("transaction_id")),
                "transaction_date": col("_moment"),
            }
        )
        return _parse_non_key_columns(
            valid.drop("_moment", "reason", "repeat_of"), self.order_by
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows with their raw values and the first failed rule as `reason`."""
        return self._with_reasons.filter(col("reason").isNotNull()).drop("_moment")


class CleanTransactions:
    """Validate, deduplicate and parse raw transactions. Every result is a lazy DataFrame.

    `order_by` lists the columns that define the source row order. Column names are trimmed,
    and extra columns pass through. Transaction ids are case-sensitive, so UUIDs that differ
    only in case are separate transactions.
    """

    def __init__(self, raw: DataFrame, order_by: Sequence[str] = ("row_no",)):
        normalized = columns.require_columns(columns.trim_column_names(raw), order_by)
        self._raw = columns.cast_to_string(normalized, TRANSACTION_COLUMNS)
        self._order_by = tuple(order_by)
        self._has_valid_id = is_uuid(col("transaction_id"))
        self._raw_counters = {
            "input_rows": lit(True),
            "invalid_id_removed": ~self._has_valid_id,
        }

    @cached_property
    def first_rows(self) -> DataFrame:
        """The parsed first row for each valid id, before date validation."""
        keyed = self._raw.filter(self._has_valid_id).withColumns(
            {
                "transaction_id": strip(col("transaction_id")),
                "transaction_date": parse_timestamp(col("transaction_date")),
            }
        )
        deduplicated = keep_first_per_key(keyed, ["transaction_id"], self._order_by)
        return _parse_non_key_columns(deduplicated, self._order_by)

    @cached_property
    def rows(self) -> DataFrame:
        """The clean transactions, one row per `transaction_id`."""
        return filter_valid_dates(self.first_rows)

    @cached_property
    def frequencies(self) -> DataFrame:
        """Value counts for service, payment method, city and consultant in the clean rows."""
        return value_counts(self.rows, CATEGORY_COLUMNS)

    @cached_property
    def audit(self) -> DataFrame:
        """One row of audit counters, each computed over the rows that passed the earlier rules."""
        return self.audit_by()

    def audit_by(self, *group_by: str) -> DataFrame:
        """Return the audit grouped by extra raw columns. Deduplication spans all groups."""
        stages = [
            (self._raw, self._raw_counters),
            (self.first_rows, _first_row_counters()),
        ]
        return _counts_to_audit(combine_counts(stages, group_by), group_by)

    def write_and_audit(self, write: Callable[[DataFrame], object]) -> DataFrame:
        """Pass the clean rows to `write` and return the audit without deduplicating again.

        Metrics on the deduplicated rows are observed during the write, where Spark counts each
        task once. The audit then only needs to scan the raw id column.
        """
        observation = Observation()
        counters = _first_row_counters()
        counts = (
            F.count(when(condition, 1)).alias(name)
            for name, condition in counters.items()
        )
        write(filter_valid_dates(self.first_rows.observe(observation, *counts)))
        metrics = {
            name: lit(count).cast("bigint") for name, count in observation.get.items()
        }
        return _counts_to_audit(
            combine_counts([(self._raw, self._raw_counters)]).withColumns(metrics)
        )

    @cached_property
    def client_counts(self) -> DataFrame:
        """An approximate row `count` per `client_id`, computed from that raw column only."""
        return self._raw.groupBy(
            normalize_id(col("client_id")).alias("client_id")
        ).count()

    def mark_duplicates(self) -> MarkedTransactions:
        """Eagerly flag duplicate ids, for jobs that also need the rejected rows."""
        keyed = self._raw.withColumn("_id", parse_transaction_id(col("transaction_id")))
        marked = mark_repeats(keyed, "_id", self._order_by).drop("_id")
        return MarkedTransactions(marked, self._order_by)

    @cached_property
    def id_conflicts(self) -> DataFrame:
        """Ids that occur more than once, ignoring case, with their deduplication outcome."""
        normalized = (
            self._raw.filter(self._has_valid_id)
            .transform(columns.trim_cells, TRANSACTION_COLUMNS)
            .transform(columns.nullify_blanks, TRANSACTION_COLUMNS)
        )
        occurrences = normalized.select(
            lower("transaction_id").alias("id_lower"),
            col("transaction_id").alias("spelling"),
            unhex(sha2(to_json(array(*TRANSACTION_COLUMNS[1:])), 256)).alias("version"),
            in_date_range(parse_timestamp(col("transaction_date"))).alias("usable"),
            row_sort_key(self._order_by).alias("place"),
        )
        variant_stats = occurrences.groupingSets(
            [["id_lower", "spelling"], ["id_lower", "version"]],
            "id_lower",
            "spelling",
            "version",
        ).agg(
            F.count("*").alias("n"),
            min_by("usable", "place").alias("kept"),
            F.max("usable").alias("usable"),
        )
        is_spelling = col("spelling").isNotNull()
        id_stats = variant_stats.groupBy("id_lower").agg(
            F.sum(when(is_spelling, col("n"))).alias("n_rows"),
            F.count("spelling").alias("n_spellings"),
            F.count("version").alias("n_versions"),
            count_if(is_spelling & col("kept")).alias("n_kept"),
            F.max("usable").alias("usable"),
        )
        outcome = (
            when(col("n_kept") > 1, "counted_twice")
            .when(col("n_kept") == 1, "kept")
            .when(col("usable"), "lost")
            .otherwise("unusable")
        )
        return (
            id_stats.filter(col("n_rows") > 1)
            .withColumn("outcome", outcome)
            .drop("usable")
        )
