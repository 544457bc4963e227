"""Hit counts and unmatched terms for a search log of `(request_id, requested_at, query_text)`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    hour,
    lit,
    make_dt_interval,
    sha2,
    size,
    sort_array,
    struct,
)

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.search import Index, match
from ledgerloom.operators.text_analysis import ExactWordAnalyzer
from ledgerloom.sources.scratch import materialize


def deduplicate_requests(log: DataFrame) -> DataFrame:
    """Deduplicate by `request_id`. Redelivered requests are exact copies, so any can be kept."""
    return log.dropDuplicates(["request_id"])


class RequestBatch:
    """A batch of deduplicated requests, reduced to their distinct lexeme sets.

    Queries recur often in logs, so each text is analysed once and each set is matched once.
    """

    def __init__(self, requests: DataFrame, analyzer: ExactWordAnalyzer):
        self._requests = requests.withColumn("text_id", sha2("query_text", 256))
        texts = self._requests.select("text_id", "query_text").distinct()
        self._sets = materialize(
            analyzer.occurrences(texts, "text_id", "query_text")
            .groupBy("text_id")
            .agg(sort_array(collect_set("lexeme")).alias("lexemes"))
            .withColumn("query_id", sha2(array_join("lexemes", " "), 256))
            .withColumn("n_terms", size("lexemes"))
        )
        self.terms = (
            self._sets.select("query_id", "n_terms", explode("lexemes").alias("lexeme"))
            .distinct()
            .withColumn("positions", array(lit(1)))
        )

    def hit_counts(self, index: Index) -> DataFrame:
        """Return the requests with `n_terms`, `n_hits` and the lowest matching `first_file_id`.

        Single-term queries use per-lexeme aggregates, which avoids enumerating their matches.
        """
        aggregates = count("*").alias("n_hits"), F.min("file_id").alias("first_file_id")
        is_single_term = col("n_terms") == 1
        multi_term_hits = (
            match(self.terms.filter(~is_single_term), index)
            .groupBy("query_id")
            .agg(*aggregates)
        )
        lexeme_hits = index.postings.groupBy("lexeme").agg(*aggregates)
        single_term_hits = self.terms.filter(is_single_term).join(lexeme_hits, "lexeme")
        hits = multi_term_hits.union(single_term_hits.select(multi_term_hits.columns))
        term_counts = self._sets.select("text_id", "query_id", "n_terms")
        request_queries = lookup_join(
            self._requests, term_counts, "text_id", salt_by="request_id", how="left"
        )
        request_hits = lookup_join(
            request_queries,
            materialize(hits),
            "query_id",
            salt_by="request_id",
            how="left",
        )
        return request_hits.drop("text_id", "query_id").fillna(0, ["n_terms", "n_hits"])


def hourly_traffic(request_hits: DataFrame) -> DataFrame:
    """Count requests, requests without terms, zero-hit requests and total hits per hour."""
    requested_at = col("requested_at")
    has_terms = col("n_terms") > 0
    midnight = requested_at.cast("date").cast("timestamp_ntz")
    hour_start = midnight + make_dt_interval(hours=hour(requested_at))
    return request_hits.groupBy(hour_start.alias("hour_start")).agg(
        count("*").alias("n_requests"),
        count_if(~has_terms).alias("n_without_terms"),
        count_if(has_terms & (col("n_hits") == 0)).alias("n_without_hits"),
        F.sum("n_hits").alias("total_hits"),
    )


def find_unmatched_terms(
    requests: DataFrame, analyzer: ExactWordAnalyzer, known_lexemes: DataFrame
) -> DataFrame:
    """Return requested lexemes missing from `known_lexemes`. Both inputs must be deduplicated."""
    usage = struct(
        sha2("query_text", 256).alias("id"),
        count("*").alias("n_requests"),
        F.max("requested_at").alias("last_at"),
    )
    texts = requests.groupBy("query_text").agg(usage.alias("usage"))
    requested_lexemes = (
        analyzer.occurrences(texts, "usage", "query_text")
        .groupBy("usage", "lexeme")
        .agg(F.min("word").alias("word"))
        .groupBy("lexeme")
        .agg(
            F.sum("usage.n_requests").alias("n_requests"),
            F.min("word").alias("example_word"),
            F.max("usage.last_at").alias("last_requested_at"),
        )
    )
    return requested_lexemes.join(known_lexemes, "lexeme", "left_anti")
