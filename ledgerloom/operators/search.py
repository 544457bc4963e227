"""Matching tables of searches against an inverted index. A file must hold every term.

`terms` is always an analyzer's `(query_id, lexeme, positions)`, and `files` a table with
`file_id`, `path` and `file_type`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    inline,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    transform,
)

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import top_k_per_group
from ledgerloom.operators.sizing import fits_broadcast
from ledgerloom.sources.scratch import materialize

# The BM25 parameters for term saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

_LOOKUP_ROW_BYTES = 96


@dataclass(frozen=True)
class Index:
    """`postings` with one row per `lexeme` and `file_id`, and each lexeme's `n_files`."""

    postings: DataFrame
    lexemes: DataFrame

    @classmethod
    def of(cls, postings: DataFrame, terms: DataFrame | None = None) -> "Index":
        """A scratch index for this run, of just the lexemes in `terms` if those are given."""
        if terms is not None:
            if not fits_broadcast(terms):
                return cls.of(postings).narrowed_to(terms)
            postings = postings.join(broadcast(terms), "lexeme", "left_semi")
        stored = materialize(postings)
        return cls(stored, count_files_per_lexeme(stored))

    def join_postings(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the postings to a table keyed by lexeme, splitting lexemes that most files have."""
        counts = self.lexemes.withColumnRenamed("n_files", "count")
        return lookup_join(
            self.postings,
            lookup,
            "lexeme",
            salt_by="file_id",
            how=how,
            key_counts=counts,
        )

    def narrowed_to(self, terms: DataFrame) -> "Index":
        """A scratch index of just the lexemes in `terms`, from one scan of this one."""
        return Index.of(
            self.join_postings(terms.select("lexeme").distinct(), "left_semi")
        )


def count_files_per_lexeme(postings: DataFrame) -> DataFrame:
    """`(lexeme, n_files)` over these postings."""
    return postings.groupBy("lexeme").agg(count("*").alias("n_files"))


def match(terms: DataFrame, index: Index, *aggregates: Column) -> DataFrame:
    """`(query_id, file_id)` for every file that holds all terms of a search.

    A search of one term is answered by that term's postings. For the others, only the files with
    the rarest term are checked, so a common word in many searches does not multiply the work.
    `aggregates` run over one row per term, which has the posting's columns, the term's `n_files`
    and its `offsets` from the search's first term.
    """
    known = lookup_join(terms, index.lexemes, "lexeme", salt_by="query_id", how="left")
    rarest = col("terms")[0]
    searches = materialize(
        known.groupBy("query_id")
        .agg(
            sort_array(collect_list(struct("n_files", "lexeme", "positions"))).alias(
                "terms"
            ),
            F.min(array_min("positions")).alias("start"),
        )
        # A term that no file has sorts first, and rules its search out.
        .filter(rarest["n_files"].isNotNull())
        .withColumns({"lexeme": rarest["lexeme"], "n_terms": size("terms")})
    )
    asked = transform(
        "terms",
        lambda term: struct(
            term.lexeme.alias("lexeme"),
            term.n_files.alias("n_files"),
            transform(term.positions, lambda place: place - col("start")).alias(
                "offsets"
            ),
        ),
    )

    def of_rarest(is_chosen: Column) -> DataFrame:
        return index.join_postings(searches.filter(is_chosen)).select(
            "query_id",
            "n_terms",
            *index.postings.drop("lexeme").columns,
            asked.alias("asked")
        )

    candidates = materialize(of_rarest(col("n_terms") > 1))
    others = inline(F.slice("asked", 2, "n_terms"))
    wanted = candidates.select("query_id", "n_terms", "file_id", others)
    return (
        candidates.union(of_rarest(col("n_terms") == 1))
        .select("*", inline(F.slice("asked", 1, 1)))
        .drop("asked")
        .unionByName(_lookup_postings(wanted, index))
        .groupBy("query_id", "file_id", "n_terms")
        .agg(count("*").alias("n_found"), *aggregates)
        .filter(col("n_found") == col("n_terms"))
        .drop("n_found", "n_terms")
    )


def _lookup_postings(wanted: DataFrame, index: Index) -> DataFrame:
    """Look up stored `(file_id, lexeme)` rows, shuffling no posting if they are few."""
    key = ["file_id", "lexeme"]
    if fits_broadcast(wanted, _LOOKUP_ROW_BYTES):
        return index.postings.join(broadcast(wanted), key)
    postings = index.postings
    candidates = wanted.select("file_id").distinct()
    if fits_broadcast(candidates, 8):
        postings = postings.join(broadcast(candidates), "file_id", "left_semi")
    # Postings compress so well that their stored size would wrongly suggest a broadcast.
    return wanted.join(postings.hint("merge"), key)


def find_matching_files(
    terms: DataFrame, index: Index, files: DataFrame, *aggregates: Column
) -> DataFrame:
    """`match` with each file's path and type."""
    matches = match(terms, index, *aggregates)
    described = matches.join(files.select("file_id", "path", "file_type"), "file_id")
    return described.select(
        "query_id", "file_id", "path", "file_type", *matches.columns[2:]
    )


def rank_matches(
    terms: DataFrame, index: Index, files: DataFrame, lengths: DataFrame, k: int = 10
) -> DataFrame:
    """The `k` best matches of each search by BM25. `lengths` is `file_lengths` of all files."""
    n_all = files.agg(count("*")).scalar()
    mean_length = lengths.agg(F.sum("length")).scalar() / n_all
    n_files = col("n_files")
    evidence = sort_array(collect_list(struct(n_files, "occurrences"))).alias(
        "evidence"
    )

    def add_term(score: Column, term: Column) -> Column:
        rarity = log1p((col("n_all") - term["n_files"] + 0.5) / (term["n_files"] + 0.5))
        uses = term["occurrences"]
        return score + rarity * (BM25_K1 + 1) * uses / (uses + col("damping"))

    scored = (
        match(terms, index, evidence)
        .join(lengths, "file_id")
        .withColumn("n_all", n_all)
        .withColumn(
            "damping", BM25_K1 * (1 - BM25_B + BM25_B * col("length") / mean_length)
        )
        .select(
            "query_id",
            "file_id",
            aggregate("evidence", lit(0.0), add_term).alias("score"),
        )
    )
    best_first = [F.round("score", 6).desc(), "file_id"]
    return (
        top_k_per_group(scored, ["query_id"], best_first, k, "hit_rank")
        .join(files.select("file_id", "path"), "file_id")
        .select("query_id", "file_id", "hit_rank", "score", "path")
    )


def file_lengths(postings: DataFrame) -> DataFrame:
    """`(file_id, length)`: the number of words in each file that are not stop words."""
    return postings.groupBy("file_id").agg(F.sum("occurrences").alias("length"))


def match_phrases(terms: DataFrame, index: Index) -> DataFrame:
    """Files in which a search's terms stand at the same distances as in the search.

    Each term allows some starting positions; the phrase occurs at those that all terms allow.
    """
    allowed = transform(
        "offsets",
        lambda offset: transform("positions", lambda position: position - offset),
    )
    starts = aggregate("allowed", col("allowed")[0], array_intersect)
    return (
        match(terms, index, flatten(collect_list(allowed)).alias("allowed"))
        .withColumn("starts", starts)
        .select(
            "query_id",
            "file_id",
            size("starts").cast("bigint").alias("n_matches"),
            array_min("starts").cast("bigint").alias("first_position"),
        )
        .filter(col("n_matches") > 0)
    )


def describe_searches(searches: DataFrame, terms: DataFrame) -> DataFrame:
    """Each search's distinct lexemes as `terms`, joined by ' & ', and their number."""
    lexemes = terms.groupBy("query_id").agg(
        sort_array(collect_list("lexeme")).alias("all")
    )
    return searches.join(lexemes, "query_id", "left").select(
        "query_id",
        concat_ws(" & ", "all").alias("terms"),
        coalesce(array_size("all"), lit(0)).alias("n_terms"),
    )
