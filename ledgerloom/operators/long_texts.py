"""Analysis and phrase search for texts that are too long for one row.

Each text has one row per chunk, with `file_id`, `piece_no`, `is_last` and `content`. Chunks are
analysed independently, so one text is processed by many tasks in parallel. A word's position in
the text is its position in the chunk plus the word count of all preceding chunks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnull,
    lag,
    lead,
    lit,
    size,
    struct,
    transform,
    when,
)

from ledgerloom.functions.words import tokenize_words
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ordering import running_total
from ledgerloom.operators.search import Index, match
from ledgerloom.operators.text_analysis import (
    ExactWordAnalyzer,
    text_vectors_to_postings,
    format_positions,
    with_text_vectors,
)
from ledgerloom.operators.text_pieces import reassemble_texts
from ledgerloom.sources.scratch import materialize

_CHUNK_KEYS = ["file_id", "piece_no"]


def analyse_chunks(chunks: DataFrame, analyzer: ExactWordAnalyzer) -> DataFrame:
    """Add each chunk's text vector (`content_tsv`) and word offset (`words_before`)."""
    n_words = size(tokenize_words(col("content"))).cast("bigint").alias("n_words")
    totals = running_total(
        chunks.select(*_CHUNK_KEYS, n_words),
        col("n_words"),
        ["piece_no"],
        "total",
        ["file_id"],
    )
    offsets = totals.select(
        *_CHUNK_KEYS, (col("total") - col("n_words")).alias("words_before")
    )
    # Chunks can compress so well that their on-disk size would wrongly trigger a broadcast join.
    with_offsets = chunks.join(offsets.hint("merge"), _CHUNK_KEYS)
    keyed = with_offsets.withColumn("file_id", struct(*_CHUNK_KEYS))
    return with_text_vectors(keyed, analyzer).withColumn(
        "file_id", col("file_id.file_id")
    )


def aggregate_postings(analysed: DataFrame) -> DataFrame:
    """Return one posting per text and lexeme. `positions` is null, as they are kept per chunk."""
    grouped = text_vectors_to_postings(analysed).groupBy("file_id", "lexeme")
    return grouped.agg(
        lit(None).cast("array<int>").alias("positions"),
        F.sum("occurrences").alias("occurrences"),
    )


def match_phrases(terms: DataFrame, index: Index, analysed: DataFrame) -> DataFrame:
    """Match phrases in chunked texts, like `search.match_phrases`. A phrase may span chunks.

    In a text containing all query terms, each term occurrence implies a candidate start position.
    The phrase matches where every position in the query implies the same start.
    """
    query_window = Window.partitionBy("query_id")
    term_offsets = terms.select(
        "query_id", "lexeme", explode("positions").alias("place")
    ).select(
        "query_id",
        "lexeme",
        (col("place") - F.min("place").over(query_window)).alias("offset"),
        count("*").over(query_window).alias("n_places"),
    )
    candidates = match(
        terms, Index(index.postings.filter(isnull("positions")), index.lexemes)
    )
    posting_key = struct("file_id", "lexeme").alias("posting")
    candidate_terms = materialize(
        candidates.join(term_offsets, "query_id").select(
            posting_key, "query_id", "offset", "n_places"
        )
    )
    candidate_files = candidate_terms.select("posting.file_id").distinct()
    candidate_chunks = lookup_join(
        analysed, candidate_files, "file_id", salt_by="piece_no", how="left_semi"
    )
    postings = _chunk_postings(candidate_chunks).select(
        posting_key, "piece_no", "positions"
    )
    phrase_start = (col("position") - col("offset")).alias("start")
    return (
        lookup_join(postings, candidate_terms, "posting", salt_by="piece_no")
        .withColumn("position", explode("positions"))
        .groupBy("query_id", "posting.file_id", "n_places", phrase_start)
        .count()
        .filter(col("count") == col("n_places"))
        .groupBy("query_id", "file_id")
        .agg(count("*").alias("n_matches"), F.min("start").alias("first_position"))
    )


def merge_analysed_chunks(analysed: DataFrame) -> DataFrame:
    """Merge chunks into `(file_id, content, content_tsv)`, as if each text were analysed whole.

    Both values come from `reassemble_texts`, so one too large for an executor becomes a placeholder.
    """
    sorted_chunks = analysed.repartition("file_id").sortWithinPartitions(*_CHUNK_KEYS)
    texts = reassemble_texts(sorted_chunks.select("file_id", "content", "is_last"))
    file_window = Window.partitionBy("file_id").orderBy("lexeme", "piece_no")
    lexeme = col("lexeme")
    previous_lexeme = lag(lexeme).over(file_window)
    lexeme_prefix = concat_ws(
        "", when(previous_lexeme.isNotNull(), " "), lexeme, lit(":")
    )
    serialized_entry = concat(
        when(previous_lexeme == lexeme, ",").otherwise(lexeme_prefix),
        format_positions(),
    )
    entries = (
        _chunk_postings(analysed)
        .withColumns(
            {
                "content": serialized_entry,
                "is_last": lead(lexeme).over(file_window).isNull(),
            }
        )
        .sortWithinPartitions("file_id", "lexeme", "piece_no")
    )
    vectors = reassemble_texts(entries.select("file_id", "content", "is_last"))
    joined = texts.join(
        vectors.toDF("file_id", "content_tsv").hint("merge"), "file_id", "left"
    )
    return joined.fillna({"content_tsv": ""})


def _chunk_postings(analysed: DataFrame) -> DataFrame:
    """Return each chunk's postings, with `positions` relative to the start of the full text."""
    keyed = analysed.withColumn("file_id", struct(*_CHUNK_KEYS, "words_before"))
    postings = text_vectors_to_postings(keyed).select(
        "file_id.*", "lexeme", "positions"
    )
    absolute_positions = transform(
        "positions", lambda position: position + col("words_before")
    )
    return postings.withColumn("positions", absolute_positions)
