"""Queries that run each corpus operator on a full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    left,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from ledgerloom.llm.divergence import audit_sources
from ledgerloom.llm.fingerprints import Lexicon, estimate_similarity
from ledgerloom.llm.jaccard.join import jaccard_groups
from ledgerloom.llm.neighbours import nearest_neighbours
from ledgerloom.llm.packing import pack_chunks
from ledgerloom.llm.pii import detect_pii
from ledgerloom.llm.quality import select_by_importance
from ledgerloom.llm.ranked_search import build_index, search_index
from ledgerloom.llm.sharding import assign_shards
from ledgerloom.llm.sorted_projections import near_duplicate_vectors
from ledgerloom.llm.stages import (
    SEQUENCE_TOKENS,
    build_training_mix,
    build_training_chunks,
)
from ledgerloom.llm.support.succession import split_into_overlapping_runs, lead_in_run
from ledgerloom.llm.support.tables import create_literal_table, select_unique_texts
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.llm.url_filter import apply_url_rules
from ledgerloom.operators.sizing import repartition_if_small
from ledgerloom.session import enable_shuffle_cleanup
from ledgerloom.sources.scratch import create_scratch_folder
from ledgerloom.sources.tables import read_table

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")

# DuckDB reference query for `url_verdicts`. Evaluates every rule against every page.
URL_VERDICTS_SQL = """
WITH rules(name, start, ruling) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, name || start AS rule, coalesce(ruling, 'allow') AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || name) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Reference query for `source_divergences`. Computes every matrix cell, including zero counts.
SOURCE_DIVERGENCES_SQL = r"""
WITH named AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM named
), sources AS (
    SELECT DISTINCT lang, source FROM named
), kept AS (
    SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3
), cells AS (
    SELECT lang, source, term, lang_n, count(doc_id) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_n + 1) // sum(lang_n + 1) OVER own AS q
    FROM cells WINDOW own AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources AS other(lang, item) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""

# Reference query for `benchmark_matches`. Scores every document that shares a term with an item.
BENCHMARK_MATCHES_SQL = r"""
WITH uses AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), asked AS (
    SELECT DISTINCT item_id, term FROM uses WHERE item_id IS NOT NULL
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM uses WHERE doc_id IS NOT NULL GROUP BY ALL
), postings AS (
    SELECT *, (SELECT count(DISTINCT doc_id) FROM counts) AS n_docs, sum(tf) OVER () AS n_terms,
           sum(tf) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counts
), gains AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms))) AS gain
    FROM postings
), scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM asked JOIN gains USING (term) GROUP BY ALL HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 50
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 of all embeddings by inner product for each id divisible by 20."""
    embeddings = _load_input(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at 0.9 Jaccard similarity of 3-word shingles."""
    return jaccard_groups(
        _load_input(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's location and checksum."""
    output_dir = output or create_scratch_folder(spark)
    write_token_files(
        _load_input(spark, data_dir, "documents"), output_dir, "word_bpe_49k.json", 2
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to allow or block each page. Pages that match no rule are allowed."""
    rules = create_literal_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = _load_input(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    usage = build_training_mix(_load_input(spark, data_dir, "documents")).usage
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting good labels, and whether it is kept."""
    documents, labels = (
        _load_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    return select_by_importance(documents, labels)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, group and kept flag at 0.95 cosine similarity."""
    return near_duplicate_vectors(
        _load_input(spark, data_dir, "embeddings"), threshold=0.95
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one.

    The `law` column records this balance guarantee. An assignment depends on the other rows as
    well as the id, so `grown_shard`, which would depend on the id alone, is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_stats = _load_input(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = assign_shards(doc_stats, "doc_id", 8, tie_break=["text_crc32", "size"])
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    chunks = build_training_chunks(_load_input(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a checksum for `COUNTED_PII_KINDS`."""
    texts = repartition_if_small(
        _load_input(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )
    return detect_pii(texts).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences per language and each source's top 200 overused terms."""
    audit = audit_sources(_load_input(spark, data_dir, "documents"), top_terms=200)
    pairs = audit.pairs.withColumnRenamed("other", "item").withColumn(
        "part", lit("pair")
    )
    terms = audit.terms.withColumnRenamed("term", "item").withColumn(
        "part", lit("term")
    )
    return pairs.unionByName(terms).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = build_index(_load_input(spark, data_dir, "documents"))
    return search_index(index, _load_input(spark, data_dir, "benchmark"), k=50)


def fingerprint_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and similarity to an edited copy and the next document.

    The edit replaces the second half with the start of the next document by id, wrapping around
    from the last to the first. Rows with a null id are dropped, and the rest deduplicated by id.
    """
    texts = select_unique_texts(
        _load_input(spark, data_dir, "documents"), "doc_id", "text"
    )
    lexicon = Lexicon.learn(texts)
    text = col("text")
    half_length = expr("n_chars div 2").cast("int")
    edited = concat(
        left(text, col("n_chars") - half_length), left(col("next_text"), half_length)
    )
    text_pairs = (
        split_into_overlapping_runs(
            texts.withColumn("text", text.cast("string")), "doc_id"
        )
        .withColumns(
            {"n_chars": length(text), "next_text": lead_in_run("text", "doc_id")}
        )
        .withColumn("edited", edited)
    )
    fingerprints = lexicon.fingerprint(
        lexicon.fingerprint(text_pairs, name="own"), "edited", "of_edited"
    )
    return (
        fingerprints.withColumn("edited_sha256", sha2("edited", 256))
        .withColumn("of_next", lead_in_run("own", "doc_id"))
        .filter(~col("is_guest"))
        .select(
            "doc_id",
            col("n_chars").cast("bigint"),
            "edited_sha256",
            lower(F.hex("own")).alias("fingerprint"),
            lower(F.hex("of_edited")).alias("edited_fingerprint"),
            estimate_similarity(col("own"), col("of_edited")).alias("near_edited"),
            estimate_similarity(col("own"), col("of_next")).alias("near_next"),
        )
    )


def _load_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Enable shuffle cleanup, since these jobs have many stages, and read an input table."""
    enable_shuffle_cleanup(spark)
    return read_table(spark, data_dir, table_name)


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def _format_spans(spans: Column) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(parts, ",")
