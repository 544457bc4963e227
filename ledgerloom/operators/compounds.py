"""Search vectors that also index addresses, paths, decimals and hyphenated words as whole terms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    translate,
    when,
)

from ledgerloom.functions.words import WORD_CHARACTER, lexeme
from ledgerloom.operators.sizing import repartition_by_key
from ledgerloom.operators.text_analysis import ExactWordAnalyzer

_WORD = f"{WORD_CHARACTER}++"
# A host name has at most 127 labels of 63 characters; the bounds also keep matching linear.
_HOST = r"(?:[a-z0-9][a-z0-9-]{0,62}+\.(?=[a-z0-9])){1,126}+[a-z]{2,63}+"
_URL_TAIL = r"(?:[.,;:!?)]*+[^\p{Z}\s<>\"«».,;:!?)])*+"
_PATH_PART = rf"[._]?{_WORD}(?:[._-]{_WORD})*+"

# Patterns for each kind of compound token, matched against lowercased text in priority order.
COMPOUND_PATTERNS = {
    "email": rf"{_WORD}(?:[._+-]{_WORD})*+@{_WORD}(?:[.-]{_WORD})++",
    "url": rf"[a-z]++://{WORD_CHARACTER}{_URL_TAIL}|{_HOST}(?::\d++)?/{_URL_TAIL}",
    "path": rf"(?:[a-z]:|{_PATH_PART})?(?:[/\\]{_PATH_PART})++",
    "host": _HOST,
    "decimal": r"\d++(?:\.\d++)++(?:e[+-]?\d++)?",
    "hyphenated": rf"{_WORD}(?:-{_WORD})++",
}

_COMPOUND = (
    rf"(?<!{WORD_CHARACTER})(?<!{WORD_CHARACTER}[._+-])"
    rf"(?:{'|'.join(COMPOUND_PATTERNS.values())})(?!{WORD_CHARACTER})"
)
# Unicode noncharacters used as sentinels to mark split points and flag compound segments. In the
# input they act only as word separators, like any other non-alphanumeric character.
_CUT, _FLAG = chr(0xFFFF), chr(0xFFFE)


def compound_postings(files: DataFrame, analyzer: ExactWordAnalyzer) -> DataFrame:
    """Return the analyzer's postings with `kind` 'word', plus compound postings tagged by kind.

    A compound takes the position of its first word, so word positions and phrase search are
    unaffected. Hyphenated words are stemmed. URLs are stripped of their scheme and also emit a
    posting for their host.
    """
    return _extract_compound_postings(files).unionByName(
        analyzer.postings(files).withColumn("kind", lit("word"))
    )


def compound_terms(files: DataFrame, analyzer: ExactWordAnalyzer) -> DataFrame:
    """Return `compound_postings` for search, with compounds prefixed by kind and no URL schemes."""
    without_schemes = regexp_replace(
        "content", rf"(?<!{WORD_CHARACTER}){_WORD}(?=://)", ""
    )
    word_postings = analyzer.postings(files.withColumn("content", without_schemes))
    prefixed_postings = _extract_compound_postings(files).withColumn(
        "lexeme", concat_ws(":", "kind", "lexeme")
    )
    return word_postings.unionByName(prefixed_postings.drop("kind"))


def _extract_compound_postings(files: DataFrame) -> DataFrame:
    token, kind = col("token"), col("kind")
    kind_matches = [
        when(token.rlike(rf"\A(?:{p})\z"), name)
        for name, p in COMPOUND_PATTERNS.items()
    ]
    address = regexp_replace(token, r"\A[a-z]++://", "")
    compound_lexeme = when(kind == "hyphenated", lexeme(token)).otherwise(address)
    host = regexp_extract(address, r"\A[^/:?#]*", 0)
    entries = array(
        struct(compound_lexeme.alias("lexeme"), kind),
        when(kind == "url", struct(host.alias("lexeme"), lit("host").alias("kind"))),
    )
    positions = sort_array(collect_set("position"))
    return (
        _locate_compounds(files)
        .withColumn("kind", coalesce(*kind_matches))
        .select("file_id", "position", inline(array_compact(entries)))
        .groupBy("file_id", "lexeme", "kind")
        .agg(
            positions.alias("positions"),
            size(positions).cast("bigint").alias("occurrences"),
        )
    )


def _locate_compounds(files: DataFrame) -> DataFrame:
    """Return `(file_id, token, position)` by splitting text at compounds and counting words."""
    text = translate(lower("content"), _CUT + _FLAG, "  ")
    segments = split(regexp_replace(text, _COMPOUND, f"{_CUT}{_FLAG}$0{_CUT}"), _CUT)
    file_window = Window.partitionBy("file_id").orderBy("place")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    word_offset = F.sum(regexp_count("piece", lit(_WORD))).over(preceding_window)
    return (
        repartition_by_key(files.select("file_id", "content"), "file_id")
        .select("file_id", posexplode(segments).alias("place", "piece"))
        .withColumn("position", (word_offset + 1).cast("int"))
        .filter(col("piece").startswith(_FLAG))
        .select("file_id", substr("piece", lit(2)).alias("token"), "position")
    )
