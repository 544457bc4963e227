"""URL allowlists and blocklists, matched by hashed host-suffix and path-prefix expressions."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from ledgerloom.llm.support.tables import stage_table
from ledgerloom.operators.columns import quoted
from ledgerloom.operators.joins import lookup_join

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    A rule `(host, path, verdict)` matches its host and all subdomains if its path is a prefix of
    the URL's. The longest rule takes precedence, then the one with the longer host, then 'block'.
    If no rule matches, the verdict is `default`. Each URL is expanded into candidate host-suffix
    and path-prefix pairs. These are joined to the rules on the first `prefix_bytes` of their
    SHA-256, which keeps the lookup small for millions of rules, and only the matches are
    verified against full digests.

    The host runs from the first '://' to '/', '?' or '#', with A-Z lowercased, and the path
    from there to '?' or '#'. Both are empty for a null URL or one without '://'. A null rule path
    is treated as empty; rules without a host or a valid verdict are ignored. All rows are kept,
    including duplicates and those with a null id. Input columns pass through, except that the
    four added columns replace any with the same name. Either DataFrame may be empty.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "default must be 'allow' or 'block', and prefix_bytes from 1 to 7"
        )
    url = coalesce(col(url_col).cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    passthrough_cols = pages.drop("host", "path", "rule", "verdict").columns
    parsed_pages = pages.select(
        struct(*map(quoted, passthrough_cols)).alias("page"),
        xxhash64(id_col).alias("spin"),
        struct(_lowercase_ascii(host).alias("host"), path.alias("path")).alias(
            "address"
        ),
    )
    hashed_rules = stage_table(_deduplicate_and_hash_rules(rules))
    hash_prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast(
        "bigint"
    )
    candidates = _explode_candidate_digests(
        parsed_pages.drop("page"), _collect_rule_lengths(hashed_rules)
    ).withColumn("prefix", hash_prefix)
    rule_prefixes = hashed_rules.select(hash_prefix.alias("prefix"))
    prefix_matches = lookup_join(
        candidates, rule_prefixes, "prefix", salt_by="spin", how="left_semi"
    )
    digest_matches = lookup_join(prefix_matches, hashed_rules, "digest", salt_by="spin")

    precedence = struct(F.length("rule"), F.length("host"), "verdict", "rule")
    best_matches = stage_table(
        digest_matches.groupBy("address").agg(F.max(precedence).alias("winner"))
    )
    # URLs compress so well that on-disk size is a poor estimate of broadcast size.
    joined = lookup_join(
        parsed_pages, best_matches, "address", salt_by="spin", how="left", row_bytes=256
    )
    return joined.select(
        "page.*",
        "address.*",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _hash_host_and_path(host: Column | str, path: Column | str) -> Column:
    # The '#' delimiter separates host and path even if the path does not start with '/'.
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _deduplicate_and_hash_rules(rules: DataFrame) -> DataFrame:
    """Return each distinct valid rule with its text, digest and strictest verdict."""
    return (
        rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
        .groupBy(
            _lowercase_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumns(
            {
                "rule": concat("host", "path"),
                "digest": _hash_host_and_path("host", "path"),
            }
        )
    )


def _collect_rule_lengths(rules: DataFrame) -> Row:
    """Collect the maximum host label count and the path lengths with and without a trailing '/'."""
    length = F.length("path")
    has_trailing_slash = col("path").endswith("/")
    return rules.agg(
        coalesce(F.max(size(split("host", r"\."))), lit(1)).alias("labels"),
        collect_set(when(has_trailing_slash, length)).alias("folder_lengths"),
        collect_set(when(~has_trailing_slash, length)).alias("other_lengths"),
    ).first()


def _explode_candidate_digests(parsed_pages: DataFrame, rule_lengths: Row) -> DataFrame:
    """Emit a `digest` for each host suffix and path prefix whose lengths could match a rule."""
    host = col("address.host")
    path = col("address.path")
    label_counts = sequence(
        lit(1), least(size(split(host, r"\.")), lit(rule_lengths.labels))
    )
    folder_lengths, other_lengths = (
        lit(lengths).cast("array<int>") for lengths in rule_lengths[1:]
    )
    lengths = array_union(
        F.filter(folder_lengths, lambda length: substring(path, length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )
    host_suffix = expr("substring_index(address.host, '.', -labels)")
    return (
        parsed_pages.withColumn("labels", explode(label_counts))
        .withColumn("length", explode(lengths))
        .select(
            "spin",
            "address",
            _hash_host_and_path(host_suffix, left(path, "length")).alias("digest"),
        )
    )
