"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row rank count size first end cell position region core digest text_hash times "
    "weight slot shard offset length spans kept root tie piece address spin"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo ze pa do fe".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + "." * (rng.random() < 0.1)
        for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Create a near-duplicate of the text by replacing random words."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n", "a"),
    (4, "one", "b"),
    (5, "ONE", "b"),
    (6, generate_text(6, 60_000), "c"),
    (7, "x" * 300_000, None),
    (8, "Ünïcode 😀 текст with\x1codd\x00bytes <|endoftext|> end", "b"),
    (9, generate_text(9, 50), "a"),
    (9, generate_text(9, 50), "a"),
    (None, generate_text(10, 50), "c"),
    *((12, generate_text(seed, seed), "a") for seed in (12, 13, 14)),
    (-(2**63), generate_text(9, 50), "c"),
    (2**63 - 1, generate_text(11, 50), ""),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols, lit(1).alias("dotted.name"))


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build document rows with a single source and sequential IDs starting at 0."""
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def spark_hash(*values: str | np.integer) -> int:
    """Compute Spark's `xxhash64` of strings and integers. Integer width affects the hash."""
    state = 42
    for value in values:
        encoded = value.encode() if isinstance(value, str) else value.tobytes()
        state = xxh64_intdigest(encoded, state)
    return state - (state >> 63 << 64)


def deduplicate_rows(rows: Iterable[tuple]) -> dict[int, tuple]:
    """Keep the row with the smallest text hash for each non-null ID."""
    sorted_rows = sorted(rows, key=lambda row: spark_hash(row[1] or ""), reverse=True)
    return {row[0]: row for row in sorted_rows if row[0] is not None}


def deduplicate_texts(rows: Iterable[tuple]) -> dict[int, str | None]:
    """Map each ID to the text of the row kept by `deduplicate_rows`."""
    return {doc_id: row[1] for doc_id, row in deduplicate_rows(rows).items()}


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of a sample table, keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def compute_components_and_degrees(
    ids: Iterable[int], edges: Iterable[tuple]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to (smallest ID in its connected component, degree)."""
    adjacency = {node: set() for node in ids}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    components = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += adjacency[node]
    return {node: (components[node], len(adjacency[node])) for node in adjacency}
