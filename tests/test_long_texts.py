"""Tests that chunked and unchunked text loads produce the same table and search results."""

import csv
import hashlib
import io
import os
import subprocess
import sys
import tracemalloc
from itertools import repeat
from pathlib import Path

import duckdb
import pytest
from hypothesis import settings
from ledgerloom.formats.text_streams import split_utf8_chunks
from ledgerloom.sources.tables import FILES_SCHEMA
from tests.brute_force.texts import load_corpus, tokenize

PHRASES = [
    "broker reports loans",
    "loan loan",
    "reports of the broker",
    "вклады",
    "bonds",
    None,
]
TEXTS = {
    "prose": 'The "broker" reports loans, and reports of the broker follow.\r\nВклад! '
    * 9,
    "repeats": "loan " * 40,
    "dashes": "вклады—тарифы—" * 12,
    "no words": ", " * 50,
    "short": "broker reports loans",
    "empty": "",
}


def _make_csv_files(spark, texts: dict[str, str]):
    """Build a DataFrame of one CSV file, with Content first and a long leading record that has no path."""
    csv.writer(buffer := io.StringIO()).writerows(
        [
            ("Content", "Type", "Path"),
            ("lost " * 20,),
            *((text, "txt", path) for path, text in texts.items()),
        ]
    )
    return spark.createDataFrame([("a.csv", buffer.getvalue().encode())], FILES_SCHEMA)


def test_chunks_split_at_non_ascii_punctuation():
    chunks = [chunk.decode() for chunk, _ in split_utf8_chunks([TEXTS["dashes"]], 24)]
    assert [word for chunk in chunks for word in tokenize(chunk)] == tokenize(
        TEXTS["dashes"]
    )


def test_loads_400_mib_record_with_1800_mb_heap(tmp_path):
    # Synthetic log: 4 KiB lines with two words each, followed by one final word.
    line = "вклады loans ".encode().ljust(2**12, b"-")
    n_lines = 400 * 2**8
    store_dir = tmp_path / "store"
    digest = hashlib.sha256()
    with open(tmp_path / "crawl.csv", "wb") as file:
        file.write(b"Path,Type,Content\r\nlog.txt,txt,")
        for chunk in [*repeat(line, n_lines), b"bonds"]:
            file.write(chunk)
            digest.update(chunk)
        file.write(b"\r\nshort.txt,txt,bonds\r\n")
    submit_args = f"--master local[4] --driver-memory 1800m --conf spark.checkpoint.dir={tmp_path}/tmp"
    subprocess.run(
        [sys.executable, "-m", "ledgerloom", "load", store_dir, "--csv", file.name],
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell"},
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=600,
    )

    def query_store(columns: str, table: str) -> list[tuple]:
        query = f"SELECT {columns} FROM '{store_dir}/{table}/**/*.parquet' ORDER BY ALL"
        return duckdb.sql(query).fetchall()

    expected_files = [(1, "log.txt", digest.hexdigest()), (2, "short.txt", None)]
    assert query_store("file_id, path, content_sha256", "files") == expected_files
    expected_postings = [
        (1, "bond", 1),
        (1, "loan", n_lines),
        (1, "вклад", n_lines),
        (2, "bond", 1),
    ]
    assert query_store("file_id, lexeme, occurrences", "postings") == expected_postings
    last_position_expr = "max(words_before + try_cast(regexp_extract(content_tsv, 'bond:(\\d+)', 1) AS INT))"
    text_stats = query_store(
        f"sum(strlen(content)), {last_position_expr}", "long_texts"
    )
    assert text_stats == [(n_lines * len(line) + len("bonds"), 2 * n_lines + 1)]
