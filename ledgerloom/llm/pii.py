"""Detect and redact personally identifiable information (PII) and credentials in text."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8

from ledgerloom.llm.pii_anchors import PiiScanner, Span

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def detect_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `spans` with each match's `kind` and code point offsets `[start, end)`.

    Spans are ordered by kind, following `pii_anchors.PII_KINDS`, then by start. Spans of the same
    kind never overlap. A null or empty text has no spans, and runtime is linear in text length.
    No shuffle is needed, and all rows are kept, including duplicates. An existing `spans` column
    is replaced; others pass through. Empty input returns no rows.
    """

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py() or "") for text in texts], _SPANS_TYPE
            )

    return docs.withColumn("spans", detect_spans(_to_valid_utf8(text_col)))


def redact_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each PII match with a placeholder such as '[EMAIL]'.

    Overlapping matches are merged under the first match's placeholder. A null text stays null,
    and invalid UTF-8 bytes become U+FFFD. All other text, other columns and all rows are
    preserved. Empty input returns no rows.
    """

    @arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner()
        for batch in batches:
            texts = (text.as_py() or "" for text in batch)
            yield pa.array(
                (_redact_spans(text, scanner.spans(text)) for text in texts),
                pa.string(),
            )

    text = _to_valid_utf8(text_col)
    return docs.withColumn(text_col, coalesce(redact_texts(text), text))


def _to_valid_utf8(text_col: str) -> Column:
    return make_valid_utf8(col(text_col).cast("string"))


def _redact_spans(text: str, spans: list[Span]) -> str | None:
    """Return the redacted text, or None if unchanged to avoid sending it back to the JVM."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.family.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else None
