"""Extract PDF text in reading order from the coordinates of text runs and ruling lines.

The decoding tasks only emit layout elements. Sections, columns, table cells and lines are then
detected with per-page window functions that share a single shuffle. Drawing order is ignored.
"""

from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
)

from ledgerloom.formats import pdf
from ledgerloom.functions.paths import file_type
from ledgerloom.functions.text import collapse_whitespace
from ledgerloom.operators.columns import union_all
from ledgerloom.operators.decoding import (
    CONTENT_COLUMNS,
    decode_files,
    status_from_error,
)
from ledgerloom.sources.folders import FolderTree
from ledgerloom.sources.scratch import materialize

# As multiples of the font size: the gap that separates sections or columns, the vertical offset
# that starts a new line, and the ascent above the baseline. The descent is 1 - ASCENT.
MIN_BLOCK_GAP = 2.0
LINE_BREAK_THRESHOLD = 0.5
ASCENT = 0.8

_PAGE_KEYS = ("file_no", "page")
_BLOCK_KEYS = ("section", "column")
_ELEMENT_SCHEMA = "page int, kind string, left double, right double, top double, bottom double, text string"


def extract_layout_texts(files: DataFrame) -> DataFrame:
    """Return each PDF file's metadata columns with its `status`, `n_pages` and `text`.

    Whitespace gaps split a page into sections, read top to bottom, and sections into columns, read
    left to right. A ruled table yields one line per row with tab-separated cells, including empty
    ones. Lines and pages are joined with LF, and a page without text becomes an empty line.
    """
    pdfs = files.filter(file_type(col("path")) == "pdf")
    numbered = pdfs.withColumn("file_no", monotonically_increasing_id())
    elements = materialize(
        decode_files(numbered, _read_layout_elements, _ELEMENT_SCHEMA)
    )
    pages = _page_texts(
        _with_cells(_with_blocks(elements.filter(col("kind").isNotNull())))
    )
    texts = pages.groupBy("file_no").agg(_concat_texts("\n", "page"))
    text = when(col("error").isNull(), coalesce("text", lit("")))
    return (
        elements.filter(col("kind").isNull())
        .drop("text")
        .join(texts, "file_no", "left")
        .select(
            *files.drop(*CONTENT_COLUMNS).columns,
            status_from_error(col("error")).alias("status"),
            col("page").cast("bigint").alias("n_pages"),
            text.alias("text"),
        )
    )


def extract_layout_from_folders(
    spark: SparkSession, roots: Mapping[str, str]
) -> DataFrame:
    """Run `extract_layout_texts` on folder trees, using each key of `roots` as the `source`."""
    return extract_layout_texts(
        union_all(
            FolderTree(spark, root).files().select(lit(name).alias("source"), "*")
            for name, root in roots.items()
        )
    )


def _read_layout_elements(file: BinaryIO) -> Iterator[tuple]:
    """Yield a row per page and the bounding box of every text run and ruling line.

    The last row has a null `kind` and holds the page count.
    """
    page = 0
    for page, elements in enumerate(pdf.extract_page_elements(file), start=1):
        yield page, "page", None, None, None, None, None
        for element in elements:
            if isinstance(element, pdf.RulingLine):
                is_horizontal = (
                    element.right - element.left > element.top - element.bottom
                )
                yield page, "level" if is_horizontal else "upright", *element, None
            elif element.text.strip():
                top = element.y + ASCENT * element.size
                yield page, "text", element.x, element.x_end, top, top - element.size, element.text
    yield page, None, None, None, None, None, None


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _height() -> Column:
    return col("top") - col("bottom")


def _baseline() -> Column:
    return col("top") - ASCENT * _height()


def _page_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*_PAGE_KEYS, *keys)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _assign_group_numbers(
    elements: DataFrame, output_col: str, is_group_start: Column, window: WindowSpec
) -> DataFrame:
    """Number groups of consecutive elements with a running count of `is_group_start`."""
    return elements.withColumn(output_col, is_group_start).withColumn(
        output_col, count_if(output_col).over(window)
    )


def _concat_texts(separator: str, *order_by: str) -> Column:
    """Build an aggregate that concatenates a group's non-null texts in order."""
    parts = sort_array(collect_list(struct(*order_by, "text")))
    return array_join(parts["text"], separator).alias("text")


def _with_blocks(elements: DataFrame) -> DataFrame:
    """Add each element's `section` and `column` number. Ruling lines keep a table in one block."""
    weight = length("text")
    font_size = F.sum(weight * _height()).over(_page_window()) / F.sum(weight).over(
        _page_window()
    )
    elements = elements.withColumn("blank", MIN_BLOCK_GAP * font_size)
    top_to_bottom = _page_window().orderBy(desc("top"))
    gap_above = F.min("bottom").over(_preceding_rows(top_to_bottom)) - col("top")
    elements = _assign_group_numbers(
        elements, "section", gap_above > col("blank"), top_to_bottom
    )

    # A vertical rule in a gutter must not merge columns, and a border must stay with its table.
    has_width = ~_is_kind("upright")
    left_to_right = _page_window("section").orderBy(
        col("left") + when(has_width, 0).otherwise(pdf.MAX_RULE_THICKNESS)
    )
    gap_before = col("left") - F.max(when(has_width, col("right"))).over(
        _preceding_rows(left_to_right)
    )
    return _assign_group_numbers(
        elements, "column", has_width & (gap_before > col("blank")), left_to_right
    )


def _with_cells(elements: DataFrame) -> DataFrame:
    """Assign each text run a `band` between horizontal rules and a `cell` between vertical rules.

    `is_row` flags a table row: a band with rules above and below and at least two vertical rules.
    Vertical rules are kept, once per band that they cross, as placeholders for empty cells.
    """
    endpoints = array(
        col("top") - pdf.MAX_RULE_THICKNESS, col("bottom") + pdf.MAX_RULE_THICKNESS
    )
    y_coords = when(_is_kind("upright"), endpoints).otherwise(array(_baseline()))
    points = _count_preceding_rules(
        elements.withColumn("y", explode(y_coords)), "band", "level", -col("y")
    )
    is_enclosed = col("band").between(1, col("last_band") - 1)
    banded = (
        points.withColumn("last_band", F.max("band").over(_page_window(*_BLOCK_KEYS)))
        .groupBy(
            *_PAGE_KEYS,
            *_BLOCK_KEYS,
            "last_band",
            "kind",
            "left",
            "right",
            "top",
            "bottom",
            "text",
        )
        .agg(explode(sequence(F.min("band"), F.max("band"))).alias("band"))
        .filter(~_is_kind("level") & (is_enclosed | ~_is_kind("upright")))
    )
    cells = _count_preceding_rules(banded, "cell", "upright", col("left"), "band")
    n_borders = F.max("cell").over(_page_window(*_BLOCK_KEYS, "band"))
    is_inside = col("cell").between(1, n_borders - 1)
    return cells.withColumns({"is_row": n_borders > 1, "is_inside": is_inside})


def _count_preceding_rules(
    elements: DataFrame, output_col: str, kind: str, position: Column, *keys: str
) -> DataFrame:
    """Add a running count of `kind` rules, merging those at most `MAX_RULE_THICKNESS` apart."""
    window = _page_window(*_BLOCK_KEYS, *keys).orderBy(position)
    distance = position - F.max(when(_is_kind(kind), position)).over(
        _preceding_rows(window)
    )
    return _assign_group_numbers(
        elements,
        output_col,
        _is_kind(kind) & coalesce(distance > pdf.MAX_RULE_THICKNESS, lit(True)),
        window,
    )


def _page_texts(elements: DataFrame) -> DataFrame:
    """Concatenate text runs into lines, lines into cells, cells into bands and bands into pages."""
    band_keys = (*_BLOCK_KEYS, "band", "is_row")
    text = col("text")
    top_to_bottom = _page_window(*band_keys, "cell", "kind").orderBy(_baseline().desc())
    baseline_gap = lag(_baseline()).over(top_to_bottom) - _baseline()
    left_to_right = _page_window(*band_keys, "cell", "kind", "line").orderBy(
        "left", "right"
    )
    gap = col("left") - lag("right").over(left_to_right)
    spaced_text = when(
        gap >= pdf.WORD_GAP * _height(), concat(lit(" "), text)
    ).otherwise(text)

    def concat_parts(table_separator: str, order_by: str) -> Column:
        return when(col("is_row"), _concat_texts(table_separator, order_by)).otherwise(
            _concat_texts("\n", order_by)
        )

    return (
        _assign_group_numbers(
            elements,
            "line",
            baseline_gap > LINE_BREAK_THRESHOLD * _height(),
            top_to_bottom,
        )
        .withColumn("text", spaced_text)
        .groupBy(*_PAGE_KEYS, *band_keys, "cell", "is_inside", "line")
        .agg(collapse_whitespace(_concat_texts("", "left", "right")).alias("text"))
        .groupBy(*_PAGE_KEYS, *band_keys, "cell", "is_inside")
        .agg(concat_parts(" ", "line").alias("text"))
        .withColumn("text", when(col("is_inside") | (text != ""), text))
        .groupBy(*_PAGE_KEYS, *band_keys)
        .agg(concat_parts("\t", "cell").alias("text"))
        .withColumn("text", when(col("is_row") | (text != ""), text))
        .groupBy(*_PAGE_KEYS)
        .agg(_concat_texts("\n", *band_keys))
        .withColumn("text", when(text.rlike("[^\t\n]"), text).otherwise(""))
    )
