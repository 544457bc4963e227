"""Reference implementation of PDF reading order that splits each page's bounding boxes at gaps."""

import io
from itertools import pairwise

from ledgerloom.formats import pdf


def _split_at_gaps(
    boxes: list[tuple], get_span, gap_threshold: float
) -> list[list[tuple]]:
    groups = []
    for box in sorted(boxes, key=get_span):
        if (
            not groups
            or get_span(box)[0] - max(get_span(other)[1] for other in groups[-1])
            > gap_threshold
        ):
            groups.append([])
        groups[-1].append(box)
    return groups


def _group_into_lines(runs: list[pdf.TextRun]) -> list[str]:
    lines = []
    for line in _split_at_gaps(runs, lambda run: (-run.y, -run.y), 3):
        words = _split_at_gaps(
            line, lambda run: (run.x, run.x_end), 0.17 * line[0].size
        )
        lines.append(
            " ".join(" ".join("".join(r.text for r in word) for word in words).split())
        )
    return lines


def _render_table(runs: list[pdf.TextRun], rulings: list[pdf.RulingLine]) -> list[str]:
    column_edges = sorted({round(ruling.left, 1) for ruling in rulings})
    row_edges = sorted({round(ruling.top, 1) for ruling in rulings}, reverse=True)
    return [
        "\t".join(
            " ".join(
                _group_into_lines(
                    [r for r in runs if left < r.x < right and bottom < r.y < top]
                )
            )
            for left, right in pairwise(column_edges)
        )
        for top, bottom in pairwise(row_edges)
    ]


def _render_page(elements: list) -> str:
    def get_vertical_span(element) -> tuple:
        is_ruling = type(element) is pdf.RulingLine
        return (
            (-element.top, -element.bottom)
            if is_ruling
            else (-element.y - element.size, -element.y)
        )

    lines = []
    for section in _split_at_gaps(elements, get_vertical_span, 22):
        runs = [
            element
            for element in section
            if type(element) is pdf.TextRun and element.text.strip()
        ]
        if rulings := [
            element for element in section if type(element) is pdf.RulingLine
        ]:
            lines += _render_table(runs, rulings)
            continue
        for column in _split_at_gaps(runs, lambda run: (run.x, run.x_end), 22):
            lines += _group_into_lines(column)
    return "\n".join(lines)


def _extract_pdf_layout(body: bytes) -> tuple:
    try:
        pages = [
            _render_page(list(elements))
            for elements in pdf.extract_page_elements(io.BytesIO(body))
        ]
    except ValueError:
        return "error", None, None
    return "ok", len(pages), "\n".join(pages)
