"""K²-treap index for a block of documents (Brisaboa, de Bernardo, Konow and Navarro, 2014).

The matrix has one row per term and one column per document. Each quadtree node stores the
highest-impact cell left in its quadrant and passes the rest to its children. There is therefore
one node per non-empty cell, and a node's impact is an upper bound for its subtree.
"""

import io
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.support.arrays import positions_within_runs
from ledgerloom.llm.support.quadtree import (
    EMPTY,
    Quadtree,
    build_bitmap,
    encode_morton_codes,
    compute_tree_height,
)


class Treap(NamedTuple):
    """A quadtree bitmap, plus the impact and quadrant-relative position of each node's cell."""

    height: int
    bitmap: np.ndarray
    maxima: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> "Treap":
        """Build a treap from one or more cells. Impacts must be integers in [0, 2**31)."""
        height = compute_tree_height(rows.max() + 1, columns.max() + 1)
        codes = encode_morton_codes(rows, columns)
        order = np.argsort(codes)
        codes = codes[order]
        keys = impacts[order] << 32 | order
        levels = []
        node_data = []
        while len(codes):
            levels_below = height - len(levels)
            quadrants = codes >> 2 * levels_below
            starts = np.flatnonzero(np.append(True, quadrants[1:] != quadrants[:-1]))
            max_keys = np.maximum.reduceat(keys, starts)
            cells = max_keys & 0xFFFFFFFF
            offset_mask = (1 << levels_below) - 1
            levels.append(quadrants[starts])
            node_data.append(
                (
                    impacts[cells],
                    rows[cells] & offset_mask,
                    columns[cells] & offset_mask,
                )
            )
            is_remaining = keys != np.repeat(
                max_keys, np.diff(starts, append=len(keys))
            )
            codes = codes[is_remaining]
            keys = keys[is_remaining]
        arrays = (
            values.astype(np.min_scalar_type(values.max()))
            for values in np.hstack(node_data)
        )
        return cls(height, build_bitmap(levels), *arrays)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Treap":
        """Deserialize a treap written by `to_bytes`."""
        height, *arrays = np.load(io.BytesIO(data)).values()
        return cls(int(height), *arrays)

    def to_bytes(self) -> bytes:
        """Serialize the treap for storage in a binary column."""
        np.savez(buffer := io.BytesIO(), *self)
        return buffer.getvalue()


class TopKResults:
    """The running top `k` documents per item, as three parallel arrays sorted by item and rank."""

    def __init__(self, k: int):
        self.k = k
        self.items, self.scores, self.doc_ids = np.empty((3, 0), np.int64)

    def add(self, items: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge candidates into the top k, breaking ties by ascending document id."""
        candidates = np.hstack(
            [(self.items, self.scores, self.doc_ids), (items, scores, doc_ids)]
        )
        candidates = candidates[
            :, np.lexsort((candidates[2], -candidates[1], candidates[0]))
        ]
        self.items, self.scores, self.doc_ids = candidates[
            :, positions_within_runs(candidates[0]) < self.k
        ]

    def entry_scores(self, items: np.ndarray) -> np.ndarray:
        """Return the minimum score a document needs to enter each item's top k."""
        kth_idx = np.searchsorted(self.items, items) + self.k - 1
        is_full = kth_idx < np.searchsorted(self.items, items, side="right")
        return np.append(self.scores, 1)[np.where(is_full, kth_idx, -1)]


class _DocRanges(NamedTuple):
    """Ranges of `2**size` documents starting at `first`, scoring at most `bound` for `item`."""

    item: np.ndarray
    first: np.ndarray
    size: np.ndarray
    bound: np.ndarray
    n_paths: np.ndarray


class _TermCursors(NamedTuple):
    """Traversal state for an item's term rows in each range, stored contiguously by range.

    A cursor points to the node for its row's quadrant. When it passes a node whose cell is in its
    own row, a copy with `holds_cell` set stays on that node and follows only that cell's column.
    """

    row: np.ndarray
    weight: np.ndarray
    node: np.ndarray
    holds_cell: np.ndarray


class BestFirstSearch:
    """Top-k search of one block for a batch of items. `doc_ids` maps columns to document ids."""

    def __init__(self, treap: Treap, doc_ids: np.ndarray):
        self._treap = treap
        self._tree = Quadtree(treap.bitmap)
        self._doc_ids = doc_ids
        self.ranges_opened = 0

    def run(
        self,
        items: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        top_k: TopKResults,
    ) -> None:
        """Merge all qualifying documents into `top_k`. The input arrays must be sorted by item.

        Each iteration bisects every item's most promising ranges. The bound of a single-document
        range is its exact score, and ranges that cannot reach the top k are pruned.
        """
        item_ids, range_idx = np.unique(items, return_inverse=True)
        root_nodes = np.zeros(len(rows), np.int32)
        full_ranges = np.zeros_like(item_ids), np.full(
            len(item_ids), self._treap.height, np.int32
        )
        cursors = _TermCursors(rows, weights, root_nodes, root_nodes != 0)
        ranges = self._bounded(item_ids, *full_ranges, range_idx, cursors)
        while len(ranges.item):
            is_viable = ranges.bound >= top_k.entry_scores(ranges.item)
            if (is_hit := is_viable & (ranges.size == 0)).any():
                doc_ids = self._doc_ids[ranges.first[is_hit]]
                top_k.add(ranges.item[is_hit], ranges.bound[is_hit], doc_ids)
                is_viable = ~is_hit & (ranges.bound >= top_k.entry_scores(ranges.item))
            is_selected = _select_best_ranges(ranges, is_viable, top_k.k)
            self.ranges_opened += is_selected.sum()
            pending = _filter_ranges(ranges, cursors, is_viable & ~is_selected)
            all_ranges, all_cursors = zip(
                pending, *self._halves(*_filter_ranges(ranges, cursors, is_selected))
            )
            ranges = _DocRanges(*map(np.concatenate, zip(*all_ranges)))
            cursors = _TermCursors(*map(np.concatenate, zip(*all_cursors)))

    def _halves(
        self, ranges: _DocRanges, cursors: _TermCursors
    ) -> list[tuple[_DocRanges, _TermCursors]]:
        """Bisect each range and advance all of its cursors one level down the tree."""
        range_idx = np.repeat(np.arange(len(ranges.item)), ranges.n_paths)
        size, halves = ranges.size - 1, []
        bit = size[range_idx]
        in_row = cursors.holds_cell | (
            self._treap.rows[cursors.node] == cursors.row & (2 << bit) - 1
        )
        row_half = cursors.row >> bit & 1
        cell_half = self._treap.columns[cursors.node] >> bit & 1
        nodes_to_expand = np.where(cursors.holds_cell, EMPTY, cursors.node)
        for half in (0, 1):
            retained_nodes = np.where(in_row & (cell_half == half), cursors.node, EMPTY)
            nodes = np.column_stack(
                [retained_nodes, self._tree.child(nodes_to_expand, row_half, half)]
            ).ravel()
            active = np.flatnonzero(nodes != EMPTY)
            parent = active >> 1
            child_cursors = _TermCursors(
                cursors.row[parent],
                cursors.weight[parent],
                nodes[active],
                active & 1 == 0,
            )
            start = ranges.first + (half << size)
            halves.append(
                (
                    self._bounded(
                        ranges.item, start, size, range_idx[parent], child_cursors
                    ),
                    child_cursors,
                )
            )
        return halves

    def _bounded(
        self, item, start, size, range_idx: np.ndarray, cursors: _TermCursors
    ) -> _DocRanges:
        """Build ranges with their score upper bounds.

        Only a row's first cursor in each range is counted, because it has the highest impact.
        """
        term_bounds = cursors.weight.astype(np.int64) * self._treap.maxima[cursors.node]
        term_bounds[1:][
            (range_idx[1:] == range_idx[:-1]) & (cursors.row[1:] == cursors.row[:-1])
        ] = 0
        bounds = np.zeros(len(item), np.int64)
        np.add.at(bounds, range_idx, term_bounds)
        return _DocRanges(
            item, start, size, bounds, np.bincount(range_idx, minlength=len(item))
        )


def _select_best_ranges(
    ranges: _DocRanges, is_viable: np.ndarray, count: int
) -> np.ndarray:
    """Return a mask of each item's top `count` viable ranges by bound, or top eighth if larger."""
    viable = np.flatnonzero(is_viable)
    viable = viable[np.lexsort((-ranges.bound[viable], ranges.item[viable]))]
    items = ranges.item[viable]
    n_viable = np.searchsorted(items, items, side="right") - np.searchsorted(
        items, items
    )
    mask = np.zeros_like(is_viable)
    mask[viable[positions_within_runs(items) < np.maximum(count, n_viable // 8)]] = True
    return mask


def _filter_ranges(
    ranges: _DocRanges, cursors: _TermCursors, mask: np.ndarray
) -> tuple[_DocRanges, _TermCursors]:
    cursor_mask = np.repeat(mask, ranges.n_paths)
    return _DocRanges(*(field[mask] for field in ranges)), _TermCursors(
        *(field[cursor_mask] for field in cursors)
    )
