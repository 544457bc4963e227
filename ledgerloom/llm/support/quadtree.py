"""Bitmap representation of a k²-tree with k = 2 (Brisaboa, Ladra and Navarro, 2009).

A sparse square matrix is recursively split into four quadrants. Each non-empty quadrant is a node
with four bits that mark which of its own quadrants are non-empty. Nodes are numbered in level order
from root 0, so the n-th set bit corresponds to node n and no pointers are stored.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from ledgerloom.llm.support.arrays import lengths_to_offsets

# Sentinel node id for an empty quadrant. Its children are also empty.
EMPTY = -1

# Shifts and masks that move bit i of a 32-bit number to bit 2i.
_BIT_SPREAD_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def encode_morton_codes(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Encode each cell's path from the root by interleaving one row and column bit per level."""
    return _spread_bits(rows) << 1 | _spread_bits(columns)


def compute_tree_height(*dimensions: int) -> int:
    """Return the number of levels below the root for a matrix with the given dimensions."""
    return max(int(max(dimensions)) - 1, 1).bit_length()


def build_bitmap(levels: Sequence[np.ndarray]) -> np.ndarray:
    """Build the tree's packed bitmap from the sorted Morton codes of each level's nodes."""
    level_offsets = lengths_to_offsets([len(level) for level in levels])
    bits = np.zeros((level_offsets[-1], 4), bool)
    for offset, (parents, children) in zip(level_offsets, pairwise(levels)):
        bits[offset + np.searchsorted(parents, children >> 2), children & 3] = True
    return np.packbits(bits)


class Quadtree:
    """A tree bitmap with precomputed bit ranks for vectorized traversal."""

    def __init__(self, bitmap: np.ndarray):
        bits = np.unpackbits(np.append(bitmap, np.uint8(0)))
        self._children = np.where(bits, np.cumsum(bits, dtype=np.int32), EMPTY)

    def child(self, nodes: np.ndarray, row_bit, column_bit) -> np.ndarray:
        """Return each node's child in the quadrant selected by the row and column bits (0 or 1)."""
        return self._children[4 * nodes + 2 * row_bit + column_bit]


def _spread_bits(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.int64)
    for shift, mask in _BIT_SPREAD_STEPS:
        values = (values | values << shift) & mask
    return values
