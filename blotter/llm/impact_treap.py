"""A quadtree over the grid of terms and documents, and the ranked search that descends it.

Rows are terms, columns documents, and a cell holds the impact of a term in a
document.  Each level halves both sides; only cells with a posting below them
exist, and each keeps the greatest impact below it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: So many of an item's best ranges are opened at a time.
STRIDE = 128
#: So many items descend side by side.
ITEMS = 32


def spread(values: np.ndarray) -> np.ndarray:
    """Move bit i of each 32-bit value to place 2 * i."""
    x = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


@dataclass
class Treap:
    """Cells of all levels: the greatest impact below each, and its four children.

    Cell 0 stands for every empty one: impact 0, and itself as children.
    """

    height: int
    root: int
    impact: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
        """The quadtree of postings, one for each pair of row and column."""
        height = max(1, int(max(rows.max(), columns.max())).bit_length())
        code = spread(rows) << np.uint64(1) | spread(columns)
        order = np.argsort(code)
        code, best = code[order], impacts[order]
        impact, children, below = [np.zeros(1, dtype=np.int64), best], [np.zeros((1 + len(best), 4), dtype=np.int32)], 1
        for _ in range(height):
            # Cells with a common parent follow each other.
            first = np.flatnonzero(np.append(True, code[1:] >> np.uint64(2) != code[:-1] >> np.uint64(2)))
            parent = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(code))))
            own = np.zeros((len(first), 4), dtype=np.int32)
            own[parent, (code & np.uint64(3)).astype(np.int64)] = below + np.arange(len(code))
            below += len(code)
            code, best = code[first] >> np.uint64(2), np.maximum.reduceat(best, first)
            impact.append(best)
            children.append(own)
        return cls(height, below, np.concatenate(impact), np.concatenate(children))


def best_per_item(item: np.ndarray, score: np.ndarray, place: np.ndarray, count: int) -> np.ndarray:
    """The `count` entries of each item with the highest score, the first places of equals, ordered by item."""
    order = np.lexsort((place, -score, item))
    first = np.searchsorted(item[order], item[order], side="left")
    return order[np.arange(len(order)) - first < count]


def search(treap: Treap, terms: np.ndarray, weights: np.ndarray, least: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """item, column and score of the `count` best columns of each item, of equals the first ones.

    `terms` and `weights` have a row per item, filled up with weight 0.  Columns
    that score below the item's value in `least` may be left out.  All terms of
    an item go down together: a range of columns scores at most what the greatest
    impacts in its cells add up to, and the most promising ranges are opened
    first, until none can beat what is found.
    """
    least = np.maximum(least, 1)
    items = np.arange(len(terms))
    item, column, level = items, np.zeros(len(terms), dtype=np.int64), np.full(len(terms), treap.height)
    # Terms with rows beyond the grid have no cell in it.
    cells = np.where((weights > 0) & (terms >> treap.height == 0), treap.root, 0).astype(np.int32)
    bound = (weights * treap.impact[cells]).sum(axis=1)
    found = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
    while len(item):
        opened = best_per_item(item, bound, column, STRIDE)
        rest = np.ones(len(item), dtype=bool)
        rest[opened] = False
        row_bit = terms[item[opened]] >> (level[opened, None] - 1) & 1
        halves = [treap.children[cells[opened], 2 * row_bit + half] for half in (0, 1)]
        new_cells = np.concatenate(halves)
        new_item = np.tile(item[opened], 2)
        new_bound = (weights[new_item] * treap.impact[new_cells]).sum(axis=1)
        new_column = np.concatenate([2 * column[opened], 2 * column[opened] + 1])
        new_level = np.tile(level[opened] - 1, 2)
        done = (new_level == 0) & (new_bound >= least[new_item])
        if done.any():
            found = tuple(np.concatenate(pair) for pair in zip(found, (new_item[done], new_column[done], new_bound[done])))
            best = best_per_item(found[0], found[2], found[1], count)
            found = tuple(part[best] for part in found)
            full = np.flatnonzero(np.bincount(found[0], minlength=len(terms)) == count)
            least[full] = found[2][np.searchsorted(found[0], full, side="right") - 1]
        item, column, level, bound, cells = (np.concatenate([old[rest], new[new_level > 0]]) for old, new in (
            (item, new_item), (column, new_column), (level, new_level), (bound, new_bound), (cells, new_cells)))
        open_ = bound >= least[item]
        item, column, level, bound, cells = (part[open_] for part in (item, column, level, bound, cells))
    return found
