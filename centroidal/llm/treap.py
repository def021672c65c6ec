"""A K2-treap: a sparse grid as a compressed quadtree whose cells know the largest value below them.

Rows are terms, columns are documents.  Each level halves both sides of a cell; only quadrants that hold a
value are stored, as four bits of their parent, and a child is found by counting the bits before it.
"""

from __future__ import annotations

import numpy as np

#: Document ranges that are split at once.
STEP = 256
_BITS = np.array([bin(i).count("1") for i in range(16)], np.int64)


def _interleave(rows: np.ndarray, columns: np.ndarray, depth: int) -> np.ndarray:
    """Cell numbers in quadtree order: two bits a level, the row's first."""
    code = np.zeros(len(rows), np.int64)
    for bit in range(depth - 1, -1, -1):
        code = (code << 2) | (((rows >> bit) & 1) << 1) | ((columns >> bit) & 1)
    return code


class K2Treap:
    """Positive values on a grid of ``n_rows`` by ``n_columns``; each cell may be given once.

    Nodes are numbered level by level.  Node 0 stands for every empty quadrant, node 1 is the root.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int):
        self.depth = max(1, int(max(n_rows, n_columns, 2) - 1).bit_length())
        code = _interleave(rows.astype(np.int64), columns.astype(np.int64), self.depth)
        order = np.argsort(code, kind="stable")
        code, largest = code[order], values[order].astype(np.int64)
        maxima, quadrants = [largest], [np.zeros(len(code), np.uint8)]
        for _ in range(self.depth):
            parent = code >> 2
            first = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]])) if len(code) else code
            held = np.left_shift(1, code & 3)
            quadrants.append((np.bitwise_or.reduceat(held, first) if len(code) else held).astype(np.uint8))
            maxima.append(np.maximum.reduceat(maxima[-1], first) if len(code) else largest)
            code = parent[first]
        self.maxima = np.concatenate([[0], *reversed(maxima)])
        self.quadrants = np.concatenate([[0], *reversed(quadrants)]).astype(np.uint8)
        counts = _BITS[self.quadrants]
        self.children = np.cumsum(counts) - counts + 2  # the root is node 1, so children begin at 2

    def _child(self, nodes: np.ndarray, quadrant: np.ndarray) -> np.ndarray:
        """The given quadrant of every node, or node 0 where it is empty."""
        held = self.quadrants[nodes]
        child = self.children[nodes] + _BITS[held & (np.left_shift(1, quadrant) - 1)]
        return np.where((held >> quadrant) & 1, child, 0)

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``most`` columns with the largest positive weighted sums over ``rows``, and these sums.

        The paths of all rows descend together over ranges of columns.  A range is bounded by the weighted sum of
        its rows' maxima; those with the highest bounds are split first, and what cannot reach the best ``most``
        any more is left.  Equal sums go by column.  Weights are not negative.
        """
        empty = np.zeros(0, np.int64)
        if most < 1 or not len(rows) or len(self.maxima) < 2:
            return empty, empty
        found, sums, least = empty, empty, (0, -1)
        levels, starts = np.zeros(1, np.int64), np.zeros(1, np.int64)
        nodes, bounds = np.ones((1, len(rows)), np.int64), np.array([self.maxima[1] * weights.sum()])
        while len(starts):
            take = np.argpartition(-bounds, STEP - 1)[:STEP] if len(bounds) > STEP else np.arange(len(bounds))
            left = np.ones(len(bounds), bool)
            left[take] = False
            bit = self.depth - 1 - levels[take]
            side = ((rows[None, :] >> bit[:, None]) & 1) << 1
            split = np.concatenate([self._child(nodes[take], side), self._child(nodes[take], side | 1)])
            at = np.concatenate([starts[take], starts[take] + np.left_shift(1, bit)])
            bound, level = self.maxima[split] @ weights, np.concatenate([levels[take]] * 2) + 1
            whole = (level == self.depth) & (bound > 0)
            if whole.any():
                found, sums = np.concatenate([found, at[whole]]), np.concatenate([sums, bound[whole]])
                best = np.lexsort((found, -sums))[:most]
                found, sums = found[best], sums[best]
                if len(found) == most:
                    least = (int(sums[-1]), int(found[-1]))
            more = level < self.depth
            levels, starts = np.concatenate([levels[left], level[more]]), np.concatenate([starts[left], at[more]])
            nodes, bounds = np.concatenate([nodes[left], split[more]]), np.concatenate([bounds[left], bound[more]])
            open_ = (bounds > least[0]) | ((bounds == least[0]) & (starts < least[1]))
            levels, starts, nodes, bounds = levels[open_], starts[open_], nodes[open_], bounds[open_]
        return found, sums
