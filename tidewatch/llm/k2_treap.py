"""A K2-treap: a sparse grid of impacts as a quadtree whose cells know their largest value.

Each cell is cut into four until single points are left; empty cells have no node.  The tree is
stored as one byte of children for each node and, for each cell, how far its maximum lies below its
parent's.  Looking for the best columns over a few rows, the paths of all these rows go down
together: the sum of their cells' maxima bounds what any column below can reach.
"""

from __future__ import annotations

import numpy as np

from tidewatch.llm.words import pack, unpack

#: Cells of the joint search that are opened at once, times the rows searched for.
OPENED = 1 << 14

_BITS = np.arange(16)[:, None] >> np.arange(4) & 1
#: For a byte of children and one of the four: how many come before it.
_BEFORE = (np.cumsum(_BITS, axis=1) - _BITS).astype(np.int64).ravel()
_HAS = _BITS.astype(bool).ravel()
_CHILDREN = _BITS.sum(axis=1)


def _interleave(rows: np.ndarray, columns: np.ndarray, bits: int) -> np.ndarray:
    """Quadrant numbers from the whole grid down to the point, two bits each."""
    code = np.zeros(len(rows), dtype=np.int64)
    for b in range(bits):
        code |= ((rows >> b & 1) << (2 * b + 1)) | ((columns >> b & 1) << (2 * b))
    return code


def build(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Depth, children and maxima of the tree over distinct points with positive values."""
    bits = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
    code = _interleave(rows.astype(np.int64), columns.astype(np.int64), bits)
    order = np.argsort(code)
    code, top = code[order], values[order].astype(np.int64)
    children, drops = [], []
    for _ in range(bits if len(code) else 0):
        parent = code >> 2
        first = np.flatnonzero(np.concatenate(([True], parent[1:] != parent[:-1])))
        highest = np.maximum.reduceat(top, first)
        drops.append(np.repeat(highest, np.diff(np.append(first, len(code)))) - top)
        children.append(np.bitwise_or.reduceat(1 << (code & 3), first).astype(np.uint8))
        code, top = parent[first], highest
    drops.append(top)
    joined = np.concatenate(children[::-1]) if children else np.zeros(0, np.uint8)
    return bits, joined.tobytes(), pack(np.concatenate(drops[::-1]))


class K2Treap:
    """The tree, opened for searching."""

    def __init__(self, bits: int, children: bytes, drops: bytes):
        self.bits = bits
        inner = np.frombuffer(children, dtype=np.uint8)
        self.top = unpack(drops).astype(np.int64)
        # One more node without children or value stands for all empty cells.
        self.empty = len(self.top)
        self.children = np.zeros(self.empty + 1, dtype=np.int64)
        self.children[: len(inner)] = inner
        count = _CHILDREN[inner]
        self.first = np.zeros(self.empty + 1, dtype=np.int64)
        self.first[: len(inner)] = 1 + np.cumsum(count) - count
        start, end = 0, min(1, self.empty)
        for _ in range(bits if self.empty else 0):
            below = end + int(count[start:end].sum())
            self.top[end:below] = np.repeat(self.top[start:end], count[start:end]) - self.top[end:below]
            start, end = end, below
        self.top = np.append(self.top, 0)

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, most: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns and their weighted sums over ``rows``: the ``most`` highest and all equal to the last.

        Only sums of at least ``least`` count.
        """
        found, sums = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        nodes = np.zeros((1 if len(rows) and self.empty else 0, len(rows)), dtype=np.int64)
        depth, column = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
        bound = self.top[nodes] @ weights
        at_once = max(1, OPENED // max(1, len(rows)))
        while len(bound):
            live = bound >= least
            if not live.all():
                nodes, depth, column, bound = nodes[live], depth[live], column[live], bound[live]
            whole = depth == self.bits
            if whole.any():
                found.append(column[whole])
                sums.append(bound[whole])
                best = np.concatenate(sums)
                if len(best) >= most:
                    least = max(least, int(np.partition(best, -most)[-most]))
                nodes, depth, column, bound = nodes[~whole], depth[~whole], column[~whole], bound[~whole]
                continue
            take = np.zeros(len(bound), dtype=bool)
            take[np.argpartition(-bound, at_once)[:at_once] if len(bound) > at_once else slice(None)] = True
            here, level, side = nodes[take], depth[take], column[take]
            half = (rows >> (self.bits - 1 - level)[:, None] & 1) << 1
            key = self.children[here] * 4 + half
            opened = [np.where(_HAS[key + s], self.first[here] + _BEFORE[key + s], self.empty) for s in (0, 1)]
            rest = ~take
            opened = np.concatenate(opened)
            nodes = np.concatenate((nodes[rest], opened))
            depth = np.concatenate((depth[rest], level + 1, level + 1))
            column = np.concatenate((column[rest], side * 2, side * 2 + 1))
            bound = np.concatenate((bound[rest], self.top[opened] @ weights))
        found, sums = np.concatenate(found), np.concatenate(sums)
        return found[sums >= least], sums[sums >= least]
