"""A non-recursive ternary search tree (Bentley and Sedgewick, 1997) over the sorted sequences of one shard."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

ROOT = 0

# No link points to the root, so its index doubles as the null sentinel.
_NULL_LINK = ROOT


class TernaryTree:
    """Each node represents a prefix. Its ``equal`` link points to a binary search tree of its children, keyed by symbol.

    ``keys`` must be distinct and sorted in ascending order. The median of each range is inserted before its two
    halves to keep the tree balanced, so a lookup visits about ``log2(len(keys))`` siblings in total.
    """

    def __init__(self, keys: Sequence[Sequence[int]]):
        self.symbols = [0]
        self.lower = [_NULL_LINK]
        self.equal = [_NULL_LINK]
        self.higher = [_NULL_LINK]
        # The index of the key that created each node, and the terminal node of each key.
        self.makers, self.ends = [0], [ROOT] * len(keys)
        ranges = deque([(0, len(keys))])
        while ranges:
            start, end = ranges.popleft()
            if start < end:
                median = (start + end) // 2
                self.ends[median] = self._insert(keys[median], median)
                ranges.extend([(start, median), (median + 1, end)])

    def __len__(self) -> int:
        return len(self.symbols)

    def walk(self) -> Iterator[tuple[int, int, int]]:
        """Yield ``(node, parent, depth)`` for each non-root node in sorted order; ``parent`` is the prefix node it extends."""
        stack = [(self.equal[ROOT], ROOT, 1, False)]
        while stack:
            node, parent, depth, lower_visited = stack.pop()
            if lower_visited:
                yield node, parent, depth
                stack += [
                    (self.higher[node], parent, depth, False),
                    (self.equal[node], node, depth + 1, False),
                ]
            elif node != _NULL_LINK:
                stack += [
                    (node, parent, depth, True),
                    (self.lower[node], parent, depth, False),
                ]

    def _insert(self, key: Sequence[int], number: int) -> int:
        node = ROOT
        for symbol in key:
            links = self.equal
            while links[node] != _NULL_LINK and self.symbols[links[node]] != symbol:
                node = links[node]
                links = self.lower if symbol < self.symbols[node] else self.higher
            if links[node] == _NULL_LINK:
                links[node] = self._add(symbol, number)
            node = links[node]
        return node

    def _add(self, symbol: int, key_idx: int) -> int:
        self.symbols.append(symbol)
        self.makers.append(key_idx)
        for links in (self.lower, self.equal, self.higher):
            links.append(_NULL_LINK)
        return len(self) - 1
