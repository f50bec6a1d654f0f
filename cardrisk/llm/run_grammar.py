"""A run-length grammar of a sequence, and common extensions of pairs of its places.

The sequence is shortened in rounds: first each block of equal symbols becomes one symbol, then pairs of
neighbours do, if the first one is of the left kind and the second of the right kind. Whether two neighbours are
joined depends on nothing but the two symbols. Equal stretches are therefore joined alike, except at their ends, and are
compared by a few large symbols: upwards while the symbols agree, then down to the first difference.
"""

from __future__ import annotations

import numpy as np

from cardrisk.llm.hashing import U64, mixed


class RunGrammar:
    """The grammar of ``symbols``, whose first and last symbol must not occur anywhere else."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = [symbols]  # by level
        self.above: list[np.ndarray] = []  # place of each symbol's block on the next level
        self.begins: list[np.ndarray] = []  # places where the blocks of the next level begin, and the end
        while len(self.symbols[-1]) > 1:
            self._join(*(self._blocks() if len(self.above) % 2 == 0 else self._pairs()))

    def _blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Where blocks of equal symbols begin, and what tells them apart besides their symbol: their lengths."""
        symbols = self.symbols[-1]
        begins = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
        return begins, np.diff(np.append(begins, len(symbols)))

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Where pairs and single symbols begin, and the second symbols of the pairs."""
        symbols = self.symbols[-1]
        left = (mixed(symbols.astype(U64) + U64(len(self.above) << 40)) & U64(1)).astype(bool)
        joined = left[:-1] & ~left[1:]
        if 2 * joined.sum() < (left[:-1] != left[1:]).sum():  # more pairs the other way round
            joined = ~left[:-1] & left[1:]
        begins = np.flatnonzero(np.concatenate(([True], ~joined)))
        second = np.zeros(len(begins), np.int64)
        paired = np.append(joined, False)[begins]
        second[paired] = symbols[begins[paired] + 1] + 1
        return begins, second

    def _join(self, begins: np.ndarray, rest: np.ndarray) -> None:
        symbols = self.symbols[-1]
        above = np.zeros(len(symbols), np.int64)
        above[begins[1:]] = 1
        self.above.append(np.cumsum(above))
        self.begins.append(np.append(begins, len(symbols)))
        names = np.unique(symbols[begins] * (int(rest.max()) + 1) + rest, return_inverse=True)[1]
        self.symbols.append(names)

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """For pairs of different places: how many symbols agree from there on, forwards (step 1) or backwards (-1)."""
        origin, pair, stopped = a, np.arange(len(a)), []

        def left_in_block(level: int, at: np.ndarray) -> np.ndarray:
            begins, block = self.begins[level], self.above[level][at]
            return begins[block + 1] - at if step > 0 else at - begins[block] + 1

        def passed(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """Equal symbols to go past at once: what both blocks have left, or one where blocks are pairs."""
            return np.minimum(left_in_block(level, a), left_in_block(level, b)) if level % 2 == 0 else np.ones(len(a), np.int64)

        def entering(level: int, at: np.ndarray) -> np.ndarray:
            above = self.above[level]
            return above[at] != above[at - step]

        for level, symbols in enumerate(self.symbols):
            alike = symbols[a] == symbols[b]
            stopped.append([(pair[~alike], a[~alike], b[~alike])])
            pair, a, b = pair[alike], a[alike], b[alike]
            if not len(pair):
                break
            move = np.where(entering(level, a) & entering(level, b), 0, step * passed(level, a, b))
            a, b = a + move, b + move
            alike = symbols[a] == symbols[b]
            stopped[-1].append((pair[~alike], a[~alike], b[~alike]))
            pair, a, b = pair[alike], self.above[level][a[alike]], self.above[level][b[alike]]

        pair, a, b = (np.empty(0, np.int64) for _ in range(3))
        for level in range(len(stopped) - 1, -1, -1):
            if len(pair):
                begins, symbols = self.begins[level], self.symbols[level]
                a, b = (begins[a], begins[b]) if step > 0 else (begins[a + 1] - 1, begins[b + 1] - 1)
                move = np.where(symbols[a] == symbols[b], step * passed(level, a, b), 0)
                a, b = a + move, b + move
            pair, a, b = (np.concatenate(x) for x in zip((pair, a, b), *stopped[level]))
        found = np.empty(len(origin), np.int64)
        found[pair] = (a - origin[pair]) * step
        return found
