"""The token-group matrix: which sets of one collection overlap enough to be linked.

Sets of similar size and content are kept in small groups with the union of their tokens.
A set's overlap with such a union is an upper bound of its overlap with any member, so
only groups that reach the bound are opened and compared exactly.
"""

from __future__ import annotations

import numpy as np

GROUP_SETS = 32


class TokenGroups:
    """Groups of token sets and the matrix of the tokens that each group holds."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        every = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        tokens, ids, counts = np.unique(every, return_inverse=True, return_counts=True)
        kept = counts[ids] > 1  # a token of one set adds to no overlap
        owner = np.repeat(np.arange(len(sets)), self.sizes)[kept]
        names = np.cumsum(counts > 1) - 1
        ids = names[ids[kept]]
        self.n_tokens = int((counts > 1).sum())
        self.tokens = np.split(ids, np.searchsorted(owner, np.arange(1, len(sets))))
        least = np.array([s[0] if len(s) else 0 for s in sets], dtype=np.uint64)
        self.order = np.lexsort((self.sizes, least))
        self.groups = np.split(self.order, np.arange(GROUP_SETS, len(sets), GROUP_SETS))
        group_of = np.empty(len(sets), dtype=np.int64)
        group_of[self.order] = np.arange(len(sets)) // GROUP_SETS
        cells = np.unique(ids.astype(np.int64) * len(self.groups) + group_of[owner])
        self.cell_group = cells % len(self.groups)
        self.cell_begin = np.searchsorted(cells, np.arange(self.n_tokens + 1) * len(self.groups))
        self.members = [np.concatenate([self.tokens[i] for i in g]) for g in self.groups]
        self.member_ends = [np.cumsum([len(self.tokens[i]) for i in g]) for g in self.groups]
        self.least_size = np.array([self.sizes[g].min() for g in self.groups])

    def bounds(self, one: int) -> np.ndarray:
        """For each group the number of this set's tokens that its union holds."""
        ids = self.tokens[one]
        begins, ends = self.cell_begin[ids], self.cell_begin[ids + 1]
        spans = ends - begins
        cells = np.arange(spans.sum()) + np.repeat(begins - np.cumsum(spans) + spans, spans)
        return np.bincount(self.cell_group[cells], minlength=len(self.groups))

    def links(self, percent: int):
        """Yield (set, linked sets that come later in the order) for 100 * shared >= percent * union."""
        place = np.empty(len(self.order), dtype=np.int64)
        place[self.order] = np.arange(len(self.order))
        mark = np.zeros(self.n_tokens + 1, dtype=np.int32)
        for one in self.order:
            if not len(self.tokens[one]):
                continue
            bound = self.bounds(one)
            open_ = (100 + percent) * bound >= percent * (self.sizes[one] + self.least_size)
            open_[:place[one] // GROUP_SETS] = False
            found = []
            mark[self.tokens[one]] = 1
            for g in np.flatnonzero(open_):
                total = np.concatenate(([0], np.cumsum(mark[self.members[g]])))[self.member_ends[g]]
                shared = np.diff(total, prepend=0)
                group = self.groups[g]
                near = (100 + percent) * shared >= percent * (self.sizes[one] + self.sizes[group])
                found.append(group[near & (place[group] > place[one])])
            mark[self.tokens[one]] = 0
            if found and len(linked := np.concatenate(found)):
                yield one, linked
