"""A tree of balls around documents, to find those with the largest weighted sums of terms.

A document is a sparse vector of whole numbers, one for each term it has. Documents are divided in two again and
again between two that lie far apart, down to leaves of a few. Each subtree keeps a centre and, for every
term, a radius that no document in it exceeds; together they bound the score of the whole subtree. One radius
for all terms would bound nothing here: a question has few terms and a document many.
"""

from __future__ import annotations

import numpy as np

LEAF = 8
#: Leaves below a node of the upper level.
FAN = 16


def _places(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several ranges, one after the other."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class _Balls:
    """Centre and radius of equally many documents each, by term."""

    def __init__(self, node: np.ndarray, term: np.ndarray, value: np.ndarray, n_documents: np.ndarray, n_terms: int):
        order = np.lexsort((node, term))
        node, term, value = node[order], term[order], value[order]
        first = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (term[1:] != term[:-1])))) if len(node) else np.empty(0, np.int64)
        self.node, self.n_nodes = node[first], len(n_documents)
        if len(first):
            self.centre = (np.add.reduceat(value, first) / n_documents[self.node]).astype(np.float32)
            radius = np.maximum.reduceat(value, first) - self.centre
            self.radius = np.nextafter(radius.astype(np.float32), np.float32(np.inf))  # rounded up
        else:
            self.centre = self.radius = np.empty(0, np.float32)
        self.begins = np.searchsorted(term[first], np.arange(n_terms + 1))

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For every node a number that no document in it exceeds."""
        sizes = self.begins[terms + 1] - self.begins[terms]
        at = _places(self.begins[terms], sizes)
        reach = self.centre[at].astype(np.float64) + self.radius[at]
        return np.bincount(self.node[at], weights=np.repeat(weights, sizes) * reach, minlength=self.n_nodes) * (1 + 1e-9)


class TermTree:
    """Documents as rows ``begins[i]:begins[i + 1]`` of terms and their values; ``factors`` weigh the terms."""

    def __init__(self, begins: np.ndarray, terms: np.ndarray, values: np.ndarray, factors: np.ndarray):
        self.factors = factors
        self.order = self._divided(begins, terms, (values * factors[terms]).astype(np.float32))
        sizes = np.diff(begins)[self.order]
        at = _places(begins[:-1][self.order], sizes)
        self.begins, self.terms, self.values = np.concatenate(([0], np.cumsum(sizes))), terms[at], values[at]
        document = np.repeat(np.arange(len(sizes)), sizes)
        self.levels = [_Balls(document // width, self.terms, self.values, np.bincount(np.arange(len(sizes)) // width), len(factors))
                       for width in (LEAF * FAN, LEAF)]

    def _divided(self, begins: np.ndarray, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The documents in an order that puts similar ones into the same leaf and similar leaves side by side."""
        lengths = np.bincount(np.repeat(np.arange(len(begins) - 1), np.diff(begins)), weights=values.astype(np.float64) ** 2, minlength=len(begins) - 1)
        direction = np.zeros(len(self.factors))
        pending, leaves = [np.arange(len(begins) - 1)], []
        while pending:
            group = pending.pop()
            if len(group) <= LEAF:
                leaves.append(group)
                continue
            sizes = begins[group + 1] - begins[group]
            at = _places(begins[group], sizes)
            own, ends = terms[at], np.cumsum(sizes)
            weights = values[at]

            def products(vector: np.ndarray) -> np.ndarray:
                total = np.concatenate(([0.0], np.cumsum(weights * vector[own], dtype=np.float64)))
                return total[ends] - total[ends - sizes]

            def document(number: int) -> tuple[np.ndarray, np.ndarray]:
                return terms[begins[number]:begins[number + 1]], values[begins[number]:begins[number + 1]]

            def farthest(number: int) -> int:
                """The document of the group that lies farthest from this one, which is then left in ``direction``."""
                direction[document(number)[0]] = document(number)[1]
                return group[np.argmax(lengths[group] - 2 * products(direction))]

            start = group[0]
            one = farthest(start)
            direction[document(start)[0]] = 0
            other = farthest(one)
            np.subtract.at(direction, *document(other))
            along = products(direction)
            direction[document(one)[0]] = direction[document(other)[0]] = 0
            nearer = int((along > (lengths[one] - lengths[other]) / 2).sum())
            nearer = max(len(group) // 8, min(nearer, len(group) - len(group) // 8))
            nearer = max(LEAF, min(-(-nearer // LEAF) * LEAF, (len(group) - 1) // LEAF * LEAF))  # whole leaves
            by_side = np.argsort(-along, kind="stable")
            pending += [group[by_side[nearer:]], group[by_side[:nearer]]]
        return np.concatenate(leaves)

    def search(self, terms: np.ndarray, counts: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of all documents that may be among the k best, with a score of at least ``least``."""
        weights = counts * self.factors[terms]
        upper, lower = self.levels
        if not (upper.bounds(terms, weights) >= least).any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        bounds = np.minimum(lower.bounds(terms, weights), np.repeat(upper.bounds(terms, weights), FAN)[:lower.n_nodes])
        leaves = np.flatnonzero(bounds >= least)
        leaves = leaves[np.argsort(-bounds[leaves], kind="stable")]
        asked = np.zeros(len(self.factors), np.int64)
        asked[terms] = weights
        places, scores, bunch = np.empty(0, np.int64), np.empty(0, np.int64), 2
        while len(leaves):
            opened = _places(leaves[:bunch] * LEAF, np.minimum(LEAF, len(self.order) - leaves[:bunch] * LEAF))
            sizes = self.begins[opened + 1] - self.begins[opened]
            at = _places(self.begins[opened], sizes)
            total = np.concatenate(([0], np.cumsum(asked[self.terms[at]] * self.values[at])))
            found = total[np.cumsum(sizes)] - total[np.cumsum(sizes) - sizes]
            places, scores = np.concatenate((places, opened)), np.concatenate((scores, found))
            if len(scores) >= k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
            places, scores = places[scores >= least], scores[scores >= least]
            leaves = leaves[bunch:]
            leaves = leaves[bounds[leaves] >= least]
            bunch *= 2
        return self.order[places], scores
