"""Periodic stretches of words: the same words over and over, as loops of a generator or copied boilerplate leave them.

A run with period p has two places p words apart that agree on every grid of step p. So for each period only the
places of its grid are compared, n/1 + n/2 + n/3 + ... in all, and those that agree are extended both ways to the whole
run. The extensions come from a run-length grammar of the texts, whatever their length.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.run_grammar import RunGrammar

#: Words of short documents that are examined together.
TOGETHER = 1 << 19


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts one after the other, with a symbol of its own before each and after the last, and where they begin."""
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    joined = np.empty(begins[-1], np.int64)
    for text, begin in zip(texts, begins):
        joined[begin:begin + len(text)] = text
    joined[begins - 1] = np.arange(len(begins)) + (1 << 31)
    return joined, begins[:-1]


def _grid(words: np.ndarray, ends: np.ndarray, first: int, last: int, least: int):
    """Places i and periods p from ``first`` to ``last`` with equal words at i and i + p and around them.

    ``ends[p]`` is where the texts of at least 2 * p words end, which stand in front. A run agrees in at
    least half of ``least`` places in a row, so at least three around i do.
    """
    places = []
    for period in range(first, last + 1):
        grid = words[:ends[period]:period]
        places.append((grid[1:] == grid[:-1]).nonzero()[0] * period)
    place, period = np.concatenate(places), np.repeat(np.arange(first, last + 1), [len(hits) for hits in places])
    if least >= 6:
        next_, before = (words[place + k] == words[place + k + period] for k in (1, -1))
        near = next_ | before
        place, period, next_, before = place[near], period[near], next_[near], before[near]
        near = next_ & before
        for side, k in ((next_ & ~before, 2), (before & ~next_, -2)):
            at, step = place[side], period[side]
            near[side] = words[at + k] == words[at + k + step]
        place, period = place[near], period[near]
    return place, period


def runs(texts: list[np.ndarray], least: int = 12) -> np.ndarray:
    """Rows (text, start, length, period) of all maximal runs of at least ``least`` words and two periods, in order.

    Texts are arrays of word numbers below 2**31.
    """
    order = sorted((k for k, text in enumerate(texts) if len(text) >= max(2, least)), key=lambda k: -len(texts[k]))
    found = [np.empty((0, 4), np.int64)]
    suspects = _suspects([texts[k] for k in order], least)
    order = [order[k] for k in suspects]
    if order:
        words, begins = _joined([texts[k] for k in order])
        grammar = RunGrammar(words)
        period_of, end_of = np.ones(len(words), np.int64), np.zeros(len(words), np.int64)
        for first, last, ends in _periods([texts[k] for k in order], begins):
            place, period = _grid(words, ends, first, last, least)
            new = (place + period >= end_of[place]) | (period % period_of[place] != 0)  # else in a known run
            place, period = place[new], period[new]
            ahead, back = grammar.common(place, place + period, 1), grammar.common(place - 1, place + period - 1, -1)
            start, length = place - back, ahead + back + period
            whole = length >= np.maximum(least, 2 * period)
            rows = np.unique(np.column_stack((start, length, period))[whole], axis=0)
            for start, length, period in rows:
                period_of[start:start + length], end_of[start:start + length] = period, start + length
            text = np.searchsorted(begins, rows[:, 0], side="right") - 1
            found.append(np.column_stack((np.array(order)[text], rows[:, 0] - begins[text], rows[:, 1:])))
    rows = np.concatenate(found)
    rows = rows[np.lexsort(rows.T[::-1])]
    smallest = np.ones(len(rows), dtype=bool)  # of several periods of the same stretch
    smallest[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    return rows[smallest]


def _periods(texts: list[np.ndarray], begins: np.ndarray):
    """Ranges of periods that double in width, with the ends of the texts that are long enough for each."""
    half = np.array([len(t) // 2 for t in texts])
    ends = np.zeros(half[0] + 1, np.int64)
    long_enough = np.searchsorted(-half, -np.arange(half[0] + 1), side="right") - 1
    ends[:] = begins[long_enough] + np.array([len(t) for t in texts])[long_enough]
    first = 1
    while first <= half[0]:
        yield first, min(2 * first - 1, half[0]), ends
        first *= 2


def _suspects(texts: list[np.ndarray], least: int) -> list[int]:
    """The texts in which places of some grid agree."""
    if not texts:
        return []
    words, begins = _joined(texts)
    found = [np.searchsorted(begins, _grid(words, ends, first, last, least)[0], side="right") - 1
             for first, last, ends in _periods(texts, begins)]
    return np.unique(np.concatenate(found)).tolist() if found else []


def without_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, length, period; by start, then period) and collapsed.

    Words are what stands between white space. A run is a stretch of at least ``least`` words and two periods
    in which words one period apart are equal; none is part of a longer one with that period, and the period is the
    smallest. ``collapsed`` is the text without the words that any run repeats, that is, all but the first period of
    each, with single spaces. Null and empty texts have no words; rows may be repeated and the table may be empty.
    """
    def search(batches):
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = (text or b"").split()
                held.append((doc_id, words))
                size += len(words)
                if size >= TOGETHER:
                    yield examined(held)
                    held, size = [], 0
        if held:
            yield examined(held)

    def examined(held: list[tuple[int, list[bytes]]]) -> pa.RecordBatch:
        names = {word: k for k, word in enumerate({word for _, words in held for word in words})}
        found = runs([np.fromiter(map(names.__getitem__, words), np.int64, len(words)) for _, words in held], least)
        by_text = {text: [tuple(row[1:]) for row in rows] for text, rows in groupby(found.tolist(), key=lambda row: row[0])}
        kept = []
        for k, (_, words) in enumerate(held):
            if k in by_text:
                stays = np.ones(len(words), dtype=bool)
                for start, length, period in by_text[k]:
                    stays[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            kept.append(b" ".join(words))
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([doc_id for doc_id, _ in held], pa.int64()), "n_words": pa.array([len(words) for _, words in held], pa.int64()),
            "runs": pa.array([[dict(zip(("start", "length", "period"), run)) for run in by_text.get(k, [])] for k in range(len(held))],
                             pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
            "collapsed": pa.array(kept, pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    found = texts.mapInArrow(search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
