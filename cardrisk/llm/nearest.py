"""Nearest vectors by inner product, with a forest of sorted hash strings.

Each tree gives every vector a string of 32 bits, one for each of its random hyperplanes, and keeps the
strings sorted. A query descends all trees to the longest prefix it shares with any vector, then ascends
them in step, to shorter prefixes and more candidates, until a vector at least as near as the last
of those found would have been missed by all trees with a chance of at most ``MISSED``. Clustered vectors are
found deep down; vectors without any structure need short prefixes and many candidates.

Vectors are dealt into blocks with a forest each, and blocks of queries meet blocks of vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.storage import read_table, stored

TREES = 24
BITS = 32
MISSED = 0.05
#: Numbers held by a block of vectors and by a block of queries.
BLOCK_NUMBERS = 1_000_000


class HashForest:
    """Sorted hash strings of one block of distinct vectors."""

    def __init__(self, vectors: np.ndarray):
        draw = np.random.default_rng(7)
        self.vectors = vectors
        self.rough = vectors.astype(np.float32)
        norms = np.linalg.norm(vectors, axis=1)
        self.longest = norms.max()
        # One more dimension makes all vectors equally long, so that the angle ranks like the inner product.
        self.planes = draw.standard_normal((vectors.shape[1] + 1, TREES * BITS))
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.longest ** 2 - norms ** 2, 0))])
        strings = self.strings(lifted)
        self.order = np.argsort(strings, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(strings, self.order.T, axis=0).T.copy()

    def strings(self, lifted: np.ndarray) -> np.ndarray:
        bits = (lifted @ self.planes > 0).reshape(len(lifted), TREES, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def ranges(self, strings: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query the places of the strings with the same first ``level`` bits."""
        shift = BITS - level
        low = strings >> shift << shift
        begins = np.array([np.searchsorted(tree, low[:, t]) for t, tree in enumerate(self.sorted)])
        ends = np.array([np.searchsorted(tree, low[:, t] + (1 << shift)) for t, tree in enumerate(self.sorted)])
        return begins, ends

    def search(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the places of at least the k nearest vectors found, ties included."""
        strings = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(queries)
        active = np.arange(len(queries))
        reach = queries.astype(np.float32)
        lengths = np.linalg.norm(queries, axis=1) * self.longest
        level = BITS
        while len(active):
            begins, ends = self.ranges(strings[active], level)
            enough = (ends - begins).sum(axis=0) >= min(k, len(self.vectors))
            ascending = []
            for place, one in enumerate(active):
                if not enough[place] and level:
                    ascending.append(one)
                    continue
                if level:
                    taken = np.zeros(len(self.vectors), dtype=bool)
                    for tree in range(TREES):
                        taken[self.order[tree, begins[tree, place]:ends[tree, place]]] = True
                    near = np.flatnonzero(taken)
                    scores = self.rough[near] @ reach[one]
                else:
                    near, scores = np.arange(len(self.vectors)), self.rough @ reach[one]
                last = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) > k else -np.inf
                alike = 1 - math.acos(max(-1.0, min(1.0, last / lengths[one]))) / math.pi if last > -np.inf else 0.0
                if level and (1 - alike ** level) ** TREES > MISSED:
                    ascending.append(one)
                else:
                    found[one] = near[scores >= last - 1e-5 * lengths[one]]
            active = np.array(ascending, dtype=np.int64)
            level = max(0, level - (1 if level <= 8 else 2))
        return found


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Arrays query_id, vec_id, score of each query's k nearest vectors in a block, its own id left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    rows = vectors.view([("", f"V{vectors.shape[1] * 8}")]).ravel()
    _, first, kind = np.unique(rows.view(f"V{vectors.shape[1] * 8}"), return_index=True, return_inverse=True)
    by_kind = np.argsort(kind, kind="stable")  # equal vectors together, smaller ids first
    ends = np.cumsum(np.bincount(kind))
    begins = np.concatenate(([0], ends[:-1]))
    forest = HashForest(vectors[first])
    out = []
    for query_id, query, near in zip(query_ids, queries, forest.search(queries, k + 1)):
        scores = (forest.vectors[near] * query).sum(axis=1)
        # Of equal vectors only the first k + 1 can be among the nearest.
        same = [ids[by_kind[begins[n]:min(ends[n], begins[n] + k + 1)]] for n in near]
        vec_ids, scores = np.concatenate(same), np.repeat(scores, [len(x) for x in same])
        others = vec_ids != query_id
        vec_ids, scores = vec_ids[others], scores[others]
        best = np.lexsort((vec_ids, -scores))[:k]
        out.append((np.full(len(best), query_id), vec_ids[best], scores[best]))
    return [np.concatenate(x) for x in zip(*out)]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k nearest vectors: query_id, rank (from 1), vec_id and score, the inner product.

    Both tables have vec_id and embedding. Ties go to the smaller vec_id, a query never finds its own vec_id,
    and fewer vectors give fewer rows. Vectors that are null, empty, zero or hold null, infinite or NaN numbers, and
    rows without a vec_id, take no part; vectors of different lengths do not meet; repeated rows count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return rows.where("vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")

    everyone = stored(usable(vectors).dropDuplicates(["vec_id"]), "vectors")
    asked = stored(usable(queries).dropDuplicates(["vec_id"]), "query-vectors")
    blocks, chunks = ((df.agg(F.sum(F.size("embedding"))).first()[0] or 0) // BLOCK_NUMBERS + 1 for df in (everyone, asked))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int, asks: bool) -> DataFrame:
        return df.select("vec_id", "embedding", F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other), F.lit(asks).alias("asks"))

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        numbers = np.concatenate([c.flatten().to_numpy() for c in table.column("embedding").chunks]).reshape(len(ids), -1)
        found = nearest_in_block(ids[~asks], numbers[~asks], ids[asks], numbers[asks], k) if asks.any() and not asks.all() else [
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    pairs = (dealt(everyone, "block", blocks, "chunk", chunks, False)
             .unionByName(dealt(asked, "chunk", chunks, "block", blocks, True))
             .groupBy("length", "block", "chunk").applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)
