"""Rank documents for questions by the terms they share.

A term weighs the more the fewer documents hold it. Its occurrences in one document count less and less, and
less in long documents. Scores are whole numbers, so they are the same on every machine and for every division
of the documents into tasks. Documents become vectors of the questions' terms; each task builds trees of them and passes over
subtrees that cannot reach the best documents it has found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.storage import read_table, stored
from cardrisk.llm.term_tree import TermTree

#: Text of questions ranked in one pass over the documents.
PASS_BYTES = 16 << 20
#: Numbers in one tree of documents.
TREE_NUMBERS = 1_000_000
#: How strongly the length of a document counts, in hundredths.
LENGTH_PERCENT = 75
#: Terms are runs of ASCII letters and digits and all characters beyond ASCII.
TERM_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text with A-Z as small letters."""
    return (text or b"").lower().translate(TERM_BYTES).split()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with any term: doc_id, n_terms (all, with repeats), and its terms of the vocabulary with their counts."""
    def count(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                terms = terms_of(text)
                if terms:
                    found = Counter(map(vocabulary.get, terms))
                    found.pop(None, None)
                    rows.append((doc_id, len(terms), list(found), list(found.values())))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(
                (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())))], ["doc_id", "n_terms", "terms", "counts"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _best_of_tasks(vectors: DataFrame, questions: list[tuple[int, np.ndarray, np.ndarray]], factors: np.ndarray, totals: tuple[int, int], k: int) -> DataFrame:
    """The k best documents of each task for each question (item_id, terms, counts)."""
    n_documents, n_all = totals

    def search(batches):
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in questions]

        def look(held):
            doc_ids, lengths, sizes, terms, counts = (np.concatenate(x) for x in zip(*held))
            damping = 8 * np.array([100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_documents // n_all for n in lengths.tolist()], np.int64)
            counts = counts.astype(np.int64)
            values = 1_000_000_000 * counts // (1000 * counts + np.repeat(damping, sizes))
            tree = TermTree(np.concatenate(([0], np.cumsum(sizes))), terms.astype(np.int64), values, factors)
            for number, (_, asked, repeats) in enumerate(questions):
                ids, scores = best[number]
                places, found = tree.search(asked, repeats, k, int(scores[-1]) if len(scores) == k else 1)
                if len(places):
                    ids, scores = np.concatenate((ids, doc_ids[places])), np.concatenate((scores, found))
                    first = np.lexsort((ids, -scores))[:k]
                    best[number] = ids[first], scores[first]

        held, size = [], 0
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts")
            held.append((batch.column("doc_id").to_numpy(), batch.column("n_terms").to_numpy(), terms.value_lengths().to_numpy(),
                         terms.flatten().to_numpy(), counts.flatten().to_numpy()))
            size += len(held[-1][3]) + len(held[-1][0])
            if size >= TREE_NUMBERS:
                look(held)
                held, size = [], 0
        if held:
            look(held)
        sizes = [len(ids) for ids, _ in best]
        yield pa.RecordBatch.from_pydict({
            "item_id": np.repeat(np.array([item for item, *_ in questions], np.int64), sizes),
            "doc_id": np.concatenate([ids for ids, _ in best]), "score": np.concatenate([scores for _, scores in best])})

    return vectors.mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, questions: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest scores for each question: item_id, rank (from 1), doc_id and score.

    Documents have doc_id and text, questions item_id and text. Equal scores go by doc_id, and documents that share no term
    with a question are left out, so there may be fewer than k. Null and empty texts have no terms. Rows without an
    id are left out. Repeated documents are ranked each for itself; of several texts with one item_id, the last in
    alphabetical order counts. Either table may be empty.
    """
    questions = questions.where("item_id is not null and text is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.max(F.col("text").cast("string")).cast("binary").alias("text"))
    passes = 1 + (questions.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = []
    for number in range(passes):
        asked = [(row.item_id, Counter(terms_of(row.text))) for row in questions.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()]
        vocabulary = {term: place for place, term in enumerate(sorted({term for _, terms in asked for term in terms}))}
        if not vocabulary:
            continue
        vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
        n_documents, n_all = vectors.agg(F.count("*"), F.sum("n_terms")).first()
        held_by = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        factors = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held_by.get(place, 0) + 1))) for place in range(len(vocabulary))], np.int64)
        packed = [(item, np.array([vocabulary[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64)) for item, terms in asked if terms]
        found.append(_best_of_tasks(vectors, packed, factors, (n_documents, n_all), k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.unionByName, found or [docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")])
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_like_benchmark_items(spark, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
