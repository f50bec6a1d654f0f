"""Ranked documents against the score of every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from cardrisk.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)})))


def ranking(documents, questions, k):
    """(item_id, rank, doc_id, score) by scoring every document."""
    documents = [(doc_id, terms(text)) for doc_id, text in documents if terms(text)]
    n_all = sum(sum(have.values()) for _, have in documents)
    held_by = Counter(term for _, have in documents for term in have)
    found = []
    for item_id, text in questions:
        scores = []
        for doc_id, have in documents:
            damping = 8 * (25 + 75 * sum(have.values()) * len(documents) // n_all)
            score = sum(repeats * math.floor(1000 * math.log((2 * len(documents) + 2) / (2 * held_by[t] + 1))) * (10**9 * have[t] // (1000 * have[t] + damping))
                        for t, repeats in terms(text).items())
            scores += [(-score, doc_id)] if score else []
        found += [(item_id, place, doc_id, -score) for place, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(6)
    found = [" ".join(rng.choice("Äpfel wORD a-b 12 x".split()) + str(int(rng.paretovariate(0.6))) for _ in range(rng.choice([1, 8, 60, 300]))) for _ in range(700)]
    return list(enumerate([*found, *found[:40], None, "", " .,;", "x" * 9000, "Äpfel1 " * 3000]))


@pytest.fixture(scope="module")
def questions(documents):
    rng = random.Random(7)
    cut = [" ".join(rng.choice(documents[:700])[1].split()[:rng.choice([1, 5, 30])]) for _ in range(40)]
    return list(enumerate([*cut, "", "nothing of this kind", "word1, Word1 word2!", "äpfel1"]))


@pytest.mark.parametrize("numbers, pass_bytes", [(1_000_000, 1 << 24), (2000, 1500)])
def test_ranking_matches_all_scores(spark, documents, questions, numbers, pass_bytes, monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_NUMBERS", numbers)  # a small limit makes many trees
    monkeypatch.setattr(lexical_search, "PASS_BYTES", pass_bytes)
    docs = spark.createDataFrame([(*row, 0.5) for row in documents], "doc_id long, text string, score double").repartition(4)
    asked = spark.createDataFrame([*questions, (None, "word1"), (90, None)], "item_id long, text string")
    found = [tuple(r) for r in lexical_search.best_documents(docs, asked.union(asked), k=10).orderBy("item_id", "rank").collect()]
    assert found == ranking(documents, questions, 10) and len(found) > 300


def test_empty_tables(spark, documents, questions):
    docs = spark.createDataFrame(documents[:20], "doc_id long, text string")
    asked = spark.createDataFrame(questions, "item_id long, text string")
    assert lexical_search.best_documents(docs.where("false"), asked).count() == 0
    assert lexical_search.best_documents(docs, asked.where("false")).count() == 0
