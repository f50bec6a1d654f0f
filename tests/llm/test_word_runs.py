"""Periodic stretches of words against a search of every period, on texts made up for the tests."""

import random
import re

import numpy as np

from cardrisk.llm.run_grammar import RunGrammar
from cardrisk.llm.word_runs import runs, without_runs


def all_runs(words, least=12):
    """(start, length, period) of every run, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping(rng, n, kinds):
    words = [rng.randrange(kinds) for _ in range(n)]
    if n and rng.random() < 0.6:
        begin = rng.randrange(n)
        period = rng.randint(1, max(1, (n - begin) // 2))
        words = [words[i if i < begin else begin + (i - begin) % period] for i in range(n)]
    return words


def test_common_extensions_match_comparison():
    rng = random.Random(1)
    for _ in range(60):
        symbols = [900, *(rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(2, 50))), 901]
        pairs = [(i, j) for i in range(1, len(symbols) - 1) for j in range(i + 1, len(symbols))]
        grammar, (a, b) = RunGrammar(np.array(symbols, np.int64)), np.array(pairs).T
        for step in (1, -1):
            for (i, j), got in zip(pairs, grammar.common(a, b, step)):
                want = 0
                while 0 <= i + want * step and j + want * step < len(symbols) and symbols[i + want * step] == symbols[j + want * step]:
                    want += 1
                assert got == want


def test_runs_match_every_period():
    rng = random.Random(2)
    for _ in range(400):
        texts = [looping(rng, rng.randint(0, 90), rng.choice([1, 2, 3, 60])) for _ in range(rng.randint(0, 5))]
        least = rng.choice([12, 12, 5, 2])
        expected = [[k, *run] for k, words in enumerate(texts) for run in all_runs(words, least)]
        assert runs([np.array(words, np.int64) for words in texts], least).tolist() == expected


def test_long_loops():
    rng = random.Random(3)
    block = [rng.randrange(5000) for _ in range(20_000)]
    texts = [[7] * 60_000, block * 2 + [1], [1, 2] * 9 + block]
    assert runs([np.array(t, np.int64) for t in texts]).tolist() == [[0, 0, 60_000, 1], [1, 0, 40_000, 20_000], [2, 0, 18, 2]]


def test_documents_without_their_repetitions(spark):
    rng = random.Random(4)
    texts = [" ".join(f"wört{w}" for w in looping(rng, rng.randint(0, 80), 30)) for _ in range(60)]
    texts += ["", None, " \t\n", "one", "no break " * 7, "a\x0bb\x0ca b " * 6, "Und " * 30, "x" * 5000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, collapsed string")
    got = {r.doc_id: r for r in without_runs(docs.repartition(3)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = all_runs(words)
        repeated = {i for start, length, period in found for i in range(start + period, start + length)}
        assert (got[k].n_words, [tuple(run) for run in got[k].runs]) == (len(words), found)
        assert got[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert without_runs(docs.where("false")).count() == 0
    assert without_runs(docs.union(docs)).count() == 2 * len(texts)
