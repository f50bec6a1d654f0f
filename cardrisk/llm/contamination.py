"""Benchmark items that occur inside training documents.

An item of some dozen words is a tiny part of a long document, so their plain similarity says
nothing. Items are partitioned by size, and for each size class a document is read in overlapping
windows little longer than the items. The smallest shingle hashes (MinHash) of a window and of an
item agree under one of many hash functions if the window contains most of the item. Every such
candidate is then verified by exact containment of the item's shingles in the document.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.hashing import U64, mixed, shingles, word_hashes
from cardrisk.llm.storage import read_table

WORDS = 5
#: Hash functions; an item with 0.8 of its shingles in a window is missed by all with a chance of 1 in 10,000.
FUNCTIONS = 32
#: Benchmark text held by tasks at once; a larger benchmark is searched for in several passes.
PASS_BYTES = 16 << 20
#: Shingles of documents searched together.
SEARCHED_SHINGLES = 500_000
SEEDS = mixed(np.arange(1, FUNCTIONS + 1, dtype=U64)) | U64(1)
#: Marks and spaces between words: ASCII characters that are neither letters nor digits, and their like beyond ASCII.
WORD_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
OTHER_MARKS = re.compile(r"[^\x00-\x7F\w]+")


def words_of(text: str | None) -> np.ndarray:
    """Hashes of the words, without regard to case and punctuation."""
    text = (text or "").lower()
    return word_hashes((text if text.isascii() else OTHER_MARKS.sub(" ", text)).encode().translate(WORD_BYTES))


def full_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The shingles of exactly this many words; none for a shorter text."""
    return shingles(words, size) if len(words) >= size else np.empty(0, U64)


class ItemIndex:
    """MinHash values of benchmark items by size class; items shorter than a shingle are looked up as they are."""

    def __init__(self, texts: list[str | None], containment: float):
        words = [words_of(text) for text in texts]
        self.items = [np.unique(full_shingles(w, min(WORDS, len(w)))) if len(w) else w for w in words]
        self.short: dict[int, dict[int, list[int]]] = {}
        for number, w in enumerate(words):
            if 0 < len(w) < WORDS:
                self.short.setdefault(len(w), {}).setdefault(int(self.items[number][0]), []).append(number)
        self.containment = containment
        self.classes: dict[int, list[dict[int, list[int]]]] = {}
        for number, item in enumerate(self.items):
            if len(words[number]) >= WORDS:
                span = 1 << int(len(item) - 1).bit_length()
                by_function = self.classes.setdefault(span, [defaultdict(list) for _ in range(FUNCTIONS)])
                for k, least in enumerate((item[:, None] * SEEDS).min(axis=0)):
                    by_function[k][int(least)].append(number)
        self.values = {span: [np.array(sorted(d), dtype=U64) for d in found] for span, found in self.classes.items()}

    def candidates(self, tokens: np.ndarray, starts: np.ndarray) -> set[tuple[int, int]]:
        """(document, item) pairs that some hash function brings together; documents begin at ``starts``."""
        found = set()
        for span, values in self.values.items():
            part = max(1, span // 2)
            n_parts = -(-len(tokens) // part)
            padded = np.concatenate([tokens, np.full(n_parts * part - len(tokens), tokens[-1])]).reshape(n_parts, part)
            for k in range(FUNCTIONS):
                least = (padded * SEEDS[k]).min(axis=1)
                window = least.copy()  # of three parts, which hold any run as long as an item
                window[:-1] = np.minimum(window[:-1], least[1:])
                window[:-2] = np.minimum(window[:-2], least[2:])
                at = np.minimum(np.searchsorted(values[k], window), len(values[k]) - 1)
                for w in np.flatnonzero(values[k][at] == window):
                    first = np.searchsorted(starts, w * part, side="right") - 1
                    last = np.searchsorted(starts, (w + 3) * part, side="left")
                    found.update((d, i) for d in range(first, last) for i in self.classes[span][k][int(window[w])])
        return found

    def short_items(self, words: np.ndarray) -> list[int]:
        """The items of a few words that stand somewhere among these."""
        return [number for size, items in self.short.items() for value in np.intersect1d(full_shingles(words, size), np.array([*items], U64)).tolist() for number in items[value]]

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int]]:
        """(document, item, shared shingles) for items contained in these documents."""
        found, sets, held, begin = [], [], 0, 0
        for number, text in enumerate(texts):
            words = words_of(text)
            found += [(number, item, 1) for item in self.short_items(words)]
            sets.append(full_shingles(words, WORDS))
            held += len(sets[-1])
            if held >= SEARCHED_SHINGLES or number == len(texts) - 1:
                if held and self.classes:
                    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
                    for doc, item in self.candidates(np.concatenate(sets), starts):
                        shared = int(np.isin(self.items[item], sets[doc]).sum())
                        if shared >= self.containment * len(self.items[item]):
                            found.append((begin + doc, item, shared))
                sets, held, begin = [], 0, number + 1
        return sorted(found)


def _passes(benchmark: DataFrame, containment: float):
    """The benchmark's items with an id and a text, indexed in parts of bounded size."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + total // PASS_BYTES
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).distinct().collect()
        if rows:
            yield [r.item_id for r in rows], ItemIndex([r.text for r in rows], containment)


def contained_items(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, n_shared, n_item and containment.

    An item is found if the document has at least the share ``containment`` of its distinct
    five-word shingles standing together, in any order; case and punctuation do not count. A shorter item is found
    wherever its words stand side by side. Null and empty texts hold nothing, items
    without an id or words are passed over, repeated rows give repeated results, and either
    table may be empty.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, n_shared long, n_item long")
    for ids, index in _passes(benchmark, containment):
        def search(batches, ids=ids, index=index):
            for batch in batches:
                hits = index.find(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array([d for d, _, _ in hits], pa.int64())),
                    "item_id": pa.array([ids[i] for _, i, _ in hits], pa.int64()),
                    "n_shared": pa.array([n for _, _, n in hits], pa.int64()),
                    "n_item": pa.array([len(index.items[i]) for _, i, _ in hits], pa.int64())})

        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        found = found.unionByName(texts.mapInArrow(search, found.schema))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_item"))


def uncontaminated(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    at = docs.columns.index("text")
    for _, index in _passes(benchmark, containment):
        def keep(batches, index=index):
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[d for d, _, _ in index.find(batch.column(at).to_pylist())]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_items_in_documents(spark, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
