"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact: it finds every pair of documents whose shingle sets reach the given
similarity, whatever their number, and returns classes instead of pairs.

1. Documents with equal shingle sets form one class, reduced before its shuffle.
2. Two linked sets must share a known part of their smallest shingle hashes. Counting in how
   many classes each of these occurs rules out nearly every document without a partner.
3. The remaining classes that share rare shingles are gathered, and a matrix of token groups
   bounds their overlaps, so that only groups which can hold a partner are compared.
   A large gathering is divided into blocks and every pair of blocks is its own task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import connected_components
from cardrisk.llm.hashing import mixed, shingle_set
from cardrisk.llm.overlap_groups import TokenGroups
from cardrisk.llm.storage import free_name, read_table, small_or_shuffled, stored

#: Shingle hashes that one task counts, and that one task of the final comparison holds.
COUNTED_SHINGLES = 2_000_000
COMPARED_SHINGLES = 2_000_000


def _spare(n, percent: int):
    """How many shingles of a set of n may be missing from a set linked with it."""
    return n - (percent * n + 99) // 100


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: number of shingles, a key of the whole set, and its smallest hashes."""
    def sketch(batches):
        for batch in batches:
            counts, keys, least = [], [], []
            for text in batch.column("text"):
                tokens = shingle_set(text.as_py(), words)
                counts.append(len(tokens))
                keys.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
                least.append(tokens[:2 * _spare(len(tokens), percent) + 1].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(least, pa.binary())], ["doc_id", "n_shingles", "set_key", "least"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, least binary")


def _shared_shingles(classes: DataFrame, n_parts: int) -> DataFrame:
    """(class, shingle, number of classes with it) for shingles that several classes have.

    Hashes travel packed, one row for each part and some thousand documents.
    """
    def deal(batches):
        tokens, owners, held = [], [], 0

        def parts():
            every, whose = np.concatenate(tokens), np.concatenate(owners)
            part = (every % np.uint64(n_parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            ends = np.cumsum(np.bincount(part, minlength=n_parts))
            begins = np.concatenate(([0], ends[:-1]))
            full = np.flatnonzero(ends > begins)
            return pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pa.array([every[order[begins[p]:ends[p]]].tobytes() for p in full], pa.binary()),
                 pa.array([whose[order[begins[p]:ends[p]]].tobytes() for p in full], pa.binary())], ["part", "tokens", "owners"])

        for batch in batches:
            for owner, least in zip(batch.column("rep").to_pylist(), batch.column("least").to_pylist()):
                tokens.append(np.frombuffer(least, np.uint64))
                owners.append(np.full(len(tokens[-1]), owner, np.int64))
                held += len(tokens[-1])
                if held >= COUNTED_SHINGLES:
                    yield parts()
                    tokens, owners, held = [], [], 0
        if held:
            yield parts()

    def count(table: pa.Table) -> pa.Table:
        tokens = np.concatenate([np.frombuffer(x, np.uint64) for x in table.column("tokens").to_pylist()])
        owners = np.concatenate([np.frombuffer(x, np.int64) for x in table.column("owners").to_pylist()])
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], owners[order]
        begins = np.flatnonzero(np.concatenate(([True], tokens[1:] != tokens[:-1])))
        counts = np.diff(np.append(begins, len(tokens)))
        several = np.repeat(counts > 1, counts)
        return pa.table({"rep": owners[several], "token": mixed(tokens[several]).view(np.int64),
                         "classes": np.repeat(counts, counts)[several]})

    return (classes.mapInArrow(deal, "part int, tokens binary, owners binary")
            .groupBy("part").applyInArrow(count, "rep long, token long, classes long"))


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Classes that may have a partner, and the gathering in which to look for it."""
    total = classes.agg(F.sum(F.length("least")) / 8).first()[0] or 0
    n_parts = max(int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(total // COUNTED_SHINGLES) + 1)
    # A partner may have as few as percent of this set's shingles; it then shares at least this many of the hashes.
    fewest = f"((({percent} * n_shingles + 99) div 100) - (({percent} * (({percent} * n_shingles + 99) div 100) + 99) div 100) + 1)"
    shared = (_shared_shingles(classes, n_parts).groupBy("rep")
              .agg(F.sort_array(F.collect_list(F.struct("classes", "token"))).alias("shared"))
              .join(classes.select("rep", "n_shingles"), "rep")
              .withColumn("fewest", F.expr(fewest)).where("size(shared) >= fewest"))
    # Of these shared hashes, ordered by rarity, two linked classes have one in common within this prefix.
    rare = stored(shared.select("rep", F.explode(F.expr("slice(shared, 1, cast(size(shared) - fewest + 1 as int))")).alias("s"))
                  .select("rep", "s.token"), "rare-shingles")
    hubs = rare.groupBy("token").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    links = rare.join(hubs, "token").select("rep", "hub").distinct()
    return connected_components(links, "rep", "hub").select(F.col("node").alias("rep"), F.col("component").alias("gathering"))


def _compared(sets: DataFrame, percent: int) -> DataFrame:
    """Stars of linked classes, and for each class the number of documents linked with it in this task."""
    def compare(table: pa.Table) -> pa.Table:
        reps = table.column("rep").to_numpy()
        copies = table.column("n_docs").to_numpy()
        block = table.column("block").to_numpy()
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        groups = TokenGroups([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("tokens")])
        label, linked_docs = reps.copy(), np.zeros(len(reps), np.int64)
        for one, others in groups.links(percent):
            if first != second:
                others = others[block[others] != block[one]]
                if not len(others):
                    continue
            linked_docs[one] += copies[others].sum()
            linked_docs[others] += copies[one]
            roots = np.unique(np.append(label[others], label[one]))
            if len(roots) > 1:
                label[np.isin(label, roots)] = roots[0]
        found = linked_docs > 0
        return pa.table({"rep": reps[found], "root": label[found], "n_links": linked_docs[found]})

    return sets.groupBy("gathering", "first", "second").applyInArrow(compare, "rep long, root long, n_links long")


def near_duplicate_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and n_links.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; component_id is the smallest doc_id that links reach, n_links the number
    of other documents linked directly. Words are split at white space with A-Z as a-z; a text of
    fewer words is one shingle. Null or empty texts have no shingles, no links and their own
    component. Repeated rows count as copies of each other. Rows without a doc_id are left out,
    other columns are ignored, and an empty table gives an empty result.
    """
    sketches = stored(_sketches(docs.where("doc_id is not null"), words, percent), "sketches")
    classes = sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("n_docs"), F.max("n_shingles").alias("n_shingles"), F.max("least").alias("least"))
    classes = stored(classes, "shingle-classes")
    wanted = _candidates(classes, percent).join(classes.select("rep", "n_docs", "n_shingles"), "rep")
    spread = wanted.groupBy("gathering").agg(
        F.ceil(F.sum("n_shingles") / COMPARED_SHINGLES).cast("int").alias("blocks"))
    wanted = stored(wanted.join(spread, "gathering").select("rep", "gathering", "n_docs", "blocks"), "gatherings")

    def whole_sets(batches):
        for batch in batches:
            tokens = [shingle_set(text.as_py(), words).tobytes() for text in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("tokens", pa.array(tokens, pa.binary()))

    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string").alias("text"))
    sets = (texts.join(small_or_shuffled(wanted), "rep").dropDuplicates(["rep"]).select("rep", "gathering", "n_docs", "blocks", "text")
            .mapInArrow(whole_sets, "rep long, gathering long, n_docs long, blocks int, tokens binary")
            .withColumn("block", F.expr("cast(pmod(xxhash64(rep), blocks) as int)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")))
    found = stored(_compared(sets, percent), "links")
    roots = connected_components(found, "rep", "root").select(F.col("node").alias("rep"), "component")
    linked = found.groupBy("rep").agg(F.sum("n_links").alias("linked")).join(roots, "rep")
    members = classes.select("set_key", "rep", "n_docs").join(linked, "rep", "left")
    return sketches.select("doc_id", "n_shingles", "set_key").join(members, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "rep", "doc_id").alias("component_id"),
        (F.coalesce(F.col("n_docs") - 1, F.lit(0)) + F.coalesce("linked", F.lit(0))).alias("n_links"))


def near_duplicates_of_documents(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, similarity 0.85."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def distinct_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without their near duplicates: of each group the one with the smallest doc_id stays.

    Rows that repeat a doc_id count as copies, of which one stays; rows without a doc_id all stay, as nothing names them.
    """
    classes = near_duplicate_classes(docs, words, percent)
    name = free_name(docs, "extra_id")
    extra = stored(classes.groupBy("doc_id").agg(F.max(F.col("doc_id") != F.col("component_id")).alias("later"), F.count("*").alias("n"))
                   .where("later or n > 1").select(F.col("doc_id").alias(name), "later"), "near-duplicates")
    same = F.col("doc_id") == F.col(name)
    kept = docs.join(small_or_shuffled(extra.where("later").select(name)), same, "left_anti")
    repeated = small_or_shuffled(extra.where("not later").select(name))
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id"]))
