"""Remove long passages that occur more than once, in the same or in different documents.

A byte goes if a string of ``length`` bytes that covers it also starts somewhere else.

1. Every such string is named by one of its inner strings: the one with the smallest hash. Equal strings
   have equal names, so each name's strings can be examined by one task. Neighbouring strings with the same
   inner string travel as one stretch, of which only hashes and the place are shuffled.
2. Stretches that are equal as a whole are repeated as a whole.
3. Stretches that share the name but differ, at the ends of repeated passages, are cut out of their
   documents and sorted by suffix. A string is repeated if it also begins a neighbouring suffix.
4. A passage in very many documents has as many different stretches at its ends, all of one name. These are
   named anew by longer inner strings, at last only one byte shorter than ``length``, which few of them share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.hashing import U64, mixed
from cardrisk.llm.storage import read_table, stored
from cardrisk.llm.suffix_order import suffix_order

#: Texts are hashed in pieces of this many bytes, which overlap.
PIECE = 1 << 20
#: Stretches matched in one task, and symbols sorted at once.
MATCHED_STRETCHES = 1_000_000
SORTED_SYMBOLS = 200_000
#: Different stretches of one name that are sorted together; more are named anew.
SORTED_KINDS = 2_000
BYTE_VALUES = mixed(np.arange(1, 257, dtype=U64))
STRETCH = np.dtype([("name", "<u8"), ("whole", "<u8"), ("doc_id", "<i8"), ("begin", "<i8"), ("count", "<i4"), ("inner", "<i4")])


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + 1, base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)


BASE = 0x9E3779B97F4A7C15


def stretches(data: np.ndarray, length: int, inner: int, powers: np.ndarray, inverses: np.ndarray) -> np.ndarray:
    """The stretches of strings with a common inner string, of ``inner`` bytes, in order; doc_id is left at 0."""
    width = length - inner + 1
    found = []
    for begin in range(0, max(1, len(data) - length + 1), PIECE - length + 1):
        piece = data[begin:begin + PIECE]
        if len(piece) < length:
            break
        total = np.concatenate((np.zeros(1, U64), np.cumsum(BYTE_VALUES[piece] * powers[:len(piece)], dtype=U64)))
        hashes = (total[inner:] - total[:-inner]) * inverses[:len(total) - inner]
        least = (hashes * U64(0xD6E8FEB86659FD93)) & ~U64(PIECE * 2 - 1) | np.arange(len(hashes), dtype=U64)
        size = 1
        while size * 2 <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < width:
            least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
        at = (least & U64(PIECE * 2 - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        rows = np.zeros(len(first), STRETCH)
        rows["begin"], rows["count"], rows["inner"] = first + begin, np.diff(np.append(first, len(at))), at[first] - first
        rows["name"] = mixed(hashes[at[first]])
        ends = first + rows["count"] + length - 1
        rows["whole"] = mixed((total[ends] - total[first]) * inverses[first] + ends.astype(U64) - first.astype(U64)) ^ rows["inner"].astype(U64)
        found.append(rows)
    return np.concatenate(found) if found else np.zeros(0, STRETCH)


def _spans(rows: np.ndarray, length: int) -> pa.RecordBatch:
    """Removed spans of whole stretches; those that touch become one."""
    rows = np.sort(rows[["doc_id", "begin", "count"]])
    begin, end = rows["begin"], rows["begin"] + rows["count"] + length - 1
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows["doc_id"][1:] != rows["doc_id"][:-1]) | (begin[1:] > end[:-1])
    first = np.flatnonzero(new)
    return pa.RecordBatch.from_pydict({
        "part": np.full(len(first), -1, np.int32), "doc_id": rows["doc_id"][first], "begin": begin[first],
        "end": np.maximum.reduceat(end, first) if len(first) else end, "rows": pa.nulls(len(first), pa.binary())})


def _grouped(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches by name and whole, and how often each whole one occurs."""
    rows = rows[np.lexsort((rows["begin"], rows["doc_id"], rows["whole"], rows["name"]))]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows["name"][1:] != rows["name"][:-1]) | (rows["whole"][1:] != rows["whole"][:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(rows)))
    return rows, np.repeat(counts, counts)


def _dealt(docs: DataFrame, length: int, inner: int, n_parts: int) -> DataFrame:
    """Stretches packed by the part of their name (part from 0), and spans found repeated on the way (part -1).

    Stretches that occur several times in one batch are repeated; two of each are passed on for the others.
    """
    def deal(batches):
        powers, inverses = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))

        def packed(found):
            rows, counts = _grouped(np.concatenate(found))
            yield _spans(rows[counts > 1], length)
            again = np.zeros(len(rows), dtype=bool)
            again[2:] = (rows["name"][2:] == rows["name"][:-2]) & (rows["whole"][2:] == rows["whole"][:-2])
            rows = rows[~again]
            part = (rows["name"] % U64(n_parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            rows, part = rows[order], part[order]
            first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            ends = np.append(first[1:], len(rows))
            nothing = pa.nulls(len(first), pa.int64())
            yield pa.RecordBatch.from_pydict({"part": part[first], "doc_id": nothing, "begin": nothing, "end": nothing,
                                              "rows": pa.array([rows[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())})

        found, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                rows = stretches(np.frombuffer(text.as_buffer(), np.uint8), length, inner, powers, inverses) if text.is_valid else ()
                if len(rows):
                    rows["doc_id"] = doc_id
                    found.append(rows)
                    held += len(rows)
                if held >= MATCHED_STRETCHES:
                    yield from packed(found)
                    found, held = [], 0
        if found:
            yield from packed(found)

    return docs.mapInArrow(deal, "part int, doc_id long, begin long, end long, rows binary")


def _matched(dealt: DataFrame, length: int) -> DataFrame:
    """Per name: spans of stretches that are repeated as a whole, and one of each kind where there are several kinds."""
    def match(table: pa.Table) -> pa.Table:
        rows, counts = _grouped(np.concatenate([np.frombuffer(x.as_buffer(), STRETCH) for x in table.column("rows")]))
        spans = _spans(rows[counts > 1], length)
        kind = np.ones(len(rows), dtype=bool)
        kind[1:] = (rows["name"][1:] != rows["name"][:-1]) | (rows["whole"][1:] != rows["whole"][:-1])
        rows, counts = rows[kind], counts[kind]
        same = rows["name"][1:] == rows["name"][:-1]
        several = np.zeros(len(rows), dtype=bool)
        several[1:] |= same
        several[:-1] |= same
        rows, counts = rows[several], counts[several]
        _, name, kinds = np.unique(rows["name"], return_inverse=True, return_counts=True)
        none = pa.nulls(spans.num_rows, pa.int64())
        found = pa.table({"doc_id": spans.column("doc_id"), "begin": spans.column("begin"), "end": spans.column("end"), "name": none, "inner": none, "known": none, "kinds": none})
        return pa.concat_tables([found, pa.table({
            "doc_id": rows["doc_id"], "begin": rows["begin"], "end": rows["begin"] + rows["count"] + length - 1, "name": rows["name"].view(np.int64),
            "inner": rows["inner"].astype(np.int64), "known": (counts > 1).astype(np.int64),
            "kinds": kinds[name].astype(np.int64)})])

    return dealt.where("part >= 0").select("part", "rows").groupBy("part").applyInArrow(
        match, "doc_id long, begin long, end long, name long, inner long, known long, kinds long")


def repeated_starts(kinds: list[tuple[bytes, int]], length: int, inner: int) -> list[list[int]]:
    """For stretches (bytes, place of the inner string): the starts of strings that another stretch has as well.

    The inner string, equal in all that are compared, is one symbol, so suffixes differ only around it.
    """
    names: dict[bytes, int] = {}
    symbols, begins = [], []
    for data, at in kinds:
        begins.append(len(symbols))
        symbols.extend(b + 2 for b in data[:at])
        symbols.append(258 + names.setdefault(data[at:at + inner], len(names)))
        symbols.extend(b + 2 for b in data[at + inner:])
        symbols.append(1)
    symbols.append(0)
    order = suffix_order(symbols)
    place = [0] * len(order)
    for k, suffix in enumerate(order):
        place[suffix] = k
    width = length - inner + 1
    found = []
    for (data, _), begin in zip(kinds, begins):
        starts = []
        for start in range(begin, begin + len(data) - length + 1):
            string, k = symbols[start:start + width], place[start]
            if string == symbols[order[k - 1]:order[k - 1] + width] or (
                    k + 1 < len(order) and string == symbols[order[k + 1]:order[k + 1] + width]):
                starts.append(start - begin)
        found.append(starts)
    return found


def _resolved(kinds: DataFrame, length: int, inner: int) -> DataFrame:
    """Spans of repeated strings in stretches that share their inner string but differ as a whole."""
    def resolve(table: pa.Table) -> pa.Table:
        rows = table.select(["name", "doc_id", "begin", "inner", "known", "data"]).sort_by("name").to_pylist()
        found, k = [], 0
        while k < len(rows):
            end, held = k, 0
            while end < len(rows) and (held < SORTED_SYMBOLS or rows[end]["name"] == rows[end - 1]["name"]):
                held += len(rows[end]["data"]) - length // 2
                end += 1
            chunk = rows[k:end]
            for row, starts in zip(chunk, repeated_starts([(r["data"], r["inner"]) for r in chunk], length, inner)):
                if starts and not row["known"]:
                    edges = np.flatnonzero(np.diff(starts) > 1)
                    firsts, lasts = [0, *(edges + 1)], [*edges, len(starts) - 1]
                    found += [(row["doc_id"], row["begin"] + starts[a], row["begin"] + starts[b] + length) for a, b in zip(firsts, lasts)]
            k = end
        return pa.table({name: pa.array([row[i] for row in found], pa.int64()) for i, name in enumerate(("doc_id", "begin", "end"))})

    return kinds.groupBy("part").applyInArrow(resolve, "doc_id long, begin long, end long")


def repeated_spans(docs: DataFrame, length: int, inner: int) -> DataFrame:
    """Spans (doc_id, begin, end) that cover every repeated string; they may overlap. One row per doc_id, or copies."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + size // ((length - inner + 1) // 2 * MATCHED_STRETCHES))
    dealt = stored(_dealt(docs, length, inner, parts), "stretches")
    matched = stored(_matched(dealt, length), "matched-stretches")
    cuts = matched.where("name is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("name", "begin", "end", "inner", "known", "kinds")).alias("cuts"))
    pieces = docs.join(cuts, "doc_id").select("doc_id", F.explode("cuts").alias("cut"), "text").select(
        F.expr(f"cast(pmod(cut.name, {parts}) as int)").alias("part"), "doc_id", "cut.name", "cut.begin", "cut.inner", "cut.known", "cut.kinds",
        F.expr("substring(text, cast(cut.begin + 1 as int), cast(cut.end - cut.begin as int))").alias("data"))
    pieces = stored(pieces, "cut-stretches")  # read twice, while the texts are shuffled once
    found = matched.where("name is null").select("doc_id", "begin", "end").unionByName(dealt.where("part < 0").select("doc_id", "begin", "end"))
    crowded = F.col("kinds") > SORTED_KINDS
    if inner == length - 1 or matched.where(crowded).isEmpty():
        return found.unionByName(_resolved(pieces, length, inner))
    places = stored(pieces.where(crowded).select(F.monotonically_increasing_id().alias("piece"), "doc_id", F.col("begin").alias("offset"), "data"), "crowded-stretches")
    finer = repeated_spans(places.select(F.col("piece").alias("doc_id"), F.col("data").alias("text")), length, length - max(1, (length - inner) // 10))
    finer = finer.withColumnRenamed("doc_id", "piece").join(places.drop("data"), "piece")
    return found.unionByName(_resolved(pieces.where(~crowded), length, inner)).unionByName(
        finer.select("doc_id", (F.col("begin") + F.col("offset")).alias("begin"), (F.col("end") + F.col("offset")).alias("end")))


def without_repeated_text(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept (the remaining bytes).

    Documents are judged as they are, not as they are after removals. Null texts are empty, shorter texts than
    ``length`` bytes keep all, and rows without a doc_id are left out. Rows may be repeated, in which case they are
    copies of each other, but one doc_id must not stand for different texts. An empty table gives an empty result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    spans = repeated_spans(docs, length, inner=length * 2 // 3)
    removed = stored(spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "repeated-spans")

    def cut(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                text, kept, at, runs, last = text or b"", [], 0, 0, -1
                for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                    if begin > last:
                        kept.append(text[at:begin])
                        runs += 1
                    at = last = max(last, end)
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), runs, kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([row[i] for row in out], kind) for i, kind in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(removed, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_text_of_documents(spark, tables_dir: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur more than once."""
    return without_repeated_text(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
