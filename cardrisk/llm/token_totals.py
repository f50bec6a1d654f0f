"""Token totals by source, language and tokenizer version, kept current by signed changes.

Totals are sums, so they need no recount: a new document adds its tokens, a deleted one subtracts them, and a
revised one does both. Each batch of changes is summed, added to the totals, and published by one commit marker
with the batch's number; a batch that is applied again changes nothing.
"""

from __future__ import annotations

import base64
import os
from functools import reduce

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.storage import read_table
from cardrisk.session import fresh_folder
from cardrisk.sources import commits

KEYS = ["source", "lang", "tokenizer"]
#: How text is split before byte pairs are merged; belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Very long texts are encoded in pieces of about this many characters.
PIECE_CHARACTERS = 100_000
#: The end of a run of letters, where no two pairs are ever merged across; the last one and the next one.
LAST_EDGE, NEXT_EDGE = regex.compile(r"(?r)\p{L}(?=\P{L})"), regex.compile(r"\p{L}(?=\P{L})")


def pieces(text: str):
    """Parts of a text that together have as many tokens as the whole; without an edge to cut at, a part may be long."""
    begin = 0
    while len(text) - begin > PIECE_CHARACTERS:
        edge = LAST_EDGE.search(text, begin, begin + PIECE_CHARACTERS) or NEXT_EDGE.search(text, begin + PIECE_CHARACTERS - 1)
        if not edge:
            break
        yield text[begin:edge.end()]
        begin = edge.end()
    yield text[begin:]


def token_counts(docs: DataFrame, ranks: bytes, version: str) -> DataFrame:
    """Per document: doc_id, source, lang, tokenizer (its version) and tokens; none for null and empty texts.

    ``ranks`` is the content of a byte-pair rank file: a base64 token and its rank on each line.
    """
    def count(batches):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding(version, pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        for batch in batches:
            counts = [sum(len(encoding.encode_ordinary(p)) for p in pieces(text.as_py() or "")) for text in batch.column("text")]
            yield batch.drop_columns(["text"]).append_column("tokens", pa.array(counts, pa.int64()))

    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), F.col("text").cast("string").alias("text")).mapInArrow(
        count, docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), F.lit(0).cast("long").alias("tokens")).schema)


def changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Signed changes between two tables of token counts: source, lang, tokenizer, documents and tokens.

    Equal rows cancel out, so the result holds what was inserted, deleted, revised or moved to another source. Null sources
    and languages are groups of their own, and repeated rows count as often as they occur.
    """
    signed = after.select(*KEYS, F.lit(1).cast("long").alias("documents"), "tokens")
    if before is not None:
        signed = signed.unionByName(before.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens")))
    return signed


class TokenTotals:
    """Totals in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def read(self) -> DataFrame | None:
        """The totals after the last batch, or None before the first."""
        last = commits.latest(self.spark, self.folder)
        return self.spark.read.parquet(last[1]["totals"]) if last else None

    def apply(self, batch: int, signed: DataFrame) -> bool:
        """Add a batch of signed changes; batches are numbered upwards. False if this one was applied before."""
        last = commits.latest(self.spark, self.folder)
        if last and batch <= last[0]:
            return False
        totals = self.read()
        signed = signed.select(*KEYS, "documents", "tokens")
        rows = signed if totals is None else totals.unionByName(signed)
        rows = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        commits.commit(self.spark, self.folder, batch, {"totals": self._written(rows.where("documents != 0 or tokens != 0"))})
        return True

    def _written(self, df: DataFrame) -> str:
        folder = fresh_folder(self.spark, "token-totals")
        df.write.parquet(folder)
        return folder


def token_counts_of_documents(spark, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Token counts of all documents by every tokenizer whose rank file is in ``tokenizers_dir``, by default $TOKENIZER_DIR; none without such files."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    counts = []
    for name in sorted(n for n in os.listdir(folder) if n.endswith(".tiktoken")):
        with open(os.path.join(folder, name), "rb") as file:
            counts.append(token_counts(docs, file.read(), name.removesuffix(".tiktoken")))
    return reduce(DataFrame.unionByName, counts or [spark.createDataFrame([], "doc_id long, source string, lang string, tokenizer string, tokens long")])
