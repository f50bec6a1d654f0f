"""A training corpus from raw documents: judge, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, which are written before the next
one reads them. Near duplicates have four fifths of their five-word shingles in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.llm import contamination, mixing, near_duplicates, quality, shards
from cardrisk.llm.storage import read_table, stored

N_SHARDS = 40


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model, trained on the labelled ones, scores below its threshold."""
    model = quality.train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return quality.good_documents(docs, model)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return contamination.uncontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, for a more even mixture; none is lost."""
    return mixing.mixed(docs, most_repeats=2.0)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's shard and slot."""
    return shards.sharded(docs, [1.0] * N_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark items", drop_benchmark_items),
    ("mixture", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
