"""Deal documents into weighted shards so that few move when shards change.

Shards stand in racks and racks in regions. A document first draws a region, then one of its racks, then one of its
shards. Every draw is a hash of the document's id and the place in the tree, scaled by the weight below that place, and the smallest
one wins, so chances are proportional to weights (weighted rendezvous hashing). When weights change, documents
move only into parts of the tree that gain weight or out of those that lose it; within all other parts they stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.storage import free_name, read_table, small_or_shuffled, stored

RACK_SHARDS = 4
REGION_RACKS = 5
#: Documents numbered in one task.
NUMBERED_DOCUMENTS = 200_000


def with_shard(docs: DataFrame, weights: Sequence[float], key: str, name: str) -> DataFrame:
    """The documents with the shard (its place in ``weights``) of their key in the column ``name``.

    Shards of weight 0 get nothing. A null key is a key as well.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("no shard has a weight above 0")
    region_shards = RACK_SHARDS * REGION_RACKS
    shards = [*map(float, weights), *[0.0] * (-len(weights) % region_shards)]
    racks = [sum(shards[k:k + RACK_SHARDS]) for k in range(0, len(shards), RACK_SHARDS)]
    regions = [sum(racks[k:k + REGION_RACKS]) for k in range(0, len(racks), REGION_RACKS)]
    region, rack = free_name(docs, "region"), free_name(docs, "rack")

    def drawn(level: str, children: list[float], first: Column, n: int) -> Column:
        """The child with the smallest draw among the ``n`` from ``first`` on."""
        below = F.array(*map(F.lit, children))
        draws = []
        for k in range(n):
            child = first + F.lit(k)
            weight = F.element_at(below, child + 1)
            chance = (F.shiftrightunsigned(F.xxhash64(F.lit(level), F.col(f"`{key}`"), child), 11).cast("double") + 0.5) / float(1 << 53)
            draws.append(F.struct(F.when(weight > 0, -F.log(chance) / weight).otherwise(float("inf")).alias("draw"), child.alias("child")))
        return F.least(*draws)["child"] if n > 1 else first

    return (docs.withColumn(region, drawn("region", regions, F.lit(0), len(regions)))
            .withColumn(rack, drawn("rack", racks, F.col(region) * REGION_RACKS, REGION_RACKS))
            .withColumn(name, drawn("shard", shards, F.col(rack) * RACK_SHARDS, RACK_SHARDS)).drop(region, rack))


def sharded(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", names: tuple[str, str] = ("shard", "slot")) -> DataFrame:
    """The documents with their shard and their slot in it, numbered from 0 without gaps.

    Rows are numbered in small groups whose sizes are counted first, so a shard of any size is numbered by
    many tasks. Repeated rows get slots of their own; rows without a key go to one shard; other columns stay,
    and a column that already has one of the new names is replaced.
    """
    docs = docs.drop(*names)
    group, first, row = (free_name(docs, x) for x in ("slot_group", "first_slot", "group_row"))
    groups = 1 + 4 * (docs.count() // (len(weights) * NUMBERED_DOCUMENTS))
    dealt = (with_shard(docs, weights, key, names[0])
             .withColumn(group, F.pmod(F.xxhash64(F.lit("slot"), F.col(f"`{key}`")), F.lit(groups)).cast("int")))
    counts = dealt.groupBy(names[0], group).agg(F.count("*").alias(row))
    before = Window.partitionBy(names[0]).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(counts.select(names[0], group, F.coalesce(F.sum(row).over(before), F.lit(0)).alias(first)), "first-slots")
    within = Window.partitionBy(names[0], group).orderBy(F.col(f"`{key}`"))
    return (dealt.withColumn(row, F.row_number().over(within) - 1)
            .join(small_or_shuffled(firsts), [names[0], group])
            .select(*(F.col(f"`{c}`") for c in docs.columns), names[0], (F.col(first) + F.col(row)).alias(names[1])))


def shards_of_documents(spark, tables_dir: str, n_shards: int = 40) -> DataFrame:
    """Shard and slot of every document among equal shards, and its shard if there were one more.

    A document's size is that of its text in UTF-8, none for a null text, and 16 bytes. Whole regions are full with 40 shards, so
    one more opens a region of its own and takes documents only into itself.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    grown = with_shard(sharded(docs, [1.0] * n_shards), [1.0] * (n_shards + 1), "doc_id", "grown_shard")
    return grown.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
