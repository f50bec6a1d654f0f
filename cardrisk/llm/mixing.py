"""Mix the sources of a corpus by temperature.

A source's weight is its share of all tokens to the power of an exponent between 0 (all sources
alike) and 1 (as they are). The exponent is found by bisection: the smallest one that repeats no
source more than a limit, or the one whose weights have a wanted entropy. The largest source is
read once and sets the budget of the others, so no document is lost. To realise the weights, each
source is dealt into blocks; every repetition reads the blocks in a new order until the budget
of tokens is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.storage import free_name, read_table, small_or_shuffled, stored

#: Blocks of each source, large or small: the grain of its last repetition. Small sources have a document in each.
BLOCKS = 512
SECTIONS = 16


def word_count(text: str = "text"):
    """Number of words of a text; none for null and empty texts."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")


def mixing_exponent(sources: DataFrame, most_repeats: float | None = 2.0, entropy: float | None = None) -> float:
    """Bisect the exponent (in sections, one small aggregate each) over a table of source shares.

    With ``entropy`` (in nats), the largest exponent whose weights have that entropy; an entropy out of
    reach gives 0 or 1. Otherwise the smallest exponent that repeats no source more than ``most_repeats`` times.
    """
    low, high = 0.0, 1.0
    shares = sources.where("share > 0")
    for _ in range(6):
        grid = [low + (high - low) * k / SECTIONS for k in range(SECTIONS + 1)]
        if entropy is None:
            found = shares.agg(F.max("share").alias("most"), F.min("share").alias("least")).first()
            spread = math.log(found.most / found.least) if found.most else 0.0
            enough = [(1 - a) * spread <= math.log(most_repeats) + 1e-12 for a in grid]
        else:
            power = [F.exp(a * F.log("share")) for a in grid]
            sums = shares.agg(*(F.sum(p) for p in power), *(F.sum(p * F.log("share")) for p in power)).first()
            totals, logs = sums[:len(grid)], sums[len(grid):]
            if not totals[0]:
                return 1.0
            enough = [math.log(z) - a * s / z < entropy - 1e-12 for a, z, s in zip(grid, totals, logs)]
        first = next((k for k, yes in enumerate(enough) if yes), None)
        if first is None:
            return 1.0
        if first == 0:
            return grid[0]
        low, high = grid[first - 1], grid[first]
    return high if entropy is None else low


def mixed(docs: DataFrame, most_repeats: float | None = 2.0, entropy: float | None = None, details: bool = False) -> DataFrame:
    """The documents as often as their source's weight asks for, at least once.

    With ``details``, the columns weight (the source's share of the mixture), repetition (from 1) and
    place (of the document's block in that repetition) follow. A null source is a source of its
    own; sources without any word are read once; repeated rows count one by one; an empty table stays empty.
    """
    name = {k: free_name(docs, f"mix_{k}") for k in ("source", "block", "weight", "turns")}
    c = {k: F.col(f"`{v}`") for k, v in name.items()}
    plan_docs = docs.withColumn(name["source"], F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS))
    blocks = stored(plan_docs.select(c["source"].alias("source"), block.alias("block"), word_count().alias("tokens"))
                    .groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "source-blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    totals = sources.agg(F.sum("tokens").alias("all"), F.max("tokens").alias("most")).first()
    sources = stored(sources.withColumn("share", F.col("tokens") / F.lit(float(totals["all"] or 1))), "source-shares")
    exponent = mixing_exponent(sources, most_repeats, entropy)
    top = (totals["most"] or 1) / (totals["all"] or 1)
    power = F.when(F.col("share") > 0, F.pow("share", F.lit(exponent))).otherwise(0.0)
    norm = sources.agg(F.sum(power)).first()[0] or 1.0
    sources = sources.select(
        "source", (power / norm).alias("weight"),
        F.when(F.col("share") > 0, F.pow(F.lit(top) / F.col("share"), F.lit(1 - exponent))).otherwise(1.0).alias("repeats"))
    rounds = blocks.join(sources, "source").withColumn("repetition", F.explode(F.expr("sequence(1, cast(ceil(repeats - 1e-9) as int))")))
    order = Window.partitionBy("source", "repetition").orderBy(F.xxhash64("block", "repetition"), "block")
    total = F.sum("tokens").over(Window.partitionBy("source", "repetition"))
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    plan = rounds.select("source", "block", "weight", "repetition", F.row_number().over(order).alias("place"), (
        (F.col("repetition") == 1) | (F.coalesce(before, F.lit(0)) + F.col("tokens") / 2 <= (F.col("repeats") - F.col("repetition") + 1) * total)).alias("read"))
    plan = stored(plan.where("read").groupBy("source", "block", "weight").agg(
        F.collect_list(F.struct("repetition", "place")).alias("turns")), "mixing-plan")
    kept = [F.col(f"`{x}`") for x in docs.columns]
    dealt = (plan_docs.withColumn(name["block"], block)
             .join(small_or_shuffled(plan.select(F.col("source").alias(name["source"]), F.col("block").alias(name["block"]),
                                                 F.col("weight").alias(name["weight"]), F.col("turns").alias(name["turns"]))), [name["source"], name["block"]])
             .select(*kept, c["weight"], F.explode(c["turns"]).alias(name["turns"])))
    if not details:
        return dealt.select(*kept)
    return dealt.select(*kept, c["weight"].alias("weight"), F.col(f"`{name['turns']}`.repetition").alias("repetition"),
                        F.col(f"`{name['turns']}`.place").alias("place"))


def mixture_of_documents(spark, tables_dir: str) -> DataFrame:
    """The mixture of all sources in which no source is repeated more than twice, as document ids in reading order."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixed(docs, most_repeats=2.0, details=True).drop("text")
