"""Compare groups of clients: like with like, and new values with known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.stats import rate
from cardrisk.session import fresh_folder

#: Differences below this are rounding.
LEAST_DIFFERENCE = 1e-9


def matched_effect(df: DataFrame, treatment: str, alike: list[Column], target: str, name: str) -> DataFrame:
    """Default rate per value of ``treatment``, beside that of clients who are alike but have another value.

    Clients are alike when all the expressions in ``alike`` are equal, nulls included. Every client is compared with
    all its matches; clients without any are left out. Only counts per group of equal clients are needed, so
    no client ever meets another one.
    """
    keys = [f"_alike{k}" for k in range(len(alike))]
    cells = (df.where(F.col(target).isin(0, 1) & F.col(treatment).isNotNull())
             .select(F.col(treatment).alias(name), F.col(target).alias("_y"), *[c.alias(k) for c, k in zip(alike, keys)])
             .groupBy(name, *keys).agg(F.count(F.lit(1)).alias("n"), F.sum("_y").alias("d")))
    totals = cells.groupBy(*keys).agg(F.sum("n").alias("all_n"), F.sum("d").alias("all_d"))
    same = [cells[k].eqNullSafe(totals[k]) for k in keys]
    matched = cells.join(totals, same).where("all_n > n").groupBy(name).agg(
        F.sum("n").alias("n_clients"), rate(F.sum("d"), F.sum("n")).alias("default_rate"),
        rate(F.sum(F.col("n") * (F.col("all_d") - F.col("d")) / (F.col("all_n") - F.col("n"))), F.sum("n")).alias("matched_rate"))
    effect = F.col("default_rate") - F.col("matched_rate")
    return matched.withColumn("effect", F.when(F.abs(effect) < LEAST_DIFFERENCE, 0.0).otherwise(effect))


def distribution_shift(new: DataFrame, known: DataFrame, deliveries: list[str], columns: list[str]) -> DataFrame:
    """How far each delivery's values lie from the known ones: the greatest difference between the two distributions.

    One row per delivery (the values of ``deliveries``) and column: feature, n_values, null_share, known_null_share and distance (the
    Kolmogorov-Smirnov statistic). The differences are greatest at a delivered value or right below it, so only the
    ranks of delivered values among the known ones are needed. For these, all values are sorted across tasks,
    whose sizes are counted first; no column is sorted by one task alone.
    """
    spark = new.sparkSession
    stacked = F.inline(F.array(*[F.struct(F.lit(k).alias("column"), F.col(c).cast("double").alias("value")) for k, c in enumerate(columns)]))
    counts_path, ranks_path = fresh_folder(spark, "delivered_values"), fresh_folder(spark, "sorted_values")
    new.select(*deliveries, stacked).groupBy(*deliveries, "column", "value").agg(F.count(F.lit(1)).alias("n")).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)

    seen = known.select(stacked).groupBy("column", "value").agg(F.count(F.lit(1)).alias("known"))
    asked = counts.select("column", "value", F.lit(0).cast("long").alias("known")).distinct().withColumn("asked", F.lit(True))
    every = seen.withColumn("asked", F.lit(False)).unionByName(asked).groupBy("column", "value").agg(F.sum("known").alias("known"), F.max("asked").alias("asked"))
    every.repartitionByRange("column", "value").withColumn("part", F.spark_partition_id()).write.parquet(ranks_path)
    every = spark.read.parquet(ranks_path)
    values = every.where("value is not null")
    parts = values.groupBy("column", "part").agg(F.sum("known").alias("size"))  # a row for each task and column
    before = Window.partitionBy("column").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("column", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"), F.sum("size").over(Window.partitionBy("column")).alias("total"))
    up_to = F.sum("known").over(Window.partitionBy("column", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)) + F.col("first")
    ranks = values.join(parts, ["column", "part"]).withColumn("up_to", up_to).where("asked").select(
        "column", "value", rate("up_to", "total").alias("known_up_to"), rate(F.col("up_to") - F.col("known"), "total").alias("known_below"))

    own = Window.partitionBy(*deliveries, "column")
    filled = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    running = F.sum(filled).over(own.orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.join(ranks, ["column", "value"], "left").select(
        *deliveries, "column", "value", "n", running.alias("running"), F.sum(filled).over(own).alias("all"), "known_up_to", "known_below")
    distance = F.when(F.col("value").isNotNull(), F.greatest(
        F.abs(rate("running", "all") - F.col("known_up_to")), F.abs(rate(F.col("running") - F.col("n"), "all") - F.col("known_below"))))
    found = placed.groupBy(*deliveries, "column").agg(
        F.max("all").alias("n_values"), rate(F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)), F.sum("n")).alias("null_share"), F.max(distance).alias("distance"))
    known_nulls = every.groupBy("column").agg(rate(F.sum(F.when(F.col("value").isNull(), F.col("known")).otherwise(0)), F.sum("known")).alias("known_null_share"))
    names = F.element_at(F.array(*map(F.lit, columns)), F.col("column") + 1)
    return found.join(F.broadcast(known_nulls), "column", "left").select(
        *deliveries, names.alias("feature"), F.col("n_values").cast("long").alias("n_values"), "null_share", "known_null_share",
        F.when(F.col("distance") < LEAST_DIFFERENCE, 0.0).otherwise(F.col("distance")).alias("distance"))
