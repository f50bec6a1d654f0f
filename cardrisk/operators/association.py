"""How strongly attributes go with default and with each other, from counts per value."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.stats import rank_desc, rate, with_every_key
from cardrisk.operators.segments import default_rates

#: Added to both counts of every group, so that a group without defaulters has a finite weight.
SMOOTHING = 0.5


def information_value(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Rank features by how well their groups separate the two classes of a 0/1 target.

    Every distinct value is a group, null as well. A group adds the difference of its shares among
    defaulters and others, times the logarithm of their ratio. Without both classes every value is null.
    """
    counts = default_rates(df.where(F.col(target).isin(0, 1)), features, target)
    whole = Window.partitionBy("feature")
    groups = counts.select(
        "feature", F.count(F.lit(1)).over(whole).alias("k"),
        F.col("n_defaults").alias("d"), (F.col("n_clients") - F.col("n_defaults")).alias("o"),
        F.sum("n_defaults").over(whole).alias("all_d"), F.sum(F.col("n_clients") - F.col("n_defaults")).over(whole).alias("all_o"))
    p = (F.col("d") + SMOOTHING) / (F.col("all_d") + SMOOTHING * F.col("k"))
    q = (F.col("o") + SMOOTHING) / (F.col("all_o") + SMOOTHING * F.col("k"))
    both = (F.col("all_d") > 0) & (F.col("all_o") > 0)
    values = groups.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_groups"), F.sum(F.when(both, (p - q) * F.log(p / q))).alias("iv"))
    values = with_every_key(values, [(c,) for c in features], ["feature"], counts=("n_groups",))
    return values.withColumn("rank", rank_desc("iv"))


def category_association(df: DataFrame, features: list[str]) -> DataFrame:
    """Pearson's chi-squared and Cramer's V of every pair of coded columns, over lines with both values."""
    pairs = list(combinations(features, 2))
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(a).cast("int").alias("a"), F.col(b).cast("int").alias("b"))
        for a, b in pairs]))).where("a is not null and b is not null").groupBy("feature_a", "feature_b", "a", "b").agg(F.count(F.lit(1)).alias("seen"))
    keys = ["feature_a", "feature_b"]
    n = F.sum("seen").over(Window.partitionBy(*keys))
    cells = cells.select(*keys, "a", "b", "seen", n.alias("n"), (
        F.sum("seen").over(Window.partitionBy(*keys, "a")).cast("double") * F.sum("seen").over(Window.partitionBy(*keys, "b")) / n).alias("expected"))
    # Pairs of values that never occur add what is expected of them, which is the rest of n.
    found = cells.groupBy(*keys).agg(
        F.max("n").alias("n"), F.countDistinct("a").alias("r"), F.countDistinct("b").alias("c"),
        (F.sum((F.col("seen") - F.col("expected")) ** 2 / F.col("expected")) + F.max("n") - F.sum("expected")).alias("chi2"))
    least = F.least("r", "c")
    chi2 = F.when(least >= 2, F.when(F.col("chi2") < 1e-6, 0.0).otherwise(F.col("chi2")))
    found = found.select(*keys, "n", chi2.alias("chi2"), F.least(F.lit(1.0), F.sqrt(F.try_divide(chi2, F.col("n") * (least - 1)))).alias("v"))
    found = found.withColumn("cramers_v", F.when(F.col("chi2").isNull(), None).when(F.col("v") < 1e-6, 0.0).otherwise(F.col("v"))).drop("v")
    return with_every_key(found, pairs, keys, counts=("n",))


def risk_segments(df: DataFrame, features: list[str], target: str, min_clients: int = 100) -> DataFrame:
    """Default rates of pairs of values, and what a pair adds to the higher rate of its two values alone.

    Pairs of fewer than ``min_clients`` lines say too little and are left out.
    """
    known, pairs = df.where(F.col(target).isNotNull()), list(combinations(features, 2))
    segments = known.select(F.col(target).alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col(a).cast("double").alias("value_a"), F.col(b).cast("double").alias("value_b"))
        for k, (a, b) in enumerate(pairs)]))).where("value_a is not null and value_b is not null")
    names = [F.element_at(F.array(*[F.lit(pair[side]) for pair in pairs]), F.col("pair") + 1).alias(f"feature_{'ab'[side]}") for side in (0, 1)]
    segments = (segments.groupBy("pair", "value_a", "value_b")
                .agg(F.count(F.lit(1)).alias("n_clients"), F.sum("_y").cast("bigint").alias("n_defaults"))
                .where(F.col("n_clients") >= min_clients).select(*names, "value_a", "value_b", "n_clients", "n_defaults", rate("n_defaults", "n_clients").alias("default_rate")))
    alone = default_rates(known, features, target).where("value is not null")
    for side in ("a", "b"):
        segments = segments.join(alone.select(F.col("feature").alias(f"feature_{side}"), F.col("value").alias(f"value_{side}"),
                                              F.col("default_rate").alias(f"rate_{side}")), [f"feature_{side}", f"value_{side}"])
    return segments.select(
        "feature_a", "value_a", "feature_b", "value_b", "n_clients", "n_defaults", "default_rate",
        (F.col("default_rate") - F.greatest("rate_a", "rate_b")).alias("gain"), rank_desc("default_rate").alias("rank"))


def default_rate_drift(before: DataFrame, after: DataFrame, features: list[str], target: str) -> DataFrame:
    """Default rates per value in two states of the client table, and how each rate changed."""
    sides = [default_rates(df, features, target).withColumn("side", F.lit(side)) for side, df in (("before", before), ("after", after))]
    both = sides[0].unionByName(sides[1]).groupBy("feature", "value")
    wide = both.agg(*[
        F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{c}_{side}")
        for side in ("before", "after") for c in ("n_clients", "n_defaults", "default_rate")])
    return wide.select("feature", "value", *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c.startswith("n_clients") else F.col(c) for c in wide.columns[2:]
    ]).withColumn("rate_change", F.col("default_rate_after") - F.col("default_rate_before"))
