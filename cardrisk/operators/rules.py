"""Divide clients into a few groups by short rules."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.stats import rate
from cardrisk.session import fresh_folder

#: Costs this close are equal.
SAME_COST = 1e-9
RULES = ("rule_no int, conditions array<struct<feature:string,value:double,up_to:boolean>>, n_clients bigint, n_defaults bigint")


@dataclass(frozen=True)
class Group:
    """Clients that meet all the conditions (feature, value, whether up to it)."""

    conditions: tuple[tuple[str, float, bool], ...]
    n_clients: int
    n_defaults: int

    @property
    def cost(self) -> float:
        """Defaulters times others, by clients: 0 for a group of one kind only."""
        return float(self.n_defaults) * (self.n_clients - self.n_defaults) / self.n_clients

    def holds(self) -> Column:
        all_met = F.lit(True)
        for feature, value, up_to in self.conditions:
            met = F.coalesce(F.col(feature) <= F.lit(value), F.lit(False))
            all_met = all_met & (met if up_to else ~met)
        return all_met


def _best_splits(clients: DataFrame, groups: list[Group], features: list[str], target: str, least: int) -> dict:
    """The cheapest split of each group, from one count of all values."""
    group = F.coalesce(*[F.when(g.holds(), F.lit(k)) for k, g in enumerate(groups)])
    values = F.inline(F.array(*[F.struct(F.lit(k).alias("feature"), F.col(c).alias("value")) for k, c in enumerate(features)]))
    counts = clients.select(group.alias("group"), target, values).groupBy("group", "feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(target).alias("d"))
    own = Window.partitionBy("group", "feature")
    so_far = own.orderBy(F.asc_nulls_last("value")).rowsBetween(Window.unboundedPreceding, 0)
    parts = counts.select("group", "feature", "value", F.sum("n").over(so_far).alias("n1"), F.sum("d").over(so_far).alias("d1"),
                          F.sum("n").over(own).alias("n"), F.sum("d").over(own).alias("d"))
    parts = parts.where(f"value is not null and n1 >= {least} and n - n1 >= {least}")

    def cost(n: Column, d: Column) -> Column:
        return d.cast("double") * (n - d) / n

    total = cost(F.col("n1"), F.col("d1")) + cost(F.col("n") - F.col("n1"), F.col("d") - F.col("d1"))
    parts = parts.withColumn("cost", total).withColumn("lowest", F.min("cost").over(Window.partitionBy("group")))
    best = parts.where(f"cost <= lowest + {SAME_COST}").groupBy("group").agg(F.min(F.struct("feature", "value", "n1", "d1", "cost")).alias("best"))
    return {row.group: row.best for row in best.collect()}  # a row for each group


def splitting_rules(df: DataFrame, features: list[str], target: str, rounds: int = 3, least: int = 100) -> DataFrame:
    """Groups with their conditions, clients, defaulters and default rate after ``rounds`` rounds of splits.

    Each round splits every group at the value of a feature that leaves defaulters and others least mixed; null
    counts as above every value. Both parts keep at least ``least`` clients. Only rows with a 0/1 target count.
    """
    path = fresh_folder(df.sparkSession, "clients_to_split")
    df.where(F.col(target).isin(0, 1)).select(F.col(target).cast("long").alias(target), *[F.col(c).cast("double").alias(c) for c in features]).write.parquet(path)
    clients = df.sparkSession.read.parquet(path)
    n, d = clients.agg(F.count(F.lit(1)), F.sum(target)).first()
    groups = [Group((), n, d)] if n else []
    for _ in range(rounds if groups else 0):
        splits, parts = _best_splits(clients, groups, features, target, least), []
        for k, group in enumerate(groups):
            best = splits.get(k)
            if best is None or best.cost > group.cost - SAME_COST:
                parts.append(group)
                continue
            split = features[best.feature], best.value
            parts.append(Group((*group.conditions, (*split, True)), best.n1, best.d1))
            parts.append(replace(group, conditions=(*group.conditions, (*split, False)), n_clients=group.n_clients - best.n1, n_defaults=group.n_defaults - best.d1))
        groups = parts
    rows = [(k, [*g.conditions], g.n_clients, g.n_defaults) for k, g in enumerate(groups, 1)]
    return df.sparkSession.createDataFrame(rows, RULES).withColumn("default_rate", rate("n_defaults", "n_clients"))
