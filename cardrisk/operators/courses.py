"""Courses of repayment over the months: where they lead, and which end in default."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.stats import rate


def status_forecast(moves: DataFrame, start: DataFrame, months: list[int]) -> DataFrame:
    """Expected clients per status in each of the coming months, if clients keep moving as before.

    ``moves`` has from_status, to_status and n_clients; ``start`` has status and n_september. A status that no move starts
    from is kept. All tables here have a row per status or pair of statuses.
    """
    moves = moves.groupBy("from_status", "to_status").agg(F.sum("n_clients").alias("n"))
    left = moves.groupBy("from_status").agg(F.sum("n").alias("all"))
    chances = moves.join(left, "from_status").select("from_status", "to_status", rate("n", "all").alias("chance"))
    every = moves.select(F.explode(F.array("from_status", "to_status")).alias("status")).union(start.select("status")).distinct()
    stays = every.join(left, F.col("status") == F.col("from_status"), "left_anti").select(
        F.col("status").alias("from_status"), F.col("status").alias("to_status"), F.lit(1.0).alias("chance"))
    chances = F.broadcast(chances.unionByName(stays))
    begin = every.join(start, "status", "left").select("status", F.coalesce("n_september", F.lit(0)).cast("long").alias("n_september"))
    total = start.agg(F.sum("n_september").alias("total"))
    expected, found = begin.select("status", F.col("n_september").cast("double").alias("expected")), []
    for month in months:
        expected = expected.join(chances, F.col("status") == F.col("from_status")).groupBy(F.col("to_status").alias("status")).agg(
            F.sum(F.col("expected") * F.col("chance")).alias("expected"))
        found.append(begin.join(expected, "status", "left").select(F.lit(month).alias("month_no"), "status", "n_september", F.coalesce("expected", F.lit(0.0)).alias("expected_clients")))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.crossJoin(F.broadcast(total)).select("month_no", "status", "n_september", "expected_clients", rate("expected_clients", "total").alias("share"))


def frequent_paths(df: DataFrame, statuses: list[str], target: str, least_share: float = 0.01) -> DataFrame:
    """Sequences of two and more statuses that enough defaulters went through, in the order of ``statuses``.

    Other months may lie between those of a path, and a null status is in none. A path needs one defaulter and the share
    ``least_share`` of all. Clients with the same history are counted first, so the paths of each history are listed once,
    however many clients there are.
    """
    histories = df.where(F.col(target).isin(0, 1)).groupBy(*statuses).agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("d"))
    paths = []
    for length in range(2, len(statuses) + 1):
        for chosen in combinations(statuses, length):
            parts = [F.col(chosen[0]).cast("string")]
            for c in chosen[1:]:
                parts += [F.lit(","), F.col(c).cast("string")]
            paths.append(F.concat(*parts))  # null if one of them is
    totals = histories.agg(F.sum("n").alias("all_n"), F.sum("d").alias("all_d"))
    followed = histories.select("n", "d", F.explode(F.array_distinct(F.array_compact(F.array(*paths)))).alias("path"))
    counts = followed.groupBy("path").agg(F.sum("n").alias("n_clients"), F.sum("d").cast("long").alias("n_defaults"))
    frequent = counts.crossJoin(F.broadcast(totals)).where((F.col("n_defaults") >= 1) & (F.col("n_defaults") >= F.lit(least_share) * F.col("all_d") - 1e-9))
    return frequent.select("path", "n_clients", "n_defaults", rate("n_defaults", "n_clients").alias("default_rate"),
                           rate(rate("n_defaults", "n_clients"), rate("all_d", "all_n")).alias("lift"))
