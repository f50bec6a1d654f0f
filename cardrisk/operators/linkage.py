"""Find rows that agree in many columns, without comparing every row with every other."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import fresh_folder

#: Rows that share two values and are compared with each other; more must share four.
MOST_COMPARED = 200
#: Pairs (16 bytes each) that are sent to every task.
MAX_BROADCAST_PAIRS = 1_000_000


def _pairs_in(columns: list[str], least: int) -> list[tuple[str, str]]:
    """Pairs of columns of which any ``least`` columns hold at least one.

    The columns are dealt into ``least`` - 1 groups, so two of them are in the same one.
    """
    groups = [columns[k::least - 1] for k in range(least - 1)]
    return [pair for group in groups for pair in combinations(group, 2)]


def _written(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def agreeing_rows(df: DataFrame, key: str, columns: list[str], least: int) -> DataFrame:
    """Pairs of rows that agree in at least ``least`` (four or more) of the columns: id_a, id_b (the larger key) and n_equal.

    Two values agree when they are equal and neither null nor 0. ``key`` must be unique and not null.

    Rows that agree often enough share the values of at least one pair of columns from a short list, so only rows
    with a common pair of values meet. Where too many rows share one, they must agree in a second pair of the
    remaining columns as well, which no true pair fails.
    """
    rows = df.select(F.col(key).alias("id"), *[F.nullif(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    first = _pairs_in(columns, least)

    def block(number: int, chosen: tuple[str, ...]) -> Column:
        known = F.lit(True)
        for c in chosen:
            known = known & F.col(c).isNotNull()
        return F.when(known, F.struct(F.lit(number).alias("pair"), F.xxhash64(F.lit("+".join(chosen)), *chosen).alias("block")))

    def shared(blocks: DataFrame, purpose: str) -> DataFrame:
        # Sizes come from a window: the blocks, several for every row, are shuffled once.
        size = F.count(F.lit(1)).over(Window.partitionBy("pair", "block"))
        return _written(blocks.withColumn("size", size).where("size > 1"), purpose)

    wide = shared(rows.select("id", F.inline(F.array_compact(F.array(*[block(k, pair) for k, pair in enumerate(first)])))), "shared_values")
    crowded = F.col("size") > MOST_COMPARED
    found = wide.where(~crowded)
    hot = wide.where(crowded).select("id", "pair")
    if not hot.isEmpty():
        second = F.array_compact(F.array(*[
            block(k, (*pair, *more)) for k, pair in enumerate(first) for more in _pairs_in([c for c in columns if c not in pair], least - 2)]))
        finer = rows.join(hot, "id").select("id", F.inline(F.filter(second, lambda b: b["pair"] == F.col("pair"))))
        found = found.unionByName(shared(finer, "more_shared_values"))
    one, other = (found.select("pair", "block", F.col("id").alias(name)) for name in ("id_a", "id_b"))
    met = _written(one.join(other, ["pair", "block"]).where("id_a < id_b").select("id_a", "id_b").distinct(), "rows_to_compare")
    few = met.count() <= MAX_BROADCAST_PAIRS
    left = rows.select(F.col("id").alias("id_a"), F.array(*columns).alias("a"))
    right = rows.select(F.col("id").alias("id_b"), F.array(*columns).alias("b"))
    if few:
        half = _written(left.join(F.broadcast(met), "id_a"), "half_compared")
        half = F.broadcast(half) if half.count() <= MAX_BROADCAST_PAIRS // 8 else half
    else:
        half = left.join(met, "id_a")  # in one query with the other join, so that both use the same shuffled rows
    both = right.join(half, "id_b")
    equal = F.size(F.filter(F.zip_with("a", "b", lambda a, b: a == b), lambda same: same)).cast("int")
    return both.select("id_a", "id_b", equal.alias("n_equal")).where(F.col("n_equal") >= least)
