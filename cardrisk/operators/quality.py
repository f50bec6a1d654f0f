"""Data-quality checks on the client file: counts, nulls, codes and repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.schema import all_null
from cardrisk.session import fresh_folder


def row_count(df: DataFrame) -> DataFrame:
    """One row: n_rows, every line counted (repeats and empty lines included)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def all_null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row: n_rows, the lines on which every listed column is null.

    A line with a single value present does not count; the null tests are ANDed.
    """
    cols = columns or df.columns
    return df.agg(F.count_if(all_null(cols)).cast("bigint").alias("n_rows"))


def column_audit(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: position, type name, line count and null count, from one scan."""
    cols = columns or df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    positions = {name: i + 1 for i, name in enumerate(df.columns)}
    wide = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"n{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(positions[c]).cast("int").alias("position"),
            F.lit(types[c]).alias("dtype"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"n{i}").alias("n_null"),
        )
        for i, c in enumerate(cols)
    ])
    return wide.select(F.inline(rows))


def code_audit(df: DataFrame, code_book: DataFrame, features: list[str]) -> DataFrame:
    """Every value of each coded column with its dictionary label and line count.

    ``code_book`` has columns feature, code, label. Null and codes missing from the
    dictionary are kept as their own rows and marked undocumented.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("value")) for c in features
    ])))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_clients"))
    book = code_book.select(
        F.col("feature").alias("b_feature"), F.col("code").cast("int").alias("b_code"),
        F.col("label").alias("b_label"),
    ).dropDuplicates(["b_feature", "b_code"])
    joined = counts.join(
        book,
        (counts["feature"] == book["b_feature"]) & (counts["value"] == book["b_code"]),
        "left",
    )
    return joined.select(
        "feature", "value",
        F.col("b_label").alias("label"),
        F.col("b_code").isNotNull().alias("documented"),
        "n_clients",
    )


# Repeated keys are broadcast to the line scan up to this many; beyond it, shuffle join.
MAX_BROADCAST_KEYS = 2_000_000


def _repeated_keys(keyed: DataFrame, key: str, max_broadcast: int) -> tuple[DataFrame, bool]:
    """The written keys that stand on two or more lines, and whether they are few enough to broadcast."""
    repeated = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n_lines")).where(F.col("n_lines") > 1)
    folder = fresh_folder(keyed.sparkSession, "repeated_keys")  # a small table, counted and joined
    repeated.write.parquet(folder)
    repeated = keyed.sparkSession.read.parquet(folder)
    return repeated, repeated.count() <= max_broadcast


def duplicate_clients(df: DataFrame, key: str, columns: list[str],
                      max_broadcast: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Keys found on two or more lines, how many, and whether all copies agree.

    First the lines per key are counted (a narrow shuffle of keys and counts).
    Only the lines of repeated keys are then compared: the repeated keys are
    broadcast when their counted number is under ``max_broadcast``, so the scan
    drops every other line before any wide row is shuffled. Copies agree when the
    smallest and largest row (as structs, nulls equal) are the same; min and max
    combine map-side, so a key carried by a huge number of lines is never
    gathered in one task.
    """
    keyed = df.where(F.col(key).isNotNull())
    repeated, few = _repeated_keys(keyed, key, max_broadcast)
    keys = F.broadcast(repeated.select(key)) if few else repeated.select(key)
    row = F.struct(*[F.col(c) for c in columns])
    grouped = keyed.join(keys, key, "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("n_lines"), F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    return grouped.select(key, "n_lines", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))


def dedup_clients(df: DataFrame, key: str, max_broadcast: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """One row per non-null key; lines sharing a key are copies, so any one is kept.

    Only the keys of all lines are shuffled and counted. Lines with a key of their own then stay where they are,
    and only those of repeated keys are reduced, unless these are too many to broadcast.
    """
    keyed = df.where(F.col(key).isNotNull())
    repeated, few = _repeated_keys(keyed, key, max_broadcast)
    if not few:
        return keyed.dropDuplicates([key])
    keys = F.broadcast(repeated.select(key))
    copies = keyed.join(keys, key, "left_semi").dropDuplicates([key])
    return keyed.join(keys, key, "left_anti").unionByName(copies).select(*df.columns)


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines by ``order_by`` ascending, nulls last (a distributed top-n)."""
    return df.orderBy(F.asc_nulls_last(order_by)).limit(n)
