"""Summary statistics, class counts, category shares and approximate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: n, mean, sample stddev, min and max over its non-null values.

    One aggregate over the scan for all columns, reshaped to one row per column;
    statistics are numbers (not strings as in ``DataFrame.describe``).
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ])
    return df.agg(*aggs).select(F.inline(rows))


def value_counts(df: DataFrame, column: str, alias: str | None = None,
                 descending: bool = True) -> DataFrame:
    """Lines per value of ``column`` (null its own value), sorted by value, nulls last."""
    name = alias or column.lower()
    order = F.desc_nulls_last(name) if descending else F.asc_nulls_last(name)
    return (
        df.groupBy(F.col(column).alias(name))
        .agg(F.count(F.lit(1)).alias("n_clients"))
        .orderBy(order)
    )


def category_shares(df: DataFrame, features: list[str]) -> DataFrame:
    """Lines and share of lines per value of each feature, in one scan.

    Shares divide by the per-feature total of lines, so each feature's shares sum
    to 1.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("int").alias("value")) for c in features
    ])))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_clients"))
    # Totals per feature (one row each, as many as the features listed) joined back,
    # so no task ever holds all the values of one feature.
    totals = counts.groupBy("feature").agg(F.sum("n_clients").alias("_total"))
    return counts.join(F.broadcast(totals), "feature").select(
        "feature", "value", "n_clients", (F.col("n_clients") / F.col("_total")).alias("share")
    )


def approx_distinct(df: DataFrame, columns: list[str], lg_k: int = 14,
                    exact_below: int = 1000) -> DataFrame:
    """Estimated distinct non-null values per column, exact for small counts.

    Each column feeds a DataSketches HLL sketch (``hll_sketch_agg``, 2^lg_k
    buckets, about 0.8% standard error at lg_k 14) through the 64-bit hash of its
    value; sketches are fixed-size and merge map-side. Columns estimated under
    ``exact_below`` are then counted exactly with a distinct over (column, value)
    pairs, a shuffle of at most a few thousand values per column.
    """
    def hashed(c: str):
        return F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c).cast("double")))

    est = df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed(c), lg_k)).alias(f"e{i}")
        for i, c in enumerate(columns)
    ]).first()
    estimates = {c: int(est[i]) for i, c in enumerate(columns)}
    small = [c for c in columns if estimates[c] < exact_below]
    spark = df.sparkSession
    result = spark.createDataFrame(
        [(c, estimates[c]) for c in columns if c not in small],
        "feature string, approx_distinct bigint",
    )
    if small:
        pairs = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for c in small
        ]))).where(F.col("value").isNotNull()).distinct()
        exact = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("approx_distinct"))
        present = spark.createDataFrame([(c,) for c in small], "feature string")
        exact = present.join(exact, "feature", "left").select(
            "feature", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")
        )
        result = result.unionByName(exact)
    return result


def approx_quantiles(df: DataFrame, columns: list[str], by: str,
                     probabilities: tuple[float, ...] = (0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each column per non-null value of ``by``.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group and
    merges map-side, so no group's values are ever gathered; rank error is at
    most n / accuracy.
    """
    probs = F.array(*[F.lit(p) for p in probabilities])
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, probs, accuracy).alias(f"q{i}")]
    grouped = df.where(F.col(by).isNotNull()).groupBy(F.col(by).alias("_by")).agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"n{i}").alias("n"),
            *[F.col(f"q{i}")[j].alias(f"q{int(round(p * 100))}") for j, p in enumerate(probabilities)],
        )
        for i, c in enumerate(columns)
    ])
    out = grouped.select(F.col("_by").alias(by.lower()), F.inline(rows))
    qcols = [f"q{int(round(p * 100))}" for p in probabilities]
    return out.select("feature", by.lower(), "n", *qcols)


def column_statistics(df: DataFrame, columns: list[str] | None = None,
                      positions: dict[str, int] | None = None) -> DataFrame:
    """Everything one scan can say about each column, one row per column.

    feature, position, dtype, n_rows, n_null, n, mean, stddev, min, max, and the
    table's count of wholly empty lines (n_all_null, the same on every row). The
    audit, the summaries and the counts of the client file all derive from it.
    ``positions`` gives each column's place in the stored table when ``df`` is a
    re-ordered projection of it.

    The columns are stacked next to a per-line empty flag and aggregated by
    feature, which keeps the aggregate inside generated code (one very wide
    aggregate of 125 statistics would not be).
    """
    cols = columns or df.columns
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    positions = positions or {name: i + 1 for i, name in enumerate(df.columns)}
    empty = F.lit(True)
    for c in cols:
        empty = empty & F.col(c).isNull()
    long = df.select(
        empty.alias("_empty"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in cols
        ])),
    )
    per = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("_empty").cast("bigint").alias("n_all_null"),
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"), F.max("x").alias("max"),
    )
    meta = df.sparkSession.createDataFrame(
        [(c, positions[c], types[c]) for c in cols], "feature string, position int, dtype string"
    )
    return meta.join(F.broadcast(per), "feature", "left").select(
        "feature", "position", "dtype",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("n", F.lit(0))).cast("bigint").alias("n_null"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean", "stddev", "min", "max",
        F.coalesce("n_all_null", F.lit(0)).cast("bigint").alias("n_all_null"),
    )
