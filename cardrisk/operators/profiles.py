"""Mean profiles per class or segment, and the gaps between the classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.stats import band


def class_profile(df: DataFrame, measures: dict[str, str], target: str,
                  where: Column | None = None, digits: int = 2) -> DataFrame:
    """Per target class: clients (non-null target) and rounded means of the measures.

    ``measures`` maps output name to input column. Means are over each class's
    non-null values, rounded half away from zero. The larger class comes first,
    ties by class ascending with null last.
    """
    base = df if where is None else df.where(where)
    name = target.lower()
    return (
        base.groupBy(F.col(target).alias(name))
        .agg(
            F.count(target).alias("n_clients"),
            *[F.round(F.avg(F.col(c).cast("double")), digits).alias(out) for out, c in measures.items()],
        )
        .orderBy(F.desc("n_clients"), F.asc_nulls_last(name))
    )


def group_means(df: DataFrame, by: str, columns: list[str], prefix: str = "avg_") -> DataFrame:
    """Unrounded mean of every listed column per value of ``by``, ascending, nulls last."""
    name = by.lower()
    return (
        df.groupBy(F.col(by).alias(name))
        .agg(*[F.avg(F.col(c).cast("double")).alias(f"{prefix}{c.lower()}") for c in columns])
        .orderBy(F.asc_nulls_last(name))
    )


def count_and_mean(df: DataFrame, by: str, measure: str, target: str, digits: int = 2,
                   alias: str | None = None) -> DataFrame:
    """Clients (non-null target) and the rounded mean of ``measure`` per value of ``by``."""
    name = alias or by.lower()
    return (
        df.groupBy(F.col(by).alias(name))
        .agg(
            F.count(target).alias("n_clients"),
            F.round(F.avg(F.col(measure).cast("double")), digits).alias(f"avg_{measure.lower()}"),
        )
        .orderBy(F.asc_nulls_last(name))
    )


def class_gaps(df: DataFrame, measures: list[str], target: str,
               positive: int = 1, negative: int = 0) -> DataFrame:
    """Per measure: mean among defaulters, mean among the rest, and their difference.

    Both class means of every measure come from one conditional aggregate.
    """
    y = F.col(target)
    aggs = []
    for i, c in enumerate(measures):
        x = F.col(c).cast("double")
        aggs += [
            F.avg(F.when(y == positive, x)).alias(f"d{i}"),
            F.avg(F.when(y == negative, x)).alias(f"o{i}"),
        ]
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"d{i}").alias("avg_default"),
                 F.col(f"o{i}").alias("avg_other"))
        for i, c in enumerate(measures)
    ])
    return df.agg(*aggs).select(F.inline(rows)).withColumn(
        "gap", F.col("avg_default") - F.col("avg_other")
    )


def class_curve(df: DataFrame, x: str, measures: dict[str, str], target: str) -> DataFrame:
    """Per value of ``x`` and class: lines and unrounded means of the measures.

    The aggregated curve replaces sending client-level points to a chart.
    """
    return df.groupBy(F.col(x).alias(x.lower()), F.col(target).alias(target.lower())).agg(
        F.count(F.lit(1)).alias("n_clients"),
        *[F.avg(F.col(c).cast("double")).alias(out) for out, c in measures.items()],
    )


def band_profile(df: DataFrame, x: str, edges: list[int], measure: str, target: str) -> DataFrame:
    """Per band of ``x`` and class: lines, mean and sample stddev of ``measure``."""
    m = F.col(measure).cast("double")
    return df.groupBy(band(x, edges).alias("band"), F.col(target).alias(target.lower())).agg(
        F.count(F.lit(1)).alias("n_clients"),
        F.avg(m).alias("mean"),
        F.stddev_samp(m).alias("stddev"),
    )


def count_and_mean_by_each(df: DataFrame, features: list[str], measure: str, target: str,
                           digits: int = 2) -> DataFrame:
    """:func:`count_and_mean` for several grouping columns from one stacked scan.

    Returns feature, value, n_clients and the rounded mean of ``measure``.
    """
    long = df.select(
        F.col(target).alias("_y"), F.col(measure).cast("double").alias("_m"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for c in features
        ])),
    )
    return long.groupBy("feature", "value").agg(
        F.count("_y").alias("n_clients"),
        F.round(F.avg("_m"), digits).alias(f"avg_{measure.lower()}"),
    )


def class_profiles_grouped(df: DataFrame, measures: dict[str, str], target: str,
                           subset: Column, digits: int = 2) -> DataFrame:
    """One aggregate per class holding the profile of all lines and of a subset.

    Split it with :func:`split_class_profiles`. Computing both from one scan saves
    reading the client file twice when both profiles are wanted.
    """
    inside = subset.isNotNull() & subset
    aggs = [
        F.count(target).alias("n_clients"),
        F.count(F.when(inside, F.col(target))).alias("_sub_n_clients"),
        F.count_if(inside).alias("_sub_lines"),
    ]
    for out, c in measures.items():
        x = F.col(c).cast("double")
        aggs.append(F.round(F.avg(x), digits).alias(out))
        aggs.append(F.round(F.avg(F.when(inside, x)), digits).alias(f"_sub_{out}"))
    return df.groupBy(F.col(target).alias(target.lower())).agg(*aggs)


def split_class_profiles(grouped: DataFrame, measures: dict[str, str],
                         target: str) -> tuple[DataFrame, DataFrame]:
    """The profile of all lines and of the subset, each sorted as :func:`class_profile`.

    A class appears in the subset profile only when some of its lines are in the
    subset, exactly as if the subset had been filtered first.
    """
    name = target.lower()
    order = [F.desc("n_clients"), F.asc_nulls_last(name)]
    everything = grouped.select(name, "n_clients", *measures).orderBy(*order)
    sub = grouped.where(F.col("_sub_lines") > 0).select(
        name, F.col("_sub_n_clients").alias("n_clients"),
        *[F.col(f"_sub_{out}").alias(out) for out in measures],
    ).orderBy(*order)
    return everything, sub
