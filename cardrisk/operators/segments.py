"""Default counts and rates per segment, and how they vary across segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.functions.stats import band, rank_desc, rate, with_every_key
from cardrisk.schema import Month


def common_value_type(df: DataFrame, features: list[str]) -> str:
    """The type stacked feature values share: double when all are numeric, else string."""
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = all(isinstance(types[c], T.NumericType) for c in features)
    return "double" if numeric else "string"


def default_counts(df: DataFrame, by: str, target: str, alias: str | None = None) -> DataFrame:
    """Clients (non-null target) and defaulters per value of ``by``, ascending, nulls last.

    A group whose targets are all null shows 0 clients and null defaulters.
    """
    name = alias or by.lower()
    return (
        df.groupBy(F.col(by).alias(name))
        .agg(F.count(target).alias("n_clients"), F.sum(target).cast("bigint").alias("n_defaults"))
        .orderBy(F.asc_nulls_last(name))
    )


def default_rates(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Clients, defaulters and default rate per value of every feature, in one scan.

    The features are stacked into (feature, value) pairs and aggregated once, so
    eleven breakdowns cost one read; partial aggregation collapses the stacked rows
    before the shuffle. Values are doubles so mixed integer and real features fit
    one column, or strings when a feature is not numeric.
    """
    value_type = common_value_type(df, features)
    long = df.select(
        F.col(target).alias("_y"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value"))
            for c in features
        ])),
    )
    counts = long.groupBy("feature", "value").agg(
        F.count("_y").alias("n_clients"), F.sum("_y").cast("bigint").alias("n_defaults")
    )
    return counts.withColumn("default_rate", rate("n_defaults", "n_clients"))


def rate_spread(rates: DataFrame, min_clients: int = 100, features: list[str] | None = None) -> DataFrame:
    """Per feature: range of default rates over values with at least ``min_clients``.

    Takes the output of :func:`default_rates`. Every feature gets a row; one with no
    qualifying value has n_groups 0 and null statistics, and ranks last. ``features`` names
    those that get a row even if the rates have none.
    """
    keep = (
        F.col("value").isNotNull()
        & (F.col("n_clients") >= min_clients)
        & F.col("default_rate").isNotNull()
    )
    per = rates.groupBy("feature").agg(
        F.count_if(keep).cast("bigint").alias("n_groups"),
        F.min(F.when(keep, F.col("default_rate"))).alias("min_rate"),
        F.max(F.when(keep, F.col("default_rate"))).alias("max_rate"),
    ).withColumn("spread", F.col("max_rate") - F.col("min_rate"))
    if features:
        per = with_every_key(per, [(c,) for c in features], ["feature"], counts=("n_groups",))
    return per.withColumn("rank", rank_desc("spread"))


def default_rates_by_band(df: DataFrame, column: str, edges: list[int], target: str) -> DataFrame:
    """Clients, defaulters and default rate per band of ``column``; null is its own band."""
    return (
        df.groupBy(band(column, edges).alias("band"))
        .agg(F.count(target).alias("n_clients"), F.sum(target).cast("bigint").alias("n_defaults"))
        .withColumn("default_rate", rate("n_defaults", "n_clients"))
    )


def status_transitions(df: DataFrame, months: list[Month], target: str) -> DataFrame:
    """Lines moving from one status to another between consecutive months.

    Each line yields one (month, from, to) triple per pair of consecutive months
    with both statuses present; the triples are counted with the defaults among
    them. Nothing is sorted or joined: one scan, one small aggregate.
    """
    ordered = sorted(months, key=lambda m: m.month_no)
    pairs = [
        F.struct(
            F.lit(cur.month_no).alias("month_no"),
            F.col(prev.status_column).cast("int").alias("from_status"),
            F.col(cur.status_column).cast("int").alias("to_status"),
        )
        for prev, cur in zip(ordered, ordered[1:])
        if cur.month_no == prev.month_no + 1
    ]
    long = df.select(F.col(target).alias("_y"), F.inline(F.array(*pairs)))
    return (
        long.where(F.col("from_status").isNotNull() & F.col("to_status").isNotNull())
        .groupBy("month_no", "from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("n_clients"), F.sum("_y").cast("bigint").alias("n_defaults"))
    )


def default_rates_by_quantile_band(df: DataFrame, column: str, target: str, bands: int = 10,
                                   accuracy: int = 10000) -> DataFrame:
    """Clients, defaulters and default rate per quantile band of ``column``.

    Band edges are approximate quantiles of the non-null values (one bounded
    sketch aggregate); repeated edges are merged, so a value held by many lines
    (a hot limit) forms one band rather than several empty ones. Band k covers
    [lower, upper) except the last, which includes its upper edge; lines with a
    null value form band 0 with null edges.
    """
    probs = [i / bands for i in range(bands + 1)]
    edges = df.agg(F.percentile_approx(F.col(column).cast("double"), probs, accuracy)).first()[0]
    cuts = sorted({float(e) for e in (edges or [])})
    # Consecutive distinct cuts bound the bands; a single distinct value is one band.
    if len(cuts) > 1:
        spans = list(zip(cuts, cuts[1:]))
    elif cuts:
        spans = [(cuts[0], cuts[0])]
    else:
        spans = []
    x = F.col(column).cast("double")
    band_no = F.when(x.isNull(), F.lit(0))
    for k, (_, hi) in enumerate(spans[:-1], start=1):
        band_no = band_no.when(x < hi, F.lit(k))
    if spans:
        band_no = band_no.otherwise(F.lit(len(spans)))
    counts = df.groupBy(band_no.alias("band")).agg(
        F.count(target).alias("n_clients"), F.sum(target).cast("bigint").alias("n_defaults"),
        F.min(x).alias("min_value"), F.max(x).alias("max_value"),
    )
    lower = F.lit(None).cast("double")
    upper = F.lit(None).cast("double")
    for k, (lo, hi) in enumerate(spans, start=1):
        lower = F.when(F.col("band") == k, F.lit(lo)).otherwise(lower)
        upper = F.when(F.col("band") == k, F.lit(hi)).otherwise(upper)
    return counts.select(
        F.col("band").cast("int").alias("band"), lower.alias("lower"), upper.alias("upper"),
        "min_value", "max_value", "n_clients", "n_defaults",
        rate("n_defaults", "n_clients").alias("default_rate"),
    )
