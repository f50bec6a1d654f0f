"""Statistical column expressions built from Spark's own aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over the rows where both values are non-null.

    Null, never an error, when fewer than two such rows exist or either side is
    constant over them. The regr_* aggregates skip incomplete pairs and keep
    centred sums, so the value is numerically stable; the result is clamped to
    [-1, 1] against rounding at the last bit.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    r = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(r.isNull() | F.isnan(r), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    )


def rate(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def band_labels(edges: list[int]) -> list[str]:
    """Labels for bands cut at ``edges``, each band including its lower edge."""
    labels = [f"under_{edges[0]}"]
    for lo, hi in zip(edges, edges[1:]):
        labels.append(f"{lo}_to_{hi - 1}")
    labels.append(f"{edges[-1]}_plus")
    return labels


def band(value: str | Column, edges: list[int]) -> Column:
    """Name of the band ``value`` falls in; null for a null value."""
    v = _col(value)
    labels = band_labels(edges)
    expr = F.when(v.isNull(), F.lit(None).cast("string"))
    expr = expr.when(v < edges[0], F.lit(labels[0]))
    for i, hi in enumerate(edges[1:], start=1):
        expr = expr.when(v < hi, F.lit(labels[i]))
    return expr.otherwise(F.lit(labels[-1]))


def rank_desc(value: str | Column) -> Column:
    """1 + the number of rows with a strictly larger value; nulls share the last rank.

    Meant for small aggregated tables (one row per feature), where a single
    window partition is cheap.
    """
    return F.rank().over(Window.orderBy(F.desc_nulls_last(_col(value)))).cast("int")


def with_every_key(result: DataFrame, keys: list[tuple], names: list[str], counts: tuple[str, ...] = ()) -> DataFrame:
    """A small result with a row for each of a fixed list of keys, also where there were no rows to aggregate.

    Missing ``counts`` are 0, other missing values null.
    """
    kinds = {f.name: f.dataType.simpleString() for f in result.schema.fields}
    every = result.sparkSession.createDataFrame(keys, ", ".join(f"{n} {kinds[n]}" for n in names))
    joined = every.join(result, names, "left")
    return joined.select(*(F.coalesce(F.col(c), F.lit(0)).cast(kinds[c]).alias(c) if c in counts else F.col(c) for c in result.columns))
