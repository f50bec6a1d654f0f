"""Pearson correlations: one pair, the full matrix, and ranking against the target."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.stats import pearson, rank_desc, with_every_key


def correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: corr of ``a`` and ``b`` over complete pairs; null when undefined."""
    return df.agg(pearson(a, b).alias("corr"))


def _matrix_values(df: DataFrame, columns: list[str]) -> list[list[float | None]]:
    """Pearson matrix over the rows on which every column is non-null.

    MLlib's distributed covariance (one tree-aggregated Gramian of fixed size,
    columns squared) does the work; only the k x k result reaches the driver.
    Dense vectors are built with array_to_vector so the mean-centred dense path
    is always taken.
    """
    complete = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    complete = complete.dropna(how="any")
    vectors = complete.select(
        array_to_vector(F.array(*[F.col(f"c{i}") for i in range(len(columns))])).alias("v")
    )
    try:
        matrix = Correlation.corr(vectors, "v", "pearson").first()[0].toArray()
    except Exception as err:
        n = complete.count()
        if n < 2:
            raise ValueError(
                f"correlation matrix needs at least two complete lines, found {n}"
            ) from err
        raise
    k = len(columns)
    out: list[list[float | None]] = []
    for i in range(k):
        row: list[float | None] = []
        for j in range(k):
            v = float(matrix[i][j])
            if i == j:
                row.append(1.0)
            elif math.isnan(v):
                row.append(None)
            else:
                row.append(max(-1.0, min(1.0, v)))
        out.append(row)
    # Symmetric by construction: copy the upper triangle onto the lower one.
    for i in range(k):
        for j in range(i):
            out[i][j] = out[j][i]
    return out


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """The matrix as a table: a feature column, then one double column per feature."""
    values = _matrix_values(df, columns)
    schema = "feature string, " + ", ".join(f"`{c}` double" for c in columns)
    rows = [(c, *values[i]) for i, c in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, schema)


def correlation_pairs(df: DataFrame, columns: list[str]) -> DataFrame:
    """The matrix in long form: one row per ordered pair of features."""
    values = _matrix_values(df, columns)
    rows = [(a, b, values[i][j]) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def target_correlations(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Each feature's correlation with the target, ranked by absolute value.

    Features are stacked into (feature, value) pairs next to the target and
    aggregated by feature, which is cheaper than one very wide aggregate.
    """
    long = df.select(
        F.col(target).cast("double").alias("_y"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for c in features
        ])),
    )
    corr = with_every_key(long.groupBy("feature").agg(pearson("value", "_y").alias("corr")), [(c,) for c in features], ["feature"])
    return corr.withColumn("rank", rank_desc(F.abs(F.col("corr"))))


#: A column whose fit on the others leaves less than this share of its variance has nothing of its own.
LEAST_LEFT = 1e-9


def _left_over(matrix: np.ndarray, a: int, b: int) -> float | None:
    """Correlation of two columns once all others are held fixed, from the matrix of all correlations."""
    pair, others = [a, b], [k for k in range(len(matrix)) if k not in (a, b)]
    left = matrix[np.ix_(pair, pair)]
    if others:
        between = matrix[np.ix_(others, pair)]
        left = left - between.T @ np.linalg.lstsq(matrix[np.ix_(others, others)], between, rcond=1e-12)[0]
    if left[0, 0] < LEAST_LEFT or left[1, 1] < LEAST_LEFT:
        return None
    return float(np.clip(left[0, 1] / math.sqrt(left[0, 0] * left[1, 1]), -1.0, 1.0))


def partial_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each pair of columns with its plain correlation and the one that remains once all other columns are held fixed.

    Over the rows with every column. The regressions need only the matrix of correlations, k x k numbers that one
    distributed pass sums up. Constant columns have no correlation and are left out of the others' regressions.
    """
    complete = df.dropna(how="any", subset=columns)
    values = _matrix_values(complete, columns) if len(complete.take(2)) == 2 else [[None] * len(columns) for _ in columns]
    varies = [k for k in range(len(columns)) if any(v is not None for j, v in enumerate(values[k]) if j != k)]
    matrix = np.array([[values[a][b] for b in varies] for a in varies], dtype=float)
    place = {k: at for at, k in enumerate(varies)}
    rows = [(columns[a], columns[b], values[a][b], _left_over(matrix, place[a], place[b]) if a in place and b in place else None)
            for a, b in combinations(range(len(columns)), 2)]
    return df.sparkSession.createDataFrame(rows, "feature_a string, feature_b string, corr double, partial_corr double")
