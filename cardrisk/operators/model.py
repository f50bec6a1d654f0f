"""Logistic model of default: fitting, scoring and held-out evaluation.

The fit is MLlib's binomial GLM with a logit link, solved by iteratively
reweighted least squares: each iteration is one distributed pass that sums a
(k+1)^2 weighted Gram matrix, so the driver only ever holds k x k numbers. With
no penalty it converges to the unpenalised maximum-likelihood coefficients.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.schema import any_null


def usable_rows(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Rows with a 0/1 target and every feature present."""
    return df.where(F.col(target).isin(0, 1) & ~any_null(features))


def _check(rows: DataFrame, features: list[str], target: str) -> int:
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("pos")).first()
    n, pos = int(stats["n"]), int(stats["pos"] or 0)
    if n < len(features) + 1:
        raise ValueError(f"logistic fit needs at least {len(features) + 1} usable lines, found {n}")
    if pos == 0 or pos == n:
        raise ValueError("logistic fit needs both classes among the usable lines")
    return n


def _assemble(df: DataFrame, features: list[str]) -> DataFrame:
    cast = df.select(*[c for c in df.columns if c not in features],
                     *[F.col(c).cast("double").alias(c) for c in features])
    return VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep").transform(cast)


def fit_logit(rows: DataFrame, features: list[str], target: str,
              max_iter: int = 100, tol: float = 1e-10) -> GeneralizedLinearRegressionModel:
    """Unpenalised maximum-likelihood logistic regression of ``target`` on ``features``."""
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_features", labelCol="_label",
        maxIter=max_iter, tol=tol, regParam=0.0, fitIntercept=True,
    )
    # IRLS makes one pass per iteration; keep the assembled vectors (memory, then
    # local disk) for the fit rather than re-reading and re-assembling each time.
    data = _assemble(rows.withColumn("_label", F.col(target).cast("double")), features).select(
        "_features", "_label"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return glm.fit(data)
    finally:
        data.unpersist()


def logit_coefficients(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """One row per term (intercept first): its coefficient and the lines used."""
    rows = usable_rows(df, features, target)
    n = _check(rows, features, target)
    model = fit_logit(rows, features, target)
    terms = [("intercept", float(model.intercept), n)]
    terms += [(f, float(c), n) for f, c in zip(features, model.coefficients.toArray())]
    return df.sparkSession.createDataFrame(terms, "term string, coef double, n_used bigint")


def holdout_flag(key: str | Column, test_percent: int = 20, seed: int = 17) -> Column:
    """Deterministic split by hash of the key: the same client always lands on the same side."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(100)) < test_percent


def score(model: GeneralizedLinearRegressionModel, df: DataFrame, features: list[str]) -> DataFrame:
    """Add ``p_default`` (null where a feature is missing) to every row of ``df``."""
    scored = model.transform(_assemble(df, features)).withColumnRenamed(
        model.getPredictionCol(), "_p"
    )
    p = F.when(any_null(features), F.lit(None).cast("double")).otherwise(F.col("_p"))
    return scored.withColumn("p_default", p).drop("_features", "_p")


def evaluate(scored: DataFrame, target: str, buckets: int = 10) -> DataFrame:
    """Discrimination and calibration of ``p_default`` against the 0/1 target.

    Returns (metric, value) rows: counts, AUC of ROC and precision-recall, log
    loss, Brier score, and the calibration gap over equal-count score buckets
    (bucket edges from approximate quantiles, so no global sort is needed).
    """
    rows = scored.where(F.col(target).isin(0, 1) & F.col("p_default").isNotNull()).select(
        F.col(target).cast("double").alias("_y"), F.col("p_default").alias("_p")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_p", labelCol="_y")
    auc_roc = evaluator.setMetricName("areaUnderROC").evaluate(rows)
    auc_pr = evaluator.setMetricName("areaUnderPR").evaluate(rows)
    eps = 1e-15
    p = F.least(F.greatest(F.col("_p"), F.lit(eps)), F.lit(1 - eps))
    probs = [i / buckets for i in range(1, buckets)]
    overall = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-(F.col("_y") * F.log(p) + (1 - F.col("_y")) * F.log(1 - p))).alias("log_loss"),
        F.avg((F.col("_p") - F.col("_y")) ** 2).alias("brier"),
        F.avg("_y").alias("base_rate"),
        F.avg("_p").alias("mean_p"),
        F.percentile_approx("_p", probs, 10000).alias("edges"),
    ).first()
    edges = list(overall["edges"] or [])
    bucket = F.lit(0)
    for e in edges:
        bucket = bucket + F.when(F.col("_p") > F.lit(float(e)), 1).otherwise(0)
    calib = rows.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_p").alias("mp"), F.avg("_y").alias("obs")
    ).agg(
        F.max(F.abs(F.col("mp") - F.col("obs"))).alias("max_gap"),
        (F.sum(F.abs(F.col("mp") - F.col("obs")) * F.col("n")) / F.sum("n")).alias("ece"),
    ).first()
    metrics = [
        ("n_scored", float(overall["n"])),
        ("auc_roc", float(auc_roc)),
        ("auc_pr", float(auc_pr)),
        ("log_loss", overall["log_loss"]),
        ("brier_score", overall["brier"]),
        ("base_rate", overall["base_rate"]),
        ("mean_predicted", overall["mean_p"]),
        ("calibration_max_gap", calib["max_gap"]),
        ("calibration_error", calib["ece"]),
    ]
    return scored.sparkSession.createDataFrame(
        [(m, None if v is None else float(v)) for m, v in metrics], "metric string, value double"
    )
