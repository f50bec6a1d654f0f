"""Model jobs: the logistic fit of default, client scores and held-out evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import schema
from cardrisk.operators import model as logit
from cardrisk.operators.quality import dedup_clients
from cardrisk.session import fresh_folder
from cardrisk.sources.tables import read_clients

TEST_PERCENT = 20


def default_logit_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum-likelihood logistic regression of default on the 23 client attributes."""
    return logit.logit_coefficients(read_clients(spark, tables_dir), schema.PREDICTORS, schema.TARGET)


def _split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    clients = dedup_clients(read_clients(spark, tables_dir), schema.ID)
    flagged = clients.withColumn("in_test", logit.holdout_flag(schema.ID, TEST_PERCENT))
    return flagged, logit.usable_rows(flagged.where(~F.col("in_test")), schema.PREDICTORS, schema.TARGET)


def default_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of default next month for every client, from a model fit on 80% of them.

    One row per client number: ID, p_default (null when an attribute is missing),
    predicted (1 when p_default is at least one half) and in_training.
    """
    clients, train = _split(spark, tables_dir)
    model = logit.fit_logit(train, schema.PREDICTORS, schema.TARGET)
    scored = logit.score(model, clients, schema.PREDICTORS)
    usable = F.col(schema.TARGET).isin(0, 1) & ~schema.any_null(schema.PREDICTORS)
    return scored.select(
        schema.ID, "p_default",
        F.when(F.col("p_default").isNotNull(), (F.col("p_default") >= 0.5).cast("int")).alias("predicted"),
        (~F.col("in_test") & usable).alias("in_training"),
    )


def default_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discrimination and calibration on the held-out fifth of clients."""
    clients, train = _split(spark, tables_dir)
    model = logit.fit_logit(train, schema.PREDICTORS, schema.TARGET)
    test = clients.where(F.col("in_test"))
    scored = logit.score(model, test, schema.PREDICTORS).select(schema.TARGET, "p_default")
    folder = fresh_folder(spark, "held_out_scores")  # every metric reads these two columns
    scored.write.parquet(folder)
    return logit.evaluate(spark.read.parquet(folder), schema.TARGET)
