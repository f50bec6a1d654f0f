"""Studies of who defaults and why: like compared with like, links between attributes, rules and courses of repayment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import schema
from cardrisk.functions.stats import band
from cardrisk.operators import comparison, correlation, courses, rules, segments
from cardrisk.operators.quality import dedup_clients
from cardrisk.plans.profile import AGE_EDGES
from cardrisk.sources.tables import read_clients, read_months

FORECAST_MONTHS = [10, 11, 12]


def _each_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_clients(read_clients(spark, tables_dir), schema.ID)


def matched_limit_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per credit limit, beside that of clients alike in person and recent repayment but with another limit."""
    alike = [*map(F.col, ("SEX", "EDUCATION", "MARRIAGE", "PAY_0", "PAY_2")), band("AGE", AGE_EDGES)]
    return comparison.matched_effect(_each_client(spark, tables_dir), "LIMIT_BAL", alike, schema.TARGET, "limit_bal")


def partial_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each two attributes, and what remains of it once all others are held fixed."""
    clients = _each_client(spark, tables_dir)
    return correlation.partial_correlations(clients, [*schema.PREDICTORS, schema.TARGET])


def default_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to eight groups of clients by short rules that part defaulters from others."""
    return rules.splitting_rules(_each_client(spark, tables_dir), schema.BREAKDOWN_FEATURES, schema.TARGET)


def status_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected clients per repayment status in the three months after the client file's last one."""
    clients = read_clients(spark, tables_dir)
    moves = segments.status_transitions(clients, read_months(spark, tables_dir), schema.TARGET)
    start = clients.where("PAY_0 is not null").groupBy(F.col("PAY_0").alias("status")).agg(F.count(F.lit(1)).alias("n_september"))
    return courses.status_forecast(moves, start, FORECAST_MONTHS)


def frequent_status_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses of repayment that at least a hundredth of all defaulters went through, and how surely they lead to default."""
    statuses = [month.status_column for month in read_months(spark, tables_dir)]
    return courses.frequent_paths(_each_client(spark, tables_dir), statuses, schema.TARGET)
