"""The default-risk profile of the client file, one named job per report.

Each function takes a session and the folder holding ``card_clients`` (and, where
needed, ``code_book`` and ``month_layout``) and returns a lazy DataFrame. Every
line of the client file counts, repeated and wholly empty lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import schema
from cardrisk.operators import correlation, history, profiles, quality, segments, summary
from cardrisk.sources.tables import read_clients, read_code_book, read_months, read_table

AGE_EDGES = [30, 60, 70]
SPREAD_MIN_CLIENTS = 100


def _clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_clients(spark, tables_dir)


# --- loading and checks -------------------------------------------------------

def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five lines by client number, to inspect raw values."""
    return quality.preview(_clients(spark, tables_dir), schema.ID, 5)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines in the client file, repeated and wholly empty lines included."""
    return quality.row_count(_clients(spark, tables_dir))


def all_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines on which all 25 columns are missing."""
    return quality.all_null_rows(_clients(spark, tables_dir), schema.CLIENT_COLUMNS)


def column_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, position and null count of each column, as stored in the table."""
    raw = read_table(spark, tables_dir, "card_clients")
    schema.require_columns(raw, schema.CLIENT_COLUMNS)
    return quality.column_audit(raw, schema.CLIENT_COLUMNS)


def code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of every coded column named in the code book, labelled and counted."""
    book = read_code_book(spark, tables_dir)
    features = sorted(r[0] for r in book.select("feature").distinct().collect())
    clients = _clients(spark, tables_dir)
    schema.require_columns(clients, features)
    return quality.code_audit(clients, book, features)


def rename_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client table with its 18 history columns named by month (PAY_SEP, BILL_AMT_AUG, ...)."""
    return history.rename_months(_clients(spark, tables_dir), read_months(spark, tables_dir))


def project_age_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target, age and credit limit of every line: the data behind the limit-by-age chart."""
    return _clients(spark, tables_dir).select("Y", "AGE", "LIMIT_BAL")


def project_age_bill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target, age and September statement of every line: the data behind the statement-by-age
    chart.
    """
    months = read_months(spark, tables_dir)
    sep = max(months, key=lambda m: m.month_no)
    return _clients(spark, tables_dir).select(
        "Y", "AGE", F.col(sep.bill_column).alias(f"BILL_AMT_{sep.month_name.upper()}")
    )


def dedup_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per client number: the client file without repeated and wholly empty lines."""
    return quality.dedup_clients(_clients(spark, tables_dir), schema.ID)


def duplicate_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client numbers on two or more lines, how many, and whether the copies agree."""
    return quality.duplicate_clients(_clients(spark, tables_dir), schema.ID, schema.CLIENT_COLUMNS)


# --- summaries ------------------------------------------------------------------

DESCRIBE_CLIENT_COLUMNS = ["Y", "ID", "LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE"]


def describe_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of the target, client number, limit and demographics."""
    return summary.describe(_clients(spark, tables_dir), DESCRIBE_CLIENT_COLUMNS)


def describe_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of the six monthly repayment statuses."""
    return summary.describe(_clients(spark, tables_dir), schema.STATUS_COLUMNS)


def describe_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of the six monthly statement amounts."""
    return summary.describe(_clients(spark, tables_dir), schema.BILL_COLUMNS)


def describe_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of the six monthly payment amounts."""
    return summary.describe(_clients(spark, tables_dir), schema.PAY_AMT_COLUMNS)


def target_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per target class (null its own class), defaulters first."""
    return summary.value_counts(_clients(spark, tables_dir), schema.TARGET, "y", descending=True)


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and share of lines per value of sex, education, marital status and the target."""
    return summary.category_shares(
        _clients(spark, tables_dir), ["SEX", "EDUCATION", "MARRIAGE", schema.TARGET]
    )


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every column, exact for small counts."""
    return summary.approx_distinct(_clients(spark, tables_dir), schema.CLIENT_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the limit, statements and payments per class."""
    return summary.approx_quantiles(
        _clients(spark, tables_dir), schema.AMOUNT_COLUMNS, schema.TARGET
    )


# --- defaults per segment ---------------------------------------------------------

def _defaults_by(column: str, alias: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return segments.default_counts(_clients(spark, tables_dir), column, schema.TARGET, alias)

    job.__name__ = f"defaults_by_{alias}"
    job.__doc__ = f"Clients and defaulters per value of {column}, ascending, nulls last."
    return job


defaults_by_sex = _defaults_by("SEX", "sex")
defaults_by_education = _defaults_by("EDUCATION", "education")
defaults_by_marriage = _defaults_by("MARRIAGE", "marriage")
defaults_by_pay_sep = _defaults_by("PAY_0", "pay_sep")
defaults_by_pay_aug = _defaults_by("PAY_2", "pay_aug")
defaults_by_pay_jul = _defaults_by("PAY_3", "pay_jul")
defaults_by_pay_jun = _defaults_by("PAY_4", "pay_jun")
defaults_by_pay_may = _defaults_by("PAY_5", "pay_may")
defaults_by_pay_apr = _defaults_by("PAY_6", "pay_apr")
defaults_by_age = _defaults_by("AGE", "age")
defaults_by_limit = _defaults_by("LIMIT_BAL", "limit_bal")


def default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients, defaulters and default rate per value of each of the eleven breakdown attributes."""
    return segments.default_rates(
        _clients(spark, tables_dir), schema.BREAKDOWN_FEATURES, schema.TARGET
    )


def rate_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The breakdown attributes ranked by how much the default rate varies over well-populated
    values.
    """
    return segments.rate_spread(default_rates(spark, tables_dir), SPREAD_MIN_CLIENTS, schema.BREAKDOWN_FEATURES)


def default_rates_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients, defaulters and default rate per age band (under 30, 30-59, 60-69, 70 and over)."""
    return segments.default_rates_by_band(
        _clients(spark, tables_dir), "AGE", AGE_EDGES, schema.TARGET
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines moving from one repayment status to another between consecutive months, with
    defaulters.
    """
    return segments.status_transitions(
        _clients(spark, tables_dir), read_months(spark, tables_dir), schema.TARGET
    )


# --- profiles ---------------------------------------------------------------------

def profile_measures() -> dict[str, str]:
    """Output name and input column of every measure in a class profile."""
    out = {"avg_age": "AGE", "avg_limit_bal": "LIMIT_BAL"}
    for prefix, cols in (("avg_pay_", schema.STATUS_COLUMNS), ("avg_bill_amt_", schema.BILL_COLUMNS),
                         ("avg_pay_amt_", schema.PAY_AMT_COLUMNS)):
        for month, col in zip(schema.MONTH_NAMES, cols):
            out[f"{prefix}{month}"] = col
    return out


def class_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: clients and the rounded mean age, limit, statuses, statements and payments."""
    return profiles.class_profile(_clients(spark, tables_dir), profile_measures(), schema.TARGET)


def class_profile_under_60(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class profile of clients younger than 60."""
    return profiles.class_profile(
        _clients(spark, tables_dir), profile_measures(), schema.TARGET, where=F.col("AGE") < 60
    )


def means_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean of every column for each exact age."""
    return profiles.group_means(_clients(spark, tables_dir), "AGE", schema.CLIENT_COLUMNS)


def limit_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients and rounded mean credit limit per education code."""
    return profiles.count_and_mean(_clients(spark, tables_dir), "EDUCATION", "LIMIT_BAL", schema.TARGET)


def limit_by_marriage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients and rounded mean credit limit per marital status code."""
    return profiles.count_and_mean(_clients(spark, tables_dir), "MARRIAGE", "LIMIT_BAL", schema.TARGET)


def limit_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients and rounded mean credit limit per sex code."""
    return profiles.count_and_mean(_clients(spark, tables_dir), "SEX", "LIMIT_BAL", schema.TARGET)


def class_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defaulters' mean minus the others' mean for age, limit and every monthly measure."""
    return profiles.class_gaps(_clients(spark, tables_dir), schema.PROFILE_MEASURES, schema.TARGET)


def age_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per age and class: lines, mean limit and mean September statement."""
    return profiles.class_curve(
        _clients(spark, tables_dir), "AGE",
        {"avg_limit_bal": "LIMIT_BAL", "avg_bill_amt_sep": "BILL_AMT1"}, schema.TARGET,
    )


def age_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level and spread of the credit limit per age band and class."""
    return profiles.band_profile(_clients(spark, tables_dir), "AGE", AGE_EDGES, "LIMIT_BAL", schema.TARGET)


# --- correlation -------------------------------------------------------------------

def corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation matrix of all 25 columns over complete lines, one labelled row per
    column.
    """
    return correlation.correlation_matrix(_clients(spark, tables_dir), schema.CLIENT_COLUMNS)


def corr_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation matrix in long form, one row per ordered pair of columns."""
    return correlation.correlation_pairs(_clients(spark, tables_dir), schema.CLIENT_COLUMNS)


def corr_age_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of age with default."""
    return correlation.correlation(_clients(spark, tables_dir), "AGE", schema.TARGET)


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23 predictors ranked by the strength of their correlation with default."""
    return correlation.target_correlations(
        _clients(spark, tables_dir), schema.PREDICTORS, schema.TARGET
    )


# --- monthly history -------------------------------------------------------------------

def monthly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-month history in long form: one row per line and month."""
    return history.to_monthly(
        _clients(spark, tables_dir), read_months(spark, tables_dir), [schema.ID, schema.TARGET]
    )


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month n, mean and spread of status, statement and payment, with the monthly change.
    """
    return history.monthly_trend(_clients(spark, tables_dir), read_months(spark, tables_dir))


def monthly_trend_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means of status, statement and payment per class, with the monthly change."""
    return history.monthly_trend_by_class(
        _clients(spark, tables_dir), read_months(spark, tables_dir), schema.TARGET
    )


def bill_payment_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each month's statement with the payment in the same and in the next month."""
    return history.bill_payment_correlation(
        _clients(spark, tables_dir), read_months(spark, tables_dir), (0, 1)
    )


# --- further monthly analyses -------------------------------------------------------

def utilization_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement-to-limit utilisation per month and class, and the share over the limit."""
    return history.utilization_by_class(
        _clients(spark, tables_dir), read_months(spark, tables_dir), "LIMIT_BAL", schema.TARGET
    )


def payment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's statement covered by the next month's payment, per class."""
    return history.payment_coverage(
        _clients(spark, tables_dir), read_months(spark, tables_dir), schema.TARGET
    )


def delinquency_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate by the longest run of consecutive late months (status 1 or more)."""
    return history.delinquency_streaks(
        _clients(spark, tables_dir), read_months(spark, tables_dir), schema.TARGET
    )


def default_rates_by_limit_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per decile band of the credit limit (hot limits form their own band)."""
    return segments.default_rates_by_quantile_band(
        _clients(spark, tables_dir), "LIMIT_BAL", schema.TARGET, bands=10
    )
