"""The six-month repayment history: renaming, long form, trends and lagged links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.stats import pearson, with_every_key
from cardrisk.schema import Month, require_columns

MEASURES = ("status", "bill_amt", "pay_amt")


def _column_of(month: Month, measure: str) -> str:
    return {"status": month.status_column, "bill_amt": month.bill_column,
            "pay_amt": month.pay_column}[measure]


def rename_months(df: DataFrame, months: list[Month]) -> DataFrame:
    """Rename each month's status, statement and payment columns by month name.

    PAY_0 becomes PAY_SEP, BILL_AMT2 becomes BILL_AMT_AUG and so on. A history
    column missing from the input is an error naming it. One projection, no job.
    """
    mapping: dict[str, str] = {}
    for m in months:
        suffix = m.month_name.upper()
        mapping[m.status_column] = f"PAY_{suffix}"
        mapping[m.bill_column] = f"BILL_AMT_{suffix}"
        mapping[m.pay_column] = f"PAY_AMT_{suffix}"
    require_columns(df, list(mapping))
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def to_monthly(df: DataFrame, months: list[Month], keep: list[str]) -> DataFrame:
    """One row per input row and month: the kept columns, month_no and the three measures.

    A generator over an inline array: no shuffle, six output rows per input row.
    """
    structs = [
        F.struct(
            F.lit(m.month_no).cast("int").alias("month_no"),
            F.col(m.status_column).cast("int").alias("status"),
            F.col(m.bill_column).cast("double").alias("bill_amt"),
            F.col(m.pay_column).cast("double").alias("pay_amt"),
        )
        for m in sorted(months, key=lambda m: m.month_no)
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def _with_change(long: DataFrame, keys: list[str]) -> DataFrame:
    """Add the change of ``mean`` from the previous month within each key.

    Runs on the small aggregated table only (one row per measure and month).
    """
    w = Window.partitionBy(*keys).orderBy("month_no")
    prev_month = F.lag("month_no").over(w)
    prev_mean = F.lag("mean").over(w)
    change = F.when(prev_month == F.col("month_no") - 1, F.col("mean") - prev_mean)
    return long.withColumn("change", change)


def _stacked_measures(df: DataFrame, months: list[Month], keep: list[str]) -> DataFrame:
    """One row per input row, month and measure: the kept columns, measure, month_no, x."""
    structs = [
        F.struct(
            F.lit(meas).alias("measure"), F.lit(m.month_no).cast("int").alias("month_no"),
            F.col(_column_of(m, meas)).cast("double").alias("x"),
        )
        for m in months for meas in MEASURES
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def monthly_trend(df: DataFrame, months: list[Month]) -> DataFrame:
    """Per measure and month: n, mean, sample stddev and change from the previous month.

    The 18 (measure, month) cells are stacked and aggregated in one pass; partial
    aggregation keeps one small buffer per cell and task.
    """
    long = _stacked_measures(df, months, []).groupBy("measure", "month_no").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("stddev")
    )
    cells = [(measure, m.month_no) for measure in MEASURES for m in months]
    long = with_every_key(long, cells, ["measure", "month_no"], counts=("n",))
    return _with_change(long, ["measure"]).select(
        "measure", "month_no", "n", "mean", "stddev", "change"
    )


def monthly_trend_by_class(df: DataFrame, months: list[Month], target: str) -> DataFrame:
    """Per measure, non-null class and month: n, mean and change from the previous month."""
    y = target.lower()
    stacked = _stacked_measures(df.where(F.col(target).isNotNull()), months, [F.col(target).alias(y)])
    long = stacked.groupBy("measure", y, "month_no").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean")
    )
    return _with_change(long, ["measure", y]).select("measure", y, "month_no", "n", "mean", "change")


def bill_payment_correlation(df: DataFrame, months: list[Month],
                             lags: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Correlation of each month's statement with the payment ``lag`` months later.

    The (statement, payment) pairs are stacked and correlated per (month, lag) in
    one aggregate; a month whose later month is outside the layout gets no row.
    """
    by_no = {m.month_no: m for m in months}
    structs = []
    for lag in lags:
        for m in sorted(months, key=lambda m: m.month_no):
            later = by_no.get(m.month_no + lag)
            if later is None:
                continue
            structs.append(F.struct(
                F.lit(m.month_no).cast("int").alias("month_no"), F.lit(lag).cast("int").alias("lag"),
                F.col(m.bill_column).cast("double").alias("bill"),
                F.col(later.pay_column).cast("double").alias("pay"),
            ))
    long = df.select(F.inline(F.array(*structs)))
    pairs = [(m.month_no, lag) for lag in lags for m in months if m.month_no + lag in by_no]
    return with_every_key(long.groupBy("month_no", "lag").agg(pearson("bill", "pay").alias("corr")), pairs, ["month_no", "lag"])


def utilization_by_class(df: DataFrame, months: list[Month], limit: str, target: str) -> DataFrame:
    """Per month and non-null class: statement-to-limit utilisation of lines with a positive limit.

    n counts lines with a statement and a positive limit; avg_utilization is the mean
    of statement / limit; share_over_limit the fraction whose statement exceeds it.
    One stacked aggregate over the scan.
    """
    lim = F.col(limit).cast("double")
    structs = [
        F.struct(F.lit(m.month_no).cast("int").alias("month_no"),
                 F.col(m.bill_column).cast("double").alias("bill"))
        for m in sorted(months, key=lambda m: m.month_no)
    ]
    y = target.lower()
    long = df.where(F.col(target).isNotNull() & (lim > 0)).select(
        F.col(target).alias(y), lim.alias("_limit"), F.inline(F.array(*structs))
    ).where(F.col("bill").isNotNull())
    return long.groupBy("month_no", y).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("bill") / F.col("_limit")).alias("avg_utilization"),
        F.avg((F.col("bill") > F.col("_limit")).cast("double")).alias("share_over_limit"),
    )


def payment_coverage(df: DataFrame, months: list[Month], target: str) -> DataFrame:
    """Per statement month and non-null class: how much of a positive statement the
    next month's payment covers.

    n counts lines with a positive statement and a next-month payment;
    avg_coverage is the mean of min(payment / statement, 1); share_paid_in_full
    the fraction paying at least the statement.
    """
    by_no = {m.month_no: m for m in months}
    structs = [
        F.struct(F.lit(m.month_no).cast("int").alias("month_no"),
                 F.col(m.bill_column).cast("double").alias("bill"),
                 F.col(by_no[m.month_no + 1].pay_column).cast("double").alias("pay"))
        for m in sorted(months, key=lambda m: m.month_no) if m.month_no + 1 in by_no
    ]
    y = target.lower()
    long = df.where(F.col(target).isNotNull()).select(
        F.col(target).alias(y), F.inline(F.array(*structs))
    ).where((F.col("bill") > 0) & F.col("pay").isNotNull())
    ratio = F.col("pay") / F.col("bill")
    return long.groupBy("month_no", y).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.least(ratio, F.lit(1.0))).alias("avg_coverage"),
        F.avg((F.col("pay") >= F.col("bill")).cast("double")).alias("share_paid_in_full"),
    )


def longest_late_run(statuses: list[str], late_from: int = 1) -> Column:
    """Longest run of consecutive months with status >= late_from, in the given order.

    Null when any status is missing. Evaluated per row with an array fold, so it
    needs no shuffle.
    """
    arr = F.array(*[F.col(c).cast("int") for c in statuses])
    folded = F.aggregate(
        arr,
        F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best")),
        lambda acc, x: F.struct(
            F.when(x >= late_from, acc["cur"] + 1).otherwise(0).alias("cur"),
            F.greatest(acc["best"], F.when(x >= late_from, acc["cur"] + 1).otherwise(0)).alias("best"),
        ),
        lambda acc: acc["best"],
    )
    any_missing = F.lit(False)
    for c in statuses:
        any_missing = any_missing | F.col(c).isNull()
    return F.when(~any_missing, folded)


def delinquency_streaks(df: DataFrame, months: list[Month], target: str) -> DataFrame:
    """Clients, defaulters and default rate by the longest run of late months.

    Lines with any status missing are left out; n_clients counts lines with a
    non-null target, as in the other default breakdowns.
    """
    ordered = [m.status_column for m in sorted(months, key=lambda m: m.month_no)]
    run = longest_late_run(ordered)
    grouped = df.where(run.isNotNull()).groupBy(run.alias("longest_late_run")).agg(
        F.count(target).alias("n_clients"), F.sum(target).cast("bigint").alias("n_defaults")
    )
    return grouped.withColumn("default_rate", F.try_divide(
        F.col("n_defaults").cast("double"), F.col("n_clients").cast("double")))
