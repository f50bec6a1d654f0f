"""The client-file layout: column names, types and the monthly history layout.

Only this module knows the 25-column layout of the client file. Every operator
takes column names as parameters, so the same code runs on any table with a
0/1 target column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TARGET = "Y"
ID = "ID"

# Status, statement and payment columns, newest month (September 2005) first.
STATUS_COLUMNS = ["PAY_0", "PAY_2", "PAY_3", "PAY_4", "PAY_5", "PAY_6"]
BILL_COLUMNS = ["BILL_AMT1", "BILL_AMT2", "BILL_AMT3", "BILL_AMT4", "BILL_AMT5", "BILL_AMT6"]
PAY_AMT_COLUMNS = ["PAY_AMT1", "PAY_AMT2", "PAY_AMT3", "PAY_AMT4", "PAY_AMT5", "PAY_AMT6"]

# Month abbreviations matching the suffix order above (September first).
MONTH_NAMES = ["sep", "aug", "jul", "jun", "may", "apr"]

DEMOGRAPHIC_COLUMNS = ["LIMIT_BAL", "SEX", "EDUCATION", "MARRIAGE", "AGE"]

# The 25 columns of the client file in file order, with the types we bind them to.
CLIENT_TYPES: dict[str, T.DataType] = {
    "ID": T.LongType(),
    "LIMIT_BAL": T.DoubleType(),
    "SEX": T.IntegerType(),
    "EDUCATION": T.IntegerType(),
    "MARRIAGE": T.IntegerType(),
    "AGE": T.IntegerType(),
    **{c: T.IntegerType() for c in STATUS_COLUMNS},
    **{c: T.DoubleType() for c in BILL_COLUMNS},
    **{c: T.DoubleType() for c in PAY_AMT_COLUMNS},
    "Y": T.IntegerType(),
}
CLIENT_COLUMNS = list(CLIENT_TYPES)
CLIENT_SCHEMA = T.StructType([T.StructField(c, t, True) for c, t in CLIENT_TYPES.items()])

# Every column except the row number and the label.
PREDICTORS = [c for c in CLIENT_COLUMNS if c not in (ID, TARGET)]

# Categorical breakdowns read off the default counts, then age and limit as exact values.
BREAKDOWN_FEATURES = ["SEX", "EDUCATION", "MARRIAGE", *STATUS_COLUMNS, "AGE", "LIMIT_BAL"]

# The measures of a class profile: age, limit, then statuses, statements and payments.
PROFILE_MEASURES = ["AGE", "LIMIT_BAL", *STATUS_COLUMNS, *BILL_COLUMNS, *PAY_AMT_COLUMNS]

# Columns whose quartiles describe the spread of amounts.
AMOUNT_COLUMNS = ["LIMIT_BAL", *BILL_COLUMNS, *PAY_AMT_COLUMNS]


@dataclass(frozen=True)
class Month:
    """One month of the six-month history and the columns that hold it."""

    month_no: int
    month_name: str
    status_column: str
    bill_column: str
    pay_column: str


# Built-in layout, used when no month_layout table is given: April (4) to September (9).
DEFAULT_MONTHS = [
    Month(4, "apr", "PAY_6", "BILL_AMT6", "PAY_AMT6"),
    Month(5, "may", "PAY_5", "BILL_AMT5", "PAY_AMT5"),
    Month(6, "jun", "PAY_4", "BILL_AMT4", "PAY_AMT4"),
    Month(7, "jul", "PAY_3", "BILL_AMT3", "PAY_AMT3"),
    Month(8, "aug", "PAY_2", "BILL_AMT2", "PAY_AMT2"),
    Month(9, "sep", "PAY_0", "BILL_AMT1", "PAY_AMT1"),
]


def months_from_layout(layout: DataFrame | None) -> list[Month]:
    """Read a month_layout table (a handful of fixed rows) into an ordered month list."""
    if layout is None:
        return list(DEFAULT_MONTHS)
    rows = layout.select(
        "month_no", "month_name", "status_column", "bill_column", "pay_column"
    ).collect()
    months = [Month(int(r[0]), str(r[1]), str(r[2]), str(r[3]), str(r[4])) for r in rows]
    if not months:
        raise ValueError("month layout is empty")
    return sorted(months, key=lambda m: m.month_no)


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail with a message naming every required column the frame lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")


def conform(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Bind the client columns by name and cast them to the client-file types."""
    cols = CLIENT_COLUMNS if columns is None else columns
    require_columns(df, cols)
    return df.select(*[F.col(c).cast(CLIENT_TYPES[c]).alias(c) for c in cols])


def all_null(columns: list[str]) -> Column:
    """True when every listed column is null on the row."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond
