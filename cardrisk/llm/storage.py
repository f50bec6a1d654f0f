"""Intermediate tables in the cluster's shared folder: they cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and read it back."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_or_shuffled(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """The join side as a broadcast if a count shows that it is small, else for a shuffled join.

    For stored tables of a few numbers a row, which are counted from file footers.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def free_name(df: DataFrame, name: str) -> str:
    """The name, with underscores in front until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
