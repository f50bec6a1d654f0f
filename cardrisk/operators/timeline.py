"""Records as they were known at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def records_as_of(moments: DataFrame, versions: DataFrame, key: str, at: str, columns: list[str]) -> DataFrame:
    """For each moment the version of its key that held then, and in how many columns today's version differs.

    ``moments`` has the key and the time ``at``. ``versions`` has the key, version, valid_from (null: from the
    beginning), valid_to (null: until today) and ``columns``; the times of one key do not overlap. A moment before the key's first
    version has nulls in all of these. Only an outdated version is compared with today's, and only keys that had
    one are looked up, so clients whose record never changed take part in one join. Both joins run on the key, so a key with very many moments is one that Spark can split.
    """
    held = versions.select(F.col(key).alias("_key"), "valid_from", "valid_to", "version", *columns)
    then = (F.col(key) == F.col("_key")) & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(at))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col(at)))
    today = versions.where("valid_to is null and valid_from is not null").select(key, *[F.col(c).alias(f"_today_{c}") for c in columns])
    changed = sum((F.when(F.col(c).eqNullSafe(F.col(f"_today_{c}")), 0).otherwise(1) for c in columns), F.lit(0))
    return moments.select(key, at).join(held, then, "left").join(today, key, "left").select(
        key, at, "version", *columns, F.when(F.col("version").isNotNull(), F.when(F.col("valid_to").isNull(), 0).otherwise(changed)).cast("int").alias("n_corrected"))
