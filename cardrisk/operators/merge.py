"""Merge client updates into the client table by ID, the latest arrival winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk import schema
from cardrisk.operators.quality import dedup_clients

BASE_SOURCE = "base"
#: Columns of the merged client table as readers see it.
MASTER_COLUMNS = [*schema.CLIENT_COLUMNS, "source", "updated_at"]
#: IDs of updated clients are broadcast to the client table up to this many (some 50 bytes each in memory).
MAX_BROADCAST_KEYS = 5_000_000


def _as_master(df: DataFrame, columns: list[str]) -> DataFrame:
    """A client table with source, updated_at and line_no (plain client files count as base)."""
    source = F.col("source") if "source" in df.columns else F.lit(BASE_SOURCE)
    updated = (
        F.col("updated_at") if "updated_at" in df.columns else F.lit(None).cast("timestamp")
    )
    line_no = F.col("line_no") if "line_no" in df.columns else F.lit(None).cast("bigint")
    return df.select(*columns, source.alias("source"), updated.alias("updated_at"),
                     line_no.cast("bigint").alias("line_no"))


def upsert(master: DataFrame, updates: DataFrame, key: str = schema.ID,
           columns: list[str] | None = None, keep_line_no: bool = False) -> DataFrame:
    """One row per key: the update with the latest received_at, else the master row.

    ``master`` is a client table, optionally with source and updated_at from earlier
    merges; ``updates`` has received_at, file_name, line_no and the client columns.
    Ties on received_at go to the greater file_name, then the greater line_no. The
    winner replaces every column, nulls included.

    Master and updates are stacked and reduced with one max_by per key, which
    combines map-side: a key carried by a huge number of lines is reduced in each
    partition before the shuffle, and the result does not depend on the order or
    grouping of the updates. With ``keep_line_no`` the winner's line number is kept
    as a column, so a later merge can still break ties within one delivery whose
    lines arrive in several parts.
    """
    cols = columns or schema.CLIENT_COLUMNS
    m = _as_master(master, cols).where(F.col(key).isNotNull())
    from_master = m.select(
        F.col(key).alias("_k"),
        F.struct(
            F.when(F.col("updated_at").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("is_update"),
            F.col("updated_at").alias("received_at"),
            F.col("source").alias("file_name"),
            F.col("line_no"),
        ).alias("_rank"),
        F.struct(*cols, "source", "updated_at", "line_no").alias("_row"),
    )
    u = updates.where(F.col(key).isNotNull())
    from_updates = u.select(
        F.col(key).alias("_k"),
        F.struct(
            F.lit(1).alias("is_update"), F.col("received_at"), F.col("file_name"),
            F.col("line_no").cast("bigint").alias("line_no"),
        ).alias("_rank"),
        F.struct(
            *cols, F.col("file_name").alias("source"), F.col("received_at").alias("updated_at"),
            F.col("line_no").cast("bigint").alias("line_no"),
        ).alias("_row"),
    )
    merged = from_master.unionByName(from_updates).groupBy("_k").agg(
        F.max_by("_row", "_rank").alias("_row")
    )
    out = merged.select("_row.*")
    return out if keep_line_no else out.drop("line_no")


def upsert_touched(master: DataFrame, updates: DataFrame, updated: DataFrame, key: str = schema.ID,
                   columns: list[str] | None = None, max_broadcast: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """The same rows as ``upsert`` with ``keep_line_no``, but master rows without an update stay where they are.

    ``master`` has one row per key. ``updated`` is a stored table of the distinct keys of ``updates``. They are broadcast
    up to ``max_broadcast``, so that only master rows with an update are shuffled; beyond it, all are, once.
    """
    cols = columns or schema.CLIENT_COLUMNS
    keys = F.broadcast(updated) if updated.count() <= max_broadcast else updated
    rows = _as_master(master, cols)
    merged = upsert(rows.join(keys, key, "left_semi"), updates, key, cols, keep_line_no=True)
    return rows.join(keys, key, "left_anti").select(*merged.columns).unionByName(merged)


def base_rows(clients: DataFrame, key: str = schema.ID, columns: list[str] | None = None) -> DataFrame:
    """The client file as the start of a merged table: one row per non-null key, of no delivery.

    Lines that share a key are copies, so any one is kept.
    """
    cols = columns or schema.CLIENT_COLUMNS
    return _as_master(dedup_clients(clients.select(*cols), key), cols)


def latest_updates(updates: DataFrame, key: str = schema.ID, columns: list[str] | None = None) -> DataFrame:
    """The winning update per key, shaped like rows of a merged table (with line_no)."""
    return upsert(empty_master(updates.sparkSession, columns), updates, key, columns, keep_line_no=True)


def empty_master(spark, columns: list[str] | None = None) -> DataFrame:
    """An empty merged client table: the client columns, source and updated_at."""
    cols = columns or schema.CLIENT_COLUMNS
    fields = [T.StructField(c, schema.CLIENT_TYPES[c]) for c in cols]
    fields += [T.StructField("source", T.StringType()), T.StructField("updated_at", T.TimestampType())]
    return spark.createDataFrame([], T.StructType(fields))


def overlay(base: DataFrame, winners: DataFrame, key: str = schema.ID,
            broadcast_keys: bool = False) -> DataFrame:
    """The merged table read as base rows without a winner, plus the winners.

    Client rows stay where they are while the keys are broadcast. ``broadcast_keys`` may be set by a
    caller that has checked the number of winners; otherwise the anti-join
    shuffles on the key.
    """
    keys = winners.select(key)
    if broadcast_keys:
        keys = F.broadcast(keys)
    return base.join(keys, key, "left_anti").unionByName(winners.select(*base.columns))


# Updated rows (26 columns, some 200 bytes each) are broadcast to the base scan up to this
# many, 20 MB; beyond it, shuffle join.
MAX_BROADCAST_UPDATES = 100_000


def changed_columns(base: DataFrame, merged: DataFrame, key: str = schema.ID,
                    columns: list[str] | None = None, max_broadcast: int = MAX_BROADCAST_UPDATES) -> DataFrame:
    """Per column: clients updated by a delivery, and how many of them it changed.

    ``merged`` is an upsert result or just the winning updates; only its rows whose source
    is a delivery are compared with the base row of the same key (null-safe: null to null is no
    change). The updated rows are broadcast to the base scan when their counted
    number is under a bound; the comparison is one conditional aggregate.
    """
    cols = [c for c in (columns or schema.CLIENT_COLUMNS) if c != key]
    updated = merged.where(F.col("source") != BASE_SOURCE).select(
        key, *[F.col(c).alias(f"_new_{c}") for c in cols]
    )
    n_updated = updated.count()
    if n_updated <= max_broadcast:
        updated = F.broadcast(updated)
    pairs = base.where(F.col(key).isNotNull()).join(updated, key, "inner").dropDuplicates([key])
    aggs = [F.count(F.lit(1)).alias("n_compared")]
    aggs += [F.count_if(~F.col(c).eqNullSafe(F.col(f"_new_{c}"))).alias(f"_ch_{c}") for c in cols]
    wide = pairs.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("n_compared").alias("n_compared"),
                 F.col(f"_ch_{c}").cast("bigint").alias("n_changed"))
        for c in cols
    ])
    return wide.select(F.inline(rows)).withColumn(
        "share_changed", F.try_divide(F.col("n_changed").cast("double"), F.col("n_compared").cast("double"))
    )
