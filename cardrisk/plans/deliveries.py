"""Jobs over delivered client files: load, quarantine, audit, merge and incremental load.

Deliveries are later versions of the client file sent as raw text lines. These
jobs parse them, keep every rejected line with its reason, account for each
delivery, and merge the loaded rows into the client table (latest arrival wins).
Written tables go to fresh folders under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk import schema
from cardrisk.operators.comparison import distribution_shift
from cardrisk.operators.merge import MASTER_COLUMNS, MAX_BROADCAST_KEYS, base_rows, changed_columns, latest_updates, overlay, upsert_touched
from cardrisk.operators.quality import dedup_clients
from cardrisk.session import checkpoint_root, fresh_folder
from cardrisk.sources import commits
from cardrisk.sources import deliveries as parser
from cardrisk.sources.tables import read_clients, read_delivery_lines, write_master


def client_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed client rows of every valid delivered line, bound by header name.

    The deliveries are parsed once into a written table; the rejected lines go to
    a quarantine table beside it, and the loaded rows are returned.
    """
    loaded, _ = client_file_load_and_quarantine(spark, tables_dir)
    return loaded


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def client_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected delivered line with its reason, written and read back."""
    parsed = parser.parse(read_delivery_lines(spark, tables_dir))
    return write_table(parsed.quarantine, fresh_folder(spark, "quarantine"))


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivery: size, loaded and rejected lines, header check, delay."""
    return parser.audit(parser.parse(read_delivery_lines(spark, tables_dir)))


def client_master_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client file with every delivery merged in, one current row per ID."""
    return merged_clients(spark, tables_dir, winning_updates(spark, tables_dir))


def winning_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered row per ID, reduced first and written once for every later use."""
    loaded = parser.parse(read_delivery_lines(spark, tables_dir)).loaded
    return write_table(latest_updates(loaded), fresh_folder(spark, "winning_updates"))


def merged_clients(spark: SparkSession, tables_dir: str, winners: DataFrame) -> DataFrame:
    """The written client table: client file rows that no update replaces, and the winning updates."""
    merged = overlay(base_rows(read_clients(spark, tables_dir)), winners, schema.ID,
                     broadcast_keys=winners.count() <= MAX_BROADCAST_KEYS)
    return write_master(merged.select(*MASTER_COLUMNS), fresh_folder(spark, "client_master"))


def client_file_load_and_quarantine(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Loaded rows and the written quarantine, from one parse of the deliveries."""
    parsed = parser.parse(read_delivery_lines(spark, tables_dir)).written(
        fresh_folder(spark, "parsed_deliveries")
    )
    quarantine = write_table(parsed.quarantine, fresh_folder(spark, "quarantine"))
    return parsed.loaded, quarantine


class IncrementalLoad:
    """Apply deliveries to a merged client table in batches, restartable at any point.

    State lives under ``state_dir``: the merged client table, which each batch writes anew, the quarantine
    and the applied delivery keys of each batch, and a commit marker per batch naming them. As a batch costs one
    merge of the whole table, fewer and larger batches are cheaper. A batch writes everything to new folders and only
    then publishes one marker, so a stop inside a batch leaves no partial merge
    visible, and a restart resumes from the last marker without reapplying a
    delivery. Deliveries are taken in arrival order (received_at, file_name), all that are
    pending at once unless ``batch_size`` limits a batch.
    """

    def __init__(self, spark: SparkSession, state_dir: str, base: DataFrame,
                 lines: DataFrame, batch_size: int | None = None):
        if batch_size is not None and batch_size < 1:
            raise ValueError("batch_size must be at least 1")
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.base = base
        self.lines = lines
        self.batch_size = batch_size

    def _folder(self, kind: str, seq: int) -> str:
        return f"{self.state_dir}/{kind}/b{seq:010d}-{uuid.uuid4().hex[:8]}"

    def _state(self) -> tuple[int, dict]:
        found = commits.latest(self.spark, self.state_dir)
        if found is not None:
            return found
        path = self._folder("master", 0)
        write_master(base_rows(self.base), path)
        commits.commit(self.spark, self.state_dir, 0, {"master": path, "applied": None, "quarantine": None})
        return commits.latest(self.spark, self.state_dir)

    def _applied(self, state: dict) -> DataFrame:
        """Keys of every applied delivery."""
        applied = commits.history(self.spark, self.state_dir, "applied")
        if not applied:
            return self.spark.createDataFrame([], "file_name string, received_at timestamp")
        return self.spark.read.parquet(*applied).select(*parser.DELIVERY_KEYS)

    def pending(self, deliveries: DataFrame | None = None) -> DataFrame:
        """Deliveries not yet applied, in arrival order.

        ``deliveries`` is the list of all deliveries (one row each) when the caller
        has already listed them; otherwise the delivered lines are scanned for it.
        """
        _, state = self._state()
        if deliveries is None:
            deliveries = self.lines.select(*parser.DELIVERY_KEYS).distinct()
        return deliveries.join(self._applied(state), parser.DELIVERY_KEYS, "left_anti").orderBy(
            "received_at", "file_name"
        )

    def current(self) -> DataFrame:
        """The merged client table as of the last applied batch."""
        _, state = self._state()
        return self.spark.read.parquet(state["master"]).select(*MASTER_COLUMNS)

    def quarantine(self) -> DataFrame:
        written = commits.history(self.spark, self.state_dir, "quarantine")
        if not written:
            return self.spark.createDataFrame([], "file_name string, line_no bigint, "
                                              "received_at timestamp, line string, reason string")
        return self.spark.read.parquet(*written)

    def run(self, max_batches: int | None = None,
            after_step: Callable[[str], None] | None = None) -> int:
        """Apply pending deliveries batch by batch; returns the batches applied.

        ``after_step`` is called with the name of each finished step, which lets a
        caller stop the run at any point.
        """
        done = 0
        seq, _ = self._state()
        # List the deliveries once per run (one small row each) instead of scanning
        # the delivered lines again for every batch.
        deliveries = write_table(
            self.lines.select(*parser.DELIVERY_KEYS).distinct(), self._folder("deliveries", seq)
        )
        while max_batches is None or done < max_batches:
            seq, state = self._state()
            nxt = seq + 1
            applied_path = self._folder("applied", nxt)
            pending = self.pending(deliveries)
            keys = write_table(pending.limit(self.batch_size) if self.batch_size else pending, applied_path)
            n_keys, first, last = keys.agg(F.count("*"), F.min("received_at"), F.max("received_at")).first()
            if n_keys == 0:
                break
            if after_step:
                after_step("batch_chosen")
            # The literal range lets Parquet skip the lines of other deliveries.
            arrived = self.lines.where(F.col("received_at").between(F.lit(first), F.lit(last)))
            known = F.broadcast(keys) if n_keys <= parser.MAX_BROADCAST_DELIVERIES else keys
            parsed = parser.parse(arrived.join(known, parser.DELIVERY_KEYS, "left_semi"), n_deliveries=n_keys).written(
                self._folder("parsed", nxt)
            )
            quarantine_path = self._folder("quarantine", nxt)
            write_table(parsed.quarantine, quarantine_path)
            if after_step:
                after_step("quarantine_written")
            master_path = self._folder("master", nxt)
            updated = write_table(parsed.loaded.select(schema.ID).distinct(), self._folder("updated", nxt))
            write_master(upsert_touched(self.spark.read.parquet(state["master"]), parsed.loaded, updated), master_path)
            if after_step:
                after_step("master_written")
            commits.commit(self.spark, self.state_dir, nxt, {
                "master": master_path,
                "applied": applied_path,
                "quarantine": quarantine_path,
            })
            done += 1
            if after_step:
                after_step("committed")
        return done


def client_load_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every delivery not applied by an earlier call, and return the merged table."""
    load = resumable_load(spark, tables_dir)
    load.run()
    return load.current()


def resumable_load(spark: SparkSession, tables_dir: str, batch_size: int | None = None) -> IncrementalLoad:
    """The incremental load of a tables folder, in a state folder that later calls find again.

    The folder is named after the tables folder and a checksum of the client file, so a changed client
    file starts afresh while new deliveries continue on the old state.
    """
    base = read_clients(spark, tables_dir)
    n, total = base.select(F.xxhash64(*base.columns).cast("decimal(38,0)").alias("h")).agg(F.count("*"), F.sum("h")).first()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{tables_dir.rstrip('/')} {n} {total}").hex
    return IncrementalLoad(spark, f"{checkpoint_root(spark)}/client_table-{name}", base,
                           read_delivery_lines(spark, tables_dir), batch_size)


def delivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: clients of the client file updated by a delivery, and how many it changed."""
    return changed_columns(read_clients(spark, tables_dir), winning_updates(spark, tables_dir))


def delivery_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery and column: how far the delivered values lie from those of the known clients."""
    loaded = parser.parse(read_delivery_lines(spark, tables_dir)).loaded
    known = dedup_clients(read_clients(spark, tables_dir), schema.ID)
    return distribution_shift(loaded, known, parser.DELIVERY_KEYS, [c for c in schema.CLIENT_COLUMNS if c != schema.ID])


def late_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients whose newest record an older extract overwrote because it arrived later, with that newest record.

    Also writes the corrected client table, in which these records are restored.
    """
    columns = schema.CLIENT_COLUMNS
    loaded = parser.parse(read_delivery_lines(spark, tables_dir)).loaded.where("ID is not null")
    arrival = ["received_at", "file_name", "line_no"]
    row = F.struct(*columns, F.col("file_name").alias("source"), F.col("received_at").alias("updated_at"), F.col("line_no").cast("bigint").alias("line_no"), "extract_date")
    both = loaded.withColumn("extract_date", parser.extract_date("file_name")).groupBy(F.col(schema.ID).alias("_id")).agg(
        F.max_by(row, F.struct(*arrival)).alias("kept"), F.max_by(row, F.struct("extract_date", *arrival)).alias("newest"))
    both = write_table(both, fresh_folder(spark, "kept_and_newest"))
    late = both.where("newest.extract_date is not null and (kept.extract_date is null or kept.extract_date < newest.extract_date)")
    merged = merged_clients(spark, tables_dir, both.select("kept.*").drop("extract_date"))
    restored = late.select("newest.*").select(*MASTER_COLUMNS)
    write_master(overlay(merged, restored, schema.ID, broadcast_keys=late.count() <= MAX_BROADCAST_KEYS), fresh_folder(spark, "corrected_clients"))
    return late.select(*[F.col(f"newest.{c}") for c in columns], F.col("newest.extract_date"), F.col("newest.source"),
                       F.col("kept.extract_date").alias("replaced_extract_date"), F.col("kept.source").alias("replaced_source"))
