"""Ingest delivered client-file lines as a stream into a merged client table.

Lines arrive as Parquet files of (file_name, line_no, line, received_at). A
delivery's lines may be spread over several micro-batches, and its header may
come after some of its data lines, so each micro-batch:

1. adds the batch's header lines (line 1) to the header store, one row per delivery;
2. takes the batch's lines plus the lines still waiting for their header, and
   parses those whose delivery header is known (rules of the batch loader);
3. appends rejected lines to the quarantine, merges loaded rows into a newly
   written client table (latest received_at wins, so processing order does not
   matter), and keeps the lines still without a header as pending;
4. publishes the new state with one commit marker named by the batch id.

A replayed micro-batch (after a restart) finds its marker and is skipped, and
the streaming checkpoint records which files each batch read, so a restart
neither loses nor repeats a delivery. As every micro-batch with loaded rows writes
the whole client table once, let a trigger gather hours of arrivals where the table
is large.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardrisk import schema
from cardrisk.operators.merge import MASTER_COLUMNS, base_rows, upsert_touched
from cardrisk.sources import commits
from cardrisk.sources import deliveries as parser
from cardrisk.sources.tables import write_master

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])
LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]

# The header store is folded into one folder once it has more parts than this.
MAX_HEADER_PARTS = 32


class ClientFileStream:
    """State and micro-batch logic of the streaming delivery load."""

    def __init__(self, spark: SparkSession, state_dir: str, base: DataFrame):
        self.spark = spark
        self.root = state_dir.rstrip("/")
        self.base = base

    def _folder(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/b{batch_id:010d}-{uuid.uuid4().hex[:8]}"

    def _empty_lines(self) -> DataFrame:
        return self.spark.createDataFrame([], LINE_SCHEMA)

    def _read_all(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._empty_lines()
        return self.spark.read.schema(LINE_SCHEMA).parquet(*paths)

    def state(self) -> dict:
        found = commits.latest(self.spark, self.root)
        if found is not None:
            return found[1] | {"seq": found[0]}
        path = self._folder("master", 0)
        write_master(base_rows(self.base), path)
        commits.commit(self.spark, self.root, 0, {
            "master": path, "headers": [], "pending": None, "quarantine": None, "last_batch": -1,
        })
        return self.state()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        st = self.state()
        if batch_id <= st["last_batch"]:
            return
        seq = st["seq"] + 1
        # The micro-batch reads a fixed set of arrived files, so it can be read again
        # below without copying it first.
        arrived = batch.select(*LINE_COLUMNS)

        # The header store keeps only line 1 of each delivery: one small row per delivery.
        headers_path = self._folder("headers", seq)
        arrived.where(F.col("line_no") == 1).write.parquet(headers_path)
        header_paths = [*st["headers"], headers_path]
        if len(header_paths) > MAX_HEADER_PARTS:
            # Fold the per-batch header folders into one, so each batch reads few paths.
            merged = self._folder("headers", seq)
            self._read_all(header_paths).write.parquet(merged)
            header_paths = [merged]
        pending = self._read_all([st["pending"]] if st["pending"] else [])
        candidates = arrived.unionByName(pending)
        # The literal range lets Parquet skip the headers of deliveries received at other times.
        first, last = candidates.agg(F.min("received_at"), F.max("received_at")).first()
        header_lines = self._read_all(header_paths).where(
            F.col("received_at").between(F.lit(first), F.lit(last)) | F.col("received_at").isNull())
        # The parser's own join, salted where headers are too many to broadcast, also finds
        # the lines that still wait for their header.
        parsed = parser.parse(candidates, header_lines=header_lines, n_deliveries=header_lines.count(),
                              missing_header=parser.WAITING).written(self._folder("parsed", seq))
        waiting = parsed.lines.where(F.col("status") == parser.WAITING).select(*LINE_COLUMNS)
        quarantine_path = self._folder("quarantine", seq)
        parsed.quarantine.write.parquet(quarantine_path)
        pending_path = self._folder("pending", seq)
        waiting.write.parquet(pending_path)
        master_path = st["master"]
        if not parsed.loaded.isEmpty():
            master_path = self._folder("master", seq)
            updated_path = self._folder("updated", seq)
            parsed.loaded.select(schema.ID).distinct().write.parquet(updated_path)
            write_master(upsert_touched(self.spark.read.parquet(st["master"]), parsed.loaded, self.spark.read.parquet(updated_path)),
                         master_path)
        commits.commit(self.spark, self.root, seq, {
            "master": master_path,
            "headers": header_paths,
            "pending": pending_path,
            "quarantine": quarantine_path,
            "last_batch": batch_id,
        })

    def current(self) -> DataFrame:
        """The merged client table as of the last processed micro-batch."""
        return self.spark.read.parquet(self.state()["master"]).select(*MASTER_COLUMNS)

    def quarantine(self) -> DataFrame:
        paths = commits.history(self.spark, self.root, "quarantine")
        if not paths:
            return self.spark.createDataFrame([], "file_name string, line_no bigint, "
                                              "received_at timestamp, line string, reason string")
        return self.spark.read.parquet(*paths)

    def pending(self) -> DataFrame:
        """Lines whose delivery header has not arrived yet."""
        path = self.state()["pending"]
        return self._read_all([path] if path else [])

    def quarantine_pending(self) -> int:
        """Quarantine the lines still waiting for a header, as the batch load would.

        For use once the deliveries are known to be complete: a delivery without a
        line 1 has no valid header, so its lines get the reason 'bad_header'. The
        change is published with its own commit marker; returns the lines moved.
        """
        st = self.state()
        waiting = self.pending()
        n = waiting.count()
        if n == 0:
            return 0
        seq = st["seq"] + 1
        path = self._folder("quarantine", seq)
        waiting.select(*parser.LINE_KEYS, "line", F.lit(parser.BAD_HEADER).alias("reason")).write.parquet(path)
        payload = {k: v for k, v in st.items() if k != "seq"}
        payload.update(pending=None, quarantine=path)
        commits.commit(self.spark, self.root, seq, payload)
        return n


def start(spark: SparkSession, source_dir: str, state_dir: str, base: DataFrame,
          files_per_batch: int | None = None, available_now: bool = True
          ) -> tuple[StreamingQuery, ClientFileStream]:
    """Start the stream over line files arriving in ``source_dir``."""
    job = ClientFileStream(spark, state_dir, base)
    job.state()
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source_dir)
    writer = lines.writeStream.option("checkpointLocation", f"{state_dir.rstrip('/')}/_stream").foreachBatch(
        job.process
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), job
