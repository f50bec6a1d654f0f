"""Default rates per attribute value, kept current as client lines arrive as files.

A Structured Streaming aggregation: arriving lines are stacked into (feature,
value) pairs and counted in Spark's state store, which the checkpoint makes
exactly-once across restarts, so no line is dropped for arriving late and none
is counted twice. After each micro-batch the complete result (one row per
feature value, small) is written to a new folder and published with a commit
marker named by the batch id; a replayed batch finds its marker and is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk import schema
from cardrisk.functions.stats import rate
from cardrisk.sources import commits


def stacked_counts(lines: DataFrame, features: list[str], target: str) -> DataFrame:
    """Clients (non-null target) and defaulters per (feature, value); works on streams."""
    long = lines.select(
        F.col(target).alias("_y"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for c in features
        ])),
    )
    return long.groupBy("feature", "value").agg(
        F.count("_y").alias("n_clients"), F.sum("_y").cast("bigint").alias("n_defaults")
    )


def _publisher(output_root: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = commits.latest(spark, output_root)
        if found is not None and found[0] >= batch_id:
            return
        path = f"{output_root.rstrip('/')}/snapshots/b{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        result = batch.withColumn("default_rate", rate("n_defaults", "n_clients"))
        result.write.mode("errorifexists").parquet(path)
        commits.commit(spark, output_root, batch_id, {"result": path})

    return publish


def start(spark: SparkSession, source_dir: str, output_root: str, checkpoint_dir: str,
          features: list[str] | None = None, target: str = schema.TARGET,
          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet client files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema.CLIENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = schema.conform(reader.parquet(source_dir))
    counts = stacked_counts(lines, features or schema.BREAKDOWN_FEATURES, target)
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publisher(output_root))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current(spark: SparkSession, output_root: str) -> DataFrame:
    """The last published result table."""
    found = commits.latest(spark, output_root)
    if found is None:
        raise FileNotFoundError(f"no published result under {output_root}")
    return spark.read.parquet(found[1]["result"])
