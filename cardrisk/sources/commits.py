"""Atomic commit markers for jobs that publish several written tables at once.

A job writes its tables into fresh folders, then publishes them by creating one
small marker file under ``<root>/_commits``: the marker is written to a hidden
temporary name and renamed into place, which Hadoop file systems (HDFS, local)
do atomically. Readers only ever follow the newest marker, so a job that stops
half-way leaves the previous state readable and unchanged.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _name(seq: int) -> str:
    return f"{seq:010d}.json"


def commit(spark: SparkSession, root: str, seq: int, payload: dict) -> None:
    """Publish ``payload`` as commit ``seq``; fails if that commit already exists."""
    folder = f"{root.rstrip('/')}/{COMMITS}"
    fs, target = _fs(spark, f"{folder}/{_name(seq)}")
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{uuid.uuid4().hex}.tmp")
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or not fs.rename(tmp, target):
        raise RuntimeError(f"commit {seq} under {root} already exists")


def latest(spark: SparkSession, root: str) -> tuple[int, dict] | None:
    """The newest published commit as (seq, payload), or None before the first."""
    folder = f"{root.rstrip('/')}/{COMMITS}"
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return None
    seqs = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".json") and not name.startswith("."):
            seqs.append(int(name[:-5]))
    if not seqs:
        return None
    seq = max(seqs)
    _, target = _fs(spark, f"{folder}/{_name(seq)}")
    stream = fs.open(target)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        text = "".join(iter(reader.readLine, None))
    finally:
        stream.close()
    return seq, json.loads(text)


def history(spark: SparkSession, root: str, field: str) -> list[str]:
    """The non-null values of one field over all commits, oldest first.

    Each commit names only what it added, so markers stay small however many there are.
    """
    found = spark.read.schema(f"`{field}` string").json(f"{root.rstrip('/')}/{COMMITS}/*.json")
    rows = found.select(field, "_metadata.file_name").where(f"`{field}` is not null").collect()
    return [value for value, _ in sorted(rows, key=lambda row: row[1])]
