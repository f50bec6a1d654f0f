"""Write web pages into WARC archives and read them back.

Pages are sorted into ranges by id, and each range is written by one task, into as many files as its compressed
size asks for. Every record is compressed by itself, so that a file can be read from many places. Payloads that
occur more than once are stored once; the others refer to them. The same pages always give the same files: the
ranges depend on the pages only, not on how Spark has divided them.

A task writes a file under a temporary name and renames it when it is complete, and files count only once a
manifest names them. So a lost task is repeated without harm, and readers never see half of an archive.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.llm.storage import read_table, small_or_shuffled, stored
from cardrisk.session import fresh_folder
from cardrisk.sources import commits

#: Smaller payloads are always stored again.
SHARED_BYTES = 100
#: Compressed bytes that are read together.
SEGMENT_BYTES = 8 << 20
#: Small tables are still divided into up to this many ranges, of this many bytes at least.
FEW_RANGES, SMALL_RANGE = 64, 4 << 20
#: Pages looked at for each range to find where it ends.
SAMPLED = 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "name string, begin long, length long, n_records long"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record with its headers; a revisit keeps the HTTP headers only."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if refers_to is None:
        block += payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Profile": None if refers_to is None else REVISIT, "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """What a record says, with its digests verified; ``payload`` is None for a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if f"sha256:{hashlib.sha256(block).hexdigest()}" != fields["WARC-Block-Digest"] or not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"page_id": page_id, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest, "refers_to": refers_to,
            "payload": None if revisit else payload}


class ArchiveFile:
    """One archive file that gets its name, with a checksum of its content, when it is complete."""

    def __init__(self, folder: str, stem: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.stem, self.temporary = stem, f"{self.folder}/.{stem}-{uuid.uuid4().hex}.tmp"
        self.out, self.checksum, self.size = self.files.open_output_stream(self.temporary, compression=None), hashlib.sha256(), 0
        self.segments = [[0, 0, 0]]  # begin, length, records

    def add(self, data: bytes) -> None:
        packed = gzip.compress(data, 6, mtime=0)
        if self.segments[-1][1] >= SEGMENT_BYTES:
            self.segments.append([self.size, 0, 0])
        self.out.write(packed)
        self.checksum.update(packed)
        self.size += len(packed)
        self.segments[-1][1] += len(packed)
        self.segments[-1][2] += 1

    def close(self) -> pa.RecordBatch:
        self.out.close()
        name = f"{self.stem}-{self.checksum.hexdigest()[:16]}.warc.gz"
        if self.files.get_file_info(f"{self.folder}/{name}").type == fs.FileType.NotFound:
            self.files.move(self.temporary, f"{self.folder}/{name}")
        else:  # an earlier attempt of this task has written the same
            self.files.delete_file(self.temporary)
        begins, lengths, counts = (list(x) for x in zip(*self.segments))
        return pa.RecordBatch.from_pydict({"name": [name] * len(begins), "begin": begins, "length": lengths, "n_records": counts})


def _range_ends(pages: DataFrame, range_bytes: int) -> np.ndarray:
    """Ids at which a new range begins, from a sample of pages by the hashes of their ids, which is always the same."""
    size = F.octet_length("payload") + 500
    rows, total = pages.agg(F.count("*"), F.sum(size)).first()
    n = max(1, -(-(total or 0) // range_bytes), min(FEW_RANGES, (total or 0) // SMALL_RANGE))
    if n == 1:
        return np.empty(0, np.int64)
    chance = F.shiftrightunsigned(F.xxhash64("page_id"), 11) / float(1 << 53)
    sample = sorted(pages.where(chance <= SAMPLED * n / rows).groupBy("page_id").agg(F.sum(size)).collect())
    reached = np.cumsum([size for _, size in sample])
    ends = np.searchsorted(reached, reached[-1] * np.arange(1, n) / n) if sample else []
    return np.unique(np.array([sample[k][0] for k in ends], np.int64))


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 256 << 20, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page (page_id, url, html) into a new folder that all executors share.

    Of equal payloads of ``SHARED_BYTES`` and more, the page with the smallest id gets a response record with the
    payload and the others revisit records that refer to it. A file is closed when it has ``file_bytes`` compressed
    bytes. A null html is an empty payload and a null url is left out; characters that a header cannot hold are percent-encoded.
    Repeated rows give repeated records, rows without a page_id none, and an empty table gives an empty archive.
    """
    if commits.latest(pages.sparkSession, folder):
        raise ValueError(f"{folder} already holds an archive")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    ends = _range_ends(pages, 8 * file_bytes)

    digests = stored(pages.where(F.octet_length("payload") >= SHARED_BYTES).select("page_id", "digest"), "payload-digests")
    first = stored(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to").drop("last"), "shared-payloads")
    revisits = digests.join(small_or_shuffled(first), "digest").where("page_id > refers_to").distinct()

    @F.pandas_udf("int")
    def range_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, page_id.to_numpy(), side="right"))

    # What a page refers to travels as a row of its own, which the sort puts in front of the page.
    rows = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(revisits, allowMissingColumns=True)
    rows = rows.withColumn("range", range_of("page_id")).repartitionById(len(ends) + 1, F.col("range")).sortWithinPartitions(
        "range", "page_id", "digest", F.col("payload").isNotNull(), "url")

    def write(batches):
        file, place, current, number = None, (None, None, None), None, 0
        for batch in batches:
            for row in (row for begin in range(0, batch.num_rows, 100) for row in batch.slice(begin, 100).to_pylist()):
                if row["payload"] is None:
                    place = row["page_id"], row["digest"], row["refers_to"]
                    continue
                if file and (row["range"] != current or file.size >= file_bytes):
                    yield file.close()
                    file = None
                if row["range"] != current:
                    current, number = row["range"], 0
                if not file:
                    file, number = ArchiveFile(folder, f"pages-{current:06d}-{number:04d}"), number + 1
                refers_to = place[2] if place[:2] == (row["page_id"], row["digest"]) else None
                file.add(record(row["page_id"], row["url"], row["payload"], row["digest"], refers_to, date))
        if file:
            yield file.close()

    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    manifest = f"{folder}/manifest-{uuid.uuid4().hex}"
    rows.mapInArrow(write, MANIFEST).write.parquet(manifest)
    commits.commit(pages.sparkSession, folder, 1, {"manifest": manifest})


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of a written archive: page_id, url, record_type, payload_bytes, payload_digest, refers_to and payload.

    Digests are verified. ``payload`` is null for revisits, and for all records without ``payloads``.
    """
    manifest = spark.read.schema(MANIFEST).parquet(commits.latest(spark, folder)[1]["manifest"])
    segments = manifest.repartition(max(1, manifest.count()), "name", "begin")

    def read(batches):
        files, path = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for segment in batch.to_pylist():
                found = []
                with files.open_input_file(f"{path}/{segment['name']}") as file:
                    file.seek(segment["begin"])
                    for data in members(file, segment["length"]):
                        found.append(parsed(data) if payloads else {**parsed(data), "payload": None})
                        if len(found) == 1000:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    return segments.mapInArrow(read, RECORDS)


def members(file, length: int):
    """The contents of the compressed members in the next ``length`` bytes."""
    left, data = length, b""
    while left or data:
        unpacked, parts = zlib.decompressobj(31), []
        while not unpacked.eof:
            if not data:
                data = file.read(min(left, 1 << 16))
                left -= len(data)
                if not data:
                    raise ValueError("an archive ends inside a record")
            parts.append(unpacked.decompress(data))
            data = unpacked.unused_data
        yield b"".join(parts)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into archives, and list the records that are read back from them."""
    folder = fresh_folder(spark, "web-archive")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
