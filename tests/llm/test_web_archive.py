"""Web archives: everything that is written comes back. The pages are made up for the tests."""

import gzip
import hashlib
import os
import random

import pytest

from cardrisk.llm import web_archive
from cardrisk.sources import commits

PAGES = "page_id long, url string, html string, digest string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    htmls = ["<p>" + "".join(rng.choices("abcdefg é\n", k=rng.choice([10, 99, 101, 3000]))) for _ in range(60)]
    found = [(rng.randrange(10**6) * 2, f"http://a.org/{k} ü%20", rng.choice(htmls), "x") for k in range(400)]
    return [*{row[0]: row for row in found}.values(), (1, None, None, "x"), (3, "http://b.org/\r\nX: y", "", None), (5, "", "é" * 50, ""), (-7, "u", "é" * 50, ""),
            (9, "u", "short", ""), (11, "u", "short", "")]


def expected(rows):
    """What must come back: the smallest id of equal payloads of 100 bytes keeps the payload."""
    first = {}
    for page_id, _, html, _ in rows:
        first[html] = min(page_id, first.get(html, page_id))
    out = {}
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != page_id
        out[page_id] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None, None if again else data)
    return out


def files_of(folder):
    return {name: open(f"{folder}/{name}", "rb").read() for name in sorted(os.listdir(folder)) if name.endswith(".gz")}


def test_archives_give_back_all_pages(spark, rows, scratch_dir, monkeypatch):
    monkeypatch.setattr(web_archive, "SEGMENT_BYTES", 4000)
    pages = spark.createDataFrame(rows, PAGES)
    web_archive.write_archives(pages.repartition(5), f"{scratch_dir}/a", file_bytes=9000)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) or (None if r.record_type == "revisit" else b""))
           for r in web_archive.read_archives(spark, f"{scratch_dir}/a").collect()}
    assert got == expected(rows) and sum(r[2] == "revisit" for r in got.values()) > 50
    files = files_of(f"{scratch_dir}/a")
    assert len(files) > 5 and all(len(data) < 9000 + 4000 for data in files.values())
    records = b"".join(map(gzip.decompress, files.values()))
    assert records.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows) and b"\r\nX: y" not in records
    web_archive.write_archives(pages.repartition(2), f"{scratch_dir}/b", file_bytes=9000)
    assert files_of(f"{scratch_dir}/b") == files  # however the pages are divided
    assert not [name for name in os.listdir(f"{scratch_dir}/a") if name.endswith(".tmp")]


def test_files_without_manifest_do_not_count(spark, rows, scratch_dir):
    web_archive.write_archives(spark.createDataFrame(rows[:30], PAGES), f"{scratch_dir}/a")
    with open(f"{scratch_dir}/a/pages-000009-0000-left.warc.gz", "wb") as file:
        file.write(b"left behind by a lost task")
    assert web_archive.read_archives(spark, f"{scratch_dir}/a").count() == 30
    with pytest.raises(ValueError):  # an archive is written once
        web_archive.write_archives(spark.createDataFrame(rows[:3], PAGES), f"{scratch_dir}/a")


def test_damage_is_noticed(spark, rows, scratch_dir):
    data = web_archive.record(1, "http://a.org", b"text", hashlib.sha256(b"text").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert web_archive.parsed(data)["payload"] == b"text"
    with pytest.raises(ValueError):
        web_archive.parsed(data.replace(b"\r\n\r\ntext", b"\r\n\r\ntaxt"))


def test_empty_tables_and_repeated_rows(spark, rows, scratch_dir):
    pages = spark.createDataFrame(rows, PAGES)
    web_archive.write_archives(pages.where("false"), f"{scratch_dir}/none")
    assert web_archive.read_archives(spark, f"{scratch_dir}/none").count() == 0
    twice = pages.union(pages).union(spark.createDataFrame([(None, "u", "text", "")], PAGES))
    web_archive.write_archives(twice, f"{scratch_dir}/twice")
    found = web_archive.read_archives(spark, f"{scratch_dir}/twice")
    assert found.count() == 2 * len(rows) and found.distinct().count() == len(rows)
    assert commits.latest(spark, f"{scratch_dir}/twice")[0] == 1
