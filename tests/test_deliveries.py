"""Delivered client files: parsing rules, quarantine reasons, merge and incremental load.

Every delivery below is made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardrisk import schema
from cardrisk.operators.merge import upsert
from cardrisk.plans.deliveries import IncrementalLoad
from cardrisk.sources import deliveries as parser

COLS = schema.CLIENT_COLUMNS
HEADER = ";".join(COLS)
Y_FIRST = ";".join(["Y"] + COLS[:-1])


def values(client_id, limit="50000", y="0", age="30"):
    v = {c: "0" for c in COLS}
    v.update(ID=str(client_id), LIMIT_BAL=limit, SEX="1", EDUCATION="2", MARRIAGE="1", AGE=age, Y=y)
    return v


def line(v, order=COLS):
    return ";".join(v[c] for c in order)


T0 = dt.datetime(2005, 10, 20, 8, 0, 0)
T1 = dt.datetime(2005, 10, 25, 9, 30, 0)
T2 = dt.datetime(2005, 11, 2, 7, 15, 0)


def delivery(name, received, texts):
    return [(name, i + 1, t, received) for i, t in enumerate(texts)]


def lines_frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, received_at timestamp")


@pytest.fixture()
def sample(spark):
    quoted = values(2)
    quoted["AGE"] = ' "41" '
    rows = (
        delivery("cc_extract_20051019_a.csv", T0, [
            HEADER,
            line(values(1)),                        # loaded
            line(quoted) + "\r",                    # quotes, spaces and a carriage return: loaded
            "   ",                                  # blank
            HEADER,                                 # header_repeat
            line(values(3)) + ";",                  # field_count (trailing delimiter)
            line(values(4, limit="20000,55")),      # bad_value (decimal comma)
            line(values(5, age="1.0")),             # bad_value (real in an int column)
            line({**values(6), "ID": ""}),          # bad_value (empty ID)
            line(values(7, limit="1e+05")),         # loaded, exponent
            line(values(8, y="")),                  # loaded, null Y
            line(values(9, age="99999999999")),     # bad_value (out of int range)
            line(values(10, limit="NaN")),          # bad_value
        ])
        + delivery("cc_extract_20051024_b.csv", T1, [
            "﻿" + Y_FIRST,                     # byte-order mark, Y first
            line(values(1, limit="70000", y="1"), ["Y"] + COLS[:-1]),
        ])
        + delivery("cc_extract_20051101_c.csv", T2, [
            HEADER.replace("PAY_0", "PAY_1"),       # header that cannot be bound
            line(values(11)),
        ])
    )
    return lines_frame(spark, rows)


def test_statuses(sample):
    parsed = parser.parse(sample)
    got = {(r.file_name[11:19], r.line_no): r.status for r in parsed.lines.collect()}
    a = "20051019"
    assert got[(a, 1)] == "header"
    assert [got[(a, i)] for i in range(2, 14)] == [
        "loaded", "loaded", "blank", "header_repeat", "field_count", "bad_value",
        "bad_value", "bad_value", "loaded", "loaded", "bad_value", "bad_value"]
    assert got[("20051024", 1)] == "header" and got[("20051024", 2)] == "loaded"
    assert got[("20051101", 1)] == got[("20051101", 2)] == "bad_header"


def test_loaded_values_bind_by_name(sample):
    loaded = {r.ID: r for r in parser.parse(sample).loaded.collect()}
    assert loaded[2].AGE == 41
    assert loaded[7].LIMIT_BAL == 100000.0
    assert loaded[8].Y is None
    b = [r for r in parser.parse(sample).loaded.collect() if r.file_name.endswith("b.csv")][0]
    assert (b.ID, b.LIMIT_BAL, b.Y) == (1, 70000.0, 1)


def test_every_line_accounted_for(sample):
    parsed = parser.parse(sample)
    audit = {r.file_name: r for r in parser.audit(parsed).collect()}
    for r in audit.values():
        assert r.n_loaded + r.n_rejected + (1 if r.header_ok else 0) == r.n_lines
    a = audit["cc_extract_20051019_a.csv"]
    assert (a.n_lines, a.n_loaded, a.header_ok, a.extract_date, a.lag_days) == (
        13, 4, True, dt.date(2005, 10, 19), 1)
    assert audit["cc_extract_20051101_c.csv"].header_ok is False
    quarantine = parsed.quarantine.collect()
    assert {q.reason for q in quarantine} == {"blank", "header_repeat", "field_count", "bad_value", "bad_header"}
    assert any(q.line.endswith(";") for q in quarantine if q.reason == "field_count")


def test_upsert_latest_arrival_wins(spark, sample):
    base = spark.createDataFrame(
        [(1, 10000.0), (1, 10000.0), (12, 30000.0)], "ID bigint, LIMIT_BAL double"
    ).select("ID", "LIMIT_BAL", *[F.lit(None).cast(schema.CLIENT_TYPES[c]).alias(c) for c in COLS[2:]])
    loaded = parser.parse(sample).loaded
    merged = {r.ID: r for r in upsert(base, loaded).collect()}
    assert merged[1].LIMIT_BAL == 70000.0 and merged[1].source == "cc_extract_20051024_b.csv"
    assert merged[12].source == "base" and merged[12].updated_at is None
    assert merged[8].Y is None
    assert len(merged) == len({1, 2, 7, 8, 12})


def test_upsert_does_not_depend_on_grouping(spark, sample):
    base = spark.createDataFrame([], schema.CLIENT_SCHEMA)
    loaded = parser.parse(sample).loaded
    at_once = sorted(map(tuple, upsert(base, loaded).collect()))
    step = base
    for name in sorted({r.file_name for r in loaded.collect()}, reverse=True):
        step = upsert(step, loaded.where(F.col("file_name") == name))
    assert sorted(map(tuple, step.collect())) == at_once


class Stop(Exception):
    pass


def test_incremental_load_survives_stops(spark, sample, scratch_dir):
    base = spark.createDataFrame([(1, 10000.0)], "ID bigint, LIMIT_BAL double").select(
        "ID", "LIMIT_BAL", *[F.lit(None).cast(schema.CLIENT_TYPES[c]).alias(c) for c in COLS[2:]])
    expected = sorted(map(tuple, upsert(base, parser.parse(sample).loaded).collect()))

    def stop_at(step):
        def hook(name):
            if name == step:
                raise Stop(step)
        return hook

    load = IncrementalLoad(spark, f"{scratch_dir}/state", base, sample, batch_size=1)
    with pytest.raises(Stop):
        load.run(after_step=stop_at("master_written"))
    # Nothing of the interrupted batch is visible.
    assert sorted(map(tuple, load.current().collect())) == sorted(map(tuple, upsert(
        base, parser.empty_loaded(spark)).collect()))
    assert load.run(max_batches=1) == 1
    with pytest.raises(Stop):
        IncrementalLoad(spark, f"{scratch_dir}/state", base, sample, batch_size=1).run(
            after_step=stop_at("batch_chosen"))
    resumed = IncrementalLoad(spark, f"{scratch_dir}/state", base, sample, batch_size=1)
    assert resumed.run() == 2
    assert resumed.run() == 0
    assert sorted(map(tuple, resumed.current().collect())) == expected
    assert resumed.quarantine().count() == parser.parse(sample).quarantine.count()


def test_salted_shuffle_join_matches_broadcast(sample):
    broadcast = parser.parse(sample).lines
    salted = parser.parse(sample, max_broadcast=0).lines
    assert "BroadcastHashJoin" not in salted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, broadcast.collect()), key=repr)
