import io
from contextlib import redirect_stdout
from datetime import datetime

import pytest

from cardrisk.operators import linkage
from cardrisk.operators.merge import _as_master, upsert, upsert_touched
from cardrisk.operators.quality import dedup_clients
from cardrisk.operators.timeline import records_as_of

ROWS = [(1, 5.0), (2, None), (2, None), (3, 7.0), (3, 7.0), (3, 7.0), (None, None), (None, None), (-4, 0.0)]


def plan_of(df) -> str:
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()


@pytest.mark.parametrize("most", [10, 1])
def test_one_row_per_key_whether_or_not_repeated_keys_are_broadcast(spark, most):
    df = spark.createDataFrame(ROWS, "ID long, amount double")
    kept = dedup_clients(df, "ID", max_broadcast=most)
    assert kept.columns == ["ID", "amount"]
    assert sorted(map(tuple, kept.collect())) == [(-4, 0.0), (1, 5.0), (2, None), (3, 7.0)]


def test_lines_with_a_key_of_their_own_are_not_shuffled(spark):
    plan = plan_of(dedup_clients(spark.createDataFrame(ROWS, "ID long, amount double"), "ID"))
    single, copies = plan.split("LeftAnti")
    assert "hashpartitioning" not in single and "hashpartitioning(ID" in copies


@pytest.mark.parametrize("most", [100, 0])
def test_merging_touched_rows_equals_merging_all(spark, most):
    def rows(*found):
        return spark.createDataFrame(found, "ID long, Y int, file_name string, received_at timestamp, line_no long")

    base = _as_master(spark.createDataFrame([(1, 0), (2, 1), (3, None)], "ID long, Y int"), ["ID", "Y"])
    newer = rows((2, 5, "b", datetime(2005, 11, 2), 2), (9, 7, "b", datetime(2005, 11, 2), 3))
    older = rows((2, 4, "a", datetime(2005, 10, 9), 2), (3, 6, "a", datetime(2005, 10, 9), 3), (3, None, "a", datetime(2005, 10, 9), 4))
    step = expected = base
    for updates in (newer, older):
        step = upsert_touched(step, updates, updates.select("ID").distinct(), columns=["ID", "Y"], max_broadcast=most)
        expected = upsert(expected, updates, columns=["ID", "Y"], keep_line_no=True)
    assert sorted(step.collect()) == sorted(expected.collect())
    assert {r.ID: r.Y for r in step.collect()} == {1: 0, 2: 5, 3: None, 9: 7}


def test_clients_without_an_update_are_not_shuffled(spark):
    master = _as_master(spark.createDataFrame([(1, 0), (2, 1)], "ID long, Y int"), ["ID", "Y"])
    updates = spark.createDataFrame([(2, 5, "b", datetime(2005, 11, 2), 2)], "ID long, Y int, file_name string, received_at timestamp, line_no long")
    plan = plan_of(upsert_touched(master, updates, updates.select("ID").distinct(), columns=["ID", "Y"]))
    assert "BroadcastHashJoin" in plan.split("LeftAnti")[0].splitlines()[-1]


def test_only_outdated_versions_are_compared_with_todays(spark):
    days = [datetime(2005, 10, d) for d in (5, 10, 20)]
    versions = spark.createDataFrame([(1, 1, None, None, 5), (2, 1, None, days[1], 6), (2, 2, days[1], None, 7), (3, 1, days[2], None, 8)],
                                     "ID long, version int, valid_from timestamp, valid_to timestamp, Y int")
    moments = spark.createDataFrame([(1, days[0]), (2, days[0]), (2, days[1]), (3, days[0])], "ID long, at timestamp")
    found = records_as_of(moments, versions, "ID", "at", ["Y"])
    assert sorted((r.ID, r["at"].day, r.Y, r.n_corrected) for r in found.collect() if r.Y) == [(1, 5, 5, 0), (2, 5, 6, 1), (2, 10, 7, 0)]
    assert [r.n_corrected for r in found.where("ID = 3").collect()] == [None]
    assert "isnotnull(valid_from" in plan_of(found)


def test_many_pairs_of_rows_are_compared_in_one_query(spark, monkeypatch):
    written = []
    keep = linkage._written
    monkeypatch.setattr(linkage, "_written", lambda df, purpose: written.append(purpose) or keep(df, purpose))
    monkeypatch.setattr(linkage, "MAX_BROADCAST_PAIRS", 0)
    df = spark.createDataFrame([(k, *[float(k // 2 * 10 + c) for c in range(6)]) for k in range(1, 7)], "id long, a double, b double, c double, d double, e double, f double")
    found = linkage.agreeing_rows(df, "id", list("abcdef"), 6)
    assert sorted(map(tuple, found.collect())) == [(2, 3, 6), (4, 5, 6)]
    assert written == ["shared_values", "rows_to_compare"]
