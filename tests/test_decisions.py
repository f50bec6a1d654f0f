"""Decision jobs against plain recomputation, and the merge rules they rely on."""

import math

import pytest
from pyspark.sql import functions as F

from cardrisk import schema
from cardrisk.operators import association, correlation, history, segments
from cardrisk.operators.merge import base_rows, upsert
from cardrisk.plans import decisions, deliveries
from cardrisk.sources import commits
from cardrisk.sources import deliveries as parser
from test_deliveries import HEADER, T0, T1, T2, delivery, line, lines_frame, values
from test_tiny import TINY, frame


def test_information_value_of_small_table(spark):
    clients = frame(spark, TINY)
    got = {r.feature: r for r in association.information_value(clients, ["SEX", "EDUCATION"], "Y").collect()}
    # Sex: defaulters 2 men and 1 woman, others 1 man and 4 women.
    cells = [((2 + 0.5) / 4, (1 + 0.5) / 6), ((1 + 0.5) / 4, (4 + 0.5) / 6)]
    assert got["SEX"].iv == pytest.approx(sum((p - q) * math.log(p / q) for p, q in cells))
    assert got["SEX"].n_groups == 2 and got["EDUCATION"].n_groups == 5
    one_class = association.information_value(clients.where("Y = 1"), ["SEX", "AGE"], "Y").collect()
    assert [(r.iv, r["rank"]) for r in one_class] == [(None, 1), (None, 1)]


def test_history_ends_with_the_merged_table(spark, odd):
    versions = decisions.client_version_history(spark, odd)
    merged = deliveries.client_master_upsert(spark, odd)
    last = versions.where("valid_to is null").select(schema.CLIENT_COLUMNS)
    expected = merged.select(schema.CLIENT_COLUMNS)
    assert last.exceptAll(expected).count() == 0 and expected.exceptAll(last).count() == 0
    assert versions.groupBy("ID").agg((F.max("version") == F.count("*")).alias("ok")).where("not ok").count() == 0


# The deliveries below are made up for the test.
def arriving(spark):
    return lines_frame(spark, delivery("a.csv", T0, [HEADER, line(values(1, limit="111")), line(values(9))])
                       + delivery("b.csv", T1, [HEADER, line(values(1, limit="222"))])
                       + delivery("c.csv", T2, [HEADER, line(values(1, limit="333")), line(values(1, limit="999"))]))


def test_an_older_delivery_never_wins_when_merged_later(spark):
    base = frame(spark, TINY)
    loaded = parser.parse(arriving(spark)).loaded
    merged = base_rows(base)
    # The newest delivery first, in two parts with its last line first, then the older ones.
    for part in ("file_name = 'c.csv' and line_no = 3", "file_name = 'c.csv' and line_no = 2", "file_name = 'a.csv'", "file_name = 'b.csv'"):
        merged = upsert(merged, loaded.where(part), keep_line_no=True)
    got, expected = merged.drop("line_no"), upsert(base, loaded)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.where("ID = 1").first().LIMIT_BAL == 999


def test_history_and_scorecard_worked_out_by_hand(spark, scratch_dir):
    frame(spark, TINY).write.parquet(f"{scratch_dir}/card_clients.parquet")
    arriving(spark).write.parquet(f"{scratch_dir}/client_file_lines.parquet")
    versions = decisions.client_version_history(spark, scratch_dir).where("ID in (1, 2, 9)").orderBy("ID", "version").collect()
    assert [(r.ID, r.version, r.LIMIT_BAL, r.valid_from, r.valid_to, r.source) for r in versions] == [
        (1, 1, 20000.0, None, T0, "base"), (1, 2, 111.0, T0, T1, "a.csv"), (1, 3, 222.0, T1, T2, "b.csv"), (1, 4, 999.0, T2, None, "c.csv"),
        (2, 1, 120000.0, None, None, "base"), (9, 1, 50000.0, T0, None, "a.csv")]

    # Two of the eight known clients default, so 100 average clients are 25 defaulters and 75 others.
    applicant, = decisions.application_scorecard(spark, scratch_dir).collect()
    alike = (1 + 25) / (2 + 75) * 3  # one defaulter and two others have the same sex, education or marriage
    same_limit, same_age = (1 + 25) / 75 * 3, 25 / (1 + 75) * 3
    assert applicant.ID == 9
    assert (applicant.sex_factor, applicant.education_factor, applicant.marriage_factor) == pytest.approx((alike, alike, alike))
    assert (applicant.limit_factor, applicant.age_factor) == pytest.approx((same_limit, same_age))
    odds = alike ** 3 * same_limit * same_age / 3
    assert applicant.default_probability == pytest.approx(odds / (1 + odds))


def test_drift_worked_out_by_hand(spark):
    before = frame(spark, TINY)
    # Client 1 leaves, client 2 defaults, and client 8 turns out to be of another sex.
    after = before.where("ID != 1").withColumn("Y", F.when(F.col("ID") == 2, 1).otherwise(F.col("Y"))).withColumn(
        "SEX", F.when(F.col("ID") == 8, 3).otherwise(F.col("SEX")))
    rows = {r.value: r for r in association.default_rate_drift(before, after, ["SEX"], "Y").collect()}
    assert {v: (r.n_clients_before, r.n_defaults_before, r.n_clients_after, r.n_defaults_after) for v, r in rows.items() if v != 3} == {
        1: (3, 2, 1, 1), 2: (5, 1, 5, 2)}
    assert (rows[1].rate_change, rows[2].rate_change) == pytest.approx((1 / 3, 0.2))
    assert (rows[3].n_clients_before, rows[3].n_clients_after, rows[3].default_rate_before, rows[3].rate_change) == (0, 1, None, None)


def test_the_load_resumes_on_its_own_state(spark, scratch_dir):
    frame(spark, TINY).write.parquet(f"{scratch_dir}/card_clients.parquet")
    lines = arriving(spark)
    lines.where("file_name != 'c.csv'").write.parquet(f"{scratch_dir}/client_file_lines.parquet")
    first = deliveries.resumable_load(spark, scratch_dir, batch_size=1)
    assert first.run(max_batches=1) == 1
    assert deliveries.client_load_restart(spark, scratch_dir).where("ID = 1").first().LIMIT_BAL == 222
    lines.where("file_name = 'c.csv'").write.mode("append").parquet(f"{scratch_dir}/client_file_lines.parquet")
    assert deliveries.client_load_restart(spark, scratch_dir).where("ID = 1").first().LIMIT_BAL == 999
    applied = spark.read.parquet(*commits.history(spark, first.state_dir, "applied"))
    assert applied.count() == applied.distinct().count() == 3


def test_stray_line_breaks_are_no_numbers(spark):
    rows = delivery("a.csv", T0, [HEADER, line(values(1)) + "\r", line(values(2)) + "\r\r", line(values(3)) + "\n"])
    status = {r.line_no: r.status for r in parser.parse(lines_frame(spark, rows)).lines.collect()}
    assert status == {1: "header", 2: "loaded", 3: "bad_value", 4: "bad_value"}
