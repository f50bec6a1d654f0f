"""Studies and delivery checks against plain recomputation. Clients and deliveries written here are made up for the tests."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from cardrisk import schema
from cardrisk.operators import comparison, correlation, courses, linkage, timeline
from cardrisk.plans import decisions, deliveries
from test_deliveries import HEADER, T0, T1, T2, delivery, line, lines_frame, values
from test_tiny import TINY, frame


def test_partial_correlations_match_regressions(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 5)) * [1, 100, 1e-3, 1, 1] + [0, 1e6, 0, 3, 0]
    x[:, 1] += 50 * x[:, 0]
    x[:, 4] = x[:, 0] + x[:, 3]  # has nothing of its own, and leaves the two nothing
    names = ["a", "b", "c", "d", "e", "fixed"]
    rows = [(*map(float, row), 7.0) for row in x] + [(None, *[1.0] * 5)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))

    def left(column, others):
        design = np.column_stack([np.ones(300), x[:, others]])
        return x[:, column] - design @ np.linalg.lstsq(design, x[:, column], rcond=None)[0]

    four = {(r.feature_a, r.feature_b): r for r in correlation.partial_correlations(df, names[:4]).collect()}
    for a, b in combinations(range(4), 2):
        others = [k for k in range(4) if k not in (a, b)]
        assert four[names[a], names[b]].partial_corr == pytest.approx(np.corrcoef(left(a, others), left(b, others))[0, 1], abs=1e-6)
        assert four[names[a], names[b]].corr == pytest.approx(np.corrcoef(x[:, a], x[:, b])[0, 1], abs=1e-6)
    every = {(r.feature_a, r.feature_b): r for r in correlation.partial_correlations(df, names).collect()}
    assert every["a", "b"].partial_corr is None and every["a", "fixed"].corr is None and every["b", "c"].partial_corr is not None
    none = correlation.partial_correlations(df.where("a is null"), names).collect()
    assert len(none) == 15 and all(r.corr is None and r.partial_corr is None for r in none)


def test_forecast_matches_matrix_power(spark):
    moves = spark.createDataFrame([(5, 0, 1, 30), (6, 0, 1, 10), (5, 0, 0, 60), (5, 1, 2, 5), (6, 1, 0, 15)], "month_no int, from_status int, to_status int, n_clients long")
    start = spark.createDataFrame([(0, 70), (1, 20), (9, 10)], "status int, n_september long")
    chance = np.array([[0.6, 0.4, 0, 0], [0.75, 0, 0.25, 0], [0, 0, 1, 0], [0, 0, 0, 1]])
    got = {(r.month_no, r.status): r for r in courses.status_forecast(moves, start, [10, 11, 12]).collect()}
    assert len(got) == 12
    for month in (10, 11, 12):
        expected = np.array([70, 20, 0, 10]) @ np.linalg.matrix_power(chance, month - 9)
        for status, n in zip((0, 1, 2, 9), expected):
            assert got[month, status].expected_clients == pytest.approx(n) and got[month, status].share == pytest.approx(n / 100)
    assert got[12, 2].n_september == 0
    assert all(r.share is None for r in courses.status_forecast(moves, start.where("false"), [10]).collect())


def test_shift_matches_distributions(spark):
    rng = random.Random(8)
    known = [(rng.choice([None, *range(9)]), 5.0) for _ in range(500)]
    new = [("a", rng.choice([None, 2, 3, 20]), None) for _ in range(90)] + [("b", k, 5.0) for k, _ in known] + [("c", -1, 7.0)]
    columns = "x double, y double"
    known_df = spark.createDataFrame([(None if x is None else float(x), y) for x, y in known], columns)
    new_df = spark.createDataFrame([(f, None if x is None else float(x), y) for f, x, y in new], "file string, " + columns)
    got = {(r.file, r.feature): r for r in comparison.distribution_shift(new_df.repartition(3), known_df, ["file"], ["x", "y"]).collect()}
    assert len(got) == 6
    own = sorted(x for x, _ in known if x is not None)
    delivered = sorted(x for f, x, _ in new if f == "a" and x is not None)
    expected = max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in delivered) / len(delivered)) for x in range(-1, 22))
    assert got["a", "x"].distance == pytest.approx(expected) and got["a", "x"].n_values == len(delivered)
    assert got["a", "x"].null_share == pytest.approx(1 - len(delivered) / 90) and got["a", "x"].known_null_share == pytest.approx(1 - len(own) / 500)
    assert got["a", "y"].distance is None and got["a", "y"].null_share == 1.0
    assert got["b", "x"].distance == got["b", "y"].distance == 0.0 and got["c", "x"].distance == got["c", "y"].distance == 1.0
    nothing = comparison.distribution_shift(new_df, known_df.where("false"), ["file"], ["x", "y"]).collect()
    assert len(nothing) == 6 and all(r.distance is None and r.known_null_share is None for r in nothing)


@pytest.mark.parametrize("most", [200, 2])
def test_agreeing_rows_match_all_pairs(spark, most, monkeypatch):
    monkeypatch.setattr(linkage, "MOST_COMPARED", most)  # a small limit asks for a second pair of values
    rng = random.Random(9)
    data = [[rng.choice([None, 0.0, 1.0, 1.0, 2.0]) for _ in range(12)] for _ in range(90)] + [[0.0] * 12, [0.0] * 12, [None] * 12]
    names = [f"c{k}" for k in range(12)]
    df = spark.createDataFrame([(k, *row) for k, row in enumerate(data)], "id long, " + ", ".join(f"{n} double" for n in names))
    same = {(a, b): sum(x == y and bool(x) for x, y in zip(data[a], data[b])) for a, b in combinations(range(len(data)), 2)}
    got = {(r.id_a, r.id_b): r.n_equal for r in linkage.agreeing_rows(df, "id", names, 6).collect()}
    assert got == {pair: n for pair, n in same.items() if n >= 6} and len(got) > 20


def test_records_as_of_hand_written_moments(spark):
    def day(n):
        return dt.datetime(2005, 10, n)

    versions = spark.createDataFrame([(1, 1, None, day(5), "a", None), (1, 2, day(5), day(9), "b", 3), (1, 3, day(9), None, "b", 4), (2, 1, day(7), None, "z", 1)],
                                     "ID long, version int, valid_from timestamp, valid_to timestamp, x string, n int")
    moments = spark.createDataFrame([(1, day(1)), (1, day(5)), (1, day(8)), (1, day(30)), (2, day(6)), (2, day(7)), (3, day(7))], "ID long, at timestamp")
    got = {(r.ID, r["at"].day): (r.version, r.x, r.n, r.n_corrected) for r in timeline.records_as_of(moments, versions, "ID", "at", ["x", "n"]).collect()}
    assert got == {(1, 1): (1, "a", None, 2), (1, 5): (2, "b", 3, 1), (1, 8): (2, "b", 3, 1), (1, 30): (3, "b", 4, 0),
                   (2, 6): (None, None, None, None), (2, 7): (1, "z", 1, 0), (3, 7): (None, None, None, None)}


@pytest.fixture(scope="module")
def small_bank(spark, tmp_path_factory):
    """Eight clients; deliveries that correct client 1 twice, the older extract last, and bring clients 21 and 22."""
    folder = str(tmp_path_factory.mktemp("bank"))
    frame(spark, TINY).write.parquet(f"{folder}/card_clients.parquet")
    rows = (delivery("cc_extract_20051020.csv", T0, [HEADER, line(values(1, limit="111", y="1")), line(values(21, limit="20000", y="1", age="24")), line(values(3, limit="5"))])
            + delivery("cc_extract_20051011.csv", T1, [HEADER, line(values(1, limit="222", y="1")), line(values(22, limit="7", y="0", age="99"))])
            + delivery("undated.csv", T2, [HEADER, line(values(3, limit="5"))]))
    lines_frame(spark, rows).write.parquet(f"{folder}/client_file_lines.parquet")
    return folder


def test_late_deliveries_do_not_keep_newer_records(spark, small_bank):
    got = {r.ID: r for r in deliveries.late_overwrites(spark, small_bank).collect()}
    assert set(got) == {1, 3}
    assert (got[1].LIMIT_BAL, got[1].extract_date, got[1].source) == (111.0, dt.date(2005, 10, 20), "cc_extract_20051020.csv")
    assert (got[1].replaced_extract_date, got[1].replaced_source) == (dt.date(2005, 10, 11), "cc_extract_20051011.csv")
    assert (got[3].replaced_extract_date, got[3].replaced_source) == (None, "undated.csv")


def test_versions_carry_their_times(spark, small_bank):
    got = [(r.ID, r.version, r.LIMIT_BAL, r.valid_from, r.valid_to, r.source) for r in decisions.client_version_history(spark, small_bank).where("ID in (1, 3, 21)").orderBy("ID", "version").collect()]
    assert got == [
        (1, 1, 20000.0, None, T0, "base"), (1, 2, 111.0, T0, T1, "cc_extract_20051020.csv"), (1, 3, 222.0, T1, None, "cc_extract_20051011.csv"),
        (3, 1, 90000.0, None, T0, "base"), (3, 2, 5.0, T0, None, "cc_extract_20051020.csv"), (21, 1, 20000.0, T0, None, "cc_extract_20051020.csv")]


def test_scorecard_factors_by_hand(spark, small_bank):
    # Known clients after the merge: 1, 4 and 7 default, the other five do not.
    def factor(d, o):
        return (d + 100 * 3 / 8) / (o + 100 * 5 / 8) / (3 / 5)

    got = {r.ID: r for r in decisions.application_scorecard(spark, small_bank).collect()}
    assert set(got) == {21, 22}
    assert got[21].limit_factor == got[22].limit_factor == 1.0 and got[22].age_factor == 1.0  # values that no known client has
    assert got[21].sex_factor == pytest.approx(factor(2, 2)) and got[21].age_factor == pytest.approx(factor(0, 1))
    w = 3 / 5 * got[21].sex_factor * got[21].education_factor * got[21].marriage_factor * got[21].age_factor
    assert got[21].default_probability == pytest.approx(w / (1 + w))


def test_drift_by_hand(spark, small_bank):
    got = {(r.feature, r.value): tuple(r)[2:] for r in decisions.default_rate_drift(spark, small_bank).collect()}
    assert got["LIMIT_BAL", 20000.0] == (1, 1, 1.0, 1, 1, 1.0, 0.0) and got["LIMIT_BAL", 222.0] == (0, None, None, 1, 1, 1.0, None)
    assert got["AGE", 24.0] == (2, 1, 0.5, 2, 1, 0.5, 0.0) and got["SEX", 2.0] == (5, 1, 0.2, 4, 1, 0.25, pytest.approx(0.05))


def test_cutoffs_match_the_scores(spark, odd):
    applicants = [r for r in decisions.scored_applicants(spark, odd).collect() if r.default_probability is not None]
    got = {r.cutoff: tuple(r)[1:] for r in decisions.approval_cutoffs(spark, odd).collect()}
    assert len(got) == 101 and got[100][0] == len(applicants) > 0
    for cutoff, row in got.items():
        granted = [r for r in applicants if r.default_probability <= cutoff / 100]
        known = [r for r in granted if r.Y in (0, 1)]
        denied = [r for r in applicants if r.default_probability > cutoff / 100]
        assert row[:3] == (len(granted), sum(r.Y == 1 for r in granted), sum(r.Y == 0 for r in denied))
        assert row[3:] == ((None, None) if not known else pytest.approx((np.mean([r.Y for r in known]), np.mean([r.default_probability for r in known]))))
