"""Golden values on eight hand-written client lines, and the edge cases around them.

The rows are made up for the test; they cover ages 59 and 60, undocumented codes,
a negative statement and a statement above the limit.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk import schema
from cardrisk.operators import correlation, profiles, quality, segments, summary
from cardrisk.operators.history import rename_months

TINY = [
    (1, 20000, 1, 2, 1, 24, 2, 2, 1, 0, 0, -1, 9000, 8000, 7000, 6000, 5000, 4000, 0, 0, 500, 600, 700, 4000, 1),
    (2, 120000, 2, 1, 2, 24, -1, -1, -1, -1, -1, -1, 3000, 2500, 2000, 1500, 1000, 500, 2500, 2000, 1500, 1000, 500, 400, 0),
    (3, 90000, 2, 2, 2, 35, 0, 0, 0, 0, 0, 0, 30000, 28000, 26000, 24000, 22000, 20000, 1500, 1400, 1300, 1200, 1100, 1000, 0),
    (4, 50000, 1, 3, 1, 59, 3, 2, 2, 1, 0, 0, 52000, 49000, 47000, 45000, 40000, 38000, 0, 1000, 0, 0, 2000, 2000, 1),
    (5, 300000, 2, 1, 1, 60, -2, -2, -2, -2, -2, -2, 0, 0, -200, -200, 0, 0, 0, 0, 0, 200, 0, 0, 0),
    (6, 200000, 2, 4, 0, 35, -1, 0, 0, -1, -2, -2, 12000, 15000, 9000, 4000, 0, 0, 15000, 3000, 1000, 0, 0, 0, 0),
    (7, 30000, 2, 2, 3, 72, 1, 0, 0, 0, -1, -1, 25000, 24000, 20000, 10000, 3000, 2000, 0, 900, 800, 3000, 2000, 1000, 1),
    (8, 150000, 1, 0, 2, 41, 1, -1, -1, 0, 0, 0, 7000, 6000, 8000, 9000, 9500, 9900, 0, 8000, 9000, 700, 600, 500, 0),
]


def frame(spark, rows):
    typed = []
    for r in rows:
        typed.append(tuple(
            None if v is None else (float(v) if isinstance(t, T.DoubleType) else int(v))
            for v, t in zip(r, schema.CLIENT_TYPES.values())
        ))
    return spark.createDataFrame(typed, schema.CLIENT_SCHEMA)


@pytest.fixture()
def tiny(spark):
    return frame(spark, TINY)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_age_summary(tiny):
    (feature, n, mean, sd, lo, hi), = rows(summary.describe(tiny, ["AGE"]))
    assert (feature, n, mean, lo, hi) == ("AGE", 8, 43.75, 24.0, 72.0)
    assert sd == pytest.approx(17.870566, abs=1e-6)


def test_target_distribution(tiny):
    assert rows(summary.value_counts(tiny, "Y", "y")) == [(1, 3), (0, 5)]


def test_defaults_by_segment(tiny):
    assert rows(segments.default_counts(tiny, "SEX", "Y")) == [(1, 3, 2), (2, 5, 1)]
    assert rows(segments.default_counts(tiny, "EDUCATION", "Y")) == [
        (0, 1, 0), (1, 2, 0), (2, 3, 2), (3, 1, 1), (4, 1, 0)]
    assert rows(segments.default_counts(tiny, "MARRIAGE", "Y")) == [
        (0, 1, 0), (1, 3, 2), (2, 3, 0), (3, 1, 1)]
    assert rows(segments.default_counts(tiny, "PAY_0", "Y", "pay_sep")) == [
        (-2, 1, 0), (-1, 2, 0), (0, 1, 0), (1, 2, 1), (2, 1, 1), (3, 1, 1)]


def test_class_profiles(tiny):
    m = {"avg_age": "AGE", "avg_limit_bal": "LIMIT_BAL", "avg_pay_sep": "PAY_0"}
    assert rows(profiles.class_profile(tiny, m, "Y")) == [
        (0, 5, 39.0, 172000.0, -0.6), (1, 3, 51.67, 33333.33, 2.0)]
    assert rows(profiles.class_profile(tiny, m, "Y", where=F.col("AGE") < 60)) == [
        (0, 4, 33.75, 140000.0, -0.25), (1, 2, 41.5, 35000.0, 2.5)]


def test_limit_by_sex(tiny):
    assert rows(profiles.count_and_mean(tiny, "SEX", "LIMIT_BAL", "Y")) == [
        (1, 3, 73333.33), (2, 5, 148000.0)]


def test_target_correlations(tiny):
    got = {f: c for f, c, _ in rows(correlation.target_correlations(tiny, ["AGE", "PAY_0", "LIMIT_BAL"], "Y"))}
    assert got["AGE"] == pytest.approx(0.366839, abs=1e-6)
    assert got["PAY_0"] == pytest.approx(0.798584, abs=1e-6)
    assert got["LIMIT_BAL"] == pytest.approx(-0.752912, abs=1e-6)
    (r,), = rows(correlation.correlation(tiny, "AGE", "Y"))
    assert r == pytest.approx(0.366839, abs=1e-6)


def test_empty_line_and_single_missing_value(spark):
    empty = tuple([None] * 25)
    no_age = list(TINY[0])
    no_age[0] = 9
    no_age[5] = None
    df = frame(spark, TINY + [empty, tuple(no_age)])
    assert rows(quality.all_null_rows(df, schema.CLIENT_COLUMNS)) == [(1,)]
    audit = {r[0]: r[4] for r in rows(quality.column_audit(df, schema.CLIENT_COLUMNS))}
    assert audit["AGE"] == 2
    assert all(v == 1 for k, v in audit.items() if k != "AGE")


def test_new_category_with_null_target(spark):
    extra = list(TINY[0])
    extra[0], extra[3], extra[24] = 9, 6, None
    df = frame(spark, TINY + [tuple(extra)])
    by_edu = {r[0]: r[1:] for r in rows(segments.default_counts(df, "EDUCATION", "Y"))}
    assert by_edu[6] == (0, None)
    rates = {(r[0], r[1]): r[4] for r in rows(segments.default_rates(df, ["EDUCATION"], "Y"))}
    assert rates[("EDUCATION", 6.0)] is None
    assert (None, 1) in rows(summary.value_counts(df, "Y", "y"))


def test_header_only_table(spark):
    df = frame(spark, [])
    assert rows(quality.row_count(df)) == [(0,)]
    assert rows(segments.default_counts(df, "SEX", "Y")) == []
    (feature, n, mean, sd, lo, hi), = rows(summary.describe(df, ["AGE"]))
    assert (n, mean, sd, lo, hi) == (0, None, None, None, None)


def test_one_row(spark):
    df = frame(spark, TINY[:1])
    (_, n, _, sd, _, _), = rows(summary.describe(df, ["AGE"]))
    assert (n, sd) == (1, None)
    assert rows(correlation.correlation(df, "AGE", "Y")) == [(None,)]
    with pytest.raises(ValueError, match="at least two complete lines"):
        correlation.correlation_matrix(df, schema.CLIENT_COLUMNS)


def test_null_age_is_skipped_not_zero(spark):
    changed = list(TINY[3])
    changed[5] = None
    df = frame(spark, TINY[:3] + [tuple(changed)] + TINY[4:])
    (r,), = rows(correlation.correlation(df, "AGE", "Y"))
    complete = frame(spark, TINY[:3] + TINY[4:])
    (expected,), = rows(correlation.correlation(complete, "AGE", "Y"))
    assert r == pytest.approx(expected, rel=1e-12)
    matrix = {row[0]: row for row in rows(correlation.correlation_matrix(df, schema.CLIENT_COLUMNS))}
    full = {row[0]: row for row in rows(correlation.correlation_matrix(complete, schema.CLIENT_COLUMNS))}
    assert matrix["AGE"][1:] == pytest.approx(full["AGE"][1:], rel=1e-9)


def test_constant_column_gives_null_correlation(spark):
    df = frame(spark, [tuple(r[:2]) + (2,) + tuple(r[3:]) for r in TINY])
    assert rows(correlation.correlation(df, "SEX", "Y")) == [(None,)]
    m = {r[0]: r for r in rows(correlation.correlation_matrix(df, schema.CLIENT_COLUMNS))}
    sex = schema.CLIENT_COLUMNS.index("SEX") + 1
    assert m["SEX"][sex] == 1.0
    assert all(v is None for i, v in enumerate(m["SEX"][1:], start=1) if i != sex)


def test_tied_classes_list_class_zero_first(spark):
    df = frame(spark, TINY[:2])
    got = rows(profiles.class_profile(df, {"avg_age": "AGE"}, "Y"))
    assert [r[0] for r in got] == [0, 1]


def test_rename_rejects_missing_history_column(tiny):
    with pytest.raises(ValueError, match="PAY_0"):
        rename_months(tiny.drop("PAY_0"), schema.DEFAULT_MONTHS)


def test_undocumented_codes_are_marked(spark, tiny):
    book = spark.createDataFrame(
        [("EDUCATION", c, l) for c, l in [(1, "graduate school"), (2, "university"), (3, "high school"), (4, "other")]]
        + [("MARRIAGE", c, l) for c, l in [(1, "married"), (2, "single"), (3, "other")]],
        "feature string, code int, label string",
    )
    got = {(r[0], r[1]): r[3] for r in rows(quality.code_audit(tiny, book, ["EDUCATION", "MARRIAGE"]))}
    assert got[("EDUCATION", 0)] is False and got[("MARRIAGE", 0)] is False
    assert got[("EDUCATION", 2)] is True


def test_column_order_does_not_matter(tiny):
    moved = schema.conform(tiny.select("Y", *[c for c in tiny.columns if c != "Y"]))
    assert rows(segments.default_counts(moved, "SEX", "Y")) == rows(segments.default_counts(tiny, "SEX", "Y"))


def test_rounding_is_half_away_from_zero(spark):
    # 200 values summing to 201: the exact mean 1.005 rounds up to 1.01.
    data = [(i, 1 if i > 0 else 2) for i in range(200)]
    df = spark.createDataFrame(data, "ID bigint, Y int").withColumn("AGE", F.col("Y"))
    (_, _, mean), = rows(profiles.count_and_mean(df.withColumn("g", F.lit(1)), "g", "AGE", "Y"))
    assert mean == 1.01
