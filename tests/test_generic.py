"""The operators on a second, unrelated schema: order lines, with returns as the target."""

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import correlation, profiles, segments, summary
from compare import assert_same_rows, duck


@pytest.fixture()
def lines(spark, sf001):
    return spark.read.parquet(f"{sf001}/lineitem.parquet").withColumn(
        "returned", (F.col("l_returnflag") == "R").cast("int")
    )


MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def test_rates_over_mixed_feature_types(spark, sf001, lines):
    got = segments.default_rates(lines, ["l_linestatus", "l_linenumber"], "returned")
    assert dict((f.name, f.dataType.simpleString()) for f in got.schema.fields)["value"] == "string"
    expected = duck(sf001).sql("""
        WITH l AS (SELECT CAST(l_returnflag = 'R' AS INTEGER) AS r, l_linestatus, l_linenumber FROM read_parquet(?)),
        long AS (SELECT 'l_linestatus' AS feature, l_linestatus AS value, r FROM l
                 UNION ALL SELECT 'l_linenumber', CAST(l_linenumber AS VARCHAR), r FROM l)
        SELECT feature, value, count(r), sum(r), sum(r) / count(r) FROM long GROUP BY ALL
    """, params=[f"{sf001}/lineitem.parquet"]).fetchall()
    assert_same_rows([tuple(r) for r in got.collect()], expected)


def test_profiles_and_correlations(lines):
    profile = profiles.class_profile(lines, {f"avg_{m}": m for m in MEASURES}, "returned")
    assert profile.count() == 2
    pdf = lines.select(*MEASURES, "returned").toPandas()
    for row in profile.collect():
        sub = pdf[pdf["returned"] == row["returned"]]
        for m in MEASURES:
            assert row[f"avg_{m}"] == pytest.approx(round(sub[m].mean(), 2), abs=0.011)
    corr = dict((r[0], r[1]) for r in correlation.target_correlations(lines, MEASURES, "returned").collect())
    for m in MEASURES:
        assert corr[m] == pytest.approx(pdf[m].corr(pdf["returned"]), rel=1e-9, abs=1e-12)
    stats = {r.feature: r for r in summary.describe(lines, MEASURES).collect()}
    assert stats["l_tax"].mean == pytest.approx(pdf["l_tax"].mean(), rel=1e-12)
