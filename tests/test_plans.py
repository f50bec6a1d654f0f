"""Physical plans: no Python in the hot path, one scan where one is enough, pruned reads."""

import re

import pytest

from cardrisk.plans import profile


def plan_text(df) -> str:
    """The final adaptive plan, after running the query (shared exchanges are reused)."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", [
    "default_rates", "describe_client", "column_audit", "target_correlations", "class_profile",
    "monthly_trend", "status_transitions", "category_shares",
])
def test_no_python_and_one_scan(spark, sf0001, name):
    text = plan_text(getattr(profile, name)(spark, sf0001))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert len(re.findall(r"FileScan parquet", text)) == 1, text


def test_breakdown_reads_only_its_columns(spark, sf0001):
    text = plan_text(profile.defaults_by_sex(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas == ["SEX:int,Y:int"]


def test_age_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(profile.class_profile_under_60(spark, sf0001))
    assert "LessThan(AGE,60)" in text


def test_repeated_lines_are_filtered_before_the_wide_shuffle(spark, sf0001):
    text = plan_text(profile.duplicate_clients(spark, sf0001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_breakdowns_combine_before_the_shuffle(spark, sf0001):
    text = plan_text(profile.default_rates(spark, sf0001))
    exchange = text.index("Exchange hashpartitioning")
    assert "partial_count" in text[exchange:] and "partial_sum" in text[exchange:]
