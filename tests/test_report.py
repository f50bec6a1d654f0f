"""The report job: every table equals its single query, and publishing is atomic."""

import pytest

from cardrisk.plans import profile, report


def test_reports_equal_single_queries(spark, sf0001, scratch_dir):
    out = dict(report.run_report(spark, sf0001, scratch_dir).collect())
    assert list(out) == report.REPORTS
    for name in report.REPORTS:
        got = sorted(map(tuple, report.read_report(spark, scratch_dir, name).collect()), key=repr)
        expected = sorted(map(tuple, getattr(profile, name)(spark, sf0001).collect()), key=repr)
        assert got == expected, name
        assert out[name] == len(expected)


def test_failed_run_leaves_previous_reports(spark, sf0001, scratch_dir, monkeypatch):
    report.run_report(spark, sf0001, scratch_dir)
    before = sorted(map(tuple, report.read_report(spark, scratch_dir, "defaults_by_sex").collect()), key=repr)

    def broken(*args, **kwargs):
        raise RuntimeError("stopped half-way")

    monkeypatch.setattr(report.correlation, "correlation_matrix", broken)
    with pytest.raises(RuntimeError):
        report.run_report(spark, sf0001, scratch_dir)
    after = sorted(map(tuple, report.read_report(spark, scratch_dir, "defaults_by_sex").collect()), key=repr)
    assert after == before
