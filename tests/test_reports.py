"""Published reports: exact copies of results, replaced as a whole; all rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from loadgrid.plans.dashboard import dashboard_reports, publish_dashboard
from loadgrid.sources import reports
from loadgrid.sources.reports import publish, read_report, unmatched_rows
from tests.fixtures import golden_lists

ODD = "`a b` string, N bigint, day date, at timestamp, d decimal(9,2), x double, l array<struct<k: int, v: string>>, f boolean"
ROWS = [
    (" é\n\t", 1, dt.date(1, 1, 1), dt.datetime(2024, 1, 1, 5), Decimal("1.20"), float("nan"), [(1, None)], True),
    (None,) * 8, (None,) * 8, ("", -(2**63), dt.date(9999, 12, 31), None, None, -0.5, [], False),
]


def test_reports_keep_names_types_and_rows(spark, scratch):
    odd = spark.createDataFrame(ROWS, ODD)
    publish(odd, scratch, "odd / näme")
    publish(spark.range(3), scratch, "other")
    found = read_report(spark, scratch, "odd / näme")
    assert found.dtypes == odd.dtypes and unmatched_rows(odd, found) == 0
    publish(odd.limit(0), scratch, "odd / näme")
    found = read_report(spark, scratch, "odd / näme")
    assert found.dtypes == odd.dtypes and found.count() == 0
    assert read_report(spark, scratch, "other").count() == 3
    with pytest.raises(FileNotFoundError):
        read_report(spark, scratch, "none")


def test_a_stopped_write_leaves_the_earlier_report(spark, scratch, monkeypatch):
    publish(spark.range(3), scratch, "r")
    with pytest.raises(Exception, match="stopped"):
        publish(spark.range(9).selectExpr("if(id < 5, id, raise_error('stopped')) id"), scratch, "r")
    assert read_report(spark, scratch, "r").count() == 3

    def stops(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(reports, "point_to", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            publish(spark.range(9), scratch, "r")
    assert read_report(spark, scratch, "r").count() == 3
    publish(spark.range(9), scratch, "r")
    assert read_report(spark, scratch, "r").count() == 9


def test_unmatched_rows_count_copies_and_columns(spark):
    rows = lambda *v: spark.createDataFrame([(x,) for x in v], "x string")
    assert unmatched_rows(rows("a", "a", None, "b"), rows("a", None, "b", "c")) == 2
    assert unmatched_rows(rows("a"), rows("a").withColumnRenamed("x", "y")) == 2


def test_dashboard_reports_are_found_as_computed(spark, scratch):
    lists = golden_lists(spark)
    for _ in range(2):
        got = {r.report: (r.rows, r.mismatched) for r in publish_dashboard(spark, lists, scratch).collect()}
    want = {name: (df.count(), 0) for name, df in dashboard_reports(spark, lists).items()}
    assert got == want and want["roadmap_timeline"][0] == 7 and want["month_marks"][0] == 26
