"""Column functions on small invented inputs, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadgrid.functions.custom_fields import first_link, link_count, number_value, option_label
from loadgrid.functions.dates import exclusive_end, iso_week_label, month_year_label, monday_count, start_day
from loadgrid.functions.units import priority_rank, short_label, whole_hour_seconds_from_hours, whole_hour_seconds_from_ms, workload_label


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,day",
    [
        ("1704067200000", dt.date(2024, 1, 1)),
        ("1704150000000", dt.date(2024, 1, 1)),  # 23:00 UTC stays on its day
        (" 1704067200000", dt.date(2024, 1, 1)),
        ("1704067199999", dt.date(2023, 12, 31)),
        ("-1", dt.date(1969, 12, 31)),
        ("1.7E+12", None),
        ("", None),
        ("null", None),
        (None, None),
    ],
)
def test_start_day(spark, text, day):
    assert one(spark, start_day, text, "string") == day


def test_exclusive_end_is_next_day(spark):
    assert one(spark, exclusive_end, "1705276800000", "string") == dt.date(2024, 1, 16)


def test_days_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert one(spark, start_day, "1704150000000", "string") == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "text,hours",
    [("40", 40.0), ("37.5", 37.5), ("1e1", 10.0), (" 40 ", 40.0), ("40h", None), ("37,5", None),
     ("", None), ("forty", None), ("-2", -2.0), (".5", 0.5), (None, None), ("Infinity", None)],
)
def test_number_value(spark, text, hours):
    assert one(spark, number_value, text, "string") == hours


@pytest.mark.parametrize("hours,secs", [(37.5, 133200), (0.5, 0), (40.0, 144000), (None, None)])
def test_capacity_truncates_to_whole_hours(spark, hours, secs):
    assert one(spark, whole_hour_seconds_from_hours, hours, "double") == secs


@pytest.mark.parametrize("ms,secs", [(37_800_000, 36000), (900_000, 0), (0, 0), (None, None)])
def test_estimate_whole_hours(spark, ms, secs):
    assert one(spark, whole_hour_seconds_from_ms, ms, "bigint") == secs


@pytest.mark.parametrize(
    "value,label",
    [("0", "Engineering"), ("2", "Design"), (" 1 ", "Artificial Intelligent"), ("3", None),
     ("-1", None), ("1.0", None), (None, None)],
)
def test_option_label(spark, value, label):
    df = spark.createDataFrame(
        [(value,)], "v string"
    ).select(
        F.struct(
            F.col("v").alias("value"),
            F.struct(
                F.array(*[F.struct(F.lit(n).alias("name")) for n in ("Engineering", "Artificial Intelligent", "Design")]).alias("options")
            ).alias("type_config"),
        ).alias("e")
    )
    assert df.select(option_label(F.col("e")).alias("r")).first().r == label


@pytest.mark.parametrize(
    "value,n,first",
    [('[{"id":"a","access":true},{"id":"b"}]', 2, "a"), ("[]", 0, None), ("TBD", None, None),
     (None, None, None), ('[{"x":1}]', 1, None)],
)
def test_links(spark, value, n, first):
    assert one(spark, link_count, value, "string") == n
    assert one(spark, first_link, value, "string") == first


@pytest.mark.parametrize(
    "start,end,n",
    [
        (dt.date(2024, 1, 3), dt.date(2024, 1, 16), 2),  # Wednesday start skips its week
        (dt.date(2024, 1, 1), dt.date(2024, 1, 15), 2),
        (dt.date(2024, 1, 2), dt.date(2024, 1, 6), 0),
        (dt.date(2024, 1, 10), dt.date(2024, 1, 1), 0),
        (dt.date(2024, 1, 8), dt.date(2024, 1, 8), 0),
        (dt.date(2024, 1, 8), dt.date(2024, 1, 9), 1),
    ],
)
def test_monday_count(spark, start, end, n):
    df = spark.createDataFrame([(start, end)], "s date, e date")
    assert df.select(monday_count(F.col("s"), F.col("e")).alias("n")).first().n == n


def test_labels(spark):
    assert one(spark, iso_week_label, dt.date(2024, 12, 30), "date") == "01"
    assert one(spark, month_year_label, dt.date(2024, 12, 30), "date") == "Dec 2024"
    assert one(spark, iso_week_label, dt.date(2024, 1, 15), "date") == "03"
    assert one(spark, workload_label, 36000, "bigint") == "10.0 hours"
    assert one(spark, workload_label, 0, "bigint") == "0.0 hours"
    assert one(spark, workload_label, 37800, "bigint") == "10.5 hours"


def test_capacity_beyond_any_number_of_seconds_is_null(spark):
    assert one(spark, whole_hour_seconds_from_hours, 1e16, "double") is None
    assert one(spark, lambda c: short_label(c), " " + "é" * 40, "string") == " " + "é" * 29
    assert [one(spark, priority_rank, p, "string") for p in ("urgent", "high", "normal", "low", "Urgent", None)] == [0, 1, 2, 3, None, None]
