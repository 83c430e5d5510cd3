"""Operators against brute-force versions on invented rows, with properties."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadgrid.config import Calendar
from loadgrid.operators.joins import join_dimension
from loadgrid.operators.ordering import with_position
from loadgrid.operators.versions import latest_versions, version_summary, with_version
from loadgrid.operators.weeks import expand_weeks, spread_total, week_calendar


def mondays_brute(s, e):
    out, d = [], s
    while d < e:
        if d.weekday() == 0:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


dates = st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2025, 12, 31))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(dates, dates, st.integers(0, 10_000_000)), min_size=1, max_size=20))
def test_spread_matches_brute_force(spark, ranges):
    rows = [(i, s, e, t) for i, (s, e, t) in enumerate(ranges)]
    df = spark.createDataFrame(rows, "id int, start_date date, due_date date, total bigint")
    got = sorted((r.id, r.week, r.share) for r in spread_total(df, "total", "share").collect())
    want = []
    for i, s, e, t in rows:
        ms = mondays_brute(s, e)
        want += [(i, m, t // len(ms)) for m in ms]
    assert got == sorted(want)
    for i, s, e, t in rows:
        n = len(mondays_brute(s, e))
        shares = [g[2] for g in got if g[0] == i]
        if n:
            assert 0 <= t - sum(shares) < n


def test_expand_null_bounds_give_no_rows(spark):
    df = spark.createDataFrame([(1, None, dt.date(2024, 1, 9)), (2, dt.date(2024, 1, 1), None)], "id int, start_date date, due_date date")
    assert expand_weeks(df).count() == 0


def test_default_calendar(spark):
    cal = week_calendar(spark, Calendar()).collect()
    assert len(cal) == 314
    weeks = sorted({r.week for r in cal})
    assert weeks[0] == dt.date(2023, 1, 2) and weeks[-1] == dt.date(2025, 12, 29)
    assert all(w.weekday() == 0 for w in weeks)


def test_latest_versions_prefer_newest_then_first_fetched(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("a", "2", t0 + dt.timedelta(days=1), "v2-first"),
        ("a", "2", t0 + dt.timedelta(days=3), "v2-refetch"),
        ("a", "10", t0, "v10"),  # numeric, not text, order
        ("a", "3", t0 + dt.timedelta(days=9), "late v3"),
        ("b", "5", t0, "b5"),
        ("b", "5", t0 + dt.timedelta(days=1), "b5 again"),
    ]
    df = spark.createDataFrame(rows, "id string, date_updated string, fetched_at timestamp, payload string")
    got = {r.id: r.payload for r in latest_versions(with_version(df), "id", ["payload"]).collect()}
    assert got == {"a": "v10", "b": "b5"}
    s = {r.id: (r.date_updated, r.versions, r.copies) for r in version_summary(df).collect()}
    assert s == {"a": (10, 3, 4), "b": (5, 1, 2)}


def test_join_splits_a_key_that_owns_a_third(spark, scratch):
    spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 'hot', concat('k', id % 500)) key", "repeat('x', 40) note").write.parquet(f"{scratch}/f")
    spark.range(500).selectExpr("concat('k', id) key", "id label").unionByName(
        spark.createDataFrame([("hot", -1)], "key string, label bigint")
    ).write.parquet(f"{scratch}/d")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        f, d = spark.read.parquet(f"{scratch}/f").repartition(8), spark.read.parquet(f"{scratch}/d")
        joined = join_dimension(f, d, "key", "key", "left")
        rows = joined.collect()
        assert len(rows) == 60_000 and all(r.label == (-1 if r.key == "hot" else int(r.key[1:])) for r in rows)
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_join_of_a_table_with_itself(spark):
    d = spark.createDataFrame([("a", "b"), ("b", None), ("c", "z")], "id string, up string")
    assert join_dimension(d.select("id", "up"), d.selectExpr("id", "upper(id) label"), "up", "id").collect() == [("a", "b", "B")]


def test_positions_are_a_total_order(spark):
    random.seed(3)
    rows = [(f"id{i:04d}", random.choice([None, 0, 1, 2, 3]), random.choice(["p1", "p2", "p3"])) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, rank int, project string").repartition(7)
    order = [F.col("rank").asc_nulls_last(), F.col("project").asc(), F.col("id").asc()]
    got = [(r.position, r.id) for r in with_position(df, order).orderBy("position").collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[2], r[0]))
    assert [p for p, _ in got] == list(range(1, 501))
    assert [i for _, i in got] == [r[0] for r in want]


def test_month_calendar_includes_both_ends(spark):
    from loadgrid.operators.weeks import month_calendar

    months = [r.month for r in month_calendar(spark, dt.date(2024, 1, 1), dt.date(2025, 1, 1)).collect()]
    assert len(months) == 13 and months[0] == dt.date(2024, 1, 1) and months[-1] == dt.date(2025, 1, 1)


@settings(max_examples=20, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["x", "y", None]), dates, dates, st.one_of(st.none(), st.integers(0, 10_000_000))),
        min_size=1, max_size=25,
    )
)
def test_event_spread_equals_expansion(spark, ranges):
    from loadgrid.operators.weeks import spread_sum, weekly_sum

    rows = [(i, f, s, e, t) for i, (f, s, e, t) in enumerate(ranges)]
    df = spark.createDataFrame(rows, "id int, field string, start_date date, due_date date, total bigint")
    cal = week_calendar(spark, Calendar(fields=("x",), start=dt.date(2024, 1, 1), end=dt.date(2024, 3, 1)))
    expanded = weekly_sum(spread_total(df, "total", "share"), "share", "load", cal)
    events = spread_sum(df, "total", "load", calendar_rows=cal)
    assert sorted(events.collect()) == sorted(expanded.collect())


def test_positions_of_many_wide_rows(spark):
    from pyspark.sql import functions as F

    df = spark.range(1_000_000, numPartitions=9).select(
        F.xxhash64("id").alias("key"), "id", F.repeat(F.lit("w"), (F.col("id") % 20).cast("int")).alias("note")
    )
    out = with_position(df, [F.col("key").asc(), F.col("id").asc()])
    assert out.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()[:] == (1, 1_000_000, 1_000_000)
    w = Window.partitionBy(F.floor(F.col("position") / 1000)).orderBy("position")
    assert out.withColumn("before", F.lag("key").over(w)).where("before > key").count() == 0


def test_positions_with_one_key_holding_a_third(spark):
    from pyspark.sql import functions as F

    rows = [("hot", f"id{i:05d}") for i in range(3000)] + [(f"k{i % 50}", f"x{i:05d}") for i in range(6000)]
    df = spark.createDataFrame(rows, "key string, id string")
    out = with_position(df, [F.col("key").asc(), F.col("id").asc()])
    # the hot key's rows are spread over several range partitions
    parts = out.where(F.col("key") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    got = [(r.key, r.id) for r in out.orderBy("position").collect()]
    assert got == sorted(rows)
    assert out.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()[:] == (1, 9000, 9000)
