"""Weekly bucketing of date ranges.

A range ``[start, end)`` (``end`` exclusive) covers the Mondays m with
``start <= m < end``. A total is *divided* evenly among those Mondays with
integer division (the remainder is dropped), a weekly rate is *repeated* on
each. Rows fan out as ranges x weeks, so the expansion is a narrow
``explode`` whose rows feed a partial aggregate in the same stage: only one
row per (field, week) and input partition reaches the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgrid.config import Calendar
from loadgrid.functions.dates import date_lit, first_monday, monday_count
from loadgrid.functions.units import int_div


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_week_count(df: DataFrame, start="start_date", end="due_date", out="weeks") -> DataFrame:
    """Add the number of Mondays in ``[start, end)`` (0 when none; null if a bound is null)."""
    return df.withColumn(out, monday_count(_c(start), _c(end)))


def expand_weeks(
    df: DataFrame, start="start_date", end="due_date", week="week", count="weeks"
) -> DataFrame:
    """One row per input row and Monday m with start <= m < end; rows without one vanish.

    Adds ``week`` (the Monday) and ``count`` (how many Mondays the row spans).
    """
    s, e = _c(start), _c(end)
    out = df.withColumn(count, monday_count(s, e)).withColumn("_m0", first_monday(s))
    out = out.withColumn(
        "_i", F.explode(F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)))
    )
    return out.withColumn(week, F.date_add("_m0", F.col("_i") * 7)).drop("_m0", "_i")


def spread_total(
    df: DataFrame, total: str, out: str, start="start_date", end="due_date", week="week",
    count="weeks",
) -> DataFrame:
    """Divide ``total`` evenly over the Mondays of each range: ``total div n`` per week."""
    rows = expand_weeks(df, start, end, week, count)
    return rows.withColumn(out, int_div(F.col(total), F.col(count).cast("bigint")))


def repeat_rate(
    df: DataFrame, rate: str, out: str, start="start_date", end="due_date", week="week",
    count="weeks",
) -> DataFrame:
    """Repeat a weekly ``rate`` on every Monday of each range."""
    return expand_weeks(df, start, end, week, count).withColumn(out, F.col(rate))


def week_calendar(spark: SparkSession, calendar: Calendar, field="field", week="week") -> DataFrame:
    """Every (field, Monday) pair of the calendar: fields x Mondays in ``[start, end)``.

    Built from one generated row with two explodes, so it never scans data.
    """
    n = monday_count(date_lit(calendar.start), date_lit(calendar.end))
    m0 = first_monday(date_lit(calendar.start))
    fields = F.array(*[F.lit(f) for f in calendar.fields]) if calendar.fields else F.array().cast("array<string>")
    return (
        spark.range(1)
        .select(F.explode(fields).alias(field), F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1))).alias("_i"))
        .select(field, F.date_add(m0, F.col("_i") * 7).alias(week))
    )


def weekly_sum(
    rows: DataFrame,
    measure: str,
    out: str,
    calendar_rows: DataFrame | None = None,
    keys: Sequence[str] = ("field", "week"),
) -> DataFrame:
    """Sum ``measure`` per key, nulls skipped and an all-null group 0; null keys dropped.

    ``calendar_rows`` (keys only) are padded in with 0 so idle calendar weeks
    appear; keys outside it survive unpadded (zero fill, not clipping).
    """
    keys = list(keys)
    data = rows.select(*keys, F.col(measure).cast("bigint").alias(out))
    if calendar_rows is not None:
        data = data.unionByName(calendar_rows.select(*keys, F.lit(0).cast("bigint").alias(out)))
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    return (
        data.where(not_null)
        .groupBy(*keys)
        .agg(F.coalesce(F.sum(out), F.lit(0).cast("bigint")).alias(out))
    )


def month_calendar(spark: SparkSession, start, end, month: str = "month") -> DataFrame:
    """Month starts from the month of ``start`` through ``end``, both ends included
    (13 marks from 2024-01-01 to 2025-01-01)."""
    first = F.trunc(date_lit(start), "month")
    return spark.range(1).select(
        F.explode(F.sequence(first, date_lit(end), F.expr("INTERVAL 1 MONTH"))).alias(month)
    )


def order_series(df: DataFrame) -> DataFrame:
    """A weekly series in (field, week) order, for output."""
    return df.orderBy("field", "week")


def spread_sum(
    df: DataFrame,
    total: str,
    out: str,
    keys: Sequence[str] = ("field",),
    start: str = "start_date",
    end: str = "due_date",
    calendar_rows: DataFrame | None = None,
    divide: bool = True,
) -> DataFrame:
    """Per key and Monday, the sum of each range's ``total`` divided evenly
    (``total div n``) over its n Mondays -- or, with ``divide=False``, repeated
    on each of them -- without one row per range and week.

    Each range emits two events: (first Monday, +share, +1) and (one week after
    its last Monday, -share, -1). Events are summed per (key, week) with map-side
    combining, so the shuffle carries at most keys x weeks rows per partition; a
    running sum over each key's event weeks (bounded by the calendar span, not
    the data) gives the totals of the segments between events, which are then
    expanded to their Mondays -- exact, in integers. A week
    is present while some range covers it (also when its shares are null, which
    count as 0), and ``calendar_rows`` are padded in with 0. Null keys are dropped.
    """
    from pyspark.sql import Window

    keys = list(keys)
    s, e = F.col(start), F.col(end)
    n = monday_count(s, e)
    m0 = first_monday(s)
    per_week = int_div(F.col(total), n.cast("bigint")) if divide else F.col(total).cast("bigint")
    share = F.coalesce(per_week, F.lit(0).cast("bigint"))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    events = df.where(not_null & (n > 0)).select(
        *keys,
        F.explode(
            F.array(
                F.struct(m0.alias("week"), share.alias("v"), F.lit(1).alias("c")),
                F.struct(F.date_add(m0, n * 7).alias("week"), (-share).alias("v"), F.lit(-1).alias("c")),
            )
        ).alias("ev"),
    ).select(*keys, "ev.week", "ev.v", "ev.c")
    deltas = events.groupBy(*keys, "week").agg(F.sum("v").alias("v"), F.sum("c").alias("c"))
    # running totals at the event weeks; each holds until the next event week
    w = Window.partitionBy(*keys).orderBy("week")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    segments = deltas.select(
        *keys,
        "week",
        F.sum("v").over(upto).cast("bigint").alias(out),
        F.sum("c").over(upto).alias("_active"),
        F.lead("week").over(w).alias("_next"),
    ).where((F.col("_active") > 0) & F.col("_next").isNotNull())
    span = F.datediff("_next", "week") / 7
    rows = segments.select(
        *keys,
        F.explode(
            F.transform(F.sequence(F.lit(0), span.cast("int") - 1), lambda i: F.date_add("week", i * 7))
        ).alias("week"),
        out,
    )
    return weekly_sum(rows, out, out, calendar_rows, [*keys, "week"])
