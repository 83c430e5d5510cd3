"""UTC days, Mondays and week labels, independent of the session time zone.

Task dates arrive as epoch milliseconds in text. A day is the UTC calendar day
containing the instant, so 23:00 UTC stays on its day; a due day is made an
exclusive end by adding one day. A week is named by its Monday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadgrid.functions.custom_fields import integer_value

MS_PER_DAY = 86_400_000


def epoch_ms(text: Column) -> Column:
    """Epoch-millisecond text (blanks trimmed, optional minus, digits) as BIGINT; else null."""
    return integer_value(text)


def utc_day(ms: Column) -> Column:
    """The UTC calendar day containing an epoch-millisecond instant."""
    days = F.floor(ms / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def start_day(text: Column) -> Column:
    """Start text to its UTC day; null when the text is not an integer."""
    return utc_day(epoch_ms(text))


def exclusive_end(text: Column) -> Column:
    """Due text to the day after its UTC day, so the entered due day is included."""
    return F.date_add(utc_day(epoch_ms(text)), 1)


def utc_day_of_instant(ts: Column) -> Column:
    """The UTC day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month_of_instant(ts: Column) -> Column:
    """First day of the UTC month of a timestamp, whatever the session time zone."""
    return F.trunc(utc_day_of_instant(ts), "month")


def first_monday(start: Column) -> Column:
    """The first Monday on or after ``start``."""
    return F.next_day(F.date_sub(start, 1), "Mon")


def monday_count(start: Column, end: Column) -> Column:
    """Number of Mondays m with start <= m < end; 0 when none or inverted; null if a bound is."""
    days = F.datediff(end, first_monday(start))
    return F.when(days > 0, F.ceil(days / F.lit(7)).cast("int")).otherwise(
        F.when(days.isNotNull(), F.lit(0))
    )


def mondays(start: Column, end: Column) -> Column:
    """Array of the Mondays m with start <= m < end (null when there are none)."""
    m0 = first_monday(start)
    n = monday_count(start, end)
    return F.when(
        n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.date_add(m0, i * 7))
    )


def iso_week_label(day: Column) -> Column:
    """Two-digit ISO-8601 week number, such as '01' for 2025-12-29."""
    return F.lpad(F.weekofyear(day).cast("string"), 2, "0")


def month_year_label(day: Column) -> Column:
    """English month and calendar year, such as 'Dec 2024'."""
    return F.date_format(day, "MMM yyyy")


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")
