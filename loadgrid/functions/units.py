"""Durations, hour conversions, priority ranks and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadgrid.config import PRIORITY_RANKS
from loadgrid.functions.custom_fields import number_value

MS_PER_HOUR = 3_600_000
SECONDS_PER_HOUR = 3_600


def estimate_hours(ms: Column) -> Column:
    """Milliseconds as fractional hours; null stays null."""
    return ms / F.lit(MS_PER_HOUR)


def int_div(x: Column, d: Column | int) -> Column:
    """Integer division truncating toward zero (SQL ``div``); null when either side is
    null or the divisor is 0."""
    d = F.lit(d) if isinstance(d, int) else d
    return F.when(d != 0, F.call_function("div", x, d))


def whole_hour_seconds_from_ms(ms: Column, truncate: bool = True) -> Column:
    """Milliseconds to seconds, counting whole hours only (10.5 h gives 36000 s)."""
    if not truncate:
        return int_div(ms, 1000)
    return int_div(ms, MS_PER_HOUR) * F.lit(SECONDS_PER_HOUR)


def capacity_hours(text: Column) -> Column:
    """Weekly capacity text as hours ('37.5', '1e1'); null when not a number."""
    return number_value(text)


def whole_hour_seconds_from_hours(hours: Column, truncate: bool = True) -> Column:
    """Hours to seconds, whole hours truncated toward zero by default (37.5 gives 133200);
    null where the seconds don't fit a BIGINT."""
    if not truncate:
        return F.floor(hours * SECONDS_PER_HOUR).try_cast("bigint")
    return F.try_multiply(hours.try_cast("bigint"), F.lit(SECONDS_PER_HOUR).cast("bigint"))


def to_hours(seconds: Column) -> Column:
    """Seconds as fractional hours."""
    return seconds / F.lit(float(SECONDS_PER_HOUR))


def priority_rank(label: Column) -> Column:
    """Declared rank of a priority label, exact match; null for other labels and null."""
    expr = F.lit(None).cast("int")
    for name, rank in reversed(PRIORITY_RANKS):
        expr = F.when(label == name, F.lit(rank)).otherwise(expr)
    return expr


def workload_label(seconds: Column) -> Column:
    """Estimate as hover text, such as '10.0 hours' or '10.5 hours'; null stays null."""
    hours = F.when(seconds % SECONDS_PER_HOUR == 0, F.concat(int_div(seconds, SECONDS_PER_HOUR).cast("string"), F.lit(".0")))
    return F.concat(hours.otherwise(to_hours(seconds).cast("string")), F.lit(" hours"))


def short_label(name: Column, length: int = 30) -> Column:
    """The first ``length`` characters (code points) of a name, no ellipsis."""
    return F.substring(name, 1, length)


def padded_peak(a: Column, b: Column, factor: float = 1.05) -> Column:
    """``factor`` times the larger of two peaks, nulls skipped."""
    return F.lit(factor) * F.greatest(a, b)
