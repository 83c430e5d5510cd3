"""Distinct projects over any run of months, from small stored sketches.

A project that works in several months counts once in a longer period, so monthly
counts can't be added. Sketches can: one is kept per line of work and month, and the
union of a period's sketches estimates its distinct projects without the phases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgrid.config import Period
from loadgrid.functions.dates import first_monday, monday_count
from loadgrid.plans.series import dated

# 2**16 registers estimate within about 0.4% (one standard deviation) in 64 kB or less.
PRECISION = 16


def project_sketches(linked: DataFrame) -> DataFrame:
    """``field``, ``month`` and a sketch of the ``projects`` at work there, from phases with a known project.

    A phase works in the months that hold one of its Mondays.
    """
    first = first_monday(F.col("start_date"))
    weeks = monday_count(F.col("start_date"), F.col("due_date"))
    # Every month between the first and the last Monday has a Monday of its own.
    months = F.sequence(F.trunc(first, "month"), F.trunc(F.date_add(first, 7 * (weeks - 1)), "month"), F.expr("INTERVAL 1 MONTH"))
    rows = dated(linked).where(F.col("field").isNotNull() & (weeks > 0)).select("field", "project_id", F.explode(months).alias("month"))
    return rows.groupBy("field", "month").agg(F.hll_sketch_agg("project_id", PRECISION).alias("projects"))


def projects_over_periods(sketches: DataFrame, period: Period = Period()) -> DataFrame:
    """About how many distinct projects each line of work has in every run of whole months of ``period``.

    One row per field and run in which the field has any.
    """
    month, one = F.col("month"), F.expr("INTERVAL 1 MONTH")
    first, last = F.trunc(F.date_sub(F.add_months(F.lit(period.start), 1), 1), "month"), F.add_months(F.trunc(F.lit(period.end), "month"), -1)
    inside = sketches.where((month >= first) & (month <= last))
    # Each month adds its sketch to the runs that hold it.
    runs = inside.select("field", "month", "projects", F.explode(F.sequence(first, month, one)).alias("from_month"))
    runs = runs.select("field", "from_month", F.explode(F.sequence(month, last, one)).alias("to_month"), "projects")
    merged = runs.groupBy("field", "from_month", "to_month").agg(F.hll_union_agg("projects").alias("projects"))
    return merged.select("field", "from_month", "to_month", F.hll_sketch_estimate("projects").cast("double").alias("projects"))
