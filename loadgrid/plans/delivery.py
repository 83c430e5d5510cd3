"""What contracted hours can deliver: when phases will really be finished, and what is signed.

Every week, a line of work's capacity goes to its phases in a strict order, and what
a phase doesn't get waits. The backlog of the first ``k`` phases together depends on
nothing behind them: it is a running sum of work less capacity, above that sum's
lowest point so far. A phase's own share is the difference between neighbours. So a
line of work can be cut into blocks of consecutive phases, and a block only needs to
know how much work lies before it.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgrid.config import DEFAULT, Calendar, PlanningConfig
from loadgrid.functions.dates import first_monday, monday_count
from loadgrid.functions.units import int_div
from loadgrid.operators.ordering import with_position
from loadgrid.operators.weeks import spread_sum, week_calendar
from loadgrid.plans.history import as_of_sql
from loadgrid.plans.series import WEEKLY_SERIES_SQL, dated
from loadgrid.plans.tables import CONTRACT_CAPACITY_COLUMNS, contracts_table

# Consecutive phases that one task works through.
BLOCK = 1024
_DAY0 = "date '1970-01-01'"


def _arrived(phases: pa.Table, weeks: np.ndarray) -> np.ndarray:
    """Seconds of work that each phase has brought by each of ``weeks`` (days since 1970)."""
    first, count, share = (phases[c].to_numpy()[:, None].astype(np.int64) for c in ("first_day", "weeks", "share_s"))
    return share * np.clip((weeks - first) // 7 + 1, 0, count)


def _weeks_of(context: pa.Table) -> tuple[pa.Table, np.ndarray]:
    context = context.sort_by("week_day")
    return context, context["week_day"].to_numpy().astype(np.int64)


def _block_work(phases: pa.Table, context: pa.Table) -> pa.Table:
    """Add to each week with capacity what the block's phases have brought by then."""
    context, weeks = _weeks_of(context)
    context = context.append_column("arrived_s", pa.array(_arrived(phases, weeks).sum(axis=0)))
    return context.select(["week_day", "capacity_s", "served", "part", "arrived_s"])


def _serve(phases: pa.Table, context: pa.Table) -> pa.Table:
    """``id``, ``finish_day`` (null if unfinished) and ``left_s`` of a block's phases."""
    phases = phases.sort_by("position")
    context, weeks = _weeks_of(context)
    total = phases["weeks"].to_numpy().astype(np.int64) * phases["share_s"].to_numpy()
    planned = phases["first_day"].to_numpy().astype(np.int64) + 7 * (phases["weeks"].to_numpy().astype(np.int64) - 1)
    left, finish = total.copy(), np.zeros(len(total), dtype=np.int64)
    if len(weeks):
        before = context["before_s"].to_numpy()
        # Work of all phases up to each one, the first row being those before the block.
        work = np.concatenate([before[None], before + np.cumsum(_arrived(phases, weeks), axis=0)])
        unserved = work - np.cumsum(context["capacity_s"].to_numpy())
        backlog = unserved - np.minimum(np.minimum.accumulate(unserved, axis=1), 0)
        received = np.diff(work - backlog, axis=0)
        left = total - received[:, -1]
        finish = weeks[np.argmax(received == received[:, -1:], axis=1)]
    return pa.table({
        "id": phases["id"], "field": phases["field"], "planned_day": pa.array(planned, type=pa.int32()),
        "finish_day": pa.array(finish, type=pa.int32(), mask=left > 0), "left_s": pa.array(left),
    })


def delivery_forecast(linked: DataFrame, capacity: DataFrame, block: int = BLOCK) -> DataFrame:
    """When each phase is finished if capacity is served in roadmap order.

    ``linked`` has phases with their project's ``field`` and ``priority_order``;
    ``capacity`` has ``field``, ``week`` and ``capacity_s``. In a week a phase's open work
    is that week's share and all that is left from before; unused capacity lapses.
    ``finish_week`` is the last week in which a phase receives capacity and is null, as
    ``weeks_late`` is, while ``left_s`` is above 0.
    """
    weeks = monday_count(F.col("start_date"), F.col("due_date"))
    phases = dated(linked).where(F.col("field").isNotNull()).select(
        "id", "field", "priority_order", "project_id", "start_date", weeks.alias("weeks"),
        F.datediff(first_monday(F.col("start_date")), F.expr(_DAY0)).alias("first_day"),
        int_div(F.col("time_estimate_s"), weeks.cast("bigint")).alias("share_s"),
    ).where("share_s > 0")
    order = [F.col("field"), F.col("priority_order").asc_nulls_last(), F.col("project_id"), F.col("start_date").desc(), F.col("id")]
    phases = with_position(phases, order).select(
        "id", "field", "weeks", "first_day", "share_s", "position", F.floor(F.col("position") / block).alias("block")
    )
    # Weeks without capacity serve nothing: work that starts in one waits for the next that has some.
    serving = capacity.where("capacity_s > 0").select("field", F.datediff("week", F.expr(_DAY0)).alias("week_day"), "capacity_s")
    blocks = phases.select(F.col("field").alias("served"), F.col("block").alias("part")).distinct()
    context = blocks.join(serving, F.col("served") == F.col("field")).drop("field")
    by_block = phases.groupBy("field", "block")
    context = by_block.cogroup(context.groupBy("served", "part")).applyInArrow(
        _block_work, "week_day int, capacity_s bigint, served string, part bigint, arrived_s bigint"
    )
    earlier = Window.partitionBy("served", "week_day").orderBy("part")
    context = context.withColumn("before_s", F.sum("arrived_s").over(earlier) - F.col("arrived_s"))
    served = by_block.cogroup(context.groupBy("served", "part")).applyInArrow(
        _serve, "id string, field string, planned_day int, finish_day int, left_s bigint"
    )
    week = lambda c: F.date_from_unix_date(c)
    return served.select(
        "id", "field", week("planned_day").alias("planned_week"), week("finish_day").alias("finish_week"),
        F.expr("cast((finish_day - planned_day) div 7 as int)").alias("weeks_late"), "left_s",
    )


def capacity_forecast(
    spark: SparkSession, raw_contracts: DataFrame, moment: dt.datetime, config: PlanningConfig = DEFAULT
) -> DataFrame:
    """Weekly capacity from contracts that are signed but start after ``moment``'s UTC day.

    Only rows fetched before ``moment`` (with a time zone) count. Weeks of the calendar
    after that day are padded with 0.
    """
    today = moment.astimezone(dt.timezone.utc).date()
    known = raw_contracts.where(F.col("fetched_at") < F.lit(moment))
    contracts = contracts_table(known, config.names, config.truncate_hours, ["status", *CONTRACT_CAPACITY_COLUMNS])
    status = F.lower(F.regexp_replace("status", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    coming = dated(contracts).where((status == "signed") & (F.col("start_date") > F.lit(today)))
    ahead = Calendar(config.calendar.fields, max(config.calendar.start, today + dt.timedelta(days=1)), config.calendar.end)
    return spread_sum(
        coming, "weekly_capacity_s", "capacity_s", ["field"], calendar_rows=week_calendar(spark, ahead), divide=False
    )


# Reference SQL (DuckDB).
CAPACITY_FORECAST_SQL = as_of_sql(f"""WITH {WEEKLY_SERIES_SQL}
SELECT field, week, CAST(coalesce(sum(v), 0) AS BIGINT) AS capacity_s
FROM (SELECT w.field, w.week, w.capacity_s AS v FROM contract_weeks w JOIN contracts c ON c.id = w.id
      WHERE regexp_full_match(lower(c.status), '\\s*signed\\s*') AND c.start_date > DATE '2025-01-01'
      UNION ALL SELECT field, week, 0 FROM calendar WHERE week > DATE '2025-01-01')
WHERE field IS NOT NULL GROUP BY field, week""", "2025-01-01 00:00:00+00")
