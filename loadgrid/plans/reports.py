"""Reports derived from the weekly series and the phase-week shares.

Inputs here are already aggregated (at most fields x weeks rows) or are the
phase-week share rows, which are always pre-aggregated by a ``groupBy`` before
any shuffle. Windows run only over the small weekly series, partitioned by
line of work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadgrid.config import Calendar, Period
from loadgrid.functions.units import to_hours
from loadgrid.plans.series import WEEKLY_SERIES_SQL, dated, in_period


def _zero():
    return F.lit(0.0)


def _filled(comparison: DataFrame) -> DataFrame:
    """The comparison with missing sides read as 0 hours."""
    return comparison.select(
        "field",
        "week",
        F.coalesce("load_h", _zero()).alias("load_h"),
        F.coalesce("capacity_h", _zero()).alias("capacity_h"),
    )


def weekly_load_by_project(shares: DataFrame) -> DataFrame:
    """Planned seconds and contributing phases per project and week (no padding).

    A phase has one share row per week, so counting rows counts distinct phases
    without a distinct aggregation.
    """
    # field depends on the project alone, so grouping by it adds no groups and
    # keeps the aggregate hash-based
    return shares.groupBy("project_id", "week", "field").agg(
        F.coalesce(F.sum("share_s"), F.lit(0).cast("bigint")).alias("load_s"),
        F.count(F.lit(1)).alias("phases"),
    ).select("project_id", "week", "field", "load_s", "phases")


def weekly_load_by_priority(shares_with_priority: DataFrame) -> DataFrame:
    """Planned seconds per field, project priority and week (non-null fields)."""
    return (
        shares_with_priority.where(F.col("field").isNotNull())
        .groupBy("field", "priority", "week")
        .agg(F.coalesce(F.sum("share_s"), F.lit(0).cast("bigint")).alias("load_s"))
    )


def monthly_load_capacity(comparison: DataFrame) -> DataFrame:
    """Hours per field and calendar month of the Monday, summed from the weeks."""
    return comparison.groupBy("field", F.trunc("week", "month").alias("month")).agg(
        F.sum("load_h").alias("load_h"),
        F.sum("capacity_h").alias("capacity_h"),
        F.count(F.lit(1)).alias("weeks"),
    )


def cumulative_field_load(comparison: DataFrame) -> DataFrame:
    """Running totals of load and capacity hours per field in week order."""
    w = Window.partitionBy("field").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    f = _filled(comparison)
    return f.select(
        "field",
        "week",
        F.sum("load_h").over(w).alias("cum_load_h"),
        F.sum("capacity_h").over(w).alias("cum_capacity_h"),
    )


def rolling_load_average(comparison: DataFrame, weeks: int = 4) -> DataFrame:
    """Mean of the rows found in the trailing ``weeks`` Mondays (this one included)."""
    day = F.unix_date("week")
    w = Window.partitionBy("field").orderBy(day).rangeBetween(-7 * (weeks - 1), 0)
    f = _filled(comparison)
    return f.select(
        "field",
        "week",
        F.avg("load_h").over(w).alias("avg_load_h"),
        F.avg("capacity_h").over(w).alias("avg_capacity_h"),
        F.count(F.lit(1)).over(w).cast("int").alias("rows_used"),
    )


def peak_weeks(comparison: DataFrame) -> DataFrame:
    """The week of each field's highest planned load (earliest on ties)."""
    best = F.max_by(
        F.struct("week", "load_h", "capacity_h"),
        F.struct(F.col("load_h"), F.negative(F.unix_date("week"))),
    )
    return (
        comparison.where(F.col("load_h").isNotNull())
        .groupBy("field")
        .agg(best.alias("p"))
        .select("field", F.col("p.week").alias("peak_week"), "p.load_h", "p.capacity_h")
    )


def top_projects_by_load(
    shares: DataFrame, projects: DataFrame, period: Period = Period(), top: int = 10
) -> DataFrame:
    """The ``top`` projects by planned hours per field within the period.

    Sums the share rows of the period per (field, project) directly -- the same
    total as summing the per-project weekly load -- and ranks with a window
    that Spark limits to ``top`` rows per field before its shuffle.
    """
    totals = (
        in_period(shares.where(F.col("field").isNotNull()), period)
        .groupBy("field", "project_id")
        .agg(F.coalesce(F.sum("share_s"), F.lit(0).cast("bigint")).alias("load_s"))
    )
    w = Window.partitionBy("field").orderBy(F.col("load_s").desc(), F.col("project_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = projects.select(F.col("id").alias("project_id"), "name")
    return ranked.join(names, "project_id", "left").select(
        "field", F.col("rank").cast("int"), "project_id", "name",
        to_hours(F.col("load_s")).alias("load_h"),
    )


def spread_remainder_loss(linked: DataFrame) -> DataFrame:
    """Seconds each spread phase loses to integer division over its Mondays, and
    milliseconds lost to whole-hour truncation before spreading."""
    from loadgrid.operators.weeks import with_week_count

    p = with_week_count(dated(linked)).where(
        (F.col("weeks") > 0) & F.col("time_estimate_s").isNotNull()
    )
    share = F.call_function("div", F.col("time_estimate_s"), F.col("weeks").cast("bigint"))
    spread = F.col("weeks").cast("bigint") * share
    return p.select(
        "id",
        "weeks",
        "time_estimate_s",
        spread.alias("spread_s"),
        (F.col("time_estimate_s") - spread).alias("division_loss_s"),
        (F.col("time_estimate") - F.col("time_estimate_s") * 1000).alias("truncation_loss_ms"),
    )


def unscheduled_estimates(linked: DataFrame) -> DataFrame:
    """Estimated hours that never reach the weekly load, by field and cause."""
    from loadgrid.functions.dates import monday_count

    s, d = F.col("start_date"), F.col("due_date")
    cause = (
        F.when(s.isNull() | d.isNull(), "undated")
        .when(d <= s, "inverted")
        .when(monday_count(s, d) == 0, "no_week")
        .when(F.col("field").isNull(), "no_field")
    )
    rows = linked.where(F.col("time_estimate_s").isNotNull()).withColumn("cause", cause)
    return (
        rows.where(F.col("cause").isNotNull())
        .groupBy("field", "cause")
        .agg(
            F.count(F.lit(1)).alias("phases"),
            F.sum(to_hours(F.col("time_estimate_s"))).alias("hours"),
        )
    )


def project_phase_summary(projects: DataFrame, phases: DataFrame) -> DataFrame:
    """Per current project: phase counts, total estimate and the span they cover.

    Phases are aggregated per project first (map-side combined, so a project
    owning many phases is no hot spot), then joined to the projects.
    """
    both = F.col("start_date").isNotNull() & F.col("due_date").isNotNull()
    per_project = phases.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("phases"),
        F.count(F.when(both, F.lit(1))).alias("dated"),
        F.count("time_estimate_s").alias("estimated"),
        F.sum(to_hours(F.col("time_estimate_s"))).alias("estimate_h"),
        F.min("start_date").alias("first_start"),
        F.max("due_date").alias("last_due"),
    )
    j = projects.select(F.col("id").alias("project_id"), "name", "field").join(
        per_project, "project_id", "left"
    )
    return j.select(
        "project_id", "name", "field",
        F.coalesce("phases", F.lit(0).cast("bigint")).alias("phases"),
        F.coalesce("dated", F.lit(0).cast("bigint")).alias("dated"),
        F.coalesce("estimated", F.lit(0).cast("bigint")).alias("estimated"),
        F.coalesce("estimate_h", _zero()).alias("estimate_h"),
        "first_start", "last_due",
    )


def active_contracts_per_week(contract_weeks: DataFrame) -> DataFrame:
    """Contracts supplying each field and week, those without a capacity, and their sum."""
    return (
        contract_weeks.where(F.col("field").isNotNull())
        .groupBy("field", "week")
        .agg(
            # one row per contract and week, so row counts are distinct contracts
            F.count(F.lit(1)).alias("contracts"),
            F.count(F.when(F.col("capacity_s").isNull(), F.lit(1))).alias("unstated"),
            F.coalesce(F.sum("capacity_s"), F.lit(0).cast("bigint")).alias("capacity_s"),
        )
    )


def phase_length_histogram(linked: DataFrame) -> DataFrame:
    """Dated phases per field and length in Mondays, with estimated hours."""
    from loadgrid.operators.weeks import with_week_count

    rows = with_week_count(dated(linked))
    return rows.groupBy("field", "weeks").agg(
        F.count(F.lit(1)).alias("phases"),
        F.count("time_estimate_s").alias("estimated"),
        F.coalesce(F.sum(to_hours(F.col("time_estimate_s"))), _zero()).alias("hours"),
    )


def wide_weekly_report(comparison: DataFrame, fields: tuple[str, str] = ("Engineering", "Artificial Intelligent")) -> DataFrame:
    """One row per week with both calendar fields' load and capacity side by side."""
    eng, ai = fields
    rows = comparison.where(F.col("field").isin(eng, ai))

    def pick(field: str, c: str):
        return F.max(F.when(F.col("field") == field, F.col(c)))

    return rows.groupBy("week").agg(
        pick(eng, "load_h").alias("eng_load_h"),
        pick(eng, "capacity_h").alias("eng_capacity_h"),
        pick(ai, "load_h").alias("ai_load_h"),
        pick(ai, "capacity_h").alias("ai_capacity_h"),
    )


def weekly_totals_rollup(comparison: DataFrame) -> DataFrame:
    """Hours per (field, week), per week over all fields, and a grand total."""
    f = _filled(comparison)
    r = f.rollup("week", "field").agg(
        F.sum("load_h").alias("load_h"),
        F.sum("capacity_h").alias("capacity_h"),
        F.grouping_id("week", "field").alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "field_week").when(F.col("_g") == 1, "week").otherwise("all")
    return r.select(level.alias("level"), "field", "week", "load_h", "capacity_h")


def concurrent_phases(shares: DataFrame) -> DataFrame:
    """Per project: most phases running in one week, the earliest such week, active weeks."""
    # one share row per phase and week: a row count is the distinct phase count
    running = shares.groupBy("project_id", "week").agg(F.count(F.lit(1)).alias("running"))
    best = F.max_by(F.struct("running", "week"), F.struct(F.col("running"), F.negative(F.unix_date("week"))))
    return running.groupBy("project_id").agg(
        best.alias("b"), F.count(F.lit(1)).alias("active_weeks")
    ).select(
        "project_id",
        F.col("b.running").alias("max_running"),
        F.col("b.week").alias("busiest_week"),
        "active_weeks",
    )


def out_of_calendar_load(comparison: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """Hours outside the zero-filled calendar: other fields, or weeks before or after it."""
    from loadgrid.functions.dates import date_lit, first_monday

    f = _filled(comparison)
    first = first_monday(date_lit(calendar.start))
    zone = (
        F.when(~F.col("field").isin(*calendar.fields), "other_field")
        .when(F.col("week") < first, "before")
        .when(F.col("week") >= F.lit(calendar.end), "after")
    )
    return (
        f.withColumn("zone", zone)
        .where(F.col("zone").isNotNull())
        .groupBy("field", "zone")
        .agg(
            F.count(F.lit(1)).alias("weeks"),
            F.sum("load_h").alias("load_h"),
            F.sum("capacity_h").alias("capacity_h"),
        )
    )


def weekly_backlog_carryover(comparison: DataFrame) -> DataFrame:
    """Unmet planned hours carried into the next week, per field.

    backlog_k = max(0, backlog_{k-1} + load_k - capacity_k) has the closed form
    S_k - min(0, min_{j<=k} S_j) with S the running sum of load - capacity, so
    two window aggregates replace the sequential recurrence.
    """
    f = _filled(comparison)
    w = Window.partitionBy("field").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    s = F.sum(F.col("load_h") - F.col("capacity_h")).over(w)
    f = f.withColumn("_s", s)
    f = f.withColumn("_m", F.least(F.min("_s").over(w), _zero()))
    f = f.withColumn("backlog_h", F.greatest(F.col("_s") - F.col("_m"), _zero()))
    prev = F.coalesce(F.lag("backlog_h").over(Window.partitionBy("field").orderBy("week")), _zero())
    return f.select(
        "field", "week", "load_h", "capacity_h", "backlog_h",
        (F.col("load_h") + prev - F.col("backlog_h")).alias("done_h"),
    )


def approx_active_projects(shares: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct projects and phases per field and week.

    HyperLogLog sketches, which are exact for small counts and within about 2%
    beyond (at 2**14 buckets).
    """
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, log2_buckets)).cast("double")
    return (
        shares.where(F.col("field").isNotNull())
        .groupBy("field", "week")
        .agg(F.coalesce(distinct("project_id"), F.lit(0.0)).alias("projects"), distinct("id").alias("phases"))
    )


def estimate_quantiles(linked: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of phase estimates (hours) per field."""
    hours = to_hours(F.col("time_estimate_s"))
    q = F.percentile_approx(hours, [0.25, 0.5, 0.75, 0.9], accuracy)
    r = (
        linked.where(F.col("time_estimate_s").isNotNull())
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("phases"), q.alias("q"))
    )
    return r.select(
        "field", "phases",
        *[F.col("q")[i].alias(n) for i, n in enumerate(["p25_h", "p50_h", "p75_h", "p90_h"])],
    )


def load_capacity_gap(comparison: DataFrame) -> DataFrame:
    """Contracted minus planned hours per field and week, and load as a share of capacity."""
    f = _filled(comparison)
    return f.select(
        "field", "week", "load_h", "capacity_h",
        (F.col("capacity_h") - F.col("load_h")).alias("gap_h"),
        F.when(F.col("capacity_h") != 0, F.col("load_h") / F.col("capacity_h")).alias("utilisation"),
    )


def overbooked_weeks(gap: DataFrame, period: Period = Period()) -> DataFrame:
    """Weeks of the period with more planned than contracted hours, with streak lengths."""
    over = in_period(gap, period).where(F.col("gap_h") < 0)
    idx = F.floor(F.unix_date("week") / F.lit(7))
    w = Window.partitionBy("field").orderBy("week")
    over = over.withColumn("_grp", idx - F.row_number().over(w))
    ws = Window.partitionBy("field", "_grp").orderBy("week")
    return over.select(
        "field", "week", "load_h", "capacity_h",
        (F.col("load_h") - F.col("capacity_h")).alias("excess_h"),
        F.row_number().over(ws).cast("int").alias("streak"),
    )


def projects_without_phases(
    projects: DataFrame, phase_links: DataFrame
) -> DataFrame:
    """Projects no current phase links to, and linked ids that are no project.

    ``phase_links`` holds the current phases' first-link project_id. Links are
    counted per project first, so the programme project's many phases collapse
    to one row before any join.
    """
    per_link = (
        phase_links.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("phases"))
    )
    ids = projects.select("id", "name")
    unused = ids.join(per_link, ids["id"] == per_link["project_id"], "left_anti").select(
        F.lit("project").alias("part"), "id", "name", F.lit(0).cast("bigint").alias("phases")
    )
    orphans = per_link.join(ids, per_link["project_id"] == ids["id"], "left_anti").select(
        F.lit("orphan_link").alias("part"), F.col("project_id").alias("id"),
        F.lit(None).cast("string").alias("name"), "phases",
    )
    return unused.unionByName(orphans)


# Reference SQL (DuckDB).
_FILLED = "SELECT field, week, coalesce(load_h, 0) AS load_h, coalesce(capacity_h, 0) AS capacity_h FROM load_vs_capacity"

WEEKLY_LOAD_BY_PROJECT_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT project_id, week, any_value(field) AS field, CAST(coalesce(sum(share_s), 0) AS BIGINT) AS load_s,
       count(DISTINCT id) AS phases
FROM shares GROUP BY project_id, week"""
WEEKLY_LOAD_BY_PRIORITY_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT s.field, l.priority, s.week, CAST(coalesce(sum(s.share_s), 0) AS BIGINT) AS load_s
FROM shares s JOIN linked l ON s.id = l.id WHERE s.field IS NOT NULL
GROUP BY s.field, l.priority, s.week"""
MONTHLY_LOAD_CAPACITY_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT field, date_trunc('month', week) AS month, sum(load_h) AS load_h, sum(capacity_h) AS capacity_h,
       count(*) AS weeks
FROM load_vs_capacity GROUP BY field, date_trunc('month', week)"""
CUMULATIVE_FIELD_LOAD_SQL = f"""WITH {WEEKLY_SERIES_SQL}, f AS ({_FILLED})
SELECT field, week, sum(load_h) OVER (PARTITION BY field ORDER BY week) AS cum_load_h,
       sum(capacity_h) OVER (PARTITION BY field ORDER BY week) AS cum_capacity_h FROM f"""
ROLLING_LOAD_AVERAGE_SQL = f"""WITH {WEEKLY_SERIES_SQL}, f AS ({_FILLED})
SELECT a.field, a.week, avg(b.load_h) AS avg_load_h, avg(b.capacity_h) AS avg_capacity_h,
       CAST(count(*) AS INTEGER) AS rows_used
FROM f a JOIN f b ON a.field = b.field AND b.week BETWEEN a.week - 21 AND a.week
GROUP BY a.field, a.week"""
PEAK_WEEKS_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT field, week AS peak_week, load_h, capacity_h FROM (
  SELECT *, row_number() OVER (PARTITION BY field ORDER BY load_h DESC, week ASC) AS rn
  FROM load_vs_capacity WHERE load_h IS NOT NULL) WHERE rn = 1"""
TOP_PROJECTS_BY_LOAD_SQL = f"""WITH {WEEKLY_SERIES_SQL},
by_project AS (
  SELECT field, project_id, sum(share_s) AS load_s FROM shares
  WHERE field IS NOT NULL AND week >= DATE '2024-01-01' AND week < DATE '2025-01-01'
  GROUP BY field, project_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY coalesce(load_s, 0) DESC, project_id) AS rank
           FROM by_project)
SELECT r.field, CAST(r.rank AS INTEGER) AS rank, r.project_id, p.name, coalesce(r.load_s, 0) / 3600.0 AS load_h
FROM ranked r LEFT JOIN projects p ON r.project_id = p.id WHERE r.rank <= 10"""
UNSCHEDULED_ESTIMATES_SQL = f"""WITH {WEEKLY_SERIES_SQL},
c AS (
  SELECT field, time_estimate_s,
         CASE WHEN start_date IS NULL OR due_date IS NULL THEN 'undated'
              WHEN due_date <= start_date THEN 'inverted'
              WHEN start_date + CAST((7 - (isodow(start_date) - 1)) % 7 AS INTEGER) >= due_date THEN 'no_week'
              WHEN field IS NULL THEN 'no_field' END AS cause
  FROM linked WHERE time_estimate_s IS NOT NULL)
SELECT field, cause, count(*) AS phases, sum(time_estimate_s / 3600.0) AS hours
FROM c WHERE cause IS NOT NULL GROUP BY field, cause"""
PROJECT_PHASE_SUMMARY_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT p.id AS project_id, p.name, p.field, count(l.id) AS phases,
       count(CASE WHEN l.start_date IS NOT NULL AND l.due_date IS NOT NULL THEN 1 END) AS dated,
       count(l.time_estimate_s) AS estimated, coalesce(sum(l.time_estimate_s / 3600.0), 0) AS estimate_h,
       min(l.start_date) AS first_start, max(l.due_date) AS last_due
FROM projects p LEFT JOIN linked l ON l.project_id = p.id GROUP BY p.id, p.name, p.field"""
ACTIVE_CONTRACTS_PER_WEEK_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT field, week, count(DISTINCT id) AS contracts,
       count(DISTINCT CASE WHEN capacity_s IS NULL THEN id END) AS unstated,
       CAST(coalesce(sum(capacity_s), 0) AS BIGINT) AS capacity_s
FROM contract_weeks WHERE field IS NOT NULL GROUP BY field, week"""
PHASE_LENGTH_HISTOGRAM_SQL = f"""WITH {WEEKLY_SERIES_SQL},
lens AS (
  SELECT p.id, p.field, p.time_estimate_s, CAST(count(m.week) AS INTEGER) AS weeks
  FROM dated_phases p LEFT JOIN mondays m ON m.week >= p.start_date AND m.week < p.due_date
  GROUP BY p.id, p.field, p.time_estimate_s)
SELECT field, weeks, count(*) AS phases, count(time_estimate_s) AS estimated,
       coalesce(sum(time_estimate_s / 3600.0), 0) AS hours
FROM lens GROUP BY field, weeks"""
WIDE_WEEKLY_REPORT_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT week,
       max(CASE WHEN field = 'Engineering' THEN load_h END) AS eng_load_h,
       max(CASE WHEN field = 'Engineering' THEN capacity_h END) AS eng_capacity_h,
       max(CASE WHEN field = 'Artificial Intelligent' THEN load_h END) AS ai_load_h,
       max(CASE WHEN field = 'Artificial Intelligent' THEN capacity_h END) AS ai_capacity_h
FROM load_vs_capacity WHERE field IN ('Engineering', 'Artificial Intelligent') GROUP BY week"""
WEEKLY_TOTALS_ROLLUP_SQL = f"""WITH {WEEKLY_SERIES_SQL}, f AS ({_FILLED})
SELECT 'field_week' AS level, field, week, load_h, capacity_h FROM f
UNION ALL
SELECT 'week', NULL, week, sum(load_h), sum(capacity_h) FROM f GROUP BY week
UNION ALL
SELECT 'all', NULL, NULL, sum(load_h), sum(capacity_h) FROM f"""
CONCURRENT_PHASES_SQL = f"""WITH {WEEKLY_SERIES_SQL},
r AS (SELECT project_id, week, count(DISTINCT id) AS running FROM shares GROUP BY project_id, week)
SELECT project_id, max(running) AS max_running, arg_min(week, struct_pack(a := -running, b := week)) AS busiest_week,
       count(*) AS active_weeks
FROM r GROUP BY project_id"""
OUT_OF_CALENDAR_LOAD_SQL = f"""WITH {WEEKLY_SERIES_SQL}, f AS ({_FILLED}),
z AS (SELECT *, CASE WHEN field NOT IN ('Engineering', 'Artificial Intelligent') THEN 'other_field'
                     WHEN week < DATE '2023-01-02' THEN 'before'
                     WHEN week > DATE '2025-12-29' THEN 'after' END AS zone FROM f)
SELECT field, zone, count(*) AS weeks, sum(load_h) AS load_h, sum(capacity_h) AS capacity_h
FROM z WHERE zone IS NOT NULL GROUP BY field, zone"""
WEEKLY_BACKLOG_CARRYOVER_SQL = f"""WITH RECURSIVE {WEEKLY_SERIES_SQL}, f AS ({_FILLED}),
o AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY week) AS k FROM f),
b AS (
  SELECT field, week, k, load_h, capacity_h, greatest(0, load_h - capacity_h) AS backlog_h,
         load_h - greatest(0, load_h - capacity_h) AS done_h
  FROM o WHERE k = 1
  UNION ALL
  SELECT o.field, o.week, o.k, o.load_h, o.capacity_h,
         greatest(0, b.backlog_h + o.load_h - o.capacity_h),
         o.load_h + b.backlog_h - greatest(0, b.backlog_h + o.load_h - o.capacity_h)
  FROM b JOIN o ON o.field = b.field AND o.k = b.k + 1)
SELECT field, week, load_h, capacity_h, backlog_h, done_h FROM b"""
LOAD_CAPACITY_GAP_SQL = f"""WITH {WEEKLY_SERIES_SQL}, f AS ({_FILLED})
SELECT field, week, load_h, capacity_h, capacity_h - load_h AS gap_h,
       CASE WHEN capacity_h <> 0 THEN load_h / capacity_h END AS utilisation FROM f"""
OVERBOOKED_WEEKS_SQL = f"""WITH {WEEKLY_SERIES_SQL}, f AS ({_FILLED}),
o AS (SELECT * FROM f WHERE week >= DATE '2024-01-01' AND week < DATE '2025-01-01' AND capacity_h - load_h < 0),
g AS (SELECT *, (week - DATE '1970-01-05') // 7 - row_number() OVER (PARTITION BY field ORDER BY week) AS grp FROM o)
SELECT field, week, load_h, capacity_h, load_h - capacity_h AS excess_h,
       CAST(row_number() OVER (PARTITION BY field, grp ORDER BY week) AS INTEGER) AS streak FROM g"""
PROJECTS_WITHOUT_PHASES_SQL = f"""WITH {WEEKLY_SERIES_SQL}
SELECT 'project' AS part, p.id, p.name, CAST(0 AS BIGINT) AS phases FROM projects p
WHERE p.id NOT IN (SELECT project_id FROM current_phases WHERE project_id IS NOT NULL)
UNION ALL
SELECT 'orphan_link', c.project_id, NULL, count(*) FROM current_phases c
WHERE c.project_id IS NOT NULL AND c.project_id NOT IN (SELECT id FROM projects)
GROUP BY c.project_id"""
SPREAD_REMAINDER_LOSS_SQL = f"""WITH {WEEKLY_SERIES_SQL},
n AS (SELECT id, any_value(weeks) AS weeks, any_value(share_s) AS share_s FROM shares GROUP BY id)
SELECT n.id, n.weeks, l.time_estimate_s, n.weeks * n.share_s AS spread_s,
       l.time_estimate_s - n.weeks * n.share_s AS division_loss_s,
       l.time_estimate - l.time_estimate_s * 1000 AS truncation_loss_ms
FROM n JOIN linked l ON n.id = l.id WHERE l.time_estimate_s IS NOT NULL"""
