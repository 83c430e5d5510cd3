"""Approximate jobs against exact brute-force answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loadgrid.config import Period
from loadgrid.plans import reports
from loadgrid.plans.run import PlanningRun
from loadgrid.plans.sketches import project_sketches, projects_over_periods
from loadgrid.sources.task_tables import read_task_lists


@pytest.mark.parametrize("tables_set", ["sf0.001", "sf0.01", "odd"])
def test_active_projects_within_five_percent(spark, data_root, tables_set):
    run = PlanningRun(spark, read_task_lists(spark, f"{data_root}/{tables_set}"))
    approx = {(r.field, r.week): (r.projects, r.phases) for r in reports.approx_active_projects(run.phase_week_shares).collect()}
    exact = (
        run.phase_week_shares.where(F.col("field").isNotNull())
        .groupBy("field", "week")
        .agg(F.count_distinct("project_id").alias("p"), F.count_distinct("id").alias("n"))
        .collect()
    )
    assert len(exact) == len(approx)
    for r in exact:
        p, n = approx[(r.field, r.week)]
        assert abs(p - r.p) <= 0.05 * r.p and abs(n - r.n) <= 0.05 * r.n


def test_quantiles_within_one_percent_of_rank(spark, data_root):
    run = PlanningRun(spark, read_task_lists(spark, f"{data_root}/sf0.01"))
    q = {r.field: r for r in reports.estimate_quantiles(run.linked_phases).collect()}
    hours = {}
    for r in run.linked_phases.where(F.col("time_estimate_s").isNotNull()).select("field", "time_estimate_s").collect():
        hours.setdefault(r.field, []).append(r.time_estimate_s / 3600)
    for field, values in hours.items():
        values.sort()
        n = len(values)
        assert q[field].phases == n
        for p, col in ((0.25, "p25_h"), (0.5, "p50_h"), (0.75, "p75_h"), (0.9, "p90_h")):
            v = q[field][col]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("tables_set", ["sf0.01", "odd"])
def test_projects_over_periods_within_five_percent(spark, data_root, tables_set):
    run = PlanningRun(spark, read_task_lists(spark, f"{data_root}/{tables_set}"))
    period = Period(dt.date(2024, 2, 1), dt.date(2024, 8, 1))
    at_work = {}
    for r in run.phase_week_shares.where("field is not null and week >= '2024-02-01' and week < '2024-08-01'").collect():
        at_work.setdefault((r.field, r.week.month), set()).add(r.project_id)
    want = {}
    for field in {f for f, _ in at_work}:
        for a in range(2, 8):
            for b in range(a, 8):
                if found := set().union(*(at_work.get((field, m), set()) for m in range(a, b + 1))):
                    want[field, dt.date(2024, a, 1), dt.date(2024, b, 1)] = len(found)
    got = {tuple(r)[:3]: r.projects for r in projects_over_periods(project_sketches(run.load_phases), period).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
