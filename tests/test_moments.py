"""Validity periods, plan accuracy and drift causes on hand-built histories; all tasks are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loadgrid.config import Calendar, PlanningConfig
from loadgrid.plans import history, moments
from loadgrid.plans.run import PlanningRun
from tests.fixtures import UTC, lists_from_rows, ms, phase, project

DAY = dt.timedelta(days=1)
MARCH = dt.datetime(2024, 3, 1, tzinfo=UTC)


def random_lists(spark, seed):
    """Phases and projects whose versions arrive late, twice, and at the same instant."""
    rng = random.Random(seed)
    at = lambda: MARCH + rng.choice([DAY * rng.randint(0, 90), dt.timedelta(hours=rng.randint(0, 2000))])
    projects = [project(f"P{i % 4}", "x", 0, rng.choice([0, 1, 2, None]), "high", str(rng.randint(1, 4)), at()) for i in range(14)]
    start = lambda: ms(2024, rng.randint(2, 6), rng.randint(1, 28))
    phases = [
        phase(f"F{i % 12}", [f"P{rng.randint(0, 4)}"], start(), start(), rng.choice([None, 5, 100]), str(rng.randint(1, 5)), at())
        for i in range(50)
    ]
    # Rows that share a version and a fetch are copies.
    unique = {(r["id"], r["date_updated"], r["fetched_at"]): r for r in [*projects, *phases]}.values()
    return lists_from_rows(spark, [r for r in unique if r["id"][0] == "P"], [r for r in unique if r["id"][0] == "F"], [])


def test_periods_skip_versions_that_were_never_in_force(spark, scratch):
    row = lambda version, day: phase("F", ["P"], None, None, int(version), version, MARCH + day * DAY)
    rows = [row("20", 1), row("10", 1), row("20", 2), row("40", 5), row("30", 6), row("50", 7), row("50", 9)]
    got = moments.task_validity_periods(spark, lists_from_rows(spark, [], rows, []), f"{scratch}/h").collect()
    found = sorted((r.date_updated, r.valid_from.day - 1, r.valid_to and r.valid_to.day - 1) for r in got)
    assert found == [(20, 1, 5), (40, 5, 7), (50, 7, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_history_tables_give_back_every_past_plan(spark, scratch, seed):
    lists = random_lists(spark, seed)
    moments.write_history(lists, f"{scratch}/h")
    for moment in (MARCH, MARCH + 20 * DAY, MARCH + dt.timedelta(days=50, hours=7), MARCH + 900 * DAY):
        then = PlanningRun(spark, moments.lists_at(spark, f"{scratch}/h", moment)).work_load
        assert sorted(then.collect()) == sorted(history.work_load_as_of(spark, lists, moment).collect())


def test_accuracy_equals_the_plan_read_at_each_moment(spark):
    lists = random_lists(spark, 3)
    config = PlanningConfig(calendar=Calendar(start=dt.date(2024, 4, 1), end=dt.date(2024, 4, 30)))
    got = moments.plan_accuracy_by_lead(spark, lists, [0, 2], config).collect()
    assert len(got) == 2 * 2 * 5 and any(r.planned_s for r in got)
    final = {(r.field, r.week): r.load_s for r in PlanningRun(spark, lists, config).work_load.collect()}
    plans = {}
    for r in got:
        day = r.week - dt.timedelta(weeks=r.lead_weeks)
        if day not in plans:
            moment = dt.datetime.combine(day, dt.time(), UTC)
            plans[day] = {(x.field, x.week): x.load_s for x in history.work_load_as_of(spark, lists, moment, config).collect()}
        assert r.planned_s == plans[day][r.field, r.week]
        assert r.final_s == final[r.field, r.week] and r.error_s == r.planned_s - r.final_s


def test_each_changed_phase_has_one_cause(spark):
    june = (ms(2024, 6, 3), ms(2024, 6, 16))  # two Mondays
    now, then = MARCH, MARCH + 10 * DAY
    changes = {
        "same": ((["P0"], *june, 10), (["P0"], *june, 10)),
        "added": (None, (["P0"], *june, 10)),
        "removed": ((["P0"], *june, 10), (["P0"], None, june[1], 10)),
        "field": ((["P0"], *june, 10), (["P2"], *june, 30)),
        "estimate": ((["P0"], *june, None), (["P0"], *june, 10)),
        "dates": ((["P0"], *june, 10), (["P0"], june[1], ms(2024, 6, 17), 10)),
        "estimate_and_dates": ((["P0"], *june, 10), (["P0"], june[0], ms(2024, 6, 9), 20)),
    }
    rows = [phase(i, *state, v, at) for i, pair in changes.items() for state, v, at in zip(pair, "12", (now, then)) if state]
    projects = [project("P0", "x", 0, 0, None, fetched=now), project("P2", "y", 0, 2, None, fetched=now)]
    got = moments.plan_drift_causes(lists_from_rows(spark, projects, rows, []), then, then + DAY).collect()
    hours = {(r.cause, r.field, r.week.day): (r.phases, r.change_s / 3600) for r in got}
    eng = "Engineering"
    assert hours == {
        ("added", eng, 3): (1, 5), ("added", eng, 10): (1, 5), ("removed", eng, 3): (1, -5), ("removed", eng, 10): (1, -5),
        ("field", eng, 3): (1, -5), ("field", eng, 10): (1, -5), ("field", "Design", 3): (1, 15), ("field", "Design", 10): (1, 15),
        ("estimate", eng, 3): (1, 5), ("estimate", eng, 10): (1, 5), ("dates", eng, 3): (1, -5), ("dates", eng, 10): (1, -5),
        ("dates", eng, 17): (1, 10), ("estimate_and_dates", eng, 3): (1, 15), ("estimate_and_dates", eng, 10): (1, -5),
    }


@pytest.mark.parametrize("seed", [4, 5])
def test_causes_add_up_to_the_drift(spark, seed):
    lists = random_lists(spark, seed)
    before, after = MARCH + 30 * DAY, MARCH + 60 * DAY
    causes = moments.plan_drift_causes(lists, before, after).groupBy("field", "week").agg(F.sum("change_s").alias("c")).collect()
    found = {(r.field, r.week): r.c for r in causes if r.c}
    drift = history.plan_drift(spark, lists, before, after).where("change_s != 0").collect()
    assert found and found == {(r.field, r.week): r.change_s for r in drift}
