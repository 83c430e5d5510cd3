"""Delivery and capacity forecasts against a plain week-by-week loop; all rows are made up."""

import datetime as dt
import random

import pytest

from loadgrid import schemas
from loadgrid.config import Calendar, PlanningConfig
from loadgrid.plans.delivery import capacity_forecast, delivery_forecast
from tests.fixtures import UTC, contract, ms

MONDAY = dt.date(2024, 1, 1)
WEEK = dt.timedelta(weeks=1)
PHASE = "id string, field string, priority_order int, project_id string, start_date date, due_date date, time_estimate_s bigint"


def week_by_week(phases, capacity):
    """Serve each field's phases in order, one Monday after the other."""
    out = {}
    ranked = sorted(phases, key=lambda p: (p[2] is None, p[2] or 0, p[3], -p[4].toordinal(), p[0]))
    for field in {p[1] for p in phases if p[1]}:
        rates = {w: c for f, w, c in capacity if f == field and c and c > 0}
        state = {}
        for id_, f, _, _, start, due, total in ranked:
            weeks = [m for m in (MONDAY + i * WEEK for i in range(-60, 60)) if start <= m < due]
            if f == field and weeks and total and total // len(weeks):
                state[id_] = [weeks, total // len(weeks), 0, None, total // len(weeks) * len(weeks)]
        for week in sorted(rates):
            free = rates[week]
            for s in state.values():
                given = min(free, s[1] * sum(w <= week for w in s[0]) - s[2])
                if given:
                    free, s[2], s[3] = free - given, s[2] + given, week
        for id_, (weeks, _, got, last, total) in state.items():
            done = got == total
            out[id_] = (field, weeks[-1], last if done else None, (last - weeks[-1]).days // 7 if done else None, total - got)
    return out


@pytest.mark.parametrize("seed,block", [(1, 1), (2, 3), (3, 7), (4, 1024)])
def test_forecast_equals_a_week_by_week_loop(spark, seed, block):
    rng = random.Random(seed)
    day = lambda: MONDAY + dt.timedelta(days=rng.randint(-20, 100))
    phases = [
        (f"F{i:02}", rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([0, 1, 3, None]), f"P{rng.randint(0, 3)}", day(), day(),
         rng.choice([None, 0, 2, 3600, 36000, 100000]))
        for i in range(60)
    ]
    capacity = [(f, MONDAY + i * WEEK, rng.choice([0, None, -5, 3600, 90000, 7])) for f in "abd" for i in range(-2, 18) if rng.random() < 0.8]
    got = delivery_forecast(spark.createDataFrame(phases, PHASE), spark.createDataFrame(capacity, "field string, week date, capacity_s bigint"), block)
    want = week_by_week(phases, capacity)
    assert {r.id: tuple(r)[1:] for r in got.collect()} == want
    assert any(v[2] for v in want.values()) and any(v[4] for v in want.values())


def test_only_signed_contracts_that_start_later_count(spark):
    now = dt.datetime(2024, 1, 3, 9, tzinfo=UTC)
    def row(id_, status, start, capacity="10", fetched=now - WEEK, version="1"):
        return contract(id_, 0, start, ms(2024, 1, 21), capacity, version, fetched) | {"status": {"status": status}}
    rows = [
        row("a", " Signed\t", ms(2024, 1, 4)), row("b", "signed", ms(2024, 1, 3, 23)), row("c", "draft", ms(2024, 1, 8)),
        row("d", "signed", ms(2024, 1, 12), "5"), row("d", "lost", ms(2024, 1, 12), "5", now, "2"), row("e", "signed", ms(2024, 1, 8), None),
    ]
    config = PlanningConfig(calendar=Calendar(("Engineering", "Design"), dt.date(2023, 1, 1), dt.date(2024, 1, 20)))
    raw = spark.createDataFrame(rows, schemas.CONTRACT_TASK)
    got = {(r.field, r.week.day): r.capacity_s / 3600 for r in capacity_forecast(spark, raw, now, config).collect()}
    assert got == {("Engineering", 8): 10, ("Engineering", 15): 15, ("Design", 8): 0, ("Design", 15): 0}
    late = capacity_forecast(spark, raw.limit(0), now + 5 * WEEK, config)
    assert late.count() == 0
