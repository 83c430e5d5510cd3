"""The hand-derived planning results of a small invented portfolio."""

import datetime as dt

import pytest

from loadgrid.plans import roadmap
from loadgrid.plans.rejections import rejected_tasks, rejection_rows
from loadgrid.plans.run import PlanningRun
from tests.fixtures import golden_lists

D = dt.date


@pytest.fixture(scope="module")
def run(spark):
    return PlanningRun(spark, golden_lists(spark))


def as_map(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols): r[value_col] for r in df.collect()}


def test_row_counts(run):
    assert run.phases.count() == 8
    assert roadmap.roadmap_timeline(run.linked_phases).count() == 7
    assert run.work_load.count() == 317
    assert run.work_capacity.count() == 314
    assert run.load_vs_capacity.count() == 317


def test_weekly_series(run):
    load = as_map(run.work_load, ["field", "week"], "load_s")
    cap = as_map(run.work_capacity, ["field", "week"], "capacity_s")
    expected = {
        ("Engineering", D(2024, 1, 1)): (72000, 133200),
        ("Engineering", D(2024, 1, 8)): (90000, 162000),
        ("Engineering", D(2024, 1, 15)): (18000, 133200),
        ("Design", D(2024, 6, 3)): (0, None),
        ("Design", D(2025, 12, 29)): (10800, None),
        ("Design", D(2026, 1, 5)): (10800, None),
    }
    for k in range(7):
        expected[("Artificial Intelligent", D(2024, 1, 1) + dt.timedelta(weeks=k))] = (514, 0)
    for key, (l, c) in expected.items():
        assert load[key] == l, key
        assert cap.get(key) == c, key
    others = {k: v for k, v in load.items() if k not in expected}
    assert set(others.values()) == {0}
    assert sum(load.values()) == 72000 + 90000 + 18000 + 7 * 514 + 2 * 10800


def test_phase_orders(run):
    by_rank = roadmap.phase_positions(run.phases, "rank").orderBy("position").collect()
    assert [r.id for r in by_rank] == list("BADCEGFJ")
    assert [r.position for r in by_rank] == list(range(1, 9))
    by_label = roadmap.phase_positions(run.phases, "label").orderBy("position").collect()
    assert [r.id for r in by_label] == list("DCEFJGBA")


def test_timeline_labels(run):
    t = {r.id: r for r in roadmap.roadmap_timeline(run.linked_phases).collect()}
    assert t["B"].workload == "10.0 hours"
    assert t["B"].project_label == "Autonomous inspection platform"
    assert t["D"].workload is None
    assert t["A"].due_week == "03"
    assert t["F"].start_week == "01"
    assert "E" not in t


def test_field_peaks(run):
    p = as_map(run.field_peaks, ["field"], "ceiling_h")
    assert p[("Engineering",)] == pytest.approx(47.25)
    assert p[("Artificial Intelligent",)] == pytest.approx(0.149917, abs=1e-6)
    assert p[("Design",)] == pytest.approx(3.15)


def test_golden_has_no_rejections(run):
    assert rejected_tasks(rejection_rows(run.lists)).count() == 0
