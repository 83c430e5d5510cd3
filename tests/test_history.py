"""History reports on hand-built rows; the expected rows are worked out by hand."""

import datetime as dt

from loadgrid.plans import history
from tests.fixtures import UTC, lists_from_rows, ms, phase, project

# Made-up tasks: one project, and a phase that is fetched in several versions.
JUNE = [dt.datetime(2024, 6, d, tzinfo=UTC) for d in range(1, 6)]
WEEK = (ms(2024, 1, 1), ms(2024, 1, 7))


def lists(spark):
    rows = [
        phase("F1", ["P1"], *WEEK, 10, updated="100", fetched=JUNE[0]),
        phase("F1", ["P1"], *WEEK, 10, updated="100", fetched=JUNE[0]),  # an exact copy
        phase("F1", ["P1"], *WEEK, 30, updated="300", fetched=JUNE[1]),
        phase("F1", ["P1"], *WEEK, 20, updated="200", fetched=JUNE[2]),  # late
        phase("F1", ["P1"], *WEEK, 30, updated="300", fetched=JUNE[3]),  # fetched again
        phase("F2", ["P1"], *WEEK, 5, updated="100", fetched=JUNE[3]),
    ]
    return lists_from_rows(spark, [project("P1", "One", 0, 2, "high", fetched=JUNE[0])], rows, [])


def test_late_rows_name_the_newest_version_fetched_before(spark):
    rows = history.late_arrivals(lists(spark)).collect()
    assert [(r.list, r.id, r.date_updated, r.fetched_at.day, r.newer_date_updated) for r in rows] == [("phases", "F1", 200, 3, 300)]


def test_copies_refetches_and_versions_are_told_apart(spark):
    found = {r.list: tuple(r)[1:] for r in history.duplicate_records(lists(spark)).collect()}
    # rows, exact copies, refetched, versions, tasks
    assert found == {"projects": (1, 0, 0, 1, 1), "phases": (6, 1, 1, 4, 2), "contracts": (0, 0, 0, 0, 0)}


def test_drift_compares_the_plans_of_two_moments(spark):
    drift = history.plan_drift(spark, lists(spark), JUNE[1], JUNE[4]).where("field = 'Design'").collect()
    assert [tuple(r)[2:] for r in drift] == [(10 * 3600, 35 * 3600, 25 * 3600)]
    # before the first fetch there was no plan
    drift = history.plan_drift(spark, lists(spark), JUNE[0], JUNE[1]).where("field = 'Design'").collect()
    assert [tuple(r)[2:] for r in drift] == [(0, 10 * 3600, 10 * 3600)]
