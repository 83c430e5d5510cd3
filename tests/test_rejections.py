"""Inputs that break the planning preconditions are listed, never fatal."""

from loadgrid.plans.rejections import rejected_tasks, rejection_rows, rejection_summary
from loadgrid.plans.run import PlanningRun
from tests.fixtures import (
    FIELD_OPTIONS,
    contract,
    drop_down,
    entry,
    lists_from_rows,
    ms,
    phase,
    project,
)


def bad_rows():
    # Invented tasks, each breaking one precondition.
    projects = [
        project("P1", "Fine", 0, 0, "urgent"),
        project("PX", "Unknown priority", 0, 0, "critical"),
        project("PN", "No priority", 0, 0, None),
        project("PB", "Field past the end", 0, 7, "low"),
        {
            "id": "PM", "name": "No Field entry", "status": {"status": "active"},
            "priority": {"priority": "low"},
            "custom_fields": [drop_down("Type", 0, ["Research"])],
            "date_updated": "1", "fetched_at": project("x", "", 0, 0, None)["fetched_at"],
        },
    ]
    phases = [
        phase("nw", ["P1"], ms(2024, 1, 2), ms(2024, 1, 5), 4),          # Tuesday to Friday
        phase("inv", ["P1"], ms(2024, 1, 10), ms(2024, 1, 1), 4),        # due before start
        phase("pri", ["PX"], ms(2024, 1, 1), ms(2024, 1, 7), 4),
        phase("nop", ["PN"], ms(2024, 1, 1), ms(2024, 1, 7), 4),
        phase("miss", None, ms(2024, 1, 1), ms(2024, 1, 7), 4),
        phase("empty", [], ms(2024, 1, 1), ms(2024, 1, 7), 4,
              extra=[]),
        phase("sci", ["P1"], "1.7E+12", ms(2024, 1, 7), 4),
        phase("ok", ["P1"], " " + ms(2024, 1, 1), ms(2024, 1, 7), None),
    ]
    phases[5]["custom_fields"] = [entry("Project", "list_relationship", "[]")]
    contracts = [
        contract("c_nodate", 0, None, ms(2024, 1, 7), "40"),
        contract("c_text", 0, ms(2024, 1, 1), ms(2024, 1, 7), "40h"),
        contract("c_ok", 0, ms(2024, 1, 1), ms(2024, 1, 7), " 40 "),
        {
            "id": "c_nofield", "name": "x", "status": {"status": "active"},
            "start_date": ms(2024, 1, 1), "due_date": ms(2024, 1, 7),
            "custom_fields": [entry("Weekly work capacity", "number", "40")],
            "date_updated": "1", "fetched_at": project("x", "", 0, 0, None)["fetched_at"],
        },
        contract("c_neg", -1, ms(2024, 1, 1), ms(2024, 1, 7), "1e1"),
    ]
    assert FIELD_OPTIONS
    return projects, phases, contracts


def test_each_reason(spark):
    run = PlanningRun(spark, lists_from_rows(spark, *bad_rows()))
    rows = rejection_rows(run.lists)
    got = {(r.list, r.id, r.reason) for r in rejected_tasks(rows).collect()}
    assert got == {
        ("projects", "PB", "bad_value"),
        ("projects", "PM", "missing_field"),
        ("phases", "nw", "no_week"),
        ("phases", "inv", "inverted_dates"),
        ("phases", "pri", "bad_priority"),
        ("phases", "nop", "bad_priority"),
        ("phases", "miss", "missing_field"),
        ("phases", "empty", "bad_value"),
        ("phases", "sci", "bad_value"),
        ("contracts", "c_nodate", "missing_dates"),
        ("contracts", "c_text", "bad_value"),
        ("contracts", "c_nofield", "missing_field"),
        ("contracts", "c_neg", "bad_value"),
    }
    summary = {(r.list, r.reason): (r.tasks, r.hours) for r in rejection_summary(rows).collect()}
    assert summary[("phases", "bad_priority")] == (2, 8.0)
    assert summary[("contracts", "missing_dates")] == (1, None)


def test_bad_rows_never_stop_the_series(spark):
    run = PlanningRun(spark, lists_from_rows(spark, *bad_rows()))
    assert run.work_load.count() == 314
    cap = {(r.field, str(r.week)): r.capacity_s for r in run.work_capacity.collect()}
    # c_ok (' 40 ') and c_text ('40h' gives null) on the same Monday; c_nofield has no field
    assert cap[("Engineering", "2024-01-01")] == 40 * 3600
