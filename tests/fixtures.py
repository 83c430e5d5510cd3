"""Small hand-built task lists with known planning results.

All rows are made up for the tests: task ids, names and values are invented.
"""

import datetime as dt

from loadgrid import schemas
from loadgrid.sources.task_tables import TaskLists

UTC = dt.timezone.utc
TYPE_OPTIONS = ["Research", "Product"]
FIELD_OPTIONS = ["Engineering", "Artificial Intelligent", "Design"]
FETCHED = dt.datetime(2024, 6, 1, 12, 0, tzinfo=UTC)


def ms(y, m, d, hh=0, mm=0) -> str:
    return str(int(dt.datetime(y, m, d, hh, mm, tzinfo=UTC).timestamp() * 1000))


def entry(name, type_, value=None, options=None):
    opts = [{"name": o} for o in (options or [])]
    return {"name": name, "type": type_, "type_config": {"options": opts}, "value": value}


def drop_down(name, value, options):
    return entry(name, "drop_down", None if value is None else str(value), options)


def link(*ids):
    return entry("Project", "list_relationship", "[" + ",".join(f'{{"id":"{i}","access":true}}' for i in ids) + "]")


def project(id_, name, type_pos, field_pos, priority, updated="1", fetched=FETCHED):
    fields = [drop_down("Type", type_pos, TYPE_OPTIONS), drop_down("Field", field_pos, FIELD_OPTIONS)]
    return {
        "id": id_, "name": name, "status": {"status": "active"},
        "priority": None if priority is None else {"priority": priority},
        "custom_fields": fields, "date_updated": updated, "fetched_at": fetched,
    }


def phase(id_, links, start, due, hours, updated="1", fetched=FETCHED, extra=None):
    fields = list(extra or [])
    if links is not None:
        fields.append(link(*links) if links else entry("Project", "list_relationship", None))
    return {
        "id": id_, "name": f"Phase {id_}", "status": {"status": "active"}, "priority": None,
        "time_estimate": None if hours is None else int(hours * 3_600_000),
        "start_date": start, "due_date": due, "custom_fields": fields,
        "date_updated": updated, "fetched_at": fetched,
    }


def contract(id_, field_pos, start, due, capacity, updated="1", fetched=FETCHED):
    fields = [entry("Weekly work capacity", "number", capacity), drop_down("Field", field_pos, FIELD_OPTIONS)]
    return {
        "id": id_, "name": f"Contract {id_}", "status": {"status": "active"},
        "start_date": start, "due_date": due, "custom_fields": fields,
        "date_updated": updated, "fetched_at": fetched,
    }


def golden_rows():
    projects = [
        project("P1", "Autonomous inspection platform rollout", 1, 0, "urgent"),
        project("P2", "Forecasting", 0, 1, "high"),
        project("P3", "Style guide", None, 2, "low"),
        project("P4", "Unassigned", 0, None, "normal"),
    ]
    phases = [
        phase("A", ["P1"], ms(2024, 1, 1, 9), ms(2024, 1, 14, 23, 30), 40),
        phase("B", ["P1"], ms(2024, 1, 3), ms(2024, 1, 15), 10.5,
              extra=[entry("Project", "short_text", "decoy")]),
        phase("C", ["P2"], ms(2024, 1, 1), ms(2024, 2, 12), 1),
        phase("D", ["P2"], ms(2024, 3, 4), ms(2024, 3, 4), None),
        phase("E", ["P2"], None, ms(2024, 3, 4), 8),
        phase("F", ["P3"], ms(2025, 12, 29), ms(2026, 1, 5), 6),
        phase("G", ["P4"], ms(2024, 1, 1), ms(2024, 1, 7), 5),
        phase("H", ["P9"], ms(2024, 1, 1), ms(2024, 1, 7), 5),
        phase("I", [], ms(2024, 1, 1), ms(2024, 1, 7), 5),
        phase("J", ["P3", "P1"], ms(2024, 6, 3), ms(2024, 6, 3), None),
    ]
    contracts = [
        contract("K1", 0, ms(2024, 1, 1), ms(2024, 1, 21), "37.5"),
        contract("K2", 0, ms(2024, 1, 8), ms(2024, 1, 8), "8"),
        contract("K3", 1, ms(2024, 1, 2), ms(2024, 1, 5), "40"),
        contract("K4", 1, ms(2024, 1, 1), ms(2024, 1, 7), None),
        contract("K5", None, ms(2024, 1, 1), ms(2024, 1, 7), "20"),
    ]
    return projects, phases, contracts


def lists_from_rows(spark, projects, phases, contracts) -> TaskLists:
    return TaskLists(
        projects=spark.createDataFrame(projects, schemas.PROJECT_TASK),
        phases=spark.createDataFrame(phases, schemas.PHASE_TASK),
        contracts=spark.createDataFrame(contracts, schemas.CONTRACT_TASK),
    )


def golden_lists(spark) -> TaskLists:
    return lists_from_rows(spark, *golden_rows())
