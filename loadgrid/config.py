"""Planning parameters with the defaults the dashboard used."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Declared priority ranks: urgent 0, high 1, normal 2, low 3.
PRIORITY_RANKS: tuple[tuple[str, int], ...] = (
    ("urgent", 0),
    ("high", 1),
    ("normal", 2),
    ("low", 3),
)


@dataclass(frozen=True)
class Calendar:
    """Zero-filled weekly calendar: every Monday in ``[start, end)`` for each field.

    The defaults give 157 Mondays, 2023-01-02 through 2025-12-29, for the two
    lines of work the weekly charts show.
    """

    fields: tuple[str, ...] = ("Engineering", "Artificial Intelligent")
    start: dt.date = dt.date(2023, 1, 1)
    end: dt.date = dt.date(2025, 12, 31)


@dataclass(frozen=True)
class Period:
    """Half-open reporting period ``[start, end)``; 2024 by default."""

    start: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2025, 1, 1)


@dataclass(frozen=True)
class CustomFieldNames:
    """Display names of the custom fields the planning decodes."""

    type: str = "Type"
    field: str = "Field"
    project: str = "Project"
    project_type: str = "list_relationship"
    capacity: str = "Weekly work capacity"


@dataclass(frozen=True)
class PlanningConfig:
    """All parameters of a planning run."""

    calendar: Calendar = field(default_factory=Calendar)
    period: Period = field(default_factory=Period)
    names: CustomFieldNames = field(default_factory=CustomFieldNames)
    truncate_hours: bool = True


DEFAULT = PlanningConfig()
