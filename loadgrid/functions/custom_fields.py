"""Decode the ``custom_fields`` array of a task.

A custom field entry is ``struct<name, type, type_config.options[].name, value>``
where ``value`` is the raw JSON value as text. Entries are found by display
name (and type, where given); the first match in array order counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"
# A decimal number with optional sign, fraction and exponent ('37.5', '1e1', '-2').
NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _matches(name: str, type_: str | None):
    if type_ is None:
        return lambda cf: cf["name"] == name
    return lambda cf: (cf["name"] == name) & (cf["type"] == type_)


def matching_entries(fields: Column | str, name: str, type_: str | None = None) -> Column:
    """All entries named ``name`` (and of type ``type_``), in array order."""
    return F.filter(F.col(fields) if isinstance(fields, str) else fields, _matches(name, type_))


def custom_field(fields: Column | str, name: str, type_: str | None = None) -> Column:
    """The first entry named ``name`` (and of type ``type_``); null when there is none."""
    return F.get(matching_entries(fields, name, type_), 0)


def integer_value(text: Column) -> Column:
    """Text with surrounding blanks trimmed read as an integer; null otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def number_value(text: Column) -> Column:
    """Text with surrounding blanks trimmed read as a decimal number; null otherwise."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def option_names(entry: Column) -> Column:
    """The ordered option names of a drop-down entry."""
    return F.transform(entry["type_config"]["options"], lambda o: o["name"])


def option_label(entry: Column) -> Column:
    """Label of a drop-down entry: its value is a zero-based position in its own options.

    Null when the entry is missing, unset, not an integer, negative or past the end.
    """
    p = integer_value(entry["value"])
    options = entry["type_config"]["options"]
    return F.when(
        (p >= 0) & (p < F.size(options)), F.get(options, p.cast("int"))["name"]
    )


def link_count(value: Column) -> Column:
    """Length of a list-relationship value read as a JSON array; null if not an array."""
    return F.json_array_length(value)


def first_link(value: Column) -> Column:
    """Id of the first linked task in a list-relationship value; null if none."""
    return F.when(link_count(value) > 0, F.get_json_object(value, "$[0].id"))
