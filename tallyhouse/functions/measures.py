"""Which staged columns are measures.

A measure is named ``<family>_<detail>`` where the family is one of the status
families, compared without regard to case.  Family totals (no underscore) and
columns of other families never become measures, whatever their position.
"""

from __future__ import annotations

from collections.abc import Iterable

from tallyhouse.schema import MEASURE_FAMILIES


def is_measure(name: str, families: Iterable[str] = MEASURE_FAMILIES) -> bool:
    family, sep, detail = name.partition("_")
    return bool(sep) and bool(detail) and family.lower() in {f.lower() for f in families}


def measure_columns(columns: Iterable[str], families: Iterable[str] = MEASURE_FAMILIES) -> list[str]:
    """Measures among ``columns``, in the given (schema) order."""
    fams = tuple(families)
    return [c for c in columns if is_measure(c, fams)]


def status_rows(columns: Iterable[str], families: Iterable[str] = MEASURE_FAMILIES) -> list[tuple[int, str, str]]:
    """(id, status_name, status_detail) for each measure: position from 1, family as written, full name."""
    return [(i, c.partition("_")[0], c) for i, c in enumerate(measure_columns(columns, families), start=1)]
