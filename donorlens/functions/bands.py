"""Age bands.

Age at a visit is the visit's calendar year minus the birth year.  Bands are
left-closed ranges between consecutive edges; an age outside all bands, or a
missing birth year, gets no band (null).  Labels sort correctly as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges of the two presets used by the reports.
SEVEN_BAND_EDGES = (17, 25, 30, 35, 40, 45, 50, 55)
FIFTEEN_BAND_EDGES = (17, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70, 75, 80, 85, 90, 100)

PRESETS = {"seven": SEVEN_BAND_EDGES, "fifteen": FIFTEEN_BAND_EDGES}


def band_labels(preset: str) -> list[str]:
    """Labels of a preset in ascending order: ``17-24``, ``25-29``, ... (``90+`` for the oldest fifteen-band group)."""
    edges = PRESETS[preset]
    labels = [f"{lo}-{hi - 1}" for lo, hi in zip(edges, edges[1:])]
    if preset == "fifteen":
        labels[-1] = f"{edges[-2]}+"
    return labels


def bands(preset: str) -> list[tuple[int, int, str]]:
    """(low, high, label) triples of a preset; low is included, high is not."""
    edges = PRESETS[preset]
    return [(lo, hi, label) for (lo, hi), label in zip(zip(edges, edges[1:]), band_labels(preset))]


def age_at_visit(visit_date: str = "visit_date", birth_year: str = "birth_date") -> Column:
    """Calendar year of the visit minus the birth year (null when the birth year is null)."""
    return (F.year(visit_date) - F.col(birth_year)).cast("int")


def age_group(age: Column, preset: str) -> Column:
    """The band label of an age under ``preset``, or null outside the bands."""
    expr = None
    for lo, hi, label in bands(preset):
        cond = (age >= lo) & (age < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr
