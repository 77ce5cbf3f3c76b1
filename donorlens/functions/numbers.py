"""Number parsing, rounding and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def trimmed(text: Column) -> Column:
    """Text without surrounding white space of any script."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def lenient_count(text: str | Column) -> Column:
    """Read a hand-edited count as a decimal number, surrounding white space ignored.

    Empty text, ``n/a``, ``-``, null or any other junk (``45d``, ``0x1p3``)
    gives null, so sums skip it.  Fractions are kept: two values of ``1.5`` sum
    to 3.
    """
    c = F.col(text) if isinstance(text, str) else text
    bare = trimmed(c)
    return F.when(bare.rlike(NUMBER), bare.try_cast("decimal(28,6)"))


def zero_if_null(c: Column) -> Column:
    """Replace a null (for example a sum over no rows) by 0."""
    return F.coalesce(c, F.lit(0))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, multiplied first; null when ``whole`` is 0 or null."""
    return F.try_divide(F.lit(100.0) * part, whole)


def rounded_percent(part: Column, whole: Column) -> Column:
    """part / whole, times 100, rounded half to even to an integer; 0 for an empty whole.

    The division comes first and the product is rounded on its double value,
    so 1 of 8 gives 12, 3 of 8 gives 38 and 23 of 40 gives 57.
    """
    return F.coalesce(F.bround(F.try_divide(part, whole) * F.lit(100.0), 0).cast("int"), F.lit(0))


def share_label(total: Column, pct: Column) -> Column:
    """Display text such as ``1,234 (5.6%)``: comma thousands, one decimal rounded half to even."""
    return F.concat(F.format_number(total, 0), F.lit(" ("), F.format_number(pct, 1), F.lit("%)"))
