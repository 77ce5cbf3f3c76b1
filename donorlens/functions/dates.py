"""Date helpers.

Year ranges are written as date bounds rather than ``year(d) BETWEEN lo AND
hi``: a comparison of the date column with literal dates reaches the Parquet
scan as a pushed filter, while a comparison of ``year(d)`` does not.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_years(date_col: str | Column, lo: int, hi: int) -> Column:
    """True when the date falls in calendar years ``lo``..``hi`` (inclusive)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (d >= F.lit(datetime.date(lo, 1, 1))) & (d <= F.lit(datetime.date(hi, 12, 31)))


def in_year(date_col: str | Column, year: int) -> Column:
    """True when the date falls in calendar year ``year``."""
    return in_years(date_col, year, year)


def month_start(date_col: str | Column) -> Column:
    """First day of the date's calendar month, as a DATE."""
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "month")
