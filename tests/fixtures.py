"""Small hand-made inputs that exercise the rules that are easy to get wrong.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from donorlens.sources.schemas import DONATIONS_STATE, VISITS

D = datetime.date.fromisoformat

# (visit_id, donor_id, visit_date, birth_date); rows deliberately unsorted.
EDGE_VISITS = [
    (1, "A", "2019-06-10", 1995),
    (2, "A", "2019-01-10", 1995),
    (3, "A", "2019-12-31", 1995),
    (4, "A", "2020-01-01", 1995),
    (5, "A", "2022-03-01", 1995),
    (6, "B", "2019-03-01", 2002),
    (7, "B", "2019-03-01", 2002),
    (8, "C", "2019-05-05", 2003),
    (9, "D", "2019-02-01", 1965),
    (10, "D", "2022-12-31", 1965),
    (11, "E", "2019-07-07", 1964),
    (12, "F", "2019-08-08", 1920),
    (13, "G", "2019-09-09", 1919),
    (14, "H", "2019-10-10", None),
    (15, "H", "2022-01-01", None),
    (16, "I", "2020-12-31", 1990),
    (17, "I", "2021-12-31", 1990),
    (18, "J", "2020-01-15", 1980),
    (19, "J", "2021-01-15", 1980),
    (20, "K", "2020-06-01", 1985),
    (21, "K", "2022-06-01", 1985),
    (22, "L", "2020-06-01", 1975),
    (23, "L", "2022-06-02", 1975),
    (24, None, "2020-05-05", 1990),
]

# Daily counts with the national row labelled ALL: a wrong total on
# 2023-01-31, a null count, a null state, an empty February, a state missing
# from one year and a last day without a national row.
EDGE_DAILY = [
    ("2022-12-31", "North", 10),
    ("2022-12-31", "South", 5),
    ("2022-12-31", "ALL", 15),
    ("2023-01-01", "North", 7),
    ("2023-01-01", "South", 3),
    ("2023-01-01", "ALL", 10),
    ("2023-01-31", "North", 4),
    ("2023-01-31", "East", 2),
    ("2023-01-31", "ALL", 7),
    ("2023-03-01", "North", 1),
    ("2023-03-01", "South", None),
    ("2023-03-01", None, 1),
    ("2023-03-01", "ALL", 2),
    ("2023-03-02", "North", 0),
]


def edge_visits(spark: SparkSession, keep=lambda row: True) -> DataFrame:
    rows = [(donor, D(day), birth) for _, donor, day, birth in EDGE_VISITS if keep((donor, D(day), birth))]
    return spark.createDataFrame(rows, VISITS)


def edge_daily(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(D(day), state, n) for day, state, n in EDGE_DAILY], DONATIONS_STATE)
